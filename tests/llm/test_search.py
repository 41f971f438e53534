import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from shoplake.llm import search


def test_pruned_search_equals_full_scoring():
    rng = np.random.default_rng(1)
    for trial in range(60):
        size = int(rng.integers(5, 3000))
        lengths, n_words = rng.integers(1, 40, size) * 10, int(rng.integers(1, 9))
        lists = [np.sort(rng.choice(size, rng.integers(1, size // 2 + 1), replace=False)) for _ in range(n_words)]
        counts = [rng.integers(1, 4, len(docs)) for docs in lists]
        shard = search.Shard({
            "doc_ids": np.arange(size), "lengths": lengths, "words": np.arange(n_words) * 10,
            "held": np.array([len(docs) for docs in lists], np.int32), "docs": np.concatenate(lists).astype(np.int32),
            "counts": np.concatenate(counts).astype(np.int32)}, 200.0)
        at, weights = shard.find(np.arange(n_words) * 10), rng.random(n_words) * 8
        assert shard.find(np.array([5]))[0] == -1
        scores = {}
        for weight, docs, count in zip(weights, lists, counts):
            for doc, n in zip(docs.tolist(), count.tolist()):
                scores[doc] = scores.get(doc, 0.0) + weight * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * lengths[doc] / 200))
        expected = sorted((-score, doc) for doc, score in scores.items())[:10]
        to_come = shard.bounds_of_common([(at, weights)])[0]
        for bar in (0.0, round(-expected[-1][0], search.DECIMALS)):
            docs, found = shard.best(at, weights, to_come, 10, bar)
            assert docs.tolist() == [doc for _, doc in expected]
            assert np.allclose(found, [-score for score, _ in expected])


def test_related_documents(spark, table):
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(6000)]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 60)))) for i in range(300)]
    documents = table(rows).repartition(5)
    found = {}
    for r in search.related_documents(documents, documents.where("doc_id % 20 = 0"), k=5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.score))

    texts = {i: Counter(text.split()) for i, text in rows}
    held = Counter(word for counts in texts.values() for word in counts)
    mean = sum(sum(c.values()) for c in texts.values()) / len(texts)
    rarity = {w: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for w, n in held.items()}
    for query in range(0, 300, 20):
        score = lambda c: sum(rarity[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in texts[query] if w in c)
        best = sorted((s for i, c in texts.items() if i != query and (s := score(c)) > 0), reverse=True)[:5]
        assert np.allclose([s for _, s in sorted(found.get(query, []))], best)


def test_one_shared_passage_is_found(table, monkeypatch):
    """A passage of common words, copied from a long text that is full of rarer ones, also if queries go in parts."""
    monkeypatch.setattr(search, "QUERY_WORDS_AT_ONCE", 100)
    passage = " ".join(f"p{i}" for i in range(12))
    rare = " ".join(f"r{i} r{i}" for i in range(300))
    rows = [(0, f"{rare} {passage}"), (1, passage), (2, rare[:900])] + [(10 + i, f"p{i % 12} other{i}") for i in range(60)]
    documents = table(rows)
    found = search.related_documents(documents, documents.where("doc_id < 20"), k=2).collect()
    assert {(r.query_id, r["rank"], r.doc_id) for r in found} >= {(0, 1, 2), (0, 2, 1)}


def test_a_task_holds_one_bounded_shard_at_a_time(spark, table, monkeypatch):
    monkeypatch.setattr(search, "DOCUMENTS_PER_SHARD", 20)
    documents = table([(i, f"w{i % 7} w{i % 11} same") for i in range(90)]).coalesce(1)
    index = search.durable(search.index_shards(documents), "search-index").coalesce(1)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"shards": [len(batch)], "documents": [len(batch["doc_ids"][0].as_py()) // 8]})

    before = {name: spark.conf.get(name) for name in search.ROWS_AT_ONCE}
    with search.one_row_at_once(spark):
        found = index.mapInArrow(sizes, "shards long, documents long").collect()
    assert sorted(tuple(row) for row in found) == [(1, 10)] + [(1, 20)] * 4
    assert {name: spark.conf.get(name) for name in search.ROWS_AT_ONCE} == before


def test_odd_rows(table, odd_rows):
    documents = table(odd_rows)
    assert search.related_documents(documents, documents).where("query_id = doc_id").count() == 0
    assert search.related_documents(table([]), table([])).count() == 0
