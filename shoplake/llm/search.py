"""Exact search for the most related documents, by BM25 with dynamic pruning.

Each task indexes the documents it reads as one shard: for every word, the
documents that hold it in order.  A query asks for every word of its text, in
every shard, and word counts over all shards make scores comparable.  The
shard's best documents are found with the bounds of block-max WAND: blocks where
the best that a query's words give could not get in are left out.  In the others
common words are multiplied as a table for many queries at once, and rarer words
are added up from their lists.  What a task found in earlier shards is the bar
for later ones.  The best of all tasks' best are the exact result.

A task holds one shard at a time, and a shard is bounded in words and documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.tables import durable
from shoplake.llm.words import utf8, word_hashes

K1, B = 1.2, 0.75
BLOCK = 512
MOST_COMMON = 512
DECIMALS = 9
WORDS_PER_SHARD = 4_000_000
DOCUMENTS_PER_SHARD = 8192
QUERIES_AT_ONCE = 128
QUERY_WORDS_AT_ONCE = 5_000_000
ROWS_AT_ONCE = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
SHARD = {"doc_ids": np.int64, "lengths": np.int32, "words": np.int64, "held": np.int32, "docs": np.uint16, "counts": np.int32}


def index_shards(documents: DataFrame) -> DataFrame:
    """One row per shard, each column an array as bytes.

    ``doc_ids`` and ``lengths`` (in words) are of its documents.  ``words`` are
    64-bit hashes in order, ``held`` says how many documents have each, and
    ``docs`` and ``counts`` list these documents by place, word after word.
    ASCII letters are lower-cased.  Texts without words and rows without an id
    are not in the index.
    """

    def shard(ids: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
        rank = np.argsort(np.array(ids), kind="stable")
        ids, texts = np.array(ids)[rank], [texts[i] for i in rank.tolist()]
        lengths = np.array([len(words) for words in texts])
        words, owner = np.concatenate(texts), np.repeat(np.arange(len(ids), dtype=np.uint16), lengths)
        order = np.argsort(words, kind="stable")
        words, owner = words[order], owner[order]
        new_word = np.concatenate([[True], words[1:] != words[:-1]])
        posting = np.flatnonzero(new_word | np.concatenate([[True], owner[1:] != owner[:-1]]))
        held = np.diff(np.append(np.flatnonzero(new_word[posting]), len(posting)))
        columns = (ids, lengths, words[new_word], held, owner[posting], np.diff(np.append(posting, len(words))))
        return pa.RecordBatch.from_arrays(
            [pa.array([column.astype(kind).tobytes()], pa.binary()) for column, kind in zip(columns, SHARD.values())], list(SHARD))

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
                if words := text.lower().split():
                    ids.append(doc_id)
                    texts.append(word_hashes(words).view(np.int64))
                    size += len(words)
                if size >= WORDS_PER_SHARD or len(ids) >= DOCUMENTS_PER_SHARD:
                    yield shard(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield shard(ids, texts)

    return documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        tasks, ", ".join(f"{name} binary" for name in SHARD))


def shards_in(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            yield {name: np.frombuffer(batch[name][row].as_buffer(), SHARD[name]) for name in batch.schema.names}


class Shard:
    """Posting lists of one shard, searched with block-max bounds.

    Words that over a sixteenth of the documents hold count as common, the
    ``MOST_COMMON`` most frequent at most.  Their scores lie ready per document,
    and so does their best score in each block.
    """

    def __init__(self, row: dict[str, np.ndarray], mean_length: float):
        self.doc_ids, self.words, self.held = row["doc_ids"], row["words"], row["held"]
        self.size = len(self.doc_ids)
        self.docs, self.scores = row["docs"], row["counts"].astype(np.float64)
        fading = K1 * (1 - B + B * row["lengths"] / mean_length)
        self.scores *= (K1 + 1) / (self.scores + fading[self.docs])
        self.starts = np.cumsum(self.held, dtype=np.int64) - self.held
        self.highest = np.maximum.reduceat(self.scores, self.starts)
        common = np.flatnonzero(self.held * 16 > self.size)
        common = common[np.argsort(-self.held[common], kind="stable")[:MOST_COMMON]]
        self.common = np.full(len(self.words), -1, np.int32)
        self.common[common] = np.arange(len(common))
        self.blocks = -(-self.size // BLOCK)
        self.by_place = np.zeros((len(common), self.blocks * BLOCK))
        for row_at, start, held in zip(self.by_place, self.starts[common].tolist(), self.held[common].tolist()):
            row_at[self.docs[start : start + held]] = self.scores[start : start + held]
        self.block_best = self.by_place.reshape(len(common), self.blocks, BLOCK).max(axis=2)

    def find(self, words: np.ndarray) -> np.ndarray:
        """The place of each word in this shard, or -1."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1).astype(np.int32)
        at[self.words[at] != words] = -1
        return at

    def bounds_of_common(self, queries: list[tuple[np.ndarray, np.ndarray]], bars: np.ndarray | float = 0.0) -> np.ndarray:
        """For each query, ``(places of words, weights)``, what common words add to each document's score.

        It is minus infinity in blocks where no document can reach the query's bar.
        """
        weights, rarer = np.zeros((len(queries), len(self.by_place))), np.zeros((len(queries), 1))
        for i, (at, weight) in enumerate(queries):
            common = self.common[at]
            weights[i, common[common >= 0]] = weight[common >= 0]
            rarer[i] = self.highest[at[common < 0]] @ weight[common < 0]
        in_reach = weights @ self.block_best + rarer >= np.reshape(bars, (-1, 1)) - 10.0 ** (1 - DECIMALS)
        added = np.full((len(queries), self.blocks * BLOCK), -np.inf)
        for block, asking in enumerate(in_reach.T):
            its = slice(block * BLOCK, (block + 1) * BLOCK)
            added[asking, its] = weights[asking] @ self.by_place[:, its]
        return added[:, : self.size]

    def best(self, at: np.ndarray, weights: np.ndarray, of_common: np.ndarray, k: int, bar: float) -> tuple[np.ndarray, np.ndarray]:
        """Documents by place, and scores, of the ``k`` highest scores of at least ``bar``, the lower place first if equal.

        Scores are rounded, so that copies score alike in whatever order words are added up.
        """
        rarer = self.common[at] < 0
        rare = at[rarer]
        held = self.held[rare]
        postings = np.arange(held.sum()) + np.repeat(self.starts[rare] - np.cumsum(held) + held, held)
        scores = of_common + np.bincount(
            self.docs[postings], self.scores[postings] * np.repeat(weights[rarer], held), self.size)
        if self.size > k:
            bar = max(bar, round(np.partition(scores, self.size - k)[self.size - k], DECIMALS))
        docs = np.flatnonzero(scores >= bar - 10.0 ** (1 - DECIMALS))
        found = np.round(scores[docs], DECIMALS)
        docs, found = docs[fit := (found >= bar) & (found > 0)], found[fit]
        first = np.lexsort((docs, -found))[:k]
        return docs[first], found[first]


def related_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` documents with the highest BM25 score: ``query_id``, ``rank``, ``doc_id``, ``score``.

    Both inputs have ``doc_id`` and ``text``.  A query asks for all distinct
    words of its text; the query document itself is not a result.  Equal scores
    are ranked by id.  Queries that share no word with another document have no
    result.  Ids should be unique: queries with one id are taken as one, and
    documents with one id are results of their own.

    Queries go to the tasks in parts of about ``QUERY_WORDS_AT_ONCE`` words,
    and each part visits the whole index.
    """
    spark = documents.sparkSession
    index = durable(index_shards(documents), "search-index")
    size = documents.where("doc_id is not null").count()

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards_in(batches):
            yield pa.RecordBatch.from_pydict({"words": [int(shard["lengths"].sum())]})

    mean_length = (index.select("lengths").mapInArrow(total, "words long").agg(F.sum("words")).first()[0] or 0) / max(size, 1)
    asked = durable(distinct_words(queries), "queries")
    parts = 1 + (asked.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // (8 * QUERY_WORDS_AT_ONCE)
    found = []
    for part in range(parts):
        results = visit(index, asked.where(F.pmod(F.xxhash64("query_id"), F.lit(parts)) == part), size, mean_length, k)
        with one_row_at_once(spark):
            found.append(durable(results, "search-results"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(by_score)).where(
        F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


@contextmanager
def one_row_at_once(spark: SparkSession) -> Iterator[None]:
    """Rows are read and handed to Python one by one: a row that holds a shard is as large as thousands of others."""
    before = {name: spark.conf.get(name) for name in ROWS_AT_ONCE}
    try:
        for name in ROWS_AT_ONCE:
            spark.conf.set(name, "1")
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def distinct_words(queries: DataFrame) -> DataFrame:
    """``query_id`` and ``words``, the hashes of a text's distinct words as bytes."""

    @F.arrow_udf("binary")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(word_hashes(text.lower().split())).tobytes() for text in utf8(texts)], pa.binary())

    return queries.where("doc_id is not null").select(F.col("doc_id").alias("query_id"), words("text").alias("words"))


def visit(index: DataFrame, asked: DataFrame, size: int, mean_length: float, k: int) -> DataFrame:
    """The best documents of every shard for each query: ``query_id``, ``doc_id``, ``score``."""
    rows = asked.toArrow()
    texts = [np.frombuffer(text, np.int64) for text in rows["words"].to_pylist()]
    query_ids, query = np.unique(rows["query_id"].to_numpy(), return_inverse=True)
    words, number = np.unique(np.concatenate([*texts, np.empty(0, np.int64)]), return_inverse=True)
    query = np.repeat(query, [len(text) for text in texts])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(words), np.int64)
        for shard in shards_in(batches):
            at = np.minimum(np.searchsorted(words, shard["words"]), len(words) - 1)
            known = words[at] == shard["words"]
            held[at[known]] += shard["held"][known]
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["number", "held"])

    held = np.zeros(len(words), np.int64)
    if len(words):
        counts = index.select("words", "held").mapInArrow(count, "number long, held long").groupBy("number").agg(
            F.sum("held").alias("held")).toArrow()
        held[counts["number"].to_numpy()] = counts["held"].to_numpy()
    wanted = np.unique(query * max(len(words), 1) + number)
    ends = np.searchsorted(wanted, np.arange(len(query_ids) + 1) * max(len(words), 1)).tolist()
    wanted = (wanted % max(len(words), 1)).astype(np.int32)
    rarity = np.log(1 + (size - held + 0.5) / (held + 0.5))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0), np.empty(0, np.int64))] * len(query_ids)
        bars = np.zeros(len(query_ids))
        for row in shards_in(batches):
            shard = Shard(row, mean_length)
            place = shard.find(words)
            itself = np.searchsorted(shard.doc_ids, query_ids, "right") - np.searchsorted(shard.doc_ids, query_ids)
            for first in range(0, len(query_ids), QUERIES_AT_ONCE):
                several = range(first, min(first + QUERIES_AT_ONCE, len(query_ids)))
                asked_here = []
                for i in several:
                    own = wanted[ends[i] : ends[i + 1]]
                    own = own[place[own] >= 0]
                    asked_here.append((place[own], rarity[own]))
                of_common = shard.bounds_of_common(asked_here, bars[several.start : several.stop])
                for i, (at, weights), its in zip(several, asked_here, of_common):
                    docs, scores = shard.best(at, weights, its, k + int(itself[i]), bars[i])
                    ids = shard.doc_ids[docs]
                    scores = np.concatenate([best[i][0], scores[ids != query_ids[i]]])
                    ids = np.concatenate([best[i][1], ids[ids != query_ids[i]]])
                    order = np.lexsort((ids, -scores))[:k]
                    best[i] = scores[order], ids[order]
                    bars[i] = scores[order[-1]] if len(order) == k else 0.0
        found = [len(ids) for _, ids in best]
        if sum(found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, found)), pa.array(np.concatenate([ids for _, ids in best])),
                 pa.array(np.concatenate([scores for scores, _ in best]))], ["query_id", "doc_id", "score"])

    # A task passes on k documents a query however many shards it reads, so results don't grow with the index.
    return index.coalesce(index.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        answer, "query_id long, doc_id long, score double")
