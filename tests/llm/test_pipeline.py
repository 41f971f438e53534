import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_decisions_take_effect(spark, table, tmp_path):
    """All texts and addresses are made up."""
    unique = lambda i: " ".join(f"{chr(97 + i % 26)}{i}w{k * 7919 % 1009}" for k in range(60))
    rows = [(i, unique(i), "en", f"s{i % 3}") for i in range(40)]
    rows += [(100 + i, unique(3), "en", "s1") for i in range(5)] + [(200, "too short", "en", "s1"), (201, None, None, None)]
    rows.append((300, unique(50) + " write to jo@x.example", "en", "s2"))
    documents = table(rows).select("doc_id", "text", "lang", "source", "n_chars")
    docs, after = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == documents.columns
        after[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(after["quality rules"]) == {*range(40), *range(100, 105), 300}
    assert set(after["near copies"]) == {*range(40), 300}
    assert after["personal data"][300].endswith("write to <EMAIL>")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(after["source mix"])
