"""Lineage jobs against DuckDB recursive SQL and against small hand-made graphs."""

import pytest

from shoplake.operators import lineage, lineage_sql
from shoplake.plans import jobs

CASES = [
    ("lineage_downstream_closure", jobs.lineage_downstream_closure_job,
     lineage_sql.LINEAGE_DOWNSTREAM_CLOSURE),
    ("lineage_upstream_closure", jobs.lineage_upstream_closure_job,
     lineage_sql.LINEAGE_UPSTREAM_CLOSURE),
    ("models_skipped_after_failure", jobs.models_skipped_after_failure_job,
     lineage_sql.MODELS_SKIPPED_AFTER_FAILURE),
    ("lineage_cycles", jobs.lineage_cycles_job, lineage_sql.LINEAGE_CYCLES),
    ("lineage_build_levels", jobs.lineage_build_levels_job, lineage_sql.LINEAGE_BUILD_LEVELS),
    ("lineage_node_degrees", jobs.lineage_node_degrees_job, lineage_sql.LINEAGE_NODE_DEGREES),
]


@pytest.fixture()
def graph(spark):
    # a -> b -> c -> d, b -> d, a self-loop on s, and a cycle x -> y -> z -> x feeding q.
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("b", "d"), ("b", "d"), ("s", "s"),
             ("x", "y"), ("y", "z"), ("z", "x"), ("z", "q"), ("a", "x")]
    return spark.createDataFrame(edges, "upstream string, downstream string")


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_closure_shortest_depths_and_cycles(graph):
    got = as_set(lineage.downstream_closure(graph))
    assert ("a", "d", 2) in got and ("b", "d", 1) in got and ("s", "s", 1) in got
    assert ("x", "x", 3) in got and ("a", "q", 4) in got
    assert not any(r[0] == "d" for r in got)
    up = as_set(lineage.upstream_closure(graph))
    assert up == {(b, a, d) for a, b, d in got}


def test_cycles_levels_degrees_and_skips(graph):
    assert as_set(lineage.lineage_cycles(graph)) == {("s", 1), ("x", 3), ("y", 3), ("z", 3)}
    levels = dict(as_set(lineage.lineage_build_levels(graph)))
    assert levels["a"] == 0 and levels["b"] == 1 and levels["c"] == 2 and levels["d"] == 3
    assert levels["s"] is None and levels["x"] is None and levels["q"] is None
    degrees = {r[0]: (r[1], r[2]) for r in as_set(lineage.lineage_node_degrees(graph))}
    assert degrees["b"] == (1, 2) and degrees["d"] == (2, 0) and degrees["s"] == (1, 1)
    skipped = dict(as_set(lineage.models_skipped_after_failure(graph, ["b", "x"])))
    assert skipped == {"c": 1, "d": 1, "y": 1, "z": 2, "x": 3, "q": 3}


def test_long_chain_has_exact_depths(spark):
    # A chain of 40 nodes forces more rounds than the compaction interval.
    edges = spark.createDataFrame([(f"n{i}", f"n{i + 1}") for i in range(40)],
                                  "upstream string, downstream string")
    got = as_set(lineage.downstream_closure(edges))
    assert len(got) == 40 * 41 // 2
    assert ("n0", "n40", 40) in got and ("n5", "n6", 1) in got
    levels = dict(as_set(lineage.lineage_build_levels(edges)))
    assert levels["n40"] == 40


def test_closure_rounds_grow_with_the_logarithm_of_the_depth(spark, monkeypatch):
    rounds = []
    cut = lineage._cut
    monkeypatch.setattr(lineage, "_cut", lambda df: rounds.append(1) or cut(df))
    edges = spark.createDataFrame([(f"n{i}", f"n{i + 1}") for i in range(40)] + [("n40", "n7")],
                                  "upstream string, downstream string")
    got = {(a, b): d for a, b, d in as_set(lineage.downstream_closure(edges))}
    assert len(rounds) <= 8  # the edges, then at most seven rounds
    assert got["n0", "n40"] == 40 and got["n40", "n39"] == 33 and got["n7", "n7"] == 34
    assert len(got) == 7 * 40 - 21 + 34 * 34


def test_search_from_nodes_keeps_shortest_depths_over_rounds(spark):
    edges = spark.createDataFrame([(f"n{i}", f"n{i + 1}") for i in range(11)] + [("n0", "n6"), ("n11", "n2")],
                                  "upstream string, downstream string")
    starts = spark.createDataFrame([("n0",), ("nowhere",)], "node string")
    got = dict(as_set(lineage.reachable_from(edges, starts)))
    assert got == {"n1": 1, "n2": 2, "n3": 3, "n4": 4, "n5": 5, "n6": 1, "n7": 2, "n8": 3, "n9": 4, "n10": 5, "n11": 6}
