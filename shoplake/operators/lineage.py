"""Lineage graph jobs over an edge table ``(upstream, downstream)`` of any size.

Closures join known paths with known paths, so the reach doubles every round;
searches from given nodes take a few steps per round and visit only what they
reach.  Rounds run until no new pair appears, with no cap on depth or rows.
Each round is written as Parquet under the session's shared checkpoint folder
and read back, which keeps plans small, survives lost executors and stops
optimizer constraints from compounding across rounds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.plans.session import write_and_reread


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Repeated edges count once; names compare exactly."""
    return edges.select("upstream", "downstream").where(
        F.col("upstream").isNotNull() & F.col("downstream").isNotNull()
    ).distinct()


def _cut(df: DataFrame) -> DataFrame:
    return write_and_reread(df, "lineage")


# Rounds kept as separate written parts before they are compacted into one, which
# bounds the plan size on very deep graphs.
COMPACT_EVERY = 16

# Steps along the edges that one written round takes when searching from given nodes.
HOPS_PER_ROUND = 4


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _keep(rounds: list[DataFrame], new: DataFrame) -> list[DataFrame]:
    rounds = rounds + [new]
    return [_cut(_union(rounds))] if len(rounds) >= COMPACT_EVERY else rounds


def _closure(edges: DataFrame) -> DataFrame:
    """``(node, related, depth)``: shortest path of one or more edges from node to related.

    Paths are joined with paths.  With every pair up to ``reach`` edges apart
    known, a pair up to twice as far apart has a node on its shortest path
    exactly ``reach`` edges from the start, so extending only the pairs of that
    length finds all of them, with exact depths.  Rounds grow with the logarithm
    of the longest shortest path.
    """
    step = _cut(distinct_edges(edges).select(
        F.col("upstream").alias("node"), F.col("downstream").alias("related"), F.lit(1).alias("depth")))
    rounds, reach = [step], 1
    longest = step
    while not longest.isEmpty():
        known = _union(rounds)
        onward = known.select(F.col("node").alias("related"), F.col("related").alias("end"),
                              F.col("depth").alias("more"))
        found = (
            longest.select("node", "related").join(onward, "related")
            .groupBy("node", F.col("end").alias("related"))
            .agg((F.min("more") + reach).alias("depth"))
            .join(known.select("node", "related"), ["node", "related"], "left_anti")
        )
        found = _cut(found)
        rounds.append(found)
        reach *= 2
        longest = found.where(F.col("depth") == reach)
    return _union(rounds)


def downstream_closure(edges: DataFrame) -> DataFrame:
    """Every node reachable from each node, with the shortest distance; cycles relate a node to itself."""
    return _closure(edges)


def upstream_closure(edges: DataFrame) -> DataFrame:
    """Every node each node depends on, with the shortest distance (reversed edges)."""
    reversed_edges = edges.select(F.col("downstream").alias("upstream"),
                                  F.col("upstream").alias("downstream"))
    return _closure(reversed_edges)


def reachable_from(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """``(node, depth)``: nodes reachable by one or more edges from any start node, shortest depth.

    ``start_nodes`` has one column ``node``.  A start node appears only if it
    is itself reachable from a start node.
    """
    step = _cut(distinct_edges(edges))
    frontier, depth, rounds = start_nodes.select("node").distinct(), 0, []
    while True:
        hops = []
        for _ in range(HOPS_PER_ROUND):
            depth += 1
            frontier = frontier.join(step, frontier["node"] == step["upstream"]).select(
                F.col("downstream").alias("node")).distinct()
            hops.append(frontier.withColumn("depth", F.lit(depth)))
        found = _union(hops).groupBy("node").agg(F.min("depth").alias("depth"))
        if rounds:
            found = found.join(_union(rounds).select("node"), "node", "left_anti")
        found = _cut(found)
        rounds = _keep(rounds, found)
        frontier = found.where(F.col("depth") == depth).select("node")
        if frontier.isEmpty():
            return _union(rounds)


def models_skipped_after_failure(edges: DataFrame, failed_nodes: Iterable[str] = ("shop_raw.orders",)) -> DataFrame:
    """Every node downstream of a failed node, with its shortest distance from one."""
    spark = edges.sparkSession
    failed = spark.createDataFrame([(n,) for n in failed_nodes], "node string")
    return reachable_from(edges, failed)


def _cyclic_core(edges: DataFrame) -> DataFrame:
    """Edges left after repeatedly removing nodes without incoming or without outgoing edges.

    Every cycle survives the trimming, so cycle search only has to look at
    what remains, usually a small fraction of the graph.
    """
    core = _cut(distinct_edges(edges))
    size = core.count()
    while size:
        has_in = core.select(F.col("downstream").alias("n")).distinct()
        has_out = core.select(F.col("upstream").alias("n")).distinct()
        trimmed = (
            core.join(has_in, core["upstream"] == has_in["n"], "left_semi")
            .join(has_out, core["downstream"] == has_out["n"], "left_semi")
        )
        trimmed = _cut(trimmed)
        new_size = trimmed.count()
        if new_size == size:
            break
        core, size = trimmed, new_size
    return core


def lineage_cycles(edges: DataFrame) -> DataFrame:
    """Nodes with a path back to themselves and the length of the shortest such cycle."""
    closure = _closure(_cyclic_core(edges))
    return closure.where(F.col("node") == F.col("related")).select(
        "node", F.col("depth").alias("cycle_length")
    )


def lineage_nodes(edges: DataFrame) -> DataFrame:
    """Distinct names appearing on either end of an edge."""
    return edges.select(F.col("upstream").alias("node")).union(
        edges.select(F.col("downstream").alias("node"))
    ).where(F.col("node").isNotNull()).distinct()


def lineage_build_levels(edges: DataFrame) -> DataFrame:
    """Each node's longest-path level from the nodes without upstream; NULL on or after a cycle.

    Rounds of Kahn's algorithm: a node is levelled in the round after its
    last upstream node was, so its level is one more than its deepest
    upstream.  Nodes on a cycle, or downstream of one, never reach zero
    pending inputs and keep a NULL level.
    """
    e = _cut(distinct_edges(edges))
    indeg = e.groupBy(F.col("downstream").alias("node")).agg(F.count(F.lit(1)).alias("pending"))
    state = lineage_nodes(e).join(indeg, "node", "left").select(
        "node", F.coalesce("pending", F.lit(0)).alias("pending"), F.lit(None).cast("int").alias("level")
    )
    state = _cut(state)
    level = 0
    while True:
        # A filter over the state just written; it needs no write of its own.
        ready = state.where((F.col("pending") == 0) & F.col("level").isNull()).select("node")
        if ready.isEmpty():
            break
        released = e.join(ready, e["upstream"] == ready["node"], "left_semi").groupBy(
            F.col("downstream").alias("node")).agg(F.count(F.lit(1)).alias("done"))
        ready_flag = ready.withColumn("now", F.lit(True))
        state = (
            state.join(ready_flag, "node", "left").join(released, "node", "left")
            .select(
                "node",
                (F.col("pending") - F.coalesce("done", F.lit(0))).alias("pending"),
                F.when(F.col("now"), F.lit(level)).otherwise(F.col("level")).cast("int").alias("level"),
            )
        )
        state = _cut(state)
        level += 1
    return state.select("node", "level")


def lineage_node_degrees(edges: DataFrame) -> DataFrame:
    """Per node: distinct nodes with an edge into it and distinct nodes it has an edge to."""
    e = distinct_edges(edges)
    n_up = e.groupBy(F.col("downstream").alias("node")).agg(F.count(F.lit(1)).alias("n_upstream"))
    n_down = e.groupBy(F.col("upstream").alias("node")).agg(F.count(F.lit(1)).alias("n_downstream"))
    return lineage_nodes(e).join(n_up, "node", "left").join(n_down, "node", "left").select(
        "node",
        F.coalesce("n_upstream", F.lit(0)).cast("bigint").alias("n_upstream"),
        F.coalesce("n_downstream", F.lit(0)).cast("bigint").alias("n_downstream"),
    )
