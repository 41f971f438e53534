"""The tree of shared beginnings of conversations, with sums over every subtree.

Conversations that start with the same turns share the nodes of those turns.
A node is named by its smallest conversation and its depth, and its ancestors
are earlier turns of that conversation.  Sums over subtrees are rolled up in
bands of ``BAND`` levels: within a band every node adds to its ancestors, then
the finished sums of the roots of a band are added to the band above, level of
bands by level of bands.  So no node is repeated more than ``BAND`` times, and
the number of rounds grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.tables import durable, running_totals

BAND = 32
NO_ENDS = hashlib.sha256().hexdigest()


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``number`` from 1, ``role`` and ``text`` of each turn.

    Turns are taken in order of ``turn``, nulls first, then role and text, and
    a null role or text is an empty one.  Rows without a ``conv_id`` are left out.
    """
    plain = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = durable(running_totals(plain.withColumn("one", F.lit(1)), ["conv_id", "turn", "role", "text"],
                                    {"place": "one"}, "turn-order"), "turn-places")
    first = placed.groupBy("conv_id").agg(F.min("place").alias("first"))
    return placed.join(first, "conv_id").select(
        "conv_id", (F.col("place") - F.col("first") + 1).alias("number"), "role", "text")


def turn_paths(turns: DataFrame) -> DataFrame:
    """Each turn's ``conv_id``, ``depth`` in it, length in ``chars``, and the ``node`` it leads to.

    ``turns`` is as ``numbered_turns`` gives it.  ``node`` adds up the hashes of
    all turns so far, each hashed with its depth: 128 bits that stand for the
    beginning of the conversation up to here.
    """
    halves = [F.xxhash64(F.lit(seed), "number", "role", "text").cast("decimal(28,0)").alias(f"half_{seed}")
              for seed in (0, 1)]
    hashed = turns.select("conv_id", F.col("number").alias("depth"), F.length("text").cast("long").alias("chars"), *halves)
    sums = durable(running_totals(hashed, ["conv_id", "depth"], {"sum_0": "half_0", "sum_1": "half_1"}, "turn-hashes"),
                   "turn-sums")
    before = sums.where("depth = 1").select("conv_id", F.col("sum_0").alias("before_0"), F.col("sum_1").alias("before_1"))
    node = [(F.col(f"sum_{i}") + F.col(f"half_{i}") - F.col(f"before_{i}")).alias(f"sum_{i}") for i in (0, 1)]
    return sums.join(before, "conv_id").select("conv_id", "depth", "chars", F.struct(*node).alias("node"))


def subtree_sums(path: DataFrame, values: list[str], levels: int, band: int = BAND) -> DataFrame:
    """Per node, ``top`` and ``depth``, the sums of ``values`` over the node and all below it.

    ``path`` has a row for each turn of each conversation: ``conv_id``,
    ``depth`` from 0 to ``levels`` - 1, the node it leads to as ``top``, the
    smallest conversation there, and what the row adds to the sums.
    """
    path = path.withColumn("band", F.floor(F.col("depth") / band))
    to_add = path.select("conv_id", "band", "depth", "top", *values)
    if levels > band:
        # One row per conversation and band, on the band's uppermost node.
        roots = path.groupBy("conv_id", "band").agg(F.min_by("top", "depth").alias("top"), *[F.sum(v).alias(v) for v in values])
        done = subtree_sums(roots.withColumnRenamed("band", "depth"), values, -(-levels // band), band)
        # A root's sum enters the band above through the conversation that names it, below all nodes of that band.
        handed_up = done.where("depth > 0").select(
            F.col("top").alias("conv_id"), (F.col("depth") - 1).alias("band"), (F.col("depth") * band).alias("depth"),
            F.lit(None).cast("long").alias("top"), *values)
        to_add = to_add.unionByName(handed_up)
    from_below = Window.partitionBy("conv_id", "band").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    summed = to_add.select("top", "depth", *[F.sum(v).over(from_below).alias(v) for v in values])
    return summed.where("top is not null").groupBy("top", "depth").agg(*[F.sum(v).alias(v) for v in values])


def ends_sha256(ends: DataFrame) -> DataFrame:
    """Per ``top`` and ``depth`` the SHA-256 of its ``conv_id`` in order, as decimals joined by commas.

    Ids are first joined to blocks in ranges of equally many, so that the one
    task that must hash a node's list from start to end reads few rows and
    keeps one block at a time.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], list]]:
        """Rows of one node that lie side by side, in pieces."""
        for batch in batches:
            tops, depths, third = [batch[i].to_pylist() for i in range(3)]
            start = 0
            for i in range(1, len(tops) + 1):
                if i == len(tops) or (tops[i], depths[i]) != (tops[start], depths[start]):
                    yield (tops[start], depths[start]), third[start:i]
                    start = i

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*node, ids[0], ",".join(map(str, ids))) for node, ids in runs([batch])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["top", "depth", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for next_node, blocks in runs([batch]):
                if next_node != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = next_node, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(blocks).encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["top", "depth", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], ["top", "depth", "ends_sha256"])

    order = ["top", "depth", "conv_id"]
    blocks = ends.select(order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        join, "top long, depth long, first long, ids string")
    return blocks.repartition("top", "depth").sortWithinPartitions("top", "depth", "first").select(
        "top", "depth", "ids").mapInArrow(digest, "top long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame, band: int = BAND) -> DataFrame:
    """One row per distinct beginning of a conversation.

    ``turns`` is as ``numbered_turns`` gives it, ``conversations`` has each
    ``conv_id`` once, also of conversations without turns.  Per node:
    ``conv_id``, the smallest conversation that starts so; ``depth``, its number
    of turns; ``parent_conv_id``, null for the root, which is the beginning
    without a turn; ``n_convs``, ``n_children``, and ``n_leaves`` under it, itself
    included; ``saved_tokens``, the characters that need no second encoding,
    summed over the subtree; and ``ends_sha256`` of the conversations that end
    there.  Without conversations there is no node.
    """
    path = durable(turn_paths(turns), "conversation-paths")
    nodes = path.groupBy("node").agg(F.min("conv_id").alias("top"), F.count(F.lit(1)).alias("n_convs"))
    path = path.join(nodes, "node").select("conv_id", "depth", "top", "n_convs", "chars")
    whole = conversations.agg(F.min("conv_id").alias("top"), F.count(F.lit(1)).alias("n_convs")).first()
    root = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(whole["top"]).cast("long").alias("top"),
                                F.lit(whole["n_convs"]).cast("long").alias("n_convs"), F.lit(0).cast("long").alias("chars"))
    path = durable(path.unionByName(root), "node-paths")

    ends = durable(path.groupBy("conv_id").agg(F.max(F.struct("depth", "top")).alias("end")).select(
        "conv_id", "end.depth", "end.top"), "conversation-ends")
    ending = ends.groupBy("top", "depth").agg(F.count(F.lit(1)).alias("n_ends")).join(ends_sha256(ends), ["top", "depth"])
    own = path.where("conv_id = top").drop("conv_id").join(ending, ["top", "depth"], "left")
    above = path.select(F.col("conv_id").alias("top"), (F.col("depth") + 1).alias("depth"), F.col("top").alias("parent"))
    own = durable(own.join(above, ["top", "depth"], "left"), "trie-nodes")
    children = own.where("depth > 0").groupBy(F.col("parent").alias("top"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))

    adds = own.select(F.col("top").alias("conv_id"), "depth",
                      F.when(F.col("n_ends") == F.col("n_convs"), 1).otherwise(0).cast("long").alias("n_leaves"),
                      ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    values = ["n_leaves", "saved_tokens"]
    valued = path.select("conv_id", "depth", "top").join(adds, ["conv_id", "depth"], "left").fillna(0, values)
    levels = 1 + (ends.agg(F.max("depth")).first()[0] or 0)
    sums = subtree_sums(durable(valued, "valued-paths"), values, levels, band)
    return own.select("top", "depth", "parent", "n_convs", "ends_sha256").join(children, ["top", "depth"], "left").join(
        sums, ["top", "depth"]).select(
        F.col("top").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
