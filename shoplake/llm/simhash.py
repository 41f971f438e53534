"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are found in a hierarchical index.  An upper node holds all
fingerprints that share the bits under its mask.  Two fingerprints within
``k`` bits of each other agree on at least one of ``k + 1`` blocks, so every
pair of neighbours shares a node.  A node with many fingerprints is parted
again by the bits it leaves open, which also bounds its size: few open bits
leave few values.  Within a node, fingerprints are sorted by Gray rank, which
puts those with common bits side by side; groups of neighbours are summed up
by the bits they share, and a pair of groups is dropped as soon as the
differences in those bits exceed ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplake.llm.components import connected
from shoplake.llm.tables import apply_decisions, durable, row_hash
from shoplake.llm.words import utf8

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
NODE_ROWS = 4096
FAN_OUT = 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as an unsigned integer.

    ASCII letters are lower-cased.  A bit is set if it is set in over half of
    the shingles' hashes, repeated shingles included.  A text with fewer words
    is one shingle, one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    set_in = np.zeros(64, np.int64)
    for at in range(0, count, 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(set_in * 2 > count, bitorder="little").tobytes(), "little")


def fingerprints(text, shingle_words: int = SHINGLE_WORDS):
    """The fingerprint column of a text column, as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t, shingle_words) for t in utf8(texts)], np.uint64).view(np.int64))

    return column(text)


def gray_rank(fingerprint):
    """Where a fingerprint stands in the reflected Gray code."""
    rank = fingerprint
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return rank


def blocks(open_bits: list[int], count: int) -> list[list[int]]:
    """``open_bits`` cut into ``count`` runs of nearly equal length."""
    cuts = [len(open_bits) * i // count for i in range(count + 1)]
    return [open_bits[a:b] for a, b in zip(cuts, cuts[1:])]


def signed(bits: list[int]) -> int:
    """The signed 64-bit integer with these bits set."""
    mask = sum(1 << bit for bit in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def neighbours(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all of ``values`` (distinct, in Gray order) within ``max_bits`` of each other.

    Each value is linked to the smallest one it can reach here, so there are
    fewer links than values, however many pairs are near.
    """
    levels = [(values, np.full(len(values), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN_OUT:
        # A group shares a bit if all members know it and it is set in all of them or in none.
        value, mask = levels[-1]
        starts = np.arange(0, len(value), FAN_OUT)
        known, ones = np.bitwise_and.reduceat(mask, starts), np.bitwise_and.reduceat(value, starts)
        levels.append((ones, known & (ones | ~np.bitwise_or.reduceat(value, starts))))
    n = len(levels[-1][0])
    left, right = (side.astype(np.int64) for side in np.triu_indices(n))
    root = np.arange(len(values))

    def search(level: int, left: np.ndarray, right: np.ndarray) -> None:
        value, mask = levels[level]
        near = np.bitwise_count((value[left] ^ value[right]) & mask[left] & mask[right]) <= max_bits
        left, right = left[near], right[near]
        if not level:
            join(root, left, right)
            return
        below, step = len(levels[level - 1][0]), np.arange(FAN_OUT)
        for at in range(0, len(left), 4096):  # bounds the pairs held at once
            a = (left[at : at + 4096, None, None] * FAN_OUT + step[:, None]).repeat(FAN_OUT, 2).ravel()
            b = (right[at : at + 4096, None, None] * FAN_OUT + step[None, :]).repeat(FAN_OUT, 1).ravel()
            keep = (a <= b) & (b < below)
            search(level - 1, a[keep], b[keep])

    search(len(levels) - 1, left, right)
    linked = np.flatnonzero(root != np.arange(len(values)))
    return linked, root[linked]


def join(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Point every value in ``root`` to the smallest index of its group, after adding these pairs."""
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            higher = root[root]
            if (higher == root).all():
                break
            root[:] = higher


def link_nodes(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each node, from rows sorted by node; a node may span batches."""
    node, waiting = None, []

    def links(parts: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        values = np.concatenate(parts)
        a, b = neighbours(values, max_bits)
        return [(values[a], values[b])] if len(a) else []

    def rows(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([pair[side] for pair in found]).view(np.int64)) for side in (0, 1)], ["a", "b"])

    for batch in batches:
        mask, shared, values = (batch[name].to_numpy() for name in ("mask", "shared", "fingerprint"))
        starts = np.flatnonzero(np.concatenate(
            [[True], (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])])) if len(mask) else np.empty(0, np.int64)
        found = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(mask)]):
            if node != (mask[start], shared[start]):
                found += links(waiting) if waiting else []
                node, waiting = (mask[start], shared[start]), []
            waiting.append(values[start:end].view(np.uint64))
        if found:
            yield rows(found)
    if waiting and (found := links(waiting)):
        yield rows(found)


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has one row per ``fingerprint``.  Nodes of more than
    ``node_rows`` fingerprints are parted again until their open bits leave no
    more values than that.
    """
    everywhere = list(range(63, -1, -1))
    rows = distinct.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    parents, found = {0: everywhere}, []
    while parents:
        parted = {mask: [(signed([bit for bit in everywhere if bit not in open_bits or bit in block]),
                          [bit for bit in open_bits if bit not in block]) for block in blocks(open_bits, max_bits + 1)]
                  for mask, open_bits in parents.items()}
        masks = F.create_map(*[F.lit(x) for mask, parts in parted.items() for x in (mask, [part for part, _ in parts])])
        rows = rows.select("fingerprint", F.explode(masks[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
        counts = rows.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        rows = durable(rows.join(counts, ["mask", "shared"]), "fingerprint-nodes")
        parents = {mask: open_bits for parts in parted.values() for mask, open_bits in parts
                   if 1 << len(open_bits) > node_rows}
        large = (F.col("n") > node_rows) & F.col("mask").isin(list(parents))
        found.append(
            rows.where(~large).repartition("mask", "shared")
            .sortWithinPartitions("mask", "shared", gray_rank(F.col("fingerprint")))
            .select("mask", "shared", "fingerprint")
            .mapInArrow(lambda batches: link_nodes(batches, max_bits), "a long, b long"))
        rows = rows.where(large)
        if rows.isEmpty():
            break
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links.distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable over links.

    ``documents`` needs ``doc_id`` and ``text``.  Fingerprints within
    ``max_bits`` of each other are linked; documents without words all have
    fingerprint 0 and link like others.  Every input row has a result, also if
    ids repeat; a component of null ids has a null id.  ``row`` names a row by
    id and text, ``root`` is the smallest fingerprint of the component.
    """
    marked = durable(documents.select(F.col("doc_id").cast("long"), row_hash("doc_id", "text"),
                                      fingerprints("text", shingle_words).alias("fingerprint")), "fingerprints")
    distinct = durable(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected(near_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = durable(distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "fingerprint-groups")
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(first, "root").drop("first_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "row", "root")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row of each component: that with the smallest id, nulls last."""
    marked = near_duplicates(documents, shingle_words, max_bits)
    rows = marked.groupBy("root", "row").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("rows"))
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "rows")).alias("first"))
    return apply_decisions(documents, ["doc_id", "text"], first.select("first.row", "first.rows"))
