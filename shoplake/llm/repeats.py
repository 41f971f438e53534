"""Removal of passages that occur more than once in a corpus.

Fixed blocks of words serve as anchors: every document is cut into blocks side
by side, and every window of that many words, wherever it starts, is looked up
among them.  A repeated passage of twice the block less one word holds a whole
block of each document it is in, so no repeat is missed.  Hits are then extended: all
passage-long windows around them are compared across the corpus, and what
repeats is merged into maximal repeated stretches.  Comparing windows instead
of the documents that share them keeps a passage found in a third of all
documents from producing every pair of them.

Both lookups go through ``repeated_places``, which sends hashes rather than
rows.  A hash that a task has seen twice needs no answer and is sent on twice at
most, so a very common passage adds a few bytes per task, not per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.tables import durable, row_hash
from shoplake.llm.words import utf8, window_hashes, word_hashes

PASSAGE_WORDS = 35
WORDS_AT_ONCE = 1_000_000
BYTES_PER_SLICE = 32 << 20

SENT = "slice int, hashes binary, asked binary, keys binary, places binary, known_keys binary, known_places binary"
ANSWERED = "part int, keys binary, places binary"


def cuts(ordered: np.ndarray, slices: int) -> list[int]:
    """Where each of ``slices`` equal ranges of 64-bit hashes starts in ``ordered``, and where the last ends."""
    edges = np.array([-(-(i << 64) // slices) for i in range(1, slices)], np.uint64)
    return [0, *np.searchsorted(ordered, edges).tolist(), len(ordered)]


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows with the same first column together, without that column; they come sorted by it."""
    number, waiting = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[0] != number and waiting:
                yield waiting
                waiting = []
            number = row[0]
            waiting.append(row[1:])
    if waiting:
        yield waiting


def joined(rows: list[tuple], *dtypes) -> list[np.ndarray]:
    """The arrays in each column of ``rows``, one after the other."""
    return [np.frombuffer(b"".join(part), dtype) for part, dtype in zip(zip(*rows), dtypes)]


def slices_for(documents: DataFrame) -> int:
    """How many slices of the hashes to deal out, so that one fits a task at any corpus size."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BYTES_PER_SLICE + 1)


def in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list]]:
    """Keys, word lists and anchors of some documents at a time."""
    keys, texts, anchors, size = [], [], [], 0
    for batch in batches:
        found = batch["anchors"].to_pylist() if "anchors" in batch.schema.names else [None] * len(batch)
        for key, text, at in zip(batch["key"].to_pylist(), utf8(batch["text"]), found):
            words = text.split()
            if len(words) < PASSAGE_WORDS:
                continue
            keys.append(key)
            texts.append(words)
            anchors.append(at)
            size += len(words)
            if size >= WORDS_AT_ONCE:
                yield keys, texts, anchors
                keys, texts, anchors, size = [], [], [], 0
    if keys:
        yield keys, texts, anchors


def repeated_places(rows: DataFrame, width: int, slices: int, passage: int | None = None) -> DataFrame:
    """Per ``key``, the ``places`` where a window of ``width`` words starts that also starts elsewhere.

    Without ``passage``, every window is looked up, but only those at multiples
    of ``width`` ask for an answer.  With ``passage`` set to the width of the
    anchors, windows around the given ``anchors`` are looked up, and all ask.

    The slice number stands for the leading bits of a hash.  In the first case
    32 bits more are compared: a chance match costs a comparison later on.  In the
    second case all 64 bits are.
    """
    kind = np.dtype("<u4") if passage is None else np.dtype("<u8")

    def starts(length: int, anchors: list[int] | None) -> tuple[np.ndarray, np.ndarray]:
        """Which windows of a text are looked up, and which of those ask."""
        count = length - width + 1
        if anchors is None:
            every = np.arange(count)
            return every, every % width == 0
        near = np.zeros(count + 1, np.int32)
        at = np.array(anchors)
        np.add.at(near, np.maximum(at + passage - width, 0), 1)
        np.add.at(near, np.minimum(at + 1, count), -1)
        some = np.flatnonzero(np.cumsum(near[:-1]) > 0)
        return some, np.ones(len(some), bool)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for keys, texts, anchors in in_groups(batches):
            hashes, asks, places, owners = [], [], [], []
            for number, (words, at) in enumerate(zip(texts, anchors)):
                some, asking = starts(len(words), at)
                hashes.append(window_hashes(word_hashes(words), width)[some])
                asks.append(asking)
                places.append(some[asking].astype("<i4"))
                owners.append(np.full(len(places[-1]), keys[number], "<i8"))
            every, places, owners = np.concatenate(hashes), np.concatenate(places), np.concatenate(owners)
            asked = every[np.concatenate(asks)]
            every.sort()
            first = np.searchsorted(every, asked)
            known = np.searchsorted(every, asked, "right") - first > 1
            # Send a hash twice at most, and those that ask once, among the asking.
            keep = np.ones(len(every), bool)
            keep[2:] = every[2:] != every[:-2]
            keep[first[~known]] = False
            every = every[keep]
            order = np.flatnonzero(~known)
            order = order[np.argsort(asked[order])]
            asked = asked[order]
            at, asked_at = cuts(every, slices), cuts(asked, slices)
            turn += 1
            known_rows = {turn % slices: (owners[known].tobytes(), places[known].tobytes())}
            columns = [[] for _ in range(7)]
            for i in range(slices):
                a, b, c, d = *at[i : i + 2], *asked_at[i : i + 2]
                mine = order[c:d]
                for column, value in zip(columns, (
                        i, every[a:b].astype(kind).tobytes(), asked[c:d].astype(kind).tobytes(),
                        owners[mine].tobytes(), places[mine].tobytes(), *known_rows.get(i, (b"", b"")))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32())] + [pa.array(column, pa.binary()) for column in columns[1:]],
                [field.split()[0] for field in SENT.split(", ")])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            hashes, asked, keys, places, known_keys, known_places = joined(rows, kind, kind, "<u8", "<i4", "<u8", "<i4")
            every = np.concatenate([hashes, asked])
            every.sort()
            again = np.searchsorted(every, asked, "right") - np.searchsorted(every, asked) > 1
            keys, places = np.concatenate([keys[again], known_keys]), np.concatenate([places[again], known_places])
            order = np.argsort(keys)
            keys, places = keys[order], places[order]
            at = cuts(keys, slices)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(slices), pa.int32()),
                 *(pa.array([column[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()) for column in (keys, places))],
                ["part", "keys", "places"])

    def by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            keys, places = joined(rows, "<i8", "<i4")
            order = np.argsort(keys)
            keys, places = keys[order], places[order]
            new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
            lists = pa.ListArray.from_arrays(np.append(new, len(keys)).astype(np.int32), places)
            yield pa.RecordBatch.from_arrays([pa.array(keys[new]), lists], ["key", "places"])

    return (rows.mapInArrow(send, SENT).repartition(slices, "slice").sortWithinPartitions("slice")
            .mapInArrow(answer, ANSWERED).repartition(slices, "part").sortWithinPartitions("part")
            .mapInArrow(by_key, "key long, places array<int>"))


KEPT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                     T.StructField("kept_text", T.StringType())])


@F.arrow_udf(KEPT)
def without_repeats(texts: pa.Array, places: pa.Array) -> pa.Array:
    """A text without the passages that start at ``places``; the words left are joined by one space."""
    counts, removed, kept = [], [], []
    for text, starts in zip(utf8(texts), places.to_pylist()):
        words = text.split()
        counts.append(len(words))
        if starts:
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, np.array(starts), 1)
            np.add.at(change, np.array(starts) + PASSAGE_WORDS, -1)
            words = list(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))
        removed.append(counts[-1] - len(words))
        kept.append(b" ".join(words))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
        ["n_words", "n_removed", "kept_text"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document ``n_words``, ``n_removed`` and ``kept_text``, without any repeated passage.

    ``documents`` needs ``doc_id`` and ``text``.  A passage is ``PASSAGE_WORDS``
    consecutive words; if the same words also start anywhere else, in this
    document or another, all words it covers go, at every place.  A null text
    has no words.  Rows with the same id and text are copies of each other.
    """
    block = (PASSAGE_WORDS + 1) // 2
    keyed = documents.select("doc_id", "text", row_hash("doc_id", "text").alias("key"))
    slices = slices_for(keyed)
    anchors = durable(repeated_places(keyed.select("key", "text"), block, slices), "anchors")
    near = keyed.select("key", "text").join(anchors.withColumnRenamed("places", "anchors"), "key")
    passages = durable(repeated_places(near, PASSAGE_WORDS, slices, passage=block), "passages")
    return keyed.join(passages, "key", "left").select(
        "doc_id", without_repeats("text", "places").alias("found")).select("doc_id", "found.*")
