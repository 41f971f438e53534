"""Packing of token ids into training sequences of several context sizes.

Whole windows of the longest size stand alone, and what is left of each
document is routed to the smallest context size that holds it.  Tiers are
packed from the longest to the shortest; the gap after a piece is filled with
the longest pieces that fit, from the same or shorter tiers, and its last bit
with a cut.  Sequences are then dealt to training steps so that steps cost
about the same.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tokens import id_lists, word_ids
from shoplake.llm.words import utf8

TIERS = (2048, 1024, 512, 256, 128, 64)
TOKENS_AT_ONCE = 4_000_000
SEQUENCES_PER_STEP = 64

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "context_size int, step_group long, ids_crc32 long, ids array<int>")

Piece = tuple[int, int, int]  # document, start, length


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[Piece]]]:
    """Sequences ``(context size, pieces)`` that hold every token of the given documents once.

    Every sequence but the last is full: its pieces add up to its context size.
    """
    longest = tiers[0]
    sequences, rests = [], []
    for document, length in enumerate(lengths):
        whole = length - length % longest
        sequences += [(longest, [(document, at, longest)]) for at in range(0, whole, longest)]
        if length > whole:
            rests.append((length - whole, document, whole))
    rests.sort()  # by length: each tier is one stretch of this list
    left = sum(length for length, _, _ in rests)
    while rests:
        own_tier = min(tier for tier in tiers if tier >= rests[-1][0])
        size = next((tier for tier in tiers if tier <= min(own_tier, left)), longest)
        gap, pieces = min(size, left), []
        left -= gap
        while gap:
            fits = bisect_right(rests, gap, key=lambda rest: rest[0])
            length, document, start = rests.pop(fits - 1 if fits else 0)
            if length > gap:  # nothing fits: cut the shortest, its end waits in the tier of its new length
                rest = (length - gap, document, start + gap)
                rests.insert(bisect_right(rests, rest), rest)
                length = gap
            pieces.append((document, start, length))
            gap -= length
        sequences.append((size, pieces))
    return sequences


def step_groups(sequences: list[tuple[int, list[Piece]]], per_step: int = SEQUENCES_PER_STEP) -> list[int]:
    """A step for each sequence: equally many each, of about equal attention cost.

    Sequences are sorted by the sum of their squared piece lengths and dealt
    back and forth over the steps.
    """
    steps = -(-len(sequences) // per_step)
    by_cost = sorted(range(len(sequences)), key=lambda i: sum(length * length for _, _, length in sequences[i][1]))
    group = [0] * len(sequences)
    for rank, i in enumerate(by_cost):
        turn, place = divmod(rank, steps)
        group[i] = steps - 1 - place if turn % 2 else place
    return group


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """One row per piece: where its ids come from, its place in a sequence, the ids and their CRC-32.

    ``documents`` needs ``doc_id`` and ``text``; each row is a document of its
    own, also when ids repeat, and ends with ``end_id``; a null text is that
    id alone.  Every task packs the rows it reads, a few million tokens at a
    time, so nothing is shuffled and at most one sequence per such batch is not
    full.  ``sequence_id`` and ``step_group`` are unique across tasks.
    """

    def packed(waiting: list[tuple[int | None, bytes]], first: int) -> tuple[pa.RecordBatch, int]:
        sequences = pack([len(ids) // 4 for _, ids in waiting])
        columns: list[list] = [[] for _ in range(10)]
        for number, ((size, pieces), step) in enumerate(zip(sequences, step_groups(sequences)), first):
            offset = 0
            for document, start, length in pieces:
                doc_id, ids = waiting[document]
                own = ids[4 * start : 4 * (start + length)]
                for column, value in zip(columns, (doc_id, start, length, len(ids) // 4, number, offset, size,
                                                   first + step, zlib.crc32(own), own)):
                    column.append(value)
                offset += length
        types = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.int64()]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types)] + [id_lists(columns[9])]
        return pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in PIECES.split(", ")]), first + len(sequences)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = word_ids(tokenizer_file), end_id.to_bytes(4, "little")
        waiting, size, first = [], 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
                waiting.append((doc_id, ids.encode(text) + end))
                size += len(waiting[-1][1]) // 4
                if size >= TOKENS_AT_ONCE:
                    rows, first = packed(waiting, first)
                    yield rows
                    waiting, size = [], 0
        if waiting:
            yield packed(waiting, first)[0]

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(tasks, PIECES)
