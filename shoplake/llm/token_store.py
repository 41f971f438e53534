"""Token ids of a corpus as ORC files, in order of document id.

ORC run-length encodes the ids, keeps the range of document ids for every
stripe and every few thousand rows, and a Bloom filter beside it, so a lookup
by id skips stripes from their metadata and a full read deals stripes out to
tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.tokens import id_lists, word_ids
from shoplake.llm.words import utf8

ROWS_PER_INDEX_ENTRY = 1000
STRIPE_BYTES = 16 << 20
ROW = "part int, place long, doc_id long, n_tokens long, ids array<int>"


def write_token_store(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` to it, and write the new folder ``path``.

    ``documents`` needs ``doc_id`` (an integer) and ``text``.  Files follow each
    other in order of ``doc_id``, nulls first, and rows in a file do too; rows
    with one id are ordered by a hash of their texts.  The columns ``part`` and
    ``place`` number the files and the rows in each.  A null text is stored as ``end_id`` alone, and an empty
    table as a folder without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, part = word_ids(tokenizer_file), TaskContext.get().partitionId()
        end, place = np.array([end_id], "<u4").tobytes(), 0
        for batch in batches:
            encoded = [ids.encode(text) + end for text in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(encoded), part, np.int32)), pa.array(np.arange(place, place + len(encoded))), batch["doc_id"],
                 pa.array([len(text) // 4 for text in encoded], pa.int64()), id_lists(encoded)],
                ["part", "place", "doc_id", "n_tokens", "ids"])
            place += len(encoded)

    order = ["doc_id", "text_hash"]
    (documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, ROW)
     .write.option("orc.bloom.filter.columns", "doc_id")
     .option("orc.row.index.stride", ROWS_PER_INDEX_ENTRY)
     .option("orc.stripe.size", STRIPE_BYTES)
     .orc(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``part``, ``place``, ``doc_id``, ``n_tokens`` and ``ids`` of a store; filters on ``doc_id`` skip stripes."""
    return spark.read.schema(ROW).orc(path)


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """The unsigned CRC-32 of a list of ids as little-endian 32-bit integers."""
    ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    data = memoryview(ids.flatten().to_numpy(zero_copy_only=False).astype("<i4", copy=False)).cast("B")
    return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())],
                    pa.int64())


def token_positions(store: DataFrame) -> DataFrame:
    """Per document of a store: ``start``, the ids of all documents before it, ``n_tokens`` and ``ids_crc32``.

    Ids are counted per file first; only those counts are summed across files.
    """
    counted = store.select("part", "place", "doc_id", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
    files = store.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, whatever the number of documents.
    files = files.select("part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("before_part"))
    in_file = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return counted.join(F.broadcast(files), "part").select(
        "doc_id", (F.col("before_part") + F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")
