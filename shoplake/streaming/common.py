"""Shared streaming plumbing: sources, checkpoint folders and idempotent micro-batch writes."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from shoplake.functions import zero_fill
from shoplake.plans.session import small_partitions
from shoplake.sources.store import LayerStore, read_if_written


def as_glob(path: str) -> str:
    """The path as a one-character glob pattern.

    Spark's file stream source takes a folder or a glob; a glob matches a
    single extract file as well as a folder of arriving files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _arrivals(spark: SparkSession, schema: StructType | str, max_files_per_trigger: int | None) -> DataStreamReader:
    # Deliveries often land in their own subfolders; pick up files at any depth,
    # and of any age: by default Spark passes over files a week older than the newest.
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file or folder of Parquet extracts read as a stream under a fixed schema."""
    return _arrivals(spark, schema, max_files_per_trigger).parquet(as_glob(path))


FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def arrived_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``path`` of each file that arrives, as a stream; the files themselves are not read."""
    return _arrivals(spark, FILE_SCHEMA, max_files_per_trigger).format("binaryFile").load(as_glob(path)).select("path")


def read_files(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Rows of the Parquet files with exactly these paths, under a fixed schema."""
    if not paths:
        return spark.createDataFrame([], schema)
    literal = [re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths]  # Spark takes paths as patterns
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*literal)


def _digest(sources: list[str]) -> str:
    return hashlib.sha1("|".join(sorted(sources)).encode()).hexdigest()[:10]


def stream_home(store: LayerStore, name: str, sources: list[str]) -> str:
    """Folder for one stream's checkpoint and outputs, keyed by its name and source paths."""
    return f"{store.root}/_streams/{name}-{_digest(sources)}"


def stream_layer(name: str, sources: list[str]) -> str:
    """Store layer holding a stream's state tables."""
    return f"stream_{name}_{_digest(sources)}"


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, output_mode: str = "append") -> None:
    """Process everything that has arrived with ``handler`` per micro-batch, then stop.

    The checkpoint records which files each batch covered; a batch whose
    handler did not finish is replayed with the same files after a restart,
    so handlers must be idempotent per batch id.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_or_empty(store: LayerStore, name: str, layer: str, schema: StructType | str) -> DataFrame:
    """Current version of a state table, or an empty one with ``schema`` if none was ever committed."""
    if store.current(layer, name) is None:
        return store.spark.createDataFrame([], schema)
    return store.read(name, layer)


BATCH_LOG_SCHEMA = "batch_id bigint, attempt string"


def new_attempt(batch_id: int) -> str:
    """A name for one try at a micro-batch; later tries sort after earlier ones."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{batch_id:012d}-{stamp}-{uuid.uuid4().hex[:8]}"


STATE_LOG_SCHEMA = "batch_id bigint, attempt string, name string, bucket int"

# How the files of a state table are laid out: per try the buckets that it wrote.
PARTITIONS = [StructField("attempt", StringType()), StructField("bucket", IntegerType())]

# Per table the attempt at a micro-batch that last wrote each of its buckets.
Snapshot = dict[str, dict[int, str]]


class BatchState:
    """Tables in hash buckets that a stream keeps current and changes together.

    ``tables`` gives each table's key and schema; all rows of a key lie in one
    bucket.  A micro-batch rewrites only the buckets it touches, in a folder of
    its own try, and one appended log file then makes them current at once.  A
    batch always starts from what the batches before it committed, so a replay
    after a stop, wherever it came, repeats the same work on the same state.
    """

    def __init__(self, spark: SparkSession, home: str, tables: dict[str, tuple[str, StructType | str]],
                 buckets: int):
        self.spark, self.home, self.log = spark, home, f"{home}/_batches"
        self.tables = {name: (key, StructType.fromDDL(schema) if isinstance(schema, str) else schema)
                       for name, (key, schema) in tables.items()}
        self.buckets = buckets

    def snapshot(self, before: int | None = None) -> Snapshot:
        """What is committed, by all batches or by those before ``before``."""
        found: Snapshot = {name: {} for name in self.tables}
        log = read_if_written(self.spark, STATE_LOG_SCHEMA, self.log)
        if log is not None:
            if before is not None:
                log = log.where(F.col("batch_id") < before)
            last = log.groupBy("name", "bucket").agg(F.max(F.struct("batch_id", "attempt")).alias("last"))
            for row in last.collect():  # one row per bucket of each table
                found[row["name"]][row["bucket"]] = row["last"]["attempt"]
        return found

    def _bucket(self, name: str) -> Column:
        return F.pmod(F.xxhash64(self.tables[name][0]), F.lit(self.buckets)).cast("int")

    def buckets_of(self, name: str, rows: DataFrame) -> set[int]:
        """The buckets of table ``name`` that hold the keys of ``rows``."""
        return {row["b"] for row in rows.select(self._bucket(name).alias("b")).distinct().collect()}

    def read(self, snapshot: Snapshot, name: str, buckets: set[int] | None = None) -> DataFrame:
        """A table as of ``snapshot``, or only some of its buckets; no other files are read."""
        schema = self.tables[name][1]
        by_attempt: dict[str, list[int]] = {}
        for bucket, attempt in snapshot[name].items():
            if buckets is None or bucket in buckets:
                by_attempt.setdefault(attempt, []).append(bucket)
        if not by_attempt:
            return self.spark.createDataFrame([], schema)
        folder = f"{self.home}/state/{name}"
        current = reduce(or_, [(F.col("attempt") == attempt) & F.col("bucket").isin(held)
                               for attempt, held in by_attempt.items()])
        stored = StructType(schema.fields + PARTITIONS)
        return (self.spark.read.schema(stored).option("basePath", folder)
                .parquet(*[f"{folder}/attempt={attempt}" for attempt in by_attempt])
                .where(current).select(*schema.fieldNames()))

    def write(self, snapshot: Snapshot, attempt: str, name: str, buckets: set[int], rows: DataFrame) -> DataFrame:
        """Replace ``buckets`` of a table by ``rows``, note it in ``snapshot`` and return them as stored."""
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.tables[name][1].fields])
        with small_partitions(self.spark):
            (typed.withColumn("bucket", self._bucket(name)).hint("rebalance", "bucket")
             .write.partitionBy("bucket").parquet(f"{self.home}/state/{name}/attempt={attempt}"))
        snapshot[name] = snapshot[name] | dict.fromkeys(buckets, attempt)
        return self.read(snapshot, name, buckets)

    def keep(self, attempt: str, name: str, rows: DataFrame) -> DataFrame:
        """Store rows that several steps of one try need, and return them as stored."""
        path = f"{self.home}/changes/{attempt}/{name}"
        with small_partitions(self.spark):
            rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, snapshot: Snapshot, batch_id: int, attempt: str) -> None:
        """Make all buckets that this try wrote current at once."""
        written = [(batch_id, attempt, name, bucket) for name, held in snapshot.items()
                   for bucket, by in held.items() if by == attempt]
        self.spark.createDataFrame(written, STATE_LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log)


def summed(rows: DataFrame, *keys: str) -> DataFrame:
    """All other columns summed per key; nulls add nothing."""
    return rows.groupBy(*keys).agg(*[F.sum(zero_fill(c)).alias(c) for c in rows.columns if c not in keys])


def changes(before: DataFrame, after: DataFrame, *keys: str) -> DataFrame:
    """What to add to the sums per key to get from ``before`` to ``after``; unchanged keys are left out."""
    sums = [c for c in after.columns if c not in keys]
    minus = before.select(*keys, *[(-F.col(c)).alias(c) for c in sums])
    return summed(after.unionByName(minus), *keys).where(reduce(or_, [F.col(c) != 0 for c in sums]))
