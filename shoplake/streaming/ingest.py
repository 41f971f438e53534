"""Streaming ingestion of raw rows with a quarantine for rows missing a required value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.sources.declarations import RAW_SCHEMAS, REQUIRED_COLUMNS
from shoplake.sources.store import LayerStore, read_if_written
from shoplake.streaming.common import BATCH_LOG_SCHEMA, file_stream, new_attempt, run_until_caught_up, stream_home

def ingest_stream(spark: SparkSession, source_path: str, table: str, store: LayerStore,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving rows of ``table`` unchanged; rows missing a required value go to quarantine.

    Each attempt at a micro-batch writes new ``attempt=<id>`` folders and then
    appends ``(batch_id, attempt)`` to a batch log.  Readers keep one logged
    attempt per batch, so a batch replayed after a stop is stored once, an
    attempt cut short is never read, and nothing is deleted.  The accepted rows
    are the view ``<table>_arrivals`` of the raw layer, and are returned.
    """
    schema = RAW_SCHEMAS[table]
    home = stream_home(store, f"ingest_{table}", [source_path])
    accepted, quarantine, log = f"{home}/accepted", f"{home}/quarantine", f"{home}/_batches"
    complete = F.lit(True)
    for c in REQUIRED_COLUMNS[table]:
        complete = complete & F.col(c).isNotNull()

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt(batch_id)
        batch.persist()
        batch.where(complete).write.parquet(f"{accepted}/attempt={attempt}")
        batch.where(~complete).write.parquet(f"{quarantine}/attempt={attempt}")
        batch.unpersist()
        spark.createDataFrame([(batch_id, attempt)], BATCH_LOG_SCHEMA).coalesce(1) \
            .write.mode("append").json(log)

    run_until_caught_up(file_stream(spark, source_path, schema, max_files_per_trigger),
                        handle, f"{home}/checkpoint")
    arrived = read_batches(spark, accepted, log, table)
    if read_if_written(spark, BATCH_LOG_SCHEMA, log) is not None:
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
        store.publish_view(
            f"SELECT {columns} FROM parquet.`{accepted}` WHERE attempt IN "
            f"(SELECT max(attempt) FROM json.`{log}` GROUP BY batch_id)", f"{table}_arrivals", "raw")
    return arrived


def read_batches(spark: SparkSession, folder: str, log: str, table: str) -> DataFrame:
    """Rows of one logged attempt per batch, under the table's schema."""
    schema = RAW_SCHEMAS[table]
    batches = read_if_written(spark, BATCH_LOG_SCHEMA, log)
    if batches is None:
        return spark.createDataFrame([], schema)
    attempts = batches.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    with_attempt = StructType(schema.fields + [StructField("attempt", StringType())])
    rows = spark.read.schema(with_attempt).parquet(folder)
    return rows.join(attempts.select("attempt"), "attempt", "left_semi").select(*RAW_SCHEMAS[table].fieldNames())
