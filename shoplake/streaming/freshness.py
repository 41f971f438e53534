"""Newest event time and rows read per streamed source, checked against the freshness limits.

A native streaming aggregation keeps one running (max, count) per source in
the state store; each micro-batch stores the complete two-row result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.time import seconds_between, utc_literal
from shoplake.operators.quality import DEFAULT_AS_OF
from shoplake.sources.declarations import FRESHNESS_RULES, RAW_SCHEMAS
from shoplake.sources.store import LayerStore
from shoplake.streaming.common import (
    file_stream,
    read_or_empty,
    run_until_caught_up,
    stream_home,
    stream_layer,
)

STREAMED = ("raw_orders", "raw_payments")
STATE_SCHEMA = "source_name string, max_loaded_at timestamp_ntz, rows_read bigint"


def stream_source_freshness(spark: SparkSession, paths: dict[str, str], store: LayerStore,
                            as_of: dt.datetime | str = DEFAULT_AS_OF,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the order and payment streams until caught up; one status row per source."""
    rules = {r.source: r for r in FRESHNESS_RULES}
    sources = [paths[s] for s in STREAMED]
    layer = stream_layer("freshness", sources)
    home = stream_home(store, "freshness", sources)
    streams = [
        file_stream(spark, paths[s], RAW_SCHEMAS[s], max_files_per_trigger).select(
            F.lit(s).alias("source_name"), F.col(rules[s].loaded_at).alias("event_time"))
        for s in STREAMED
    ]
    agg = streams[0].unionByName(streams[1]).groupBy("source_name").agg(
        F.max("event_time").alias("max_loaded_at"), F.count(F.lit(1)).alias("rows_read"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.publish_table(batch, "source_state", layer)

    run_until_caught_up(agg, handle, f"{home}/checkpoint", output_mode="complete")
    state = read_or_empty(store, "source_state", layer, STATE_SCHEMA)
    listed = spark.createDataFrame([(s,) for s in STREAMED], "source_name string")
    now = utc_literal(as_of)
    age = seconds_between(now, F.col("max_loaded_at"))
    limits = F.create_map(*[x for s in STREAMED for x in (F.lit(s), F.lit(rules[s].error_days * 86400.0))])
    warns = F.create_map(*[x for s in STREAMED for x in (F.lit(s), F.lit(rules[s].warn_days * 86400.0))])
    return listed.join(state, "source_name", "left").select(
        "source_name", "max_loaded_at",
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.when(F.col("max_loaded_at").isNull() | (age > limits[F.col("source_name")]), "error")
        .when(age > warns[F.col("source_name")], "warn").otherwise("pass").alias("status"),
    )
