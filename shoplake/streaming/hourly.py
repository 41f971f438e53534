"""Orders per hour of order time, counted as order rows stream in.

An order counts once, in the hour of its earliest-arriving row (least
``ingested_at``, then least ``order_timestamp``).  The first-seen state is
merged per micro-batch, and what that changes in each hour is added to the
stored counts, so late rows of any delay still land in their hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.declarations import RAW_SCHEMAS
from shoplake.sources.store import LayerStore
from shoplake.streaming.common import (
    BatchState,
    changes,
    file_stream,
    new_attempt,
    run_until_caught_up,
    stream_home,
    summed,
)

# Key and columns of each table that the stream keeps.
TABLES = {
    "first_seen": ("order_id", (
        "order_id string, ingested_at timestamp_ntz, order_timestamp timestamp_ntz")),
    "hourly_counts": ("window_start", "window_start timestamp_ntz, orders bigint"),
}


def first_seen(rows: DataFrame) -> DataFrame:
    """Per order id its earliest-arriving row's arrival and order time (combined map-side)."""
    best = rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(F.struct(F.col("ingested_at").isNull().alias("late"), "ingested_at", "order_timestamp"))
        .alias("b"))
    return best.select("order_id", "b.ingested_at", "b.order_timestamp")


def hour_start(c: str) -> F.Column:
    """The whole hour of a timestamp without zone, taken from its text: no time zone can shift it."""
    return F.concat(F.substring(F.col(c).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def hourly_counts(seen: DataFrame) -> DataFrame:
    return seen.where(F.col("order_timestamp").isNotNull()).groupBy(
        hour_start("order_timestamp").alias("window_start")).agg(F.count(F.lit(1)).alias("orders"))


def hourly_order_counts_stream(spark: SparkSession, orders_path: str, store: LayerStore,
                               max_files_per_trigger: int | None = None, buckets: int = 32) -> DataFrame:
    """Run the stream until caught up and return the hourly counts.

    Another number of ``buckets`` starts a new state from all arrived files.
    """
    home = stream_home(store, f"hourly_orders_{buckets}", [orders_path])
    state = BatchState(spark, home, TABLES, buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt, last = new_attempt(batch_id), state.snapshot(before=batch_id)
        now = dict(last)
        new = state.keep(attempt, "new_orders", first_seen(batch))
        touched = state.buckets_of("first_seen", new)
        old = state.read(last, "first_seen", touched)
        seen = state.write(now, attempt, "first_seen", touched, first_seen(old.unionByName(new)))
        count_changes = state.keep(attempt, "count_changes", changes(hourly_counts(old), hourly_counts(seen), "window_start"))
        touched = state.buckets_of("hourly_counts", count_changes)
        counts = summed(state.read(last, "hourly_counts", touched).unionByName(count_changes), "window_start")
        state.write(now, attempt, "hourly_counts", touched, counts.where(F.col("orders") > 0))
        state.commit(now, batch_id, attempt)

    stream = file_stream(spark, orders_path, RAW_SCHEMAS["raw_orders"], max_files_per_trigger)
    run_until_caught_up(stream.select("order_id", "ingested_at", "order_timestamp"), handle,
                        f"{home}/checkpoint")
    return state.read(state.snapshot(), "hourly_counts")
