"""Order facts kept current from streams of orders, lines and payments.

The files that arrive at the three sources are one stream.  Each micro-batch
merges the rows of its files into the latest orders, lines and payments, and
works out by how much that changes the totals of each order, each day and each
buyer's days.  Only these differences are added to the stored totals, so neither
the earlier orders of a busy day nor those of an account with a long history are
read again.  Arrived rows are read from their files at each use, only the columns
in use, and never copied.  All tables are stored in hash buckets; a batch rewrites
the buckets it touches.  All tables of a batch become current together, and a batch
replayed after a stop starts from the state before its first try, so nothing is
counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import MONEY_SUM
from shoplake.functions.rules import customer_tier
from shoplake.operators import finance, staging
from shoplake.operators.current import distinct_items, latest_orders, latest_payments
from shoplake.sources.declarations import RAW_SCHEMAS
from shoplake.sources.store import LayerStore
from shoplake.streaming.common import (
    BatchState,
    arrived_files,
    changes,
    new_attempt,
    read_files,
    run_until_caught_up,
    stream_home,
    summed,
)

SOURCES = ("raw_orders", "raw_order_items", "raw_payments")

# Key and columns of each table that the stream keeps.
TABLES = {
    "orders_latest": ("order_id", RAW_SCHEMAS["raw_orders"]),
    "items_latest": ("order_item_id", RAW_SCHEMAS["raw_order_items"]),
    "payments_latest": ("payment_id", RAW_SCHEMAS["raw_payments"]),
    "order_totals": ("order_id", (
        "order_id string, total_items_count bigint, total_units_count bigint, gross_order_amount decimal(38,2), "
        "total_paid_amount decimal(38,2), total_refunded_amount decimal(38,2)")),
    "order_facts": ("order_id", (
        "order_id string, customer_id string, order_status string, order_date date, "
        "order_timestamp timestamp_ntz, total_items_count bigint, total_units_count bigint, "
        "gross_order_amount decimal(38,2), total_paid_amount decimal(38,2), "
        "total_refunded_amount decimal(38,2), net_order_revenue decimal(38,2), is_paid boolean")),
    "daily_revenue": ("order_date", (
        "order_date date, total_orders bigint, completed_orders bigint, cancelled_orders bigint, "
        "returned_orders bigint, total_gross_revenue decimal(38,2), total_net_revenue decimal(38,2), "
        "average_order_value decimal(38,2)")),
    "customer_days": ("customer_id", (
        "customer_id string, order_date date, total_orders bigint, total_net_revenue decimal(38,2)")),
    "customer_spend": ("customer_id", (
        "customer_id string, lifetime_orders_count bigint, lifetime_net_spend decimal(38,2), "
        "most_recent_order_date date, customer_tier string")),
}


def customer_spend(customer_days: DataFrame) -> DataFrame:
    """Per customer id: orders, lifetime net spend, latest order date and tier, from totals per day."""
    agg = customer_days.groupBy("customer_id").agg(
        F.sum("total_orders").alias("lifetime_orders_count"),
        F.sum("total_net_revenue").cast(MONEY_SUM).alias("lifetime_net_spend"),
        F.max("order_date").alias("most_recent_order_date"),
    )
    return agg.withColumn("customer_tier", customer_tier("lifetime_net_spend", "lifetime_orders_count"))


class OrderFactsStream:
    """The stream and its state tables for one set of order, line and payment sources.

    Choose ``buckets`` so that one bucket of the largest table is small enough
    to rewrite often.  Another number starts a new state from all arrived files.
    """

    def __init__(self, spark: SparkSession, store: LayerStore, orders_path: str, items_path: str,
                 payments_path: str, max_files_per_trigger: int | None = None, buckets: int = 32):
        self.spark = spark
        self.paths = dict(zip(SOURCES, (orders_path, items_path, payments_path)))
        self.home = stream_home(store, f"order_facts_{buckets}", list(self.paths.values()))
        self.state = BatchState(spark, self.home, TABLES, buckets)
        self.max_files = max_files_per_trigger

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        state, attempt = self.state, new_attempt(batch_id)
        last = state.snapshot(before=batch_id)
        now = dict(last)
        files = batch.collect()  # one row per file
        arrived = {source: read_files(self.spark, [f.path for f in files if f.source == source], RAW_SCHEMAS[source])
                   for source in SOURCES}

        def merge(name: str, new: DataFrame, latest: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
            """Touched buckets of a source's rows before and after this batch."""
            touched = state.buckets_of(name, new)
            old = state.read(last, name, touched)
            return old, state.write(now, attempt, name, touched, latest(old.unionByName(new)))

        new_orders = arrived["raw_orders"].where(F.col("order_id").isNotNull())
        merge("orders_latest", new_orders, latest_orders)
        items = merge("items_latest", arrived["raw_order_items"], distinct_items)
        payments = merge("payments_latest", arrived["raw_payments"], latest_payments)

        amounts = [finance.order_amounts(staging.stg_order_items(i), staging.stg_payments(p))
                   for i, p in zip(items, payments)]
        order_changes = state.keep(
            attempt, "order_changes", changes(*amounts, "order_id").where(F.col("order_id").isNotNull()))

        touched = state.buckets_of("order_facts", order_changes.select("order_id").union(new_orders.select("order_id")))
        totals = state.write(now, attempt, "order_totals", touched, summed(
            state.read(last, "order_totals", touched).unionByName(order_changes), "order_id"))
        orders = staging.stg_orders(state.read(now, "orders_latest", touched))
        facts = state.write(now, attempt, "order_facts", touched,
                            finance.order_facts_from_totals(orders.join(totals, "order_id", "left")))

        sales_changes = state.keep(attempt, "sales_changes", changes(
            *[finance.daily_order_totals(f, "customer_id") for f in (state.read(last, "order_facts", touched), facts)],
            "customer_id", "order_date"))

        touched = state.buckets_of("daily_revenue", sales_changes)
        daily = summed(state.read(last, "daily_revenue", touched).drop("average_order_value")
                       .unionByName(sales_changes.drop("customer_id")), "order_date")
        state.write(now, attempt, "daily_revenue", touched,
                    finance.daily_revenue_from_totals(daily.where(F.col("total_orders") > 0)))

        by_buyer = sales_changes.where(F.col("customer_id").isNotNull()).select(
            "customer_id", "order_date", "total_orders", "total_net_revenue")
        touched = state.buckets_of("customer_days", by_buyer)
        days = summed(state.read(last, "customer_days", touched).unionByName(by_buyer), "customer_id", "order_date")
        days = state.write(now, attempt, "customer_days", touched, days.where(F.col("total_orders") > 0))
        state.write(now, attempt, "customer_spend", touched, customer_spend(days))
        state.commit(now, batch_id, attempt)

    def run(self) -> None:
        """Process everything that has arrived on the three sources."""
        files = [arrived_files(self.spark, path, self.max_files).withColumn("source", F.lit(source))
                 for source, path in self.paths.items()]
        run_until_caught_up(reduce(DataFrame.unionByName, files), self.handle, f"{self.home}/checkpoint")

    def table(self, name: str) -> DataFrame:
        return self.state.read(self.state.snapshot(), name)
