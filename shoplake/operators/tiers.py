"""When each customer rose to or fell from a value tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import MONEY_SUM, customer_tier, is_fulfilled, zero_fill
from shoplake.operators.finance import order_item_totals


def spend_changes(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """``(customer_id, moment, change)``: what orders and refunds add to each customer's spend, and when.

    Fulfilled orders add their gross amount when placed and lose their refunds
    when these are paid, though never before the order.  Other orders add 0.
    """
    placed = orders.join(order_item_totals(items), "order_id", "left").select(
        "customer_id", F.col("order_timestamp").alias("moment"),
        F.when(is_fulfilled("order_status"), zero_fill("gross_order_amount")).otherwise(0).cast(MONEY_SUM).alias("change"))
    refunded = payments.where(F.col("payment_status") == "refunded").join(
        orders.where(is_fulfilled("order_status")), "order_id").select(
        "customer_id", F.greatest("payment_timestamp", "order_timestamp").alias("moment"),
        (-F.col("payment_amount")).cast(MONEY_SUM).alias("change"))
    return placed.unionByName(refunded).groupBy("customer_id", "moment").agg(
        F.sum("change").cast(MONEY_SUM).alias("change"))


def customer_tier_history(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per customer and unbroken period in one tier, from staged models with one row per id.

    Spend is summed up per day first and then within each day, so an account
    with very many orders is spread over tasks by day.  A tier follows from the
    spend alone, so a change shows in the spend just before and after a moment.
    """
    moments = spend_changes(orders, items, payments).withColumn("day", F.col("moment").cast("date"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("customer_id", "day").agg(F.sum("change").alias("total")).select(
        "customer_id", "day", F.sum("total").over(earlier).alias("opening"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("moment")
    running = moments.join(days, ["customer_id", "day"]).select(
        "customer_id", "moment", "change",
        (F.col("opening").isNull() & (F.row_number().over(in_day) == 1)).alias("is_first"),
        (zero_fill("opening") + F.sum("change").over(in_day)).cast(MONEY_SUM).alias("net_spend"))
    tier = customer_tier("net_spend", F.lit(1))
    tier_before = customer_tier(F.col("net_spend") - F.col("change"), F.lit(1))
    starts = running.where(F.col("is_first") | (tier != tier_before))
    next_start = F.lead("moment").over(Window.partitionBy("customer_id").orderBy("moment"))
    return starts.select("customer_id", tier.alias("customer_tier"), F.col("moment").alias("valid_from"),
                         next_start.alias("valid_to"), "net_spend")
