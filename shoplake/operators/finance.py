"""Finance marts: order facts and daily revenue.

Lines and payments are aggregated to one row per order *before* they meet the
orders, so an order with several lines and several payments cannot fan out
into line x payment pairs.  Each input is shuffled once, on ``order_id``, and
the aggregates combine map-side, so a hot order id never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import (
    MONEY_SUM,
    is_fulfilled,
    is_paid,
    net_order_revenue,
    ratio_half_away,
    zero_fill,
)


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order id on the lines: line count, units and gross amount.

    Every staged line counts, repeats included, whether or not the order
    exists.  Sums skip NULLs and are NULL only when every value is NULL.
    """
    return items.groupBy("order_id").agg(
        F.count("order_item_id").alias("total_items_count"),
        F.sum("quantity").cast("bigint").alias("total_units_count"),
        F.sum("line_total").cast(MONEY_SUM).alias("gross_order_amount"),
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order id on the payments: amounts paid successfully and refunded, 0 when none."""
    status, amount = F.col("payment_status"), zero_fill("payment_amount")
    return payments.groupBy("order_id").agg(
        F.sum(F.when(status == "success", amount).otherwise(0)).cast(MONEY_SUM)
        .alias("total_paid_amount"),
        F.sum(F.when(status == "refunded", amount).otherwise(0)).cast(MONEY_SUM)
        .alias("total_refunded_amount"),
    )


def order_amounts(items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each staged line and each payment adds to the totals of its order.

    Summed per order id these are the totals of its lines and payments, all from one shuffle.
    """
    status, amount = F.col("payment_status"), zero_fill("payment_amount")
    lines = items.select(
        "order_id", F.col("order_item_id").isNotNull().cast("bigint").alias("total_items_count"),
        F.col("quantity").alias("total_units_count"), F.col("line_total").alias("gross_order_amount"))
    paid = payments.select(
        "order_id", F.when(status == "success", amount).otherwise(0).alias("total_paid_amount"),
        F.when(status == "refunded", amount).otherwise(0).alias("total_refunded_amount"))
    return lines.unionByName(paid, allowMissingColumns=True)


def orders_with_item_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join that keeps orders without lines."""
    return orders.join(totals, "order_id", "left")


def orders_with_payment_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join that keeps orders without payments."""
    return orders.join(totals, "order_id", "left")


FCT_ORDERS_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_date", "order_timestamp",
    "total_items_count", "total_units_count", "gross_order_amount",
    "total_paid_amount", "total_refunded_amount", "net_order_revenue", "is_paid",
]


def fct_orders(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per staged order row with its line, payment and revenue totals.

    ``orders``, ``items`` and ``payments`` are the staged models.  Lines and
    payments that match no order are ignored; an order row that repeats gets
    the same totals on each copy.
    """
    return order_facts_from_totals(orders_with_payment_totals(
        orders_with_item_totals(
            orders.select("order_id", "customer_id", "order_status", "order_date", "order_timestamp"),
            order_item_totals(items),
        ),
        order_payment_totals(payments),
    ))


def order_facts_from_totals(joined: DataFrame) -> DataFrame:
    """Order facts from staged orders that carry the totals of their lines and payments."""
    gross = zero_fill("gross_order_amount").cast(MONEY_SUM)
    refunded = zero_fill("total_refunded_amount").cast(MONEY_SUM)
    paid = zero_fill("total_paid_amount").cast(MONEY_SUM)
    return joined.select(
        "order_id", "customer_id", "order_status", "order_date", "order_timestamp",
        zero_fill("total_items_count").cast("bigint").alias("total_items_count"),
        zero_fill("total_units_count").cast("bigint").alias("total_units_count"),
        gross.alias("gross_order_amount"),
        paid.alias("total_paid_amount"),
        refunded.alias("total_refunded_amount"),
        net_order_revenue("order_status", gross, refunded).cast(MONEY_SUM).alias("net_order_revenue"),
        is_paid(paid).alias("is_paid"),
    )


def daily_order_totals(order_facts: DataFrame, *more_keys: str) -> DataFrame:
    """Four counts and two sums per order date, and per value of other columns if named."""
    status = F.col("order_status")
    return order_facts.groupBy(*more_keys, "order_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(is_fulfilled(status)).alias("completed_orders"),
        F.count_if(status == "cancelled").alias("cancelled_orders"),
        F.count_if(status == "returned").alias("returned_orders"),
        F.sum("gross_order_amount").cast(MONEY_SUM).alias("total_gross_revenue"),
        F.sum("net_order_revenue").cast(MONEY_SUM).alias("total_net_revenue"),
    )


def fct_daily_revenue(order_facts: DataFrame) -> DataFrame:
    """Per order date: counts by outcome, gross and net revenue and average order value.

    ``completed_orders`` counts completed and shipped orders.  The average is
    net revenue over fulfilled orders, rounded half away from zero to cents,
    NULL on days without fulfilled orders.  Days without orders have no row.
    """
    return daily_revenue_from_totals(daily_order_totals(order_facts))


def daily_revenue_from_totals(totals: DataFrame) -> DataFrame:
    """Daily revenue from the counts and sums per order date."""
    return totals.select(
        "order_date", "total_orders", "completed_orders", "cancelled_orders", "returned_orders",
        "total_gross_revenue", "total_net_revenue",
        ratio_half_away("total_net_revenue", "completed_orders").alias("average_order_value"),
    )
