"""What each order line earned after refunds and product cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import MONEY_SUM, is_fulfilled, zero_fill
from shoplake.operators.finance import order_payment_totals

CENTS = "decimal(38,0)"


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast(CENTS)


def refund_shares(lines: DataFrame) -> DataFrame:
    """Adds ``refund_share``: the order's ``refunded`` amount split over its lines by ``line_total``.

    Lines share equally if their totals sum to 0.  Shares are rounded down to
    the cent; the cents left over go one each to the lines that lost the
    largest fractions, of equal ones to the lesser line ids, so the shares of an
    order sum to its refund exactly.  An order's lines meet in one window, which
    spills to disk.
    """
    order = Window.partitionBy("order_id")
    total = F.sum(_to_cents(F.col("line_total"))).over(order).cast(CENTS)
    weighed = lines.select(
        "*",
        F.when(total == 0, F.lit(1)).otherwise(_to_cents(F.col("line_total")) * F.signum(total).cast("int"))
        .cast(CENTS).alias("_weight"),
        F.when(total == 0, F.count(F.lit(1)).over(order)).otherwise(F.abs(total)).cast(CENTS).alias("_whole"))
    product = (_to_cents(F.col("refunded")) * F.col("_weight")).cast(CENTS)
    cut = weighed.select("*", product.alias("_product"), F.pmod(product, F.col("_whole")).alias("_lost"))
    left_over = F.sum("_lost").over(order) / F.col("_whole")
    rank = F.row_number().over(order.orderBy(F.col("_lost").desc(), "order_item_id"))
    cents = ((F.col("_product") - F.col("_lost")) / F.col("_whole")).cast(CENTS) + F.when(rank <= left_over, 1).otherwise(0)
    return cut.select(*lines.columns, (cents / 100).cast(MONEY_SUM).alias("refund_share"))


def order_line_profit(orders: DataFrame, items: DataFrame, payments: DataFrame, products: DataFrame) -> DataFrame:
    """One row per line of a known order, from staged models with one row per id.

    Only fulfilled orders earn and cost anything.  Cost and profit are null
    where such a line's product is unknown.
    """
    refunds = order_payment_totals(payments).select("order_id", F.col("total_refunded_amount").alias("refunded"))
    lines = (items.select("order_item_id", "order_id", "product_id", "quantity", F.col("line_total").cast(MONEY_SUM))
             .join(orders.select("order_id", "order_status"), "order_id")
             .join(refunds, "order_id", "left")
             .withColumn("refunded", zero_fill("refunded").cast(MONEY_SUM)))
    fulfilled = is_fulfilled("order_status")
    earned = F.when(fulfilled, F.col("line_total") - F.col("refund_share")).otherwise(0).cast(MONEY_SUM)
    cost = F.when(fulfilled, F.col("quantity") * F.col("cost")).otherwise(0).cast(MONEY_SUM)
    return refund_shares(lines).join(products.select("product_id", "cost"), "product_id", "left").select(
        "order_item_id", "order_id", "product_id", "order_status", "line_total", "refund_share",
        earned.alias("net_revenue"), cost.alias("product_cost"), (earned - cost).cast(MONEY_SUM).alias("profit"))
