"""Approximate dashboards: distinct buyers per day, order-value quantiles, heavy-hitter products.

All three are single aggregations whose per-task state is a fixed-size
sketch (HyperLogLog++ registers, a quantile summary) or a per-product sum, so
none gathers a whole day, month or product in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import is_fulfilled, month_label
from shoplake.operators.operations import order_status_counts
from shoplake.plans.session import ensure_checkpoint_dir


def approx_daily_distinct_buyers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null customer ids per order date (HyperLogLog++, ``rsd`` relative error)."""
    return orders.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers")
    )


def approx_order_value_quantiles(order_facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of fulfilled order gross per order month.

    Each value is an actual gross amount whose rank is within ``1/accuracy``
    of the month's row count from the exact rank.
    """
    q = F.percentile_approx(F.col("gross_order_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        order_facts.where(is_fulfilled("order_status"))
        .groupBy(month_label("order_date").alias("order_month"))
        .agg(q.alias("q"))
        .select("order_month", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def approx_top_products_by_units(
    items: DataFrame, orders: DataFrame, report_share: float = 0.015,
) -> DataFrame:
    """Products whose summed quantity is at least ``report_share`` of all units, one pass over the lines.

    Lines count once per order row of their order id (as in
    ``items_with_order_status``).  Per-product sums combine map-side, so each
    task holds one counter per product it has seen; the estimate carries no
    error.  The per-product sums are checkpointed, and the total U is a scalar
    subquery over them, so the lines are read once.  With the default share every
    product at 2 % of U or more is reported and none below 1 %.
    """
    weighted = items.select("order_id", "product_id", "quantity").join(
        order_status_counts(orders).select("order_id", "n_rows"), "order_id", "inner"
    )
    per_product = weighted.groupBy("product_id").agg(
        F.sum(F.col("quantity") * F.col("n_rows")).cast("double").alias("est_units")
    )
    # One row per product, written once to the shared checkpoint folder so the
    # total and the filter both read it instead of scanning the lines again.
    ensure_checkpoint_dir(per_product.sparkSession)
    per_product = per_product.checkpoint(eager=True)
    total = per_product.agg(F.sum("est_units")).scalar()
    return per_product.where(F.col("est_units") >= total * F.lit(report_share))
