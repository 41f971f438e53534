"""Operations marts: the product dimension and product performance.

Order rows are first reduced to one row per order id carrying how many rows
the id has and how many of them are returned or fulfilled.  Each staged line
then joins that many-to-one and contributes ``value x count`` to its
product, which equals pairing the line with every order row of its id
without materialising the pairs.  Line rows are shuffled once, on
``order_id``; the per-product sums combine map-side, so the best-selling
product never gathers its lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import MONEY_SUM, is_fulfilled, margin_tier, zero_fill

DIM_PRODUCTS_COLUMNS = [
    "product_id", "product_name", "category", "price", "cost",
    "gross_margin_per_unit", "margin_percentage", "margin_tier", "created_at",
]


def dim_products(products: DataFrame) -> DataFrame:
    """The staged catalog plus a margin tier from the rounded margin percentage."""
    return products.select(
        "product_id", "product_name", "category", "price", "cost",
        "gross_margin_per_unit", "margin_percentage",
        margin_tier("margin_percentage").alias("margin_tier"),
        "created_at",
    )


def items_with_order_status(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each staged line paired with every staged order row of its order id.

    Lines without an order drop out; a line whose order id is on k order rows
    gives k rows.
    """
    return items.select(
        "order_item_id", "order_id", "product_id", "quantity", "line_total"
    ).join(orders.select("order_id", "order_status"), "order_id", "inner").select(
        "order_item_id", "order_id", "product_id", "quantity", "line_total", "order_status"
    )


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Per order id: its number of rows, returned rows and fulfilled rows."""
    status = F.col("order_status")
    return orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(status == "returned").alias("n_returned"),
        F.count_if(is_fulfilled(status)).alias("n_fulfilled"),
    )


def product_sales_metrics(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product id sold on lines that have an order: lines, units, gross, returns, net.

    Same result as aggregating ``items_with_order_status`` per product: plain
    sums skip NULLs (NULL only when every value is), conditional sums add 0
    for non-matching pairs.
    """
    counts = order_status_counts(orders)
    lines = items.select("order_id", "product_id", "quantity", "line_total").join(
        counts, "order_id", "inner"
    )
    q, t = F.col("quantity"), F.col("line_total")
    n, n_ret, n_ful = F.col("n_rows"), F.col("n_returned"), F.col("n_fulfilled")
    # A pair contributes NULL only when its status matches and its value is NULL;
    # pairs of other statuses contribute 0.
    returned = F.when(q.isNotNull(), q * n_ret).when(n > n_ret, F.lit(0))
    fulfilled_net = F.when(t.isNotNull(), t * n_ful).when(n > n_ful, F.lit(0))
    return lines.groupBy("product_id").agg(
        F.sum(n).cast("bigint").alias("total_order_lines"),
        F.sum(q * n).cast("bigint").alias("total_units_ordered"),
        F.sum(t * n).cast(MONEY_SUM).alias("total_gross_sales"),
        F.sum(returned).cast("bigint").alias("total_units_returned"),
        F.sum(fulfilled_net).cast(MONEY_SUM).alias("net_sales_amount"),
    )


def products_with_metrics(products: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join that keeps unsold products."""
    return products.join(metrics, "product_id", "left")


def fct_product_performance(product_dim: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per catalog row: units ordered and returned, gross and net sales, return rate.

    Net sales are fulfilled line totals without refunds; cancelled units stay
    in the return-rate denominator.  The rate is a double rounded to 2 places,
    NULL for unsold products.
    """
    joined = products_with_metrics(
        product_dim.select("product_id", "product_name", "category", "margin_tier", "price", "cost"),
        product_sales_metrics(items, orders),
    )
    ordered = zero_fill("total_units_ordered").cast("bigint")
    returned = zero_fill("total_units_returned").cast("bigint")
    return joined.select(
        "product_id", "product_name", "category", "margin_tier", "price", "cost",
        ordered.alias("total_units_ordered"),
        returned.alias("total_units_returned"),
        zero_fill("total_gross_sales").cast(MONEY_SUM).alias("total_gross_sales"),
        zero_fill("net_sales_amount").cast(MONEY_SUM).alias("net_sales_amount"),
        F.round(F.try_divide(returned.cast("double"), ordered.cast("double")) * 100, 2)
        .alias("return_rate_percentage"),
    )
