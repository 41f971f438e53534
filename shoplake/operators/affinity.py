"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_pair_affinity(orders: DataFrame, items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products on at least ``min_orders`` common orders, with support and lift.

    An order counts once however often it was delivered, and holds each of its
    products once.  Support is the share of all orders that hold both products;
    lift is how many times more often that is than by chance.
    """
    baskets = items.select("order_id", "product_id").distinct().join(
        orders.select("order_id").distinct(), "order_id", "left_semi")
    n_orders = baskets.agg(F.count_distinct("order_id").cast("double")).scalar()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    # A product on fewer orders than that is in no pair, however large its order.
    paired = baskets.join(sold.where(F.col("n") >= min_orders), "product_id")
    a = paired.select("order_id", F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    b = paired.select("order_id", F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    together = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"), F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b"),
    ).where(F.col("orders_together") >= min_orders)
    return together.select(
        "product_a", "product_b", "orders_together", (F.col("orders_together") / n_orders).alias("support"),
        (F.col("orders_together") * n_orders / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


# The same result in DuckDB over the raw views.
PRODUCT_PAIR_AFFINITY_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM raw_order_items JOIN raw_orders USING (order_id)),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY ALL),
n AS (SELECT count(DISTINCT order_id) AS orders FROM baskets),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY ALL HAVING count(*) >= 2)
SELECT product_a, product_b, orders_together, orders_together / n.orders AS support,
       orders_together * n.orders / (a.n::DOUBLE * b.n) AS lift
FROM pairs CROSS JOIN n JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
"""
