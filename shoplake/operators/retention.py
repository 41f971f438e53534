"""Repeat purchasing by first-order cohort.

Orders are reduced to one row per (customer, month) before anything else, so
even the busiest account contributes at most one row per month; cohort sizes
and repeat counts are then plain aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort_repeat_purchase(order_facts: DataFrame) -> DataFrame:
    """Per first-order month and months since it: buyers active that month and their share.

    A buyer's cohort is the month of their first order (any status); month 0
    is the cohort month itself.  Orders without a customer id are left out.
    """
    active = order_facts.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_buyers"))
    counts = active.join(first, "customer_id").groupBy(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since_first")
    ).agg(F.count(F.lit(1)).alias("active_buyers"))
    return counts.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        "months_since_first", "cohort_buyers", "active_buyers",
        F.round(F.col("active_buyers") / F.col("cohort_buyers"), 4).alias("active_share"),
    )


# The same result in DuckDB over the raw views, built on the order facts.
_COHORT_REPEAT_PURCHASE_BODY = """
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month,
       CAST(datediff('month', f.cohort, a.month) AS INTEGER) AS months_since_first,
       s.n AS cohort_buyers, count(*) AS active_buyers,
       round(CAST(count(*) AS DOUBLE) / s.n, 4) AS active_share
FROM (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month
      FROM fct_orders WHERE customer_id IS NOT NULL) a
JOIN (SELECT customer_id, min(date_trunc('month', order_date)) AS cohort
      FROM fct_orders WHERE customer_id IS NOT NULL GROUP BY customer_id) f USING (customer_id)
JOIN (SELECT cohort, count(*) AS n FROM (
        SELECT customer_id, min(date_trunc('month', order_date)) AS cohort
        FROM fct_orders WHERE customer_id IS NOT NULL GROUP BY customer_id) GROUP BY cohort) s
  USING (cohort)
GROUP BY 1, 2, 3
"""


def _cohort_sql() -> str:
    from shoplake.operators.marts_sql import select_from_models

    return select_from_models(_COHORT_REPEAT_PURCHASE_BODY)


COHORT_REPEAT_PURCHASE_SQL = _cohort_sql()
