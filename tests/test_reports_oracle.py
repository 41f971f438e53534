"""Reports against DuckDB SQL, on the odd tables and at small scale."""

import pytest

from shoplake.operators import reports_sql
from shoplake.plans import jobs

CASES = [
    ("customer_tier_counts", jobs.customer_tier_counts_job, reports_sql.CUSTOMER_TIER_COUNTS, False),
    ("margin_tier_counts", jobs.margin_tier_counts_job, reports_sql.MARGIN_TIER_COUNTS, False),
    ("unsold_products", jobs.unsold_products_job, reports_sql.UNSOLD_PRODUCTS, False),
    ("duplicate_keys_report", jobs.duplicate_keys_report_job, reports_sql.DUPLICATE_KEYS_REPORT, False),
    ("null_values_report", jobs.null_values_report_job, reports_sql.NULL_VALUES_REPORT, False),
    ("unexpected_values_report", jobs.unexpected_values_report_job,
     reports_sql.UNEXPECTED_VALUES_REPORT, False),
    ("conflicting_duplicates_report", jobs.conflicting_duplicates_report_job,
     reports_sql.CONFLICTING_DUPLICATES_REPORT, False),
    ("orphan_references_report", jobs.orphan_references_report_job,
     reports_sql.ORPHAN_REFERENCES_REPORT, False),
    ("repeated_rows_summary", jobs.repeated_rows_summary_job, reports_sql.REPEATED_ROWS_SUMMARY, False),
    ("orders_before_signup", jobs.orders_before_signup_job, reports_sql.ORDERS_BEFORE_SIGNUP, False),
    ("late_arrivals_report", jobs.late_arrivals_report_job, reports_sql.LATE_ARRIVALS_REPORT, False),
    ("payment_reconciliation", jobs.payment_reconciliation_job,
     reports_sql.PAYMENT_RECONCILIATION, False),
    ("revenue_consistency_report", jobs.revenue_consistency_report_job,
     reports_sql.REVENUE_CONSISTENCY_REPORT, False),
    ("monthly_revenue_by_country", jobs.monthly_revenue_by_country_job,
     reports_sql.MONTHLY_REVENUE_BY_COUNTRY, False),
    ("category_performance", jobs.category_performance_job, reports_sql.CATEGORY_PERFORMANCE, False),
    ("daily_payments_by_method", jobs.daily_payments_by_method_job,
     reports_sql.DAILY_PAYMENTS_BY_METHOD, False),
    ("monthly_order_status_mix", jobs.monthly_order_status_mix_job,
     reports_sql.MONTHLY_ORDER_STATUS_MIX, False),
    ("top_products_by_net_sales", jobs.top_products_by_net_sales_job,
     reports_sql.TOP_PRODUCTS_BY_NET_SALES, False),
    ("top_customers_by_net_spend", jobs.top_customers_by_net_spend_job,
     reports_sql.TOP_CUSTOMERS_BY_NET_SPEND, False),
    ("customer_tier_by_country", jobs.customer_tier_by_country_job,
     reports_sql.CUSTOMER_TIER_BY_COUNTRY, False),
]


def test_tier_counts_sum_to_rows(spark, odd):
    total = sum(r.customers for r in jobs.customer_tier_counts_job(spark, odd).collect())
    assert total == jobs._raw(spark, odd)["raw_customers"].count()


def test_refunds_by_category_adds_up_to_order_refunds(spark, odd):
    from pyspark.sql import functions as F

    by_cat = jobs.refunds_by_category_job(spark, odd)
    facts = jobs.fct_orders_job(spark, odd)
    refunds = facts.where("total_refunded_amount > 0").groupBy("order_id").agg(
        F.max("total_refunded_amount").alias("r")).agg(F.sum("r")).first()[0]
    attributed = by_cat.agg(F.sum("refunded_amount")).first()[0]
    n_orders = facts.where("total_refunded_amount > 0").select("order_id").distinct().count()
    # Each order's split is rounded per category: at most half a cent per category and order.
    assert abs(attributed - refunds) <= n_orders * 6 * 0.005 + 0.01
