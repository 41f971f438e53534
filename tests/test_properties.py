"""Properties across marts and plan checks over every batch job."""

import pytest
from pyspark.sql import functions as F

from shoplake.plans import jobs
from shoplake.sources.declarations import RAW_TABLES
from shoplake.operators import finance, marketing, operations, staging


@pytest.fixture(scope="module")
def clean_marts(spark, sf0001):
    raw = {t: spark.read.parquet(f"{sf0001}/{t.replace('raw_', 'clean_')}.parquet") for t in RAW_TABLES}
    stg = staging.stage_all(raw)
    facts = finance.fct_orders(stg["stg_orders"], stg["stg_order_items"], stg["stg_payments"])
    customers = marketing.dim_customers(stg["stg_customers"], facts)
    return stg, facts, customers


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_revenue_totals_agree_without_orphans(clean_marts):
    stg, facts, customers = clean_marts
    net = total(facts, "net_order_revenue")
    assert total(finance.fct_daily_revenue(facts), "total_net_revenue") == net
    assert total(customers, "lifetime_net_spend") == net
    assert total(marketing.fct_customer_lifetime_value(customers), "cohort_cumulative_revenue") == net
    perf = operations.fct_product_performance(
        operations.dim_products(stg["stg_products"]), stg["stg_order_items"], stg["stg_orders"])
    assert total(perf, "total_gross_sales") == total(facts, "gross_order_amount")


@pytest.mark.parametrize("name", ["fct_daily_revenue", "dim_customers", "fct_product_performance",
                                  "fct_customer_lifetime_value", "monthly_revenue_by_country"])
def test_results_ignore_partition_count_and_time_zone(spark, odd, name):
    job = getattr(jobs, f"{name}_job")
    base = sorted(map(repr, job(spark, odd).collect()))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        other = sorted(map(repr, job(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


BATCH_JOBS = [n[: -len("_job")] for n in dir(jobs) if n.endswith("_job") and not n.startswith(
    ("stream_", "load_raw", "build_staging", "refresh_", "resume_", "nightly", "run_quality",
     "profile_", "return_risk", "customer_spend_forecast", "lineage_", "models_skipped"))]


# The jobs of these return what they stored, so their own plans are looked at.
MARTS = ["order_facts", "daily_revenue", "customers", "lifetime_value", "products", "product_performance"]


@pytest.mark.parametrize("name", BATCH_JOBS + MARTS)
def test_plan_has_no_python_udf_cartesian_or_global_window(spark, sf0001, name):
    df = getattr(jobs, name if name in MARTS else f"{name}_job")(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, banned
    # A window whose input is gathered into a single partition has no partition key.
    if "Window [" in plan:
        assert "SinglePartition" not in plan
