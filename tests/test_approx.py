"""Approximate queries against exact brute-force answers within their promised error."""

import math

from pyspark.sql import functions as F

from shoplake.plans import jobs


def test_distinct_buyers_within_five_percent(spark, sf001, odd):
    for d in (odd, sf001):
        approx = {r.order_date: r.approx_buyers for r in jobs.approx_daily_distinct_buyers_job(spark, d).collect()}
        exact = {r.order_date: r.n for r in jobs.stg_orders_job(spark, d).groupBy("order_date")
                 .agg(F.count_distinct("customer_id").alias("n")).collect()}
        assert approx.keys() == exact.keys()
        for day, n in exact.items():
            assert abs(approx[day] - n) <= 0.05 * n, (day, approx[day], n)


def test_quantiles_are_values_with_close_ranks(spark, odd):
    facts = jobs.fct_orders_job(spark, odd).where(F.col("order_status").isin("completed", "shipped"))
    by_month = {}
    for r in facts.select(F.date_format("order_date", "yyyy-MM").alias("m"),
                          F.col("gross_order_amount").cast("double").alias("g")).collect():
        by_month.setdefault(r.m, []).append(r.g)
    got = {r.order_month: r for r in jobs.approx_order_value_quantiles_job(spark, odd).collect()}
    assert got.keys() == by_month.keys()
    for m, values in by_month.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (m, q, v)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_respect_thresholds(spark, odd, sf001):
    for d in (odd, sf001):
        pairs = jobs.items_with_order_status_job(spark, d)
        exact = {r.product_id: r.u for r in pairs.groupBy("product_id")
                 .agg(F.sum("quantity").alias("u")).collect() if r.u is not None}
        total = sum(exact.values())
        got = {r.product_id: r.est_units for r in jobs.approx_top_products_by_units_job(spark, d).collect()}
        for p, u in exact.items():
            if u >= 0.02 * total:
                assert p in got
            if u < 0.01 * total:
                assert p not in got
        for p, est in got.items():
            assert abs(est - exact[p]) <= 0.005 * total
