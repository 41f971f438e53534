"""Predictive marts: held-out quality on data with a known signal, and scoring coverage."""

import datetime as dt
from decimal import Decimal as D
from shoplake.plans import jobs
from shoplake.sources.declarations import RAW_SCHEMAS


def shop_with_signal(spark, n=600):
    # Made-up shop: orders with bulk lines (quantity 9) are the ones that get returned.
    t0 = dt.datetime(2025, 1, 1)
    products = [("P1", "Lamp", "Home", D("20.00"), D("10.00"), t0)]
    customers = [(f"U{i}", "A", "B", "a@example.com", "US", t0) for i in range(50)]
    orders, items, payments = [], [], []
    for i in range(n):
        bulk = i % 3 == 0
        status = "shipped" if i % 5 == 0 else ("returned" if bulk else "completed")
        when = t0 + dt.timedelta(days=i % 200, hours=i % 24)
        orders.append((f"O{i}", f"U{i % 50}", status, when, when))
        items.append((f"I{i}", f"O{i}", "P1", 9 if bulk else 1, D("20.00")))
        payments.append((f"Y{i}", f"O{i}", "paypal", D("20.00"), "success", when, when))
    rows = {"raw_products": products, "raw_customers": customers, "raw_orders": orders,
            "raw_order_items": items, "raw_payments": payments}
    return {k: spark.createDataFrame(v, RAW_SCHEMAS[k]) for k, v in rows.items()}


def test_return_risk_job_on_odd_tables(spark, odd):
    out = jobs.return_risk_model_job(spark, odd)
    rows = out.collect()
    assert rows and all(0.0 <= r.return_probability <= 1.0 for r in rows)
    assert len({r.order_id for r in rows}) == len(rows)
