"""A small hand-worked shop that hits every tier boundary, NULL path and fan-out trap.

O1 has two lines and two payments (fan-out), I6 names a missing order, O5 has
no lines, P3's margin is 49.9975 before rounding and P4 is a free product.
Values were worked out by hand from the model definitions.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from shoplake.operators import finance, marketing, operations, staging
from shoplake.sources.declarations import RAW_SCHEMAS


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def shop(spark):
    t0 = ts("2024-01-01 00:00:00")
    products = spark.createDataFrame([
        ("P1", "Lamp", "Home", D("100.00"), D("50.00"), t0),
        ("P2", "Mug", "Home", D("50.00"), D("35.00"), t0),
        ("P3", "Desk", "Home", D("200.01"), D("100.01"), t0),
        ("P4", "Gift", "Home", D("0.00"), D("1.00"), t0),
        ("P5", "Pen", "Office", D("10.00"), D("8.00"), t0),
    ], RAW_SCHEMAS["raw_products"])
    customers = spark.createDataFrame([
        ("U1", "Ann", "Lee", "a@example.com", "US", ts("2024-01-05 00:00:00")),
        ("U2", "Bo", "Kim", "b@example.com", " us ", ts("2024-01-31 23:59:59")),
        ("U3", "Cy", "Ng", "c@example.com", "DE", ts("2024-02-01 00:00:00")),
        ("U4", "Di", "Ito", "d@example.com", "FR", ts("2024-02-10 00:00:00")),
    ], RAW_SCHEMAS["raw_customers"])
    orders = spark.createDataFrame([
        ("O1", "U1", " Completed ", ts("2024-03-01 10:00:00"), t0),
        ("O2", "U2", "shipped", ts("2024-03-01 23:59:59"), t0),
        ("O3", "U3", "cancelled", ts("2024-03-02 00:00:00"), t0),
        ("O4", "U3", "returned", ts("2024-03-02 12:00:00"), t0),
        ("O5", "U2", "completed", ts("2024-03-01 08:00:00"), t0),
    ], RAW_SCHEMAS["raw_orders"])
    items = spark.createDataFrame([
        ("I1", "O1", "P1", 3, D("100.00")),
        ("I2", "O1", "P2", 4, D("50.00")),
        ("I3", "O2", "P1", 2, D("100.00")),
        ("I4", "O3", "P5", 2, D("10.00")),
        ("I5", "O4", "P5", 1, D("10.00")),
        ("I6", "O9", "P2", 1, D("50.00")),
    ], RAW_SCHEMAS["raw_order_items"])
    payments = spark.createDataFrame([
        ("Y1", "O1", "paypal", D("300.00"), "success", t0, t0),
        ("Y2", "O1", "paypal", D("200.00"), "SUCCESS", t0, t0),
        ("Y3", "O2", "paypal", D("200.00"), "success", t0, t0),
        ("Y4", "O2", "paypal", D("50.00"), "refunded", t0, t0),
        ("Y5", "O4", "paypal", D("10.00"), "refunded", t0, t0),
        ("Y6", "O5", "paypal", D("99.00"), "failed", t0, t0),
    ], RAW_SCHEMAS["raw_payments"])
    raw = {"raw_products": products, "raw_customers": customers, "raw_orders": orders,
           "raw_order_items": items, "raw_payments": payments}
    stg = staging.stage_all(raw)
    facts = finance.fct_orders(stg["stg_orders"], stg["stg_order_items"], stg["stg_payments"])
    return stg, facts


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_order_facts(shop):
    _, facts = shop
    assert rows(facts, "order_id", "total_items_count", "total_units_count", "gross_order_amount",
                "total_paid_amount", "total_refunded_amount", "net_order_revenue", "is_paid") == [
        ("O1", 2, 7, D("500.00"), D("500.00"), D("0.00"), D("500.00"), True),
        ("O2", 1, 2, D("200.00"), D("200.00"), D("50.00"), D("150.00"), True),
        ("O3", 1, 2, D("20.00"), D("0.00"), D("0.00"), D("0.00"), False),
        ("O4", 1, 1, D("10.00"), D("0.00"), D("10.00"), D("0.00"), False),
        ("O5", 0, 0, D("0.00"), D("0.00"), D("0.00"), D("0.00"), False),
    ]


def test_daily_revenue(shop):
    _, facts = shop
    got = rows(finance.fct_daily_revenue(facts), "*")
    assert got == [
        (dt.date(2024, 3, 1), 3, 3, 0, 0, D("700.00"), D("650.00"), D("216.67")),
        (dt.date(2024, 3, 2), 2, 0, 1, 1, D("30.00"), D("0.00"), None),
    ]


def test_customers_and_cohorts(shop):
    stg, facts = shop
    dim = marketing.dim_customers(stg["stg_customers"], facts)
    assert rows(dim, "customer_id", "first_order_date", "lifetime_orders_count",
                "lifetime_gross_spend", "lifetime_net_spend", "customer_tier") == [
        ("U1", dt.date(2024, 3, 1), 1, D("500.00"), D("500.00"), "VIP"),
        ("U2", dt.date(2024, 3, 1), 2, D("200.00"), D("150.00"), "Regular"),
        ("U3", dt.date(2024, 3, 2), 2, D("30.00"), D("0.00"), "Occasional"),
        ("U4", None, 0, D("0.00"), D("0.00"), "Prospect"),
    ]
    clv = marketing.fct_customer_lifetime_value(dim)
    assert rows(clv, "*") == [
        ("2024-01", "US", 2, 2, 1, D("650.00"), D("325.00"), D("325.00")),
        ("2024-02", "DE", 1, 1, 0, D("0.00"), D("0.00"), D("0.00")),
        ("2024-02", "FR", 1, 0, 0, D("0.00"), D("0.00"), None),
    ]


def test_products(shop):
    stg, _ = shop
    dim = operations.dim_products(stg["stg_products"])
    perf = operations.fct_product_performance(dim, stg["stg_order_items"], stg["stg_orders"])
    assert rows(dim, "product_id", "gross_margin_per_unit", "margin_percentage", "margin_tier") == [
        ("P1", D("50.00"), D("50.00"), "High Margin"),
        ("P2", D("15.00"), D("30.00"), "Medium Margin"),
        ("P3", D("100.00"), D("50.00"), "High Margin"),
        ("P4", D("-1.00"), None, "Standard Margin"),
        ("P5", D("2.00"), D("20.00"), "Standard Margin"),
    ]
    assert rows(perf, "product_id", "total_units_ordered", "total_units_returned",
                "total_gross_sales", "net_sales_amount", "return_rate_percentage") == [
        ("P1", 5, 0, D("500.00"), D("500.00"), 0.0),
        ("P2", 4, 0, D("200.00"), D("200.00"), 0.0),
        ("P3", 0, 0, D("0.00"), D("0.00"), None),
        ("P4", 0, 0, D("0.00"), D("0.00"), None),
        ("P5", 3, 1, D("30.00"), D("0.00"), 33.33),
    ]


def test_repeated_order_rows_count_each_pairing(spark, shop):
    stg, _ = shop
    orders = stg["stg_orders"]
    doubled = orders.unionByName(orders.where("order_id = 'O4'"))
    m = {r.product_id: r for r in operations.product_sales_metrics(stg["stg_order_items"], doubled)
         .collect()}
    # O4 (returned, one unit of P5) now appears twice, so its line pairs twice.
    assert (m["P5"].total_order_lines, m["P5"].total_units_ordered,
            m["P5"].total_units_returned) == (3, 4, 2)


def test_payment_reconciliation_counts_distinct_fact_rows(spark):
    from shoplake.operators import reports
    from tests.shop import ROWS, shop_frames

    rows = {k: list(v) for k, v in ROWS.items()}
    o3 = rows["raw_orders"][2]
    rows["raw_orders"] += [o3, ("O3", "U9") + o3[2:]]
    raw = shop_frames(spark, rows)
    stg = staging.stage_all(raw)
    facts = finance.fct_orders(stg["stg_orders"], stg["stg_order_items"], stg["stg_payments"])
    got = [r.order_id for r in reports.payment_reconciliation(facts).collect()]
    # O3 (cancelled, unpaid gross 20.00) twice: the exact repeat folds, the other buyer does not.
    assert sorted(got) == ["O3", "O3", "O4"]
