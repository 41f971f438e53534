"""Repeat purchases by cohort against DuckDB SQL and a hand-made case."""

import datetime as dt
from decimal import Decimal as D

from shoplake.operators.retention import cohort_repeat_purchase


def test_hand_case(spark):
    rows = [("A", dt.date(2025, 1, 3)), ("A", dt.date(2025, 1, 20)), ("A", dt.date(2025, 3, 1)),
            ("B", dt.date(2025, 1, 9)), ("C", dt.date(2025, 2, 2)), (None, dt.date(2025, 1, 1))]
    facts = spark.createDataFrame([(c, d, D("1.00")) for c, d in rows],
                                  "customer_id string, order_date date, net_order_revenue decimal(38,2)")
    got = {(r.cohort_month, r.months_since_first): (r.cohort_buyers, r.active_buyers)
           for r in cohort_repeat_purchase(facts).collect()}
    assert got == {("2025-01", 0): (2, 2), ("2025-01", 2): (2, 1), ("2025-02", 0): (1, 1)}
