"""Order histories, restated months and product pairs against DuckDB, and a later delivery."""

import datetime as dt

import pytest

from shoplake.operators import affinity, history
from shoplake.plans import jobs
from tests.shop import ROWS, write_shop

CASES = [
    (jobs.order_status_history_job, history.ORDER_STATUS_HISTORY_SQL),
    (jobs.month_end_restatements_job, history.MONTH_END_RESTATEMENTS_SQL),
    (jobs.product_pair_affinity_job, affinity.PRODUCT_PAIR_AFFINITY_SQL),
]


def test_history_outlives_a_reload(spark, scratch):
    """The later delivery is made up for the test: it replaces the table and returns one order."""
    folder = write_shop(spark)
    first = jobs.order_status_history_job(spark, folder).collect()
    order = ROWS["raw_orders"][0]
    later = dt.datetime(2030, 1, 1)
    orders = spark.read.parquet(f"{folder}/raw_orders.parquet")
    spark.createDataFrame([(order[0], order[1], " Returned", order[3], later)], orders.schema).write.mode(
        "overwrite").parquet(f"{folder}/raw_orders.parquet")
    second = jobs.order_status_history_job(spark, folder).collect()
    assert len(second) == len(first) + 1
    mine = sorted((r for r in second if r.order_id == order[0]), key=lambda r: r.valid_from)
    assert mine[-1].order_status == "returned" and mine[-1].is_current
    assert mine[-2].valid_to == later and not mine[-2].is_current
    assert {r for r in first if r.order_id != order[0]} <= set(second)


DAYS = {day: dt.datetime(2030, 1, day) for day in range(1, 20)}
CHANGES = "order_id string, order_status string, ingested_at timestamp_ntz"


def test_late_rows_leave_closed_versions_alone(spark):
    """Worked by hand; the deliveries are made up for the test."""
    def rows(*changes):
        return spark.createDataFrame([(order, status, DAYS[day]) for order, status, day in changes], CHANGES)

    first = history.order_status_history(rows(("o", "a", 1), ("o", "a", 5), ("o", "b", 9), ("p", None, 2)))
    second, late = history.extend_history(first, rows(
        ("o", "a", 5), ("o", "c", 3), ("o", "b", 9), ("o", "b", 12), ("o", "a", 14), ("p", None, 2), ("q", "a", 4), ("p", "a", 1)))
    assert sorted(map(tuple, second.collect())) == [
        ("o", "a", DAYS[1], DAYS[9], False), ("o", "a", DAYS[14], None, True), ("o", "b", DAYS[9], DAYS[14], False),
        ("p", None, DAYS[2], None, True), ("q", "a", DAYS[4], None, True)]
    assert sorted(map(tuple, late.collect())) == [("o", "c", DAYS[3]), ("p", "a", DAYS[1])]


def test_month_end_restatements_by_hand(spark):
    """An order of March counted 100; its refund of 30 and a late order of 50 came in April.  All made up for the test."""
    at = lambda month, day: dt.datetime(2030, month, day)
    orders = spark.createDataFrame(
        [("o", "c", "completed", at(3, 5), at(3, 6)), ("late", "c", "completed", at(3, 30), at(4, 2))],
        "order_id string, customer_id string, order_status string, order_timestamp timestamp_ntz, ingested_at timestamp_ntz")
    items = spark.createDataFrame([("i", "o", 100), ("j", "late", 50)], "order_item_id string, order_id string, line_total int")
    payments = spark.createDataFrame(
        [("p", "o", "refunded", 30, at(4, 1))],
        "payment_id string, order_id string, payment_status string, payment_amount int, ingested_at timestamp_ntz")
    assert [tuple(map(str, row)) for row in history.month_end_restatements(orders, items, payments).collect()] == [
        ("2030-03", "1", "2", "100.00", "120.00", "20.00")]
