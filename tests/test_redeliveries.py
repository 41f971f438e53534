"""Models built from extracts in which records come again.  All rows are made up for the tests."""

import json

from shoplake.operators.quality import run_checks
from shoplake.plans.redeliveries import SETTLED, rebuild_from_redeliveries, settle
from shoplake.sources.declarations import CheckSpec
from shoplake.sources.store import LayerStore
from tests.shop import ROWS, T0, ts, write_shop


def test_settle_keeps_the_current_complete_version(spark):
    late = ts("2024-05-01 00:00:00")
    rows = spark.createDataFrame(
        [("a", "x", 1, T0), ("a", "w", 9, late), ("a", "é", 1, late), ("a", "z", 7, late), ("a", None, 1, ts("2025-01-01 00:00:00")),
         ("b", "x", 2, T0), ("b", "x", 2, T0), ("c", "x", None, T0)],
        "id string, name string, n int, ingested_at timestamp_ntz")
    assert sorted(map(tuple, settle(rows, "id").collect())) == [("a", "é", 1, late), ("b", "x", 2, T0)]
    found = settle(rows.drop("ingested_at"), "id").collect()
    assert sorted(map(tuple, found)) == [("a", "é", 1), ("b", "x", 2)]


def test_a_check_can_warn(spark):
    rows = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    checks = [CheckSpec("t", "id", "unique", on_failure="warn"), CheckSpec("t", "id", "not_null")]
    assert {r.check_name: r.status for r in run_checks({"t": rows}, checks).collect()} == {"unique": "warn", "not_null": "fail"}


def test_rebuild_stores_every_mart_although_records_repeat(spark, scratch):
    orders = ROWS["raw_orders"]
    rows = {**ROWS, "raw_orders": [*orders, orders[0], (*orders[1][:2], "Returned", orders[1][3], ts("2024-04-01 00:00:00")),
                                   ("O8", None, "completed", T0, T0)],
            "raw_products": [*ROWS["raw_products"], ROWS["raw_products"][0]]}
    store = LayerStore(spark, scratch)
    results = {r.node_name: r for r in rebuild_from_redeliveries(spark, write_shop(spark, rows), store).collect()}
    assert len(results) == 46
    unique = results["check__raw_orders__order_id__unique"]
    assert (unique.status, unique.failures, unique.row_count) == ("warn", 2, None)
    assert results["check__raw_payments__payment_id__unique"].status == "pass"
    assert {r.status for n, r in results.items() if r.node_type == "model"} == {"success"}
    assert {r.status for n, r in results.items() if n.startswith(("check__stg", "check__fct", "check__dim"))} == {"pass"}
    assert results["fct_orders"].row_count == len(orders) and results["dim_products"].row_count == 5
    assert {r.order_id: r.order_status for r in store.read("fct_orders").collect()}["O2"] == "returned"
    assert store.read("raw_orders", SETTLED).count() == len(orders)
    [apart] = store.read("quarantined_rows", "audit").collect()
    assert apart.table_name == "raw_orders" and json.loads(apart.row)["customer_id"] is None
    assert store.read("refresh_runs", "audit").where("seconds >= 0").count() == 46


def test_other_failed_checks_still_skip_what_depends_on_them(spark, scratch, monkeypatch):
    from shoplake.plans import redeliveries

    monkeypatch.setattr(redeliveries, "settle", lambda rows, key: rows)  # copies stay in
    rows = {**ROWS, "raw_products": [*ROWS["raw_products"], ROWS["raw_products"][0]]}
    found = {r.node_name: r.status for r in rebuild_from_redeliveries(spark, write_shop(spark, rows), LayerStore(spark, scratch)).collect()}
    assert found["check__stg_products__product_id__unique"] == "fail"
    assert found["dim_products"] == found["check__dim_products__product_id__unique"] == "skipped"
    assert found["fct_orders"] == "success"
