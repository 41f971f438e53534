"""Loading, staging views, refresh with skips, resuming after a stop, freshness and the nightly run."""

import copy
import datetime as dt
import shutil
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shoplake.plans import pipeline
from shoplake.plans.refresh import EXTRACTS, refresh_models, register_raw_tables
from shoplake.sources.store import LayerStore
from tests.shop import ROWS, shop_frames, write_shop


def results(df):
    return {r.node_name: (r.node_type, r.status, r.failures) for r in df.collect()}


def test_refresh_builds_everything_on_clean_data(spark, scratch):
    extracts = write_shop(spark)
    store = LayerStore(spark, scratch)
    register_raw_tables(store, extracts)
    res = results(refresh_models(store, source_layer=EXTRACTS))
    assert len(res) == 11 + 35
    assert all(s in ("success", "pass") for _, s, _ in res.values())
    daily = store.read("fct_daily_revenue").orderBy("order_date").collect()
    assert [r.total_net_revenue for r in daily] == [D("650.00"), D("0.00")]
    assert spark.catalog.tableExists("ecommerce_marts.fct_orders")
    assert spark.table("ecommerce_staging.stg_orders").count() == 5


def test_duplicate_order_skips_everything_downstream(spark, scratch):
    rows = copy.deepcopy(ROWS)
    rows["raw_orders"].append(rows["raw_orders"][0])
    extracts = write_shop(spark, rows)
    store = LayerStore(spark, scratch)
    register_raw_tables(store, extracts)
    res = results(refresh_models(store, source_layer=EXTRACTS))
    assert res["check__raw_orders__order_id__unique"] == ("check", "fail", 1)
    built = {n for n, (t, s, _) in res.items() if t == "model" and s == "success"}
    assert built == {"stg_customers", "stg_products", "stg_order_items", "stg_payments", "dim_products"}
    for skipped in ("stg_orders", "fct_orders", "fct_daily_revenue", "dim_customers",
                    "fct_customer_lifetime_value", "fct_product_performance"):
        assert res[skipped] == ("model", "skipped", None)
    assert res["check__fct_orders__order_id__unique"] == ("check", "skipped", None)


class Stop(Exception):
    pass


def test_resume_after_stop_matches_uninterrupted_run(spark, scratch, tmp_path):
    extracts = write_shop(spark)
    clean = LayerStore(spark, str(tmp_path / "clean"))
    register_raw_tables(clean, extracts)
    expected = results(refresh_models(clean, source_layer=EXTRACTS))
    expected_marts = {m: sorted(map(tuple, clean.read(m).collect()))
                      for m in ("fct_orders", "dim_customers", "fct_product_performance")}

    store = LayerStore(spark, scratch)
    register_raw_tables(store, extracts)

    def stop_after_dim_customers(node):
        if node == "dim_customers":
            raise Stop()

    with pytest.raises(Stop):
        refresh_models(store, source_layer=EXTRACTS, on_node_done=stop_after_dim_customers)
    assert store.current("marts", "fct_customer_lifetime_value") is None
    first_orders_version = store.current("marts", "fct_orders")[0]

    got = results(refresh_models(store, resume=True, source_layer=EXTRACTS))
    assert got == expected
    # fct_orders was committed before the stop and is reused, not rewritten.
    assert store.current("marts", "fct_orders")[0] == first_orders_version
    for m, rows in expected_marts.items():
        assert sorted(map(tuple, store.read(m).collect())) == rows


def test_partial_write_is_never_visible(spark, scratch):
    store = LayerStore(spark, scratch)
    store.publish_table(spark.range(3), "t", "marts")
    bad = spark.range(10).withColumn("x", F.raise_error(F.lit("stopped mid-write")))
    with pytest.raises(Exception):
        store.publish_table(bad, "t", "marts")
    assert store.read("t").count() == 3


def test_rejected_load_keeps_previous_copy(spark, scratch):
    store = LayerStore(spark, scratch)
    good = pipeline.load_raw_tables(store, write_shop(spark)).collect()
    assert {r.status for r in good} == {"loaded"}
    rows = copy.deepcopy(ROWS)
    rows["raw_orders"].append(("O6", None, "completed", dt.datetime(2024, 3, 3), dt.datetime(2024, 3, 3)))
    second = {r.table_name: r for r in pipeline.load_raw_tables(store, write_shop(spark, rows)).collect()}
    assert second["raw_orders"].status == "rejected" and second["raw_orders"].rows_with_nulls == 1
    assert second["raw_orders"].rows_read == 6
    assert store.read("raw_orders", "raw").count() == 5
    assert second["raw_products"].status == "loaded"


def test_fine_money_is_rejected(spark, scratch, tmp_path):
    import os

    extracts = write_shop(spark)
    # Replace products with a price of 1.005, stored with three decimals.
    p = spark.read.parquet(os.path.join(extracts, "raw_products.parquet"))
    fine = p.withColumn("price", F.when(F.col("product_id") == "P5", F.lit(D("1.005")))
                        .otherwise(F.col("price")).cast("decimal(18,3)"))
    target = str(tmp_path / "fine")
    os.makedirs(target)
    for name in ("raw_customers", "raw_orders", "raw_order_items", "raw_payments"):
        os.symlink(os.path.join(extracts, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    fine.write.parquet(os.path.join(target, "raw_products.parquet"))
    out = {r.table_name: r.status for r in pipeline.load_raw_tables(LayerStore(spark, scratch), target).collect()}
    assert out["raw_products"] == "rejected"


def test_staging_views_store_no_rows(spark, scratch):
    extracts = write_shop(spark)
    got = {r.view_name: r.row_count for r in pipeline.staging_views_from_extracts(
        spark, extracts, LayerStore(spark, scratch)).collect()}
    assert got == {"stg_customers": 4, "stg_products": 5, "stg_orders": 5,
                   "stg_order_items": 6, "stg_payments": 6}
    plan = spark.table("ecommerce_staging.stg_orders")._jdf.queryExecution().analyzed().toString()
    assert "View" in plan


@pytest.mark.parametrize("as_of,status", [
    ("2024-03-04 12:00:00", "pass"), ("2024-03-04 12:00:01", "warn"),
    ("2024-03-09 12:00:00", "warn"), ("2024-03-09 12:00:01", "error"),
])
def test_freshness_limits_are_strict(spark, as_of, status):
    extracts = write_shop(spark)
    got = {r.source_name: r for r in pipeline.freshness(spark, extracts, as_of).collect()}
    assert got["raw_orders"].status == status
    assert "raw_order_items" not in got


def test_freshness_of_empty_source_is_error(spark):
    rows = copy.deepcopy(ROWS)
    rows["raw_orders"] = []
    got = {r.source_name: r.status for r in pipeline.freshness(spark, write_shop(spark, rows)).collect()}
    assert got["raw_orders"] == "error"


def test_freshness_age_ignores_session_time_zone(spark):
    extracts = write_shop(spark)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.source_name: r for r in pipeline.freshness(spark, extracts, "2024-03-10 12:00:00").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # 2024-03-02 12:00 to 2024-03-10 12:00 spans a New York DST change; still 8 whole days.
    assert got["raw_orders"].age_seconds == 8 * 86400


def test_nightly_run_on_clean_data(spark, scratch):
    rows = copy.deepcopy(ROWS)
    paid_at = dt.datetime(2024, 3, 2, 12)
    rows["raw_payments"] = [r[:5] + (paid_at, paid_at) for r in rows["raw_payments"]]
    extracts = write_shop(spark, rows)
    out = {r.stage_name: r.status for r in pipeline.nightly_run(
        spark, extracts, "2024-03-03 00:00:00", LayerStore(spark, scratch)).collect()}
    assert out == {"freshness": "ok", "refresh": "ok", "profile": "ok", "catalog_export": "ok"}


def test_nightly_run_stops_at_stale_sources(spark, scratch):
    extracts = write_shop(spark)
    out = {r.stage_name: r.status for r in pipeline.nightly_run(
        spark, extracts, "2025-01-01 00:00:00", LayerStore(spark, scratch)).collect()}
    assert out == {"freshness": "failed", "refresh": "not_run", "profile": "not_run",
                   "catalog_export": "not_run"}


def test_profile_counts_and_types(spark):
    extracts = write_shop(spark)
    rows = {(r.table_name, r.column_name): r for r in pipeline.profile(spark, extracts).collect()}
    assert rows[("raw_products", "price")].data_type == "decimal(18,2)"
    assert rows[("raw_products", "price")].ordinal == 4
    assert rows[("raw_orders", "order_timestamp")].data_type == "timestamp_ntz"
    assert rows[("raw_order_items", "quantity")].row_count == 6
    assert rows[("raw_order_items", "quantity")].size_bytes > 0


def test_json_extracts_load_and_fine_money_is_rejected(spark, scratch, tmp_path):
    import os

    from tests.shop import shop_frames

    folder = str(tmp_path / "json")
    os.makedirs(folder)
    for name, df in shop_frames(spark).items():
        df.write.json(os.path.join(folder, f"{name}.json"))
    store = LayerStore(spark, scratch)
    first = {r.table_name: r.status for r in pipeline.load_raw_tables(store, folder, "json").collect()}
    assert set(first.values()) == {"loaded"}
    assert store.read("raw_payments", "raw").schema["amount"].dataType.simpleString() == "decimal(18,2)"

    bad = str(tmp_path / "bad")
    os.makedirs(bad)
    for name, df in shop_frames(spark).items():
        if name == "raw_products":
            # Made-up delivery: one price has three decimals and one line is not JSON.
            rows = [r.replace('"price":10.00', '"price":1.005').replace('"price":10.0,', '"price":1.005,')
                    for r in df.toJSON().collect()] + ["{not json"]
            assert any('"price":1.005' in r for r in rows)
            with open(os.path.join(bad, "raw_products.json"), "w") as f:
                f.write("\n".join(rows) + "\n")
        else:
            df.write.json(os.path.join(bad, f"{name}.json"))
    second = {r.table_name: r for r in pipeline.load_raw_tables(store, bad, "json").collect()}
    assert second["raw_products"].status == "rejected"
    assert second["raw_products"].rows_read == 6
    assert store.read("raw_products", "raw").count() == 5


def test_every_check_has_a_row_on_empty_tables(spark, scratch):
    extracts = write_shop(spark, {name: [] for name in ROWS})
    store = LayerStore(spark, scratch)
    checks = pipeline.run_quality_checks(spark, extracts, store).collect()
    assert len(checks) == 35 and all(r.failures == 0 for r in checks)
    register_raw_tables(store, extracts)
    assert refresh_models(store, source_layer=EXTRACTS).count() == 46


def test_fractional_units_are_rejected_and_a_refresh_keeps_the_loaded_copy(spark, scratch):
    store = LayerStore(spark, scratch)
    pipeline.load_raw_tables(store, write_shop(spark))
    extracts = write_shop(spark)
    spark.table("ecommerce_raw.raw_order_items").selectExpr(
        "order_item_id", "order_id", "product_id", "quantity + 0.5 AS quantity", "unit_price"
    ).write.mode("overwrite").parquet(f"{extracts}/raw_order_items.parquet")
    status = {r.table_name: r.status for r in pipeline.load_raw_tables(store, extracts).collect()}
    assert status.pop("raw_order_items") == "rejected" and set(status.values()) == {"loaded"}
    pipeline.refresh_from_extracts(spark, extracts, resume=False, store=store)
    assert spark.table("ecommerce_raw.raw_order_items").agg({"quantity": "sum"}).first()[0] == 13


def test_refresh_of_a_folder_with_a_space(spark, scratch, tmp_path):
    folder = tmp_path / "a shop"
    shutil.copytree(write_shop(spark), folder)
    results = pipeline.refresh_from_extracts(spark, str(folder), resume=True, store=LayerStore(spark, scratch))
    assert results.where("status IN ('success', 'pass')").count() == 46


def test_a_new_column_reaches_the_catalog(spark, scratch):
    store = LayerStore(spark, scratch)
    store.publish_table(spark.range(3), "numbers", "audit")
    store.publish_table(spark.range(3).selectExpr("id", "id * 2 AS twice"), "numbers", "audit")
    assert spark.table("ecommerce_audit.numbers").columns == ["id", "twice"]


def test_a_failing_shop_leaves_the_other_alone(spark, scratch):
    """Both shops are made up for the test; the first delivers an order twice."""
    folder = write_shop(spark)
    for table, frame in shop_frames(spark).items():
        frame.write.parquet(f"{folder}/clean{table.removeprefix('raw')}.parquet")
    spark.read.parquet(f"{folder}/raw_orders.parquet").limit(1).write.mode("append").parquet(f"{folder}/raw_orders.parquet")
    done = {(r.shop, r.node_name): r.status for r in pipeline.resume_shops(spark, folder).collect()}
    assert len(done) == 2 * 46
    assert done["raw", "fct_orders"] == "skipped" and done["raw", "dim_products"] == "success"
    assert {status for (shop, _), status in done.items() if shop == "clean"} == {"success", "pass"}
