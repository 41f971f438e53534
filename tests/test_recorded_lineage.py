"""Lineage taken from the plans of the models that a refresh built."""

import pytest
from pyspark.sql import functions as F

from shoplake.plans import pipeline, refresh
from shoplake.plans.reads import tables_read
from shoplake.sources.declarations import MODEL_PARENTS
from shoplake.sources.store import LayerStore
from tests.shop import ROWS, shop_frames, write_shop


def edges(df):
    return {(r.upstream, r.downstream): r.upstream_rows for r in df.collect()}


@pytest.fixture()
def extracts(spark):
    """Two made-up shops; the first delivers an order twice."""
    folder = write_shop(spark, ROWS | {"raw_orders": ROWS["raw_orders"] + ROWS["raw_orders"][:1]})
    for table, frame in shop_frames(spark).items():
        frame.write.parquet(f"{folder}/clean{table.removeprefix('raw')}.parquet")
    return folder


def test_reads_equal_the_declared_parents(spark, scratch, extracts):
    got = pipeline.recorded_lineage(spark, extracts)
    assert got.columns == ["shop", "upstream", "downstream", "upstream_rows"]
    clean = edges(got.where("shop = 'clean'"))
    assert clean.keys() == {(parent, model) for model in refresh.BUILD_ORDER for parent in MODEL_PARENTS[model]}
    assert clean["raw_orders", "stg_orders"] == 5 and clean["fct_orders", "fct_daily_revenue"] == 5
    assert clean["stg_payments", "fct_orders"] == 6
    raw = edges(got.where("shop = 'raw'"))
    assert raw.keys() == {(f"raw_{t}", f"stg_{t}") for t in ("customers", "products", "order_items", "payments")} | {
        ("stg_products", "dim_products")}


def test_a_changed_model_shows_what_it_reads_also_after_a_stop(spark, scratch, extracts, monkeypatch):
    build = refresh._build_mart

    def changed(name, store):
        mart = build(name, store)
        if name != "dim_products":
            return mart
        sold = spark.table(f"{store.database('staging')}.stg_order_items").select("product_id").distinct()
        return mart.join(sold, "product_id", "left_semi").where(
            F.lit(1) <= store.read("fct_orders").agg(F.count(F.lit(1))).scalar())

    def stop(node):
        if node == "dim_products":
            raise RuntimeError("stopped for the test")

    store = LayerStore(spark, scratch)
    refresh.register_raw_tables(store, extracts, shop="clean")
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "_build_mart", changed)
        with pytest.raises(RuntimeError):
            refresh.refresh_models(store, source_layer=refresh.EXTRACTS, on_node_done=stop)
    refresh.refresh_models(store, source_layer=refresh.EXTRACTS, resume=True)
    read = {up for up, down in edges(store.read("refresh_reads", "audit")) if down == "dim_products"}
    assert read == {"stg_products", "stg_order_items", "fct_orders"}


def test_a_table_read_twice_is_named_once(spark, scratch):
    store = LayerStore(spark, scratch)
    store.publish_table(spark.range(3), "numbers", "audit")
    numbers = store.read("numbers", "audit")
    assert tables_read(numbers.union(numbers).join(spark.range(2), "id")) == ["numbers"]
