"""Catalog entries, links, export and both sync modes."""

from pyspark.sql import functions as F

from shoplake.operators import catalog
from shoplake.plans import catalog_jobs
from shoplake.plans.pipeline import all_models
from shoplake.plans.session import PARTITION_SIZE, READ_SIZE, small_partitions
from shoplake.sources.store import LayerStore
from shoplake.sources.declarations import MODEL_CHECKS
from tests.shop import write_shop


def test_entries_links_and_export(spark, scratch):
    extracts = write_shop(spark)
    entries = catalog_jobs.observed_entries(spark, extracts, "2024-03-03 00:00:00")
    kinds = {r.kind: r.n for r in entries.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert kinds == {"source": 5, "model": 11, "check": 35}
    fct = entries.where("entry_id = 'model:fct_orders'").first()
    assert [c.name for c in fct.columns][:3] == ["order_id", "customer_id", "order_status"]
    assert fct.tags == ["finance"]
    chk = entries.where("entry_id = 'check:check__fct_orders__order_id__unique'").first()
    assert chk.parent_id == "model:fct_orders" and chk.check_status == "pass"
    links = catalog.catalog_links(entries)
    assert links.where("link_type = 'checks'").count() == 35
    assert links.where("link_type = 'stored_as'").count() == 16
    out = catalog.export_catalog(entries, f"{scratch}/export").first()
    assert (out.entries, out.invalid_entries, out.status) == (51, 0, "ok")


def test_sync_modes(spark):
    schema = catalog.ENTRY_SCHEMA
    base = dict(parent_id=None, physical_table=None, tags=[], materialization="table", columns=[],
                row_count=None, size_bytes=None, check_status=None, check_failures=None,
                freshness_status=None)

    def entry(i, desc):
        row = dict(entry_id=i, kind="model", name=i, description=desc, **base)
        return tuple(row[c] for c in catalog.ENTRY_COLUMNS)

    existing = spark.createDataFrame([entry("a", "old a"), entry("b", "old b")], schema)
    observed = spark.createDataFrame([entry("a", "new a"), entry("c", "new c")], schema)
    full = {r.entry_id: (r.description, r.sync_action)
            for r in catalog.sync_catalog(existing, observed).collect()}
    assert full == {"a": ("new a", "updated"), "c": ("new c", "added")}
    aspects = {r.entry_id: (r.description, r.sync_action)
               for r in catalog.sync_catalog(existing, observed, aspects_only=True).collect()}
    assert aspects == {"a": ("new a", "updated"), "b": ("old b", "kept")}
    summary = catalog.sync_summary(existing, observed).first()
    assert (summary.added, summary.updated, summary.pruned) == (1, 1, 1)


def test_publish_catalog_validate_only_skips_sync(spark, scratch):
    extracts = write_shop(spark)
    store = LayerStore(spark, scratch)
    steps = {r.step: r.status for r in catalog_jobs.publish_catalog(
        spark, extracts, store, as_of="2024-03-03 00:00:00", validate_only=True).collect()}
    assert steps == {"export": "ok", "links": "ok", "sync": "not_run"}
    assert store.current("catalog", "catalog_entries") is None
    steps = {r.step: r.status for r in catalog_jobs.publish_catalog(
        spark, extracts, store, as_of="2024-03-03 00:00:00").collect()}
    assert steps["sync"] == "ok"
    assert store.read("catalog_entries", "catalog").count() == 51


def test_documentation_reaches_tables_and_entries(spark, scratch):
    from shoplake.plans import catalog_jobs
    from shoplake.plans.pipeline import default_store

    rows = {(r.model_name, r.column_name): r for r in catalog_jobs.document_models_job(spark, write_shop(spark)).collect()}
    assert {k for k, r in rows.items() if r.is_synthetic} == {
        (m, c) for m in ("stg_customers", "dim_customers") for c in ("first_name", "last_name", "email")}
    assert all(rows[c.table, c.column].description for c in MODEL_CHECKS if not c.table.startswith("raw_"))
    stored = {c.name: c.description for c in spark.catalog.listColumns("ecommerce_marts.dim_customers")}
    assert stored["email"] == rows["dim_customers", "email"].description
    assert spark.catalog.getTable("ecommerce_marts.dim_customers").description
    entry = catalog_jobs.stored_catalog(default_store(spark)).where("name = 'dim_customers'").first()
    assert [c.name for c in entry.columns if c.is_synthetic] == ["first_name", "last_name", "email"]


def test_stored_tables_are_built_in_small_partitions(spark):
    assert spark.conf.get(PARTITION_SIZE, None) is None
    with small_partitions(spark):
        assert spark.conf.get(PARTITION_SIZE) == "16m"
    assert spark.conf.get(PARTITION_SIZE, None) is None
    spark.conf.set(PARTITION_SIZE, "8m")
    try:
        with small_partitions(spark):
            assert spark.conf.get(PARTITION_SIZE) == "8m"
    finally:
        spark.conf.unset(PARTITION_SIZE)


def test_files_are_read_in_small_parts_whatever_the_shuffle_size(spark):
    spark.conf.set(PARTITION_SIZE, "8m")
    try:
        with small_partitions(spark):
            assert spark.conf.get(READ_SIZE) == "16m"
        assert spark.conf.get(READ_SIZE, None) is None
    finally:
        spark.conf.unset(PARTITION_SIZE)


def test_shared_marts_are_read_as_written_and_stored_ones_as_given(spark, scratch):
    extracts = write_shop(spark)
    entries = catalog_jobs.observed_entries(spark, extracts)
    assert any("/fct_orders-" in f for f in entries.inputFiles())
    stored = {name: spark.range(1) for name in ("fct_daily_revenue", "fct_customer_lifetime_value", "fct_product_performance")}
    models = all_models(spark, extracts, stored)
    assert all(models[name] is mart for name, mart in stored.items())
