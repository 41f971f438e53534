"""Pipeline stages over a folder of raw extracts and the layered store.

Each stage writes its own result table in the ``audit`` layer, so check
results, profiles and freshness never overwrite one another.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, NumericType, StringType, StructField, StructType

from shoplake.operators import finance, marketing, operations, staging
from shoplake.operators.quality import (
    DEFAULT_AS_OF,
    profile_tables,
    run_checks,
    source_freshness,
)
from shoplake.operators.reports import union_all
from shoplake.plans.refresh import EXTRACTS, refresh_models, register_raw_tables
from shoplake.plans.session import warehouse_dir
from shoplake.sources.declarations import (
    DEFAULT_PREFIX,
    MODEL_CHECKS,
    RAW_SCHEMAS,
    RAW_TABLES,
    REQUIRED_COLUMNS,
    STAGING_MODELS,
)
from shoplake.sources.store import LayerStore
from shoplake.sources.tables import read_source, read_table

LOAD_RESULT_SCHEMA = "table_name string, rows_read bigint, rows_with_nulls bigint, status string"


def default_store(spark: SparkSession) -> LayerStore:
    """The store under the session's warehouse folder."""
    return LayerStore(spark, warehouse_dir(spark))


CORRUPT = "_corrupt_record"


def read_extract(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw extract as delivered: Parquet with its stored schema, or JSON Lines.

    JSON is read under the declared names with money widened to 18 decimals,
    so a value with more than 2 decimals is seen rather than rounded, and in
    PERMISSIVE mode, so malformed lines land in ``_corrupt_record`` and count
    as violations instead of failing the read.
    """
    if fmt == "parquet":
        return read_table(spark, tables_dir, name)
    if fmt != "json":
        raise ValueError(f"unsupported extract format {fmt!r}")
    wide = StructType([
        StructField(f.name, DecimalType(38, 18) if isinstance(f.dataType, DecimalType) else f.dataType)
        for f in RAW_SCHEMAS[name].fields
    ] + [StructField(CORRUPT, StringType())])
    return (spark.read.schema(wide).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).json(f"{tables_dir}/{name}.json"))


def validate_raw(name: str, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed rows, one-row outcome)`` for a raw extract against its declared schema.

    The outcome counts every row, rows with a NULL in a required column and
    values that do not fit their declared type (including money with more
    than two decimals).  A missing column rejects the table outright.
    """
    declared = RAW_SCHEMAS[name]
    present = set(stored.columns)
    missing = [f.name for f in declared.fields if f.name not in present]
    typed_cols, misfit = [], []
    for f in declared.fields:
        if f.name not in present:
            typed_cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = F.col(f.name)
        typed = src.try_cast(f.dataType)
        typed_cols.append(typed.alias(f.name))
        misfit.append(src.isNotNull() & typed.isNull())
        if isinstance(f.dataType, LongType) and isinstance(stored.schema[f.name].dataType, NumericType):
            misfit.append(src != typed)  # a fraction would be cut off
        if isinstance(f.dataType, DecimalType):
            exact = src.try_cast("decimal(38,18)")
            misfit.append(exact.isNotNull() & (exact != F.round(exact, f.dataType.scale)))
    required = [c for c in REQUIRED_COLUMNS[name] if c in present]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    if CORRUPT in present:
        misfit.append(F.col(CORRUPT).isNotNull())
    any_misfit = F.lit(False)
    for m in misfit:
        any_misfit = any_misfit | m
    outcome = stored.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(any_null).alias("rows_with_nulls"),
        F.count_if(any_misfit).alias("misfits"),
    ).select(
        F.lit(name).alias("table_name"), "rows_read", "rows_with_nulls",
        F.when((F.col("rows_with_nulls") == 0) & (F.col("misfits") == 0) & F.lit(not missing),
               "loaded").otherwise("rejected").alias("status"),
    )
    return stored.select(*typed_cols), outcome


def load_raw_tables(store: LayerStore, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load the five extracts into the raw layer, replacing a table only when every row passes.

    A rejected table keeps its previous copy: the new rows are never written.
    ``fmt`` is ``parquet`` (``<name>.parquet``) or ``json`` (``<name>.json``, JSON Lines).
    """
    spark = store.spark
    outcomes = []
    for name in RAW_TABLES:
        stored = read_extract(spark, tables_dir, name, fmt)
        typed, outcome = validate_raw(name, stored)
        if CORRUPT in stored.columns:
            # Spark requires the corrupt-record column to be cached before it is queried alone.
            stored = stored.persist()
            typed, outcome = validate_raw(name, stored)
        row = outcome.first()
        if row.status == "loaded":
            store.publish_table(typed, name, "raw")
        if stored.is_cached:
            stored.unpersist()
        outcomes.append(tuple(row))
    out = spark.createDataFrame(outcomes, LOAD_RESULT_SCHEMA)
    version = store.publish_table(out, "load_results", "audit")
    return store.read_version("load_results", "audit", version)


def build_staging_views(store: LayerStore, source_layer: str = "raw") -> DataFrame:
    """Publish the five staging models as views over the raw tables of a layer; rows per view."""
    spark = store.spark
    raw_db = store.database(source_layer)
    counts = []
    for model in STAGING_MODELS:
        source = f"`{raw_db}`.`{staging.STAGING_SOURCES[model]}`"
        name = store.publish_view(staging.staging_sql(model, source), model, "staging")
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(model).alias("view_name"), F.lit(store.database("staging")).alias("layer_name"),
            "row_count"))
    return union_all(counts)


def all_models(spark: SparkSession, tables_dir: str,
               given: dict[str, DataFrame] | None = None, shop: str = "raw") -> dict[str, DataFrame]:
    """Raw tables, staging models and marts as lazy DataFrames, keyed by name.

    Models in ``given`` (for example persisted ones) are used instead of
    being derived again, and the marts downstream of them build on them.
    """
    given = given or {}
    raw = {t: read_source(spark, tables_dir, t, shop) for t in RAW_TABLES}
    stg = {**staging.stage_all(raw), **{k: v for k, v in given.items() if k.startswith("stg_")}}
    facts = given.get("fct_orders") or finance.fct_orders(
        stg["stg_orders"], stg["stg_order_items"], stg["stg_payments"])
    customers = given.get("dim_customers") or marketing.dim_customers(stg["stg_customers"], facts)
    products = given.get("dim_products") or operations.dim_products(stg["stg_products"])
    return {
        **raw, **stg,
        "fct_orders": facts,
        "fct_daily_revenue": given.get("fct_daily_revenue") or finance.fct_daily_revenue(facts),
        "dim_customers": customers,
        "fct_customer_lifetime_value": given.get("fct_customer_lifetime_value")
        or marketing.fct_customer_lifetime_value(customers),
        "dim_products": products,
        "fct_product_performance": given.get("fct_product_performance") or operations.fct_product_performance(
            products, stg["stg_order_items"], stg["stg_orders"]),
    }


# Models read by several checks and marts whose recomputation costs shuffles.
SHARED_MODELS = ("fct_orders", "dim_customers")


def run_quality_checks(spark: SparkSession, tables_dir: str, store: LayerStore | None = None) -> DataFrame:
    """All 35 declared checks over raw tables, staging models and marts; stored as ``check_results``.

    With a store, the order facts and customer dimension, which several checks
    and marts read, are persisted for the run (memory, spilling to disk) so
    each is computed once, and released after the results are written.
    Without one, the lazy result is returned.
    """
    models = all_models(spark, tables_dir)
    if store is None:
        return run_checks(models, MODEL_CHECKS)
    shared = {m: models[m].persist() for m in SHARED_MODELS}
    try:
        rebuilt = all_models(spark, tables_dir, shared)
        version = store.publish_table(run_checks(rebuilt, MODEL_CHECKS), "check_results", "audit")
    finally:
        for df in shared.values():
            df.unpersist()
    return store.read_version("check_results", "audit", version)


def freshness(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF,
              store: LayerStore | None = None, shop: str = "raw") -> DataFrame:
    """Source freshness at ``as_of``; stored as ``source_freshness`` when a store is given."""
    tables = {t: read_source(spark, tables_dir, t, shop) for t in RAW_TABLES}
    result = source_freshness(tables, as_of=as_of)
    if store is None:
        return result
    version = store.publish_table(result, "source_freshness", "audit")
    return store.read_version("source_freshness", "audit", version)


def profile(spark: SparkSession, tables_dir: str, store: LayerStore | None = None,
            shop: str = "raw") -> DataFrame:
    """Profile of the five raw tables; stored as ``table_profile`` when a store is given."""
    tables = {t: read_table(spark, tables_dir, t, shop) for t in RAW_TABLES}
    result = profile_tables(spark, tables)
    if store is None:
        return result
    version = store.publish_table(result, "table_profile", "audit")
    return store.read_version("table_profile", "audit", version)


NIGHTLY_SCHEMA = "stage_name string, stage_order int, status string"


def nightly_run(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF,
                store: LayerStore | None = None, catalog_path: str | None = None,
                shop: str = "raw") -> DataFrame:
    """Freshness, refresh with checks, profiling and catalog export; stops at the first failure."""
    from shoplake.plans.catalog_jobs import publish_catalog

    store = store or default_store(spark)
    stages = ["freshness", "refresh", "profile", "catalog_export"]
    status: dict[str, str] = {}

    def run_freshness() -> bool:
        fresh = freshness(spark, tables_dir, as_of, store, shop)
        return fresh.where(F.col("status") == "error").isEmpty()

    def run_refresh() -> bool:
        register_raw_tables(store, tables_dir, shop=shop)
        results = refresh_models(store, resume=False, source_layer=EXTRACTS)
        bad = results.where(F.col("status").isin("fail", "skipped"))
        return bad.isEmpty()

    def run_profile() -> bool:
        profile(spark, tables_dir, store, shop)
        return True

    def run_export() -> bool:
        summary = publish_catalog(spark, tables_dir, store, as_of=as_of, path=catalog_path, shop=shop)
        return summary.where(F.col("status") != "ok").isEmpty()

    runners = {"freshness": run_freshness, "refresh": run_refresh, "profile": run_profile,
               "catalog_export": run_export}
    failed = False
    for stage in stages:
        if failed:
            status[stage] = "not_run"
            continue
        ok = runners[stage]()
        status[stage] = "ok" if ok else "failed"
        failed = not ok
    out = spark.createDataFrame([(s, i + 1, status[s]) for i, s in enumerate(stages)], NIGHTLY_SCHEMA)
    version = store.publish_table(out, "nightly_run", "audit")
    return store.read_version("nightly_run", "audit", version)


def refresh_from_extracts(spark: SparkSession, tables_dir: str, resume: bool,
                          store: LayerStore | None = None, shop: str = "raw") -> DataFrame:
    """Refresh all models from the extracts in ``tables_dir``; loaded raw tables stay as they are."""
    store = store or default_store(spark)
    register_raw_tables(store, tables_dir, shop=shop)
    return refresh_models(store, resume=resume, source_layer=EXTRACTS)


# Shops whose extracts lie in one folder, each with layers of its own.
SHOPS = ("raw", "clean")


def shop_store(spark: SparkSession, shop: str) -> LayerStore:
    """The store of one shop; the layers of the first have no shop in their names."""
    root = default_store(spark).root
    return LayerStore(spark, root) if shop == SHOPS[0] else LayerStore(spark, root, f"{DEFAULT_PREFIX}_{shop}")


def _per_shop(run: Callable[[str, LayerStore], DataFrame], spark: SparkSession) -> DataFrame:
    return union_all([run(shop, shop_store(spark, shop)).select(F.lit(shop).alias("shop"), "*") for shop in SHOPS])


def resume_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish the refresh of every shop; a failure in one skips nothing in another."""
    return _per_shop(lambda shop, store: refresh_from_extracts(spark, tables_dir, True, store, shop), spark)


def recorded_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh every shop, going on where a stopped refresh ended, and return what each built model read.

    One row per shop, model and table or model that it reads itself, with the
    rows that one held.  The reads come from the plans that ran, so a model
    changed to read another table shows it.  Skipped models have no rows.
    """
    resume_shops(spark, tables_dir)
    return _per_shop(lambda shop, store: store.read("refresh_reads", "audit"), spark)


def nightly_runs(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The nightly run of every shop; a stage that fails stops only its own shop."""
    return _per_shop(lambda shop, store: nightly_run(spark, tables_dir, as_of, store, shop=shop), spark)


def staging_views_from_extracts(spark: SparkSession, tables_dir: str,
                                store: LayerStore | None = None) -> DataFrame:
    """Publish the staging views over the extracts in ``tables_dir``."""
    store = store or default_store(spark)
    register_raw_tables(store, tables_dir)
    return build_staging_views(store, EXTRACTS)

