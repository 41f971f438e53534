"""Model refresh: staging views and marts in dependency order, each followed by its checks.

A model builds only when every check on every node upstream of it passed;
otherwise it and its checks are recorded as skipped.  Marts are written by
full replacement as new store versions and read back by the marts that
depend on them, so a shared result is computed once.

Resuming: every stored mart version is tagged with a run key derived from
the raw inputs (their files' paths, sizes and modification times) and the
library version.  With ``resume=True`` a mart whose current version carries
the same key is reused rather than rebuilt, so rerunning after a stop
finishes only what the stopped run did not commit, and ends with the same
tables and results as one uninterrupted run.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import shoplake
from shoplake.operators import finance, marketing, operations
from shoplake.operators.quality import run_checks
from shoplake.operators.staging import STAGING_SOURCES, staging_sql
from shoplake.plans.reads import tables_read
from shoplake.sources.declarations import (
    MART_MODELS,
    MODEL_CHECKS,
    MODEL_PARENTS,
    MODEL_TAGS,
    RAW_TABLES,
    STAGING_MODELS,
    CheckSpec,
)
from shoplake.sources.store import LayerStore

RESULT_SCHEMA = "node_name string, node_type string, status string, failures bigint"
RUN_SCHEMA = "node_name string, seconds double, row_count bigint"
READ_SCHEMA = "upstream string, downstream string, upstream_rows bigint"

# Layer of extracts that are read where they lie; the raw layer holds only validated loads.
EXTRACTS = "extracts"

# Build order: staging views, then marts with parents first.
BUILD_ORDER = STAGING_MODELS + MART_MODELS


def input_fingerprint(spark: SparkSession, tables: dict[str, DataFrame]) -> str:
    """A key that changes whenever a file of any input table changes.

    Reads only what Spark knows of each row's file, and sums a hash per file,
    so one value per table reaches the driver.
    """
    parts = []
    for name in sorted(tables):
        files = tables[name].select("_metadata.file_path", "_metadata.file_size",
                                    "_metadata.file_modification_time").distinct()
        digest = files.agg(F.count(F.lit(1)).alias("n"),
                           F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")).alias("h")).first()
        parts.append(f"{name}:{digest.n}:{digest.h}")
    return hashlib.sha256(("|".join(parts) + f"|{shoplake.__version__}").encode()).hexdigest()[:16]


def _ancestors(node: str) -> set[str]:
    seen: set[str] = set()
    todo = list(MODEL_PARENTS.get(node, ()))
    while todo:
        n = todo.pop()
        if n not in seen:
            seen.add(n)
            todo.extend(MODEL_PARENTS.get(n, ()))
    return seen


def _build_mart(name: str, store: LayerStore) -> DataFrame:
    def view(m):
        return store.spark.table(f"{store.database('staging')}.{m}")

    if name == "fct_orders":
        return finance.fct_orders(view("stg_orders"), view("stg_order_items"), view("stg_payments"))
    if name == "fct_daily_revenue":
        return finance.fct_daily_revenue(store.read("fct_orders"))
    if name == "dim_customers":
        return marketing.dim_customers(view("stg_customers"), store.read("fct_orders"))
    if name == "fct_customer_lifetime_value":
        return marketing.fct_customer_lifetime_value(store.read("dim_customers"))
    if name == "dim_products":
        return operations.dim_products(view("stg_products"))
    if name == "fct_product_performance":
        return operations.fct_product_performance(
            store.read("dim_products"), view("stg_order_items"), view("stg_orders"))
    raise KeyError(name)


def refresh_models(
    store: LayerStore,
    checks: tuple[CheckSpec, ...] = MODEL_CHECKS,
    resume: bool = False,
    on_node_done: Callable[[str], None] | None = None,
    source_layer: str = "raw",
    delivered: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Rebuild the staging views and marts over raw tables and record every model and check.

    The raw tables must be in ``source_layer``; their checks read the tables in
    ``delivered`` instead, where given.  Returns one row per model
    (``success``/``skipped``) and check (``pass``/``fail``/``warn``/``skipped``),
    also stored as ``refresh_results`` in the audit layer.  Beside it,
    ``refresh_runs`` has the seconds that each model, and each table's checks,
    took and the rows of each model, and ``refresh_reads`` the tables and models
    that each built model read, taken from its plan, with their rows.
    """
    spark = store.spark
    raw_db = store.database(source_layer)
    raw = {t: spark.table(f"{raw_db}.{t}") for t in RAW_TABLES}
    run_key = input_fingerprint(spark, raw)
    results: list[tuple[str, str, str, int | None]] = []
    runs: list[tuple[str, float, int | None]] = []
    reads: dict[str, list[str]] = {}
    row_counts: dict[str, int] = {}
    failed_nodes: set[str] = set()

    def record_checks(node: str, relation: DataFrame | None) -> None:
        mine = [c for c in checks if c.table == node]
        if not mine:
            return
        if relation is None:
            results.extend((c.node_name, "check", "skipped", None) for c in mine)
            return
        began = time.monotonic()
        found = run_checks({node: relation}, mine).collect()
        # Checks of one table share their passes over it, and so their time.
        runs.extend((c.node_name, time.monotonic() - began, None) for c in mine)
        for row in found:
            spec = next(c for c in mine if c.column == row.column_name and c.check == row.check_name)
            results.append((spec.node_name, "check", row.status, row.failures))
            if row.status == "fail":
                failed_nodes.add(node)

    for t in RAW_TABLES:
        record_checks(t, (delivered or raw)[t])

    skipped: set[str] = set()
    for model in BUILD_ORDER:
        upstream = _ancestors(model)
        if upstream & (failed_nodes | skipped):
            skipped.add(model)
            results.append((model, "model", "skipped", None))
            record_checks(model, None)
            continue
        began = time.monotonic()
        if model in STAGING_MODELS:
            select = staging_sql(model, f"`{raw_db}`.`{STAGING_SOURCES[model]}`")
            reads[model] = tables_read(spark.sql(select))
            relation = spark.table(store.publish_view(select, model, "staging"))
        else:
            stored = store.last_commit("marts", model) if resume else None
            if stored is None or stored.run_key != run_key:
                mart = _build_mart(model, store)
                reads[model] = tables_read(mart)
                version = store.publish_table(mart, model, "marts", run_key=run_key,
                                              tags=MODEL_TAGS.get(model, ()), reads=reads[model])
                relation = store.read_version(model, "marts", version)
            else:
                reads[model] = stored.reads
                relation = store.read(model, "marts")
        results.append((model, "model", "success", None))
        row_counts[model] = relation.count()
        runs.append((model, time.monotonic() - began, row_counts[model]))
        record_checks(model, relation)
        if on_node_done is not None:
            on_node_done(model)

    for table in {t for tables in reads.values() for t in tables} - row_counts.keys():
        row_counts[table] = spark.table(f"{raw_db}.{table}").count()
    edges = [(table, model, row_counts[table]) for model, tables in reads.items() for table in tables]
    store.publish_table(spark.createDataFrame(edges, READ_SCHEMA), "refresh_reads", "audit", run_key=run_key)
    store.publish_table(spark.createDataFrame(runs, RUN_SCHEMA), "refresh_runs", "audit", run_key=run_key)
    out = spark.createDataFrame(results, RESULT_SCHEMA)
    version = store.publish_table(out, "refresh_results", "audit", run_key=run_key)
    return store.read_version("refresh_results", "audit", version)


def register_raw_tables(store: LayerStore, tables_dir: str, layer: str = EXTRACTS, shop: str = "raw") -> None:
    """Expose the raw extracts in ``tables_dir`` as a layer (no copy), apart from the loaded raw tables."""
    from shoplake.sources.tables import table_path

    for t in RAW_TABLES:
        store.register_external(layer, t, table_path(tables_dir, t, shop))
