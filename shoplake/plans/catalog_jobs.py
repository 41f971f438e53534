"""Catalog jobs: entries, links, export and sync, computed from the raw extracts.

Profiles, check outcomes and freshness are computed from the tables in the
same run, so the catalog describes the data as it is now.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import catalog
from shoplake.operators.quality import DEFAULT_AS_OF, profile_tables, run_checks, source_freshness
from shoplake.operators.reports import union_all
from shoplake.plans.pipeline import SHARED_MODELS, all_models, default_store
from shoplake.plans.session import write_and_reread
from shoplake.sources.declarations import (
    DEFAULT_PREFIX,
    MART_MODELS,
    MODEL_CHECKS,
    MODEL_TAGS,
    RAW_TABLES,
    STAGING_MODELS,
)
from shoplake.sources.store import LayerStore
from shoplake.sources.tables import read_source, read_table


def observed_entries(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF,
                     shop: str = "raw", prefix: str = DEFAULT_PREFIX,
                     given: dict[str, DataFrame] | None = None) -> DataFrame:
    """Catalog entries for the tables in ``tables_dir`` as they are now.

    Models in ``given`` are described as they stand.  Others that several marts
    and checks read are written once, so that each is computed once.
    """
    given = dict(given or {})
    for name in SHARED_MODELS:
        if name not in given:
            given[name] = write_and_reread(all_models(spark, tables_dir, given, shop)[name], name)
    models = all_models(spark, tables_dir, given, shop)
    raw_stored = {t: read_table(spark, tables_dir, t, shop) for t in RAW_TABLES}
    columns = catalog.model_columns(spark, {n: df.schema for n, df in models.items()})
    return catalog.catalog_entries(
        catalog.declarations(spark, prefix),
        columns,
        profile_tables(spark, raw_stored),
        run_checks(models, MODEL_CHECKS),
        source_freshness({t: read_source(spark, tables_dir, t, shop) for t in RAW_TABLES}, as_of=as_of),
    )


def stored_catalog(store: LayerStore) -> DataFrame:
    """The current catalog snapshot, or an empty one."""
    if store.current("catalog", "catalog_entries") is None:
        return store.spark.createDataFrame([], catalog.ENTRY_SCHEMA)
    return store.read("catalog_entries", "catalog").select(*catalog.ENTRY_COLUMNS)


def document_models(spark: SparkSession, tables_dir: str, store: LayerStore) -> DataFrame:
    """One row per column of each staging view and mart, with its documentation and the model's rows.

    Marts are stored with that documentation, which their catalog entries carry as well.
    """
    models: dict[str, DataFrame] = {}
    for name in STAGING_MODELS + MART_MODELS:
        built = all_models(spark, tables_dir, given=models)[name]
        if name in MART_MODELS:
            version = store.publish_table(built, name, "marts", tags=MODEL_TAGS[name])
            built = store.read_version(name, "marts", version)
        models[name] = built
    counts = union_all([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model_name"), "row_count")
                        for name, df in models.items()])
    columns = catalog.model_columns(spark, {name: df.schema for name, df in models.items()})
    documentation = columns.withColumnRenamed("table_name", "model_name").join(counts, "model_name").select(
        "model_name", "column_name", "ordinal", "data_type", "row_count", "is_synthetic", "description")
    version = store.publish_table(documentation, "model_documentation", "catalog")
    sync_into_store(store, observed_entries(spark, tables_dir, prefix=store.prefix, given=models))
    return store.read_version("model_documentation", "catalog", version)


def export_path(store: LayerStore) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{store.table_dir('catalog', 'exports')}/{stamp}-{uuid.uuid4().hex[:8]}"


def sync_into_store(store: LayerStore, observed: DataFrame, aspects_only: bool = False) -> DataFrame:
    """Merge observed entries into the stored catalog and publish the result as a new snapshot."""
    existing = stored_catalog(store)
    merged = catalog.sync_catalog(existing, observed, aspects_only)
    version = store.publish_table(merged, "catalog_entries", "catalog")
    return store.read_version("catalog_entries", "catalog", version)


def publish_catalog(
    spark: SparkSession, tables_dir: str, store: LayerStore | None = None,
    as_of: dt.datetime | str = DEFAULT_AS_OF, path: str | None = None,
    aspects_only: bool = False, validate_only: bool = False, shop: str = "raw",
) -> DataFrame:
    """Build entries and links, export them as JSON Lines, validate, and sync into the catalog.

    Returns one row per step (``export``, ``links``, ``sync``) with counts and
    status; with ``validate_only`` the sync step is ``not_run``.
    """
    store = store or default_store(spark)
    entries = observed_entries(spark, tables_dir, as_of, shop, store.prefix)
    store.publish_table(entries, "observed_entries", "catalog")
    entries = store.read("observed_entries", "catalog")
    links = catalog.catalog_links(entries)
    store.publish_table(links, "catalog_links", "catalog")
    exported = catalog.export_catalog(entries, path or export_path(store)).first()
    steps = [("export", exported.entries, exported.invalid_entries, exported.status)]
    n_links = store.read("catalog_links", "catalog").count()
    steps.append(("links", n_links, 0, "ok"))
    if validate_only or exported.status != "ok":
        steps.append(("sync", 0, 0, "not_run"))
    else:
        synced = sync_into_store(store, entries, aspects_only)
        steps.append(("sync", synced.count(), 0, "ok"))
    return spark.createDataFrame(steps, "step string, entries bigint, invalid_entries bigint, status string")


def catalog_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog entry per source, model and check."""
    return observed_entries(spark, tables_dir)


def catalog_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-to-model and model-to-table links, known from the declarations alone."""
    return catalog.catalog_links(catalog.declarations(spark))


def export_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export entries as JSON Lines into the catalog layer and validate them."""
    store = default_store(spark)
    return catalog.export_catalog(observed_entries(spark, tables_dir), export_path(store))


def sync_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full sync of the observed entries into the stored catalog."""
    return sync_into_store(default_store(spark), observed_entries(spark, tables_dir))


def document_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documentation of every column of the staging views and marts, also stored with the marts."""
    return document_models(spark, tables_dir, default_store(spark))


def publish_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, links, export and sync in one run."""
    return publish_catalog(spark, tables_dir)
