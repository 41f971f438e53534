"""All models from extracts in which records come again: one row per record, the faulty rows set apart.

Sources deliver a record again when it changes, or by mistake.  Settling a raw
table keeps each record's current version, so the marts can be built although
the delivery itself breaks the rules for keys; what is wrong with it is reported
as warnings.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.current import latest_per_key
from shoplake.operators.reports import union_all
from shoplake.plans.pipeline import default_store
from shoplake.plans.refresh import refresh_models
from shoplake.sources.declarations import MODEL_CHECKS, RAW_KEYS, RAW_TABLES
from shoplake.sources.store import LayerStore
from shoplake.sources.tables import read_source

SETTLED = "settled"


def is_incomplete(rows: DataFrame) -> F.Column:
    """Whether a row has a null in any column."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rows.columns])


def settle(rows: DataFrame, key: str) -> DataFrame:
    """The current version of every record among the complete rows.

    That is the row with the latest ``ingested_at``, where the table has it,
    and of several the greatest in its other columns, from left to right.
    """
    latest = [F.col("ingested_at")] if "ingested_at" in rows.columns else []
    return latest_per_key(rows.where(~is_incomplete(rows)), key, latest, rows.columns)


def settled_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    """The current version of every record in some of the raw extracts."""
    return {name: settle(read_source(spark, tables_dir, name), RAW_KEYS[name]) for name in names}


def quarantined(name: str, rows: DataFrame) -> DataFrame:
    """Incomplete rows as JSON, nulls included, with the name of their table."""
    as_json = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    return rows.where(is_incomplete(rows)).select(F.lit(name).alias("table_name"), as_json.alias("row"))


def rebuild_from_redeliveries(spark: SparkSession, tables_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Settle the extracts in ``tables_dir``, then build and check every model over the settled tables.

    Settled tables are stored in the layer ``settled`` and incomplete rows as
    ``quarantined_rows`` in the audit layer.  Checks on raw tables look at the
    delivery as it came and only warn.  Returns one row per model and check,
    with the rows of each model that was built, stored as ``rebuild_results``.
    """
    store = store or default_store(spark)
    delivered = {name: read_source(spark, tables_dir, name) for name in RAW_TABLES}
    store.publish_table(union_all([quarantined(name, rows) for name, rows in delivered.items()]), "quarantined_rows", "audit")
    for name, rows in delivered.items():
        store.publish_table(settle(rows, RAW_KEYS[name]), name, SETTLED)
    checks = tuple(replace(c, on_failure="warn") if c.table in RAW_TABLES else c for c in MODEL_CHECKS)
    results = refresh_models(store, checks, source_layer=SETTLED, delivered=delivered)
    counted = results.join(store.read("refresh_runs", "audit").select("node_name", "row_count"), "node_name", "left")
    version = store.publish_table(counted.select(*results.columns, "row_count"), "rebuild_results", "audit")
    return store.read_version("rebuild_results", "audit", version)
