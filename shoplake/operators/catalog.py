"""Catalog entries and links built from declarations, profiles, check results and freshness.

Every input is a DataFrame and so is every output: the catalog is data the
pipeline produces, exported as JSON Lines and merged into a stored catalog
snapshot by a keyed outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.session import small_partitions
from shoplake.sources.declarations import (
    COLUMN_DESCRIPTIONS,
    MODEL_CHECKS,
    MODEL_PARENTS,
    MODEL_TAGS,
    RAW_SCHEMAS,
    SYNTHETIC_COLUMNS,
    TABLE_DESCRIPTIONS,
)
from shoplake.sources.store import layer_database

DECLARATION_SCHEMA = (
    "entry_id string, kind string, name string, parent_id string, physical_table string, "
    "description string, tags array<string>, materialization string, check_table string, "
    "check_column string, check_name string"
)

ENTRY_SCHEMA = (
    "entry_id string, kind string, name string, parent_id string, physical_table string, "
    "description string, tags array<string>, materialization string, "
    "columns array<struct<name:string,data_type:string,ordinal:int,description:string,is_synthetic:boolean>>, "
    "row_count bigint, size_bytes bigint, check_status string, check_failures bigint, "
    "freshness_status string"
)

ENTRY_COLUMNS = (
    "entry_id", "kind", "name", "parent_id", "physical_table", "description", "tags",
    "materialization", "columns", "row_count", "size_bytes", "check_status", "check_failures",
    "freshness_status",
)

ASPECT_COLUMNS = ("description", "tags", "materialization", "columns", "row_count", "size_bytes",
                  "check_status", "check_failures", "freshness_status")


def entry_id(kind: str, name: str) -> str:
    return f"{kind}:{name}"


def declarations(spark: SparkSession, prefix: str = "ecommerce") -> DataFrame:
    """One row per declared source, model and check, from the pipeline's configuration."""
    rows = []
    for t in RAW_SCHEMAS:
        rows.append((entry_id("source", t), "source", t, None, f"{layer_database('raw', prefix)}.{t}",
                     TABLE_DESCRIPTIONS.get(t), ["raw"], "source", None, None, None))
    for m in MODEL_PARENTS:
        staged = m.startswith("stg_")
        layer = "staging" if staged else "marts"
        rows.append((entry_id("model", m), "model", m, None, f"{layer_database(layer, prefix)}.{m}",
                     TABLE_DESCRIPTIONS.get(m), list(MODEL_TAGS.get(m, ("staging",))),
                     "view" if staged else "table", None, None, None))
    for c in MODEL_CHECKS:
        parent_kind = "source" if c.table in RAW_SCHEMAS else "model"
        rows.append((entry_id("check", c.node_name), "check", c.node_name,
                     entry_id(parent_kind, c.table), None,
                     f"{c.check} check on {c.table}.{c.column}", ["data_quality"], "test",
                     c.table, c.column, c.check))
    return spark.createDataFrame(rows, DECLARATION_SCHEMA)


def model_columns(spark: SparkSession, schemas: dict[str, object]) -> DataFrame:
    """Each column of the given StructTypes with its type, what it holds and whether its values are invented."""
    rows = [
        (name, f.name, i + 1, f.dataType.simpleString(),
         f.metadata.get("description") if name in RAW_SCHEMAS else COLUMN_DESCRIPTIONS.get(f.name),
         f.name in SYNTHETIC_COLUMNS)
        for name, schema in schemas.items() for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string, "
                                       "description string, is_synthetic boolean")


def catalog_entries(
    declared: DataFrame, columns: DataFrame, profile: DataFrame,
    checks: DataFrame, freshness: DataFrame,
) -> DataFrame:
    """One searchable entry per source, model and check, with schema, outcomes and freshness."""
    cols = columns.groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("ordinal"), F.col("column_name").alias("name"), F.col("data_type"),
            F.col("description"), F.col("is_synthetic")))).alias("_cols"))
    cols = cols.select("table_name", F.transform("_cols", lambda s: F.struct(
        s["name"].alias("name"), s["data_type"].alias("data_type"),
        s["ordinal"].alias("ordinal"), s["description"].alias("description"),
        s["is_synthetic"].alias("is_synthetic"))).alias("columns"))
    sizes = profile.groupBy("table_name").agg(
        F.max("row_count").alias("row_count"), F.max("size_bytes").alias("size_bytes"))
    fresh = freshness.select(F.col("source_name").alias("table_name"),
                             F.col("status").alias("freshness_status"))
    outcome = checks.select(
        F.col("table_name").alias("check_table"), F.col("column_name").alias("check_column"),
        "check_name", F.col("status").alias("check_status"), F.col("failures").alias("check_failures"))
    entries = (
        declared
        .join(cols, declared["name"] == cols["table_name"], "left").drop("table_name")
        .join(sizes, declared["name"] == sizes["table_name"], "left").drop("table_name")
        .join(fresh, declared["name"] == fresh["table_name"], "left").drop("table_name")
        .join(outcome, ["check_table", "check_column", "check_name"], "left")
    )
    return entries.select(*ENTRY_COLUMNS)


def catalog_links(entries: DataFrame) -> DataFrame:
    """Each check to the entry it checks, and each source or model to its physical table."""
    checks = entries.where((F.col("kind") == "check") & F.col("parent_id").isNotNull()).select(
        F.col("entry_id").alias("from_id"), F.col("parent_id").alias("to_id"),
        F.lit("checks").alias("link_type"))
    stored = entries.where(F.col("physical_table").isNotNull()).select(
        F.col("entry_id").alias("from_id"),
        F.concat(F.lit("table:"), F.col("physical_table")).alias("to_id"),
        F.lit("stored_as").alias("link_type"))
    return checks.unionByName(stored)


def validate_entries(entries: DataFrame) -> DataFrame:
    """One row: how many entries there are and how many break the entry rules.

    An entry needs an id, a known kind and a name; a check needs a parent;
    ids must be unique.
    """
    bad = (F.col("entry_id").isNull() | F.col("name").isNull()
           | ~F.col("kind").isin("source", "model", "check")
           | ((F.col("kind") == "check") & F.col("parent_id").isNull()))
    per_id = entries.groupBy("entry_id").agg(F.count(F.lit(1)).alias("n"), F.max(bad.cast("int")).alias("b"))
    return per_id.agg(
        F.sum("n").cast("bigint").alias("entries"),
        F.sum(F.when((F.col("b") == 1) | (F.col("n") > 1), F.col("n")).otherwise(0))
        .cast("bigint").alias("invalid_entries"),
    ).select(F.coalesce("entries", F.lit(0)).alias("entries"),
             F.coalesce("invalid_entries", F.lit(0)).alias("invalid_entries"))


def export_catalog(entries: DataFrame, path: str) -> DataFrame:
    """Write entries as JSON Lines to a new folder, read them back under the entry schema, validate.

    Reading back with ``FAILFAST`` proves every written line parses under the
    schema.  Returns one row: path, entries, invalid entries and ``ok`` or
    ``invalid``.
    """
    with small_partitions(entries.sparkSession):
        entries.select(*ENTRY_COLUMNS).write.mode("errorifexists").json(path)
    back = entries.sparkSession.read.schema(ENTRY_SCHEMA).option("mode", "FAILFAST").json(path)
    check = validate_entries(back)
    return check.select(
        F.lit(path).alias("path"), "entries", "invalid_entries",
        F.when(F.col("invalid_entries") == 0, "ok").otherwise("invalid").alias("status"))


def sync_catalog(existing: DataFrame, observed: DataFrame, aspects_only: bool = False) -> DataFrame:
    """Merge observed entries into the catalog by ``entry_id``.

    Full sync: the result is exactly the observed entries (absent ones are
    pruned).  Aspects-only: known entries take the observed aspects, entries
    not observed are kept as they are, and unknown observed entries are not
    added.  ``sync_action`` says what happened to each remaining entry.
    """
    e = existing.select(*[F.col(c).alias(f"e_{c}") for c in existing.columns])
    o = observed.select(*[F.col(c).alias(f"o_{c}") for c in observed.columns])
    joined = e.join(o, e["e_entry_id"] == o["o_entry_id"], "full_outer")
    in_e, in_o = F.col("e_entry_id").isNotNull(), F.col("o_entry_id").isNotNull()
    identity = ("entry_id", "kind", "name", "parent_id", "physical_table")
    if aspects_only:
        kept = joined.where(in_e)
        cols = [F.col(f"e_{c}").alias(c) for c in identity] + [
            F.when(in_o, F.col(f"o_{c}")).otherwise(F.col(f"e_{c}")).alias(c) for c in ASPECT_COLUMNS]
        action = F.when(in_o, "updated").otherwise("kept")
    else:
        kept = joined.where(in_o)
        cols = [F.col(f"o_{c}").alias(c) for c in identity + ASPECT_COLUMNS]
        action = F.when(in_e, "updated").otherwise("added")
    return kept.select(*cols, action.alias("sync_action"))


def sync_summary(existing: DataFrame, observed: DataFrame, aspects_only: bool = False) -> DataFrame:
    """Counts of added, updated, kept and pruned entries for a sync."""
    e = existing.select(F.col("entry_id").alias("id"), F.lit(True).alias("e"))
    o = observed.select(F.col("entry_id").alias("id"), F.lit(True).alias("o"))
    j = e.join(o, "id", "full_outer")
    both = F.col("e").isNotNull() & F.col("o").isNotNull()
    only_e = F.col("e").isNotNull() & F.col("o").isNull()
    only_o = F.col("e").isNull() & F.col("o").isNotNull()
    return j.agg(
        F.count_if(only_o & F.lit(not aspects_only)).alias("added"),
        F.count_if(both).alias("updated"),
        F.count_if(only_e & F.lit(aspects_only)).alias("kept"),
        F.count_if(only_e & F.lit(not aspects_only)).alias("pruned"),
        F.count_if(only_o & F.lit(aspects_only)).alias("ignored"),
    )
