"""Declarative data checks, source freshness and table profiles.

A check returns the offending rows or values as a DataFrame; ``run_checks``
turns a list of declarations into one result row per check.  NOT NULL checks
on the same table are fused into one aggregate pass; each UNIQUE check is a
``groupBy`` on its column whose partial aggregation collapses repeated
values map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.time import seconds_between, utc_literal
from shoplake.operators.reports import union_all
from shoplake.sources.declarations import FRESHNESS_RULES, CheckSpec, FreshnessRule

CHECK_RESULT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, status string"

# Default time at which freshness is checked (UTC).
DEFAULT_AS_OF = "2026-07-01 00:00:00"


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """``(value, n_records)`` for each non-null value occurring on two or more rows."""
    return (
        df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """``(value, n_records)`` for each distinct non-null value outside ``values`` (exact compare)."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_records"))
    )


def _result(table: str, column: str, check: str, failures: F.Column) -> list[F.Column]:
    return [
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"), failures.cast("bigint").alias("failures"),
    ]


def run_checks(tables: dict[str, DataFrame], checks: Iterable[CheckSpec]) -> DataFrame:
    """One row per check: table, column, check, failure count and pass, fail or warn.

    ``failures`` is the number of rows the check returns: duplicated values,
    NULL rows or distinct unexpected values.  Every check runs regardless of
    the others.  All UNIQUE checks share one shuffle: the checked columns of
    every table are unioned as ``(table, column, value)`` and counted by one
    ``groupBy``, which also yields those columns' NULL counts.  Per table, one
    aggregate pass answers the remaining NOT NULL and accepted-values checks.
    """
    checks = list(checks)
    frames = []
    unique = list(dict.fromkeys((c.table, c.column) for c in checks if c.check == "unique"))
    if unique:
        values = union_all([
            tables[t].select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                             F.col(c).cast("string").alias("v"))
            for t, c in unique
        ])
        per_value = values.groupBy("table_name", "column_name", "v").agg(F.count(F.lit(1)).alias("n"))
        found = per_value.groupBy("table_name", "column_name").agg(
            F.count_if(F.col("v").isNotNull() & (F.col("n") > 1)).alias("dups"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        )
        keyed = set(unique)
        null_on_key = {(c.table, c.column) for c in checks if c.check == "not_null"} & keyed
        frames.append(found.select(
            "table_name", "column_name", F.lit("unique").alias("check_name"),
            F.col("dups").cast("bigint").alias("failures")))
        frames.append(found.where(F.struct("table_name", "column_name").isin(
            *[F.struct(F.lit(t), F.lit(c)) for t, c in null_on_key]) if null_on_key else F.lit(False))
            .select("table_name", "column_name", F.lit("not_null").alias("check_name"),
                    F.col("nulls").cast("bigint").alias("failures")))
    else:
        keyed = set()
    for table in dict.fromkeys(c.table for c in checks):
        df = tables[table]
        rest = [c for c in checks if c.table == table and (
            c.check == "accepted_values" or (c.check == "not_null" and (table, c.column) not in keyed))]
        if not rest:
            continue
        aggs = []
        for i, c in enumerate(rest):
            col = F.col(c.column)
            if c.check == "not_null":
                aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
            else:
                outside = col.isNotNull() & ~col.isin(*c.values)
                aggs.append(F.count_distinct(F.when(outside, col)).alias(f"n{i}"))
        counts = df.agg(*aggs)
        for i, c in enumerate(rest):
            frames.append(counts.select(*_result(table, c.column, c.check, F.col(f"n{i}"))))
    counted = union_all(frames)
    # An empty table yields no counts: its checks find no failure and still get their row.
    listed = counted.sparkSession.createDataFrame(
        list({(c.table, c.column, c.check): (c.table, c.column, c.check, c.on_failure) for c in checks}.values()),
        "table_name string, column_name string, check_name string, on_failure string")
    out = listed.join(counted, ["table_name", "column_name", "check_name"], "left").withColumn(
        "failures", F.coalesce("failures", F.lit(0)).cast("bigint"))
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise(F.col("on_failure"))).drop("on_failure")


def source_freshness(
    tables: dict[str, DataFrame],
    rules: Iterable[FreshnessRule] = FRESHNESS_RULES,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Per declared source: newest loaded-at value, its age at ``as_of`` and pass/warn/error.

    ``error`` when the age is strictly above the error limit or the table has
    no non-null value, ``warn`` when above the warn limit, else ``pass``.
    """
    now = utc_literal(as_of)
    frames = []
    for rule in rules:
        latest = tables[rule.source].agg(F.max(rule.loaded_at).alias("max_loaded_at"))
        age = seconds_between(now, F.col("max_loaded_at"))
        frames.append(latest.select(
            F.lit(rule.source).alias("source_name"),
            "max_loaded_at",
            now.alias("snapshotted_at"),
            age.alias("age_seconds"),
            F.when(F.col("max_loaded_at").isNull() | (age > rule.error_days * 86400), "error")
            .when(age > rule.warn_days * 86400, "warn")
            .otherwise("pass").alias("status"),
        ))
    return union_all(frames)


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Columns of each table with position and type, plus its row count and stored size.

    Row count and size come from one pass per table over Spark's per-file
    metadata (no data columns are read); tables without files get a NULL size.
    """
    column_rows = [
        (name, f.name, i + 1, f.dataType.simpleString())
        for name, df in tables.items() for i, f in enumerate(df.schema.fields)
    ]
    columns = spark.createDataFrame(
        column_rows, "table_name string, column_name string, ordinal int, data_type string")
    stats = []
    for name, df in tables.items():
        if df.inputFiles():
            files = df.select(F.col("_metadata.file_path").alias("p"),
                              F.col("_metadata.file_size").alias("s"))
            per_file = files.groupBy("p", "s").agg(F.count(F.lit(1)).alias("n"))
            stats.append(per_file.agg(
                F.sum("n").cast("bigint").alias("row_count"),
                F.sum("s").cast("bigint").alias("size_bytes"),
            ).select(F.lit(name).alias("table_name"), "row_count", "size_bytes"))
        else:
            stats.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(None).cast("bigint").alias("size_bytes")))
    return columns.join(union_all(stats), "table_name", "left").select(
        "table_name", "column_name", "ordinal", "data_type",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "size_bytes",
    )
