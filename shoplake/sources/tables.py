"""Scans of the raw extracts under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.declarations import RAW_SCHEMAS, RAW_TABLES


def table_path(tables_dir: str, name: str, shop: str = "raw") -> str:
    """Location of a table stored as ``<dir>/<name>.parquet``.

    Several shops can share a folder: the extract ``raw_<x>`` of another shop
    is the file ``<shop>_<x>.parquet``.
    """
    if name in RAW_SCHEMAS:
        name = shop + name.removeprefix("raw")
    return os.path.join(tables_dir, f"{name}.parquet")


def read_source(spark: SparkSession, tables_dir: str, name: str, shop: str = "raw") -> DataFrame:
    """Full scan of a declared raw table under its fixed schema.

    Supplying the schema skips footer inference and lets Catalyst prune
    columns and push filters into the Parquet reader.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name, shop))


def read_table(spark: SparkSession, tables_dir: str, name: str, shop: str = "raw") -> DataFrame:
    """Full scan of any Parquet table in ``tables_dir`` with its stored schema."""
    return spark.read.parquet(table_path(tables_dir, name, shop))


def read_raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All five raw extracts, keyed by table name."""
    return {name: read_source(spark, tables_dir, name) for name in RAW_TABLES}
