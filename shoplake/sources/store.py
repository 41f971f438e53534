"""Layered table store: raw, staging and mart layers as Spark databases over shared storage.

A layer is a database named ``<prefix>_<layer>``.  A stored table is a series
of immutable versions ``<root>/<db>/<table>/v=<version>``; a version becomes
current only when a one-row record is appended to ``<table>/_commits`` after
its data has been fully written (Spark's output commit protocol publishes
the data files at job commit, and ``_``-prefixed folders are invisible to
readers).  A reader therefore sees either the previous complete version or
the new complete version, never a partial write, and a run stopped at any
point leaves the previous version current.  The catalog entries are
re-registered from the commit logs, so a new session resumes where the last
one stopped.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.session import small_partitions
from shoplake.sources.declarations import (
    COLUMN_DESCRIPTIONS,
    DEFAULT_PREFIX,
    MART_MODELS,
    SYNTHETIC_COLUMNS,
    TABLE_DESCRIPTIONS,
)

COMMIT_SCHEMA = "version string, run_key string, committed_at string, reads array<string>"


def layer_database(layer: str | None, prefix: str = DEFAULT_PREFIX) -> str:
    """``<prefix>_<trimmed layer>``; with no layer, the default ``<prefix>_staging``."""
    if layer is None:
        return f"{prefix}_staging"
    return f"{prefix}_{layer.strip()}"


def _quote(path: str) -> str:
    return path.replace("'", "\\'")


def read_if_written(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """JSON lines of a log, or None if it was never written; any other trouble is raised."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def documented(mart: DataFrame) -> DataFrame:
    """``mart`` with a comment on each described column and a flag on synthetic ones, stored along with it."""
    return mart.select(*[
        F.col(c).alias(c, metadata={"comment": COLUMN_DESCRIPTIONS[c], "is_synthetic": c in SYNTHETIC_COLUMNS})
        if c in COLUMN_DESCRIPTIONS else F.col(c) for c in mart.columns])


def _layout(df: DataFrame) -> list[tuple]:
    return [(f.name, f.dataType, f.metadata.get("comment")) for f in df.schema.fields]


class LayerStore:
    """Publishes and reads versioned tables and views under one root folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    # Layers -----------------------------------------------------------------

    def database(self, layer: str | None) -> str:
        return layer_database(layer, self.prefix)

    def ensure_layer(self, layer: str | None) -> str:
        db = self.database(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{_quote(self.root)}/{db}'")
        return db

    def table_dir(self, layer: str | None, name: str) -> str:
        return f"{self.root}/{self.database(layer)}/{name}"

    # Tables -----------------------------------------------------------------

    def _register(self, db: str, name: str, location: str) -> None:
        qualified = f"`{db}`.`{name}`"
        exists = self.spark.catalog.tableExists(f"{db}.{name}")
        if exists and _layout(self.spark.table(qualified)) != _layout(self.spark.read.parquet(location)):
            self.spark.sql(f"DROP TABLE {qualified}")  # drops the entry; the files stay
            exists = False
        if exists:
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{_quote(location)}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{_quote(location)}'")

    def register_external(self, layer: str, name: str, location: str) -> str:
        """Expose existing Parquet data as ``<db>.<name>`` without copying it."""
        db = self.ensure_layer(layer)
        self._register(db, name, location)
        return f"{db}.{name}"

    def commits(self, layer: str | None, name: str) -> DataFrame | None:
        return read_if_written(self.spark, COMMIT_SCHEMA, f"{self.table_dir(layer, name)}/_commits")

    def last_commit(self, layer: str | None, name: str) -> Row | None:
        """The record of the newest committed version, or None."""
        log = self.commits(layer, name)
        if log is None:
            return None
        return log.orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()

    def current(self, layer: str | None, name: str) -> tuple[str, str | None] | None:
        """``(version, run_key)`` of the newest committed version, or None."""
        row = self.last_commit(layer, name)
        return (row.version, row.run_key) if row else None

    def version_path(self, layer: str | None, name: str, version: str) -> str:
        return f"{self.table_dir(layer, name)}/v={version}"

    def publish_table(
        self, df: DataFrame, name: str, layer: str | None = "marts",
        run_key: str | None = None, tags: tuple[str, ...] = (), partition_by: tuple[str, ...] = (),
        reads: list[str] | None = None,
    ) -> str:
        """Write ``df`` as a new version and make it current; returns the version id.

        Writing to a fresh folder means a failed or stopped write never
        touches the version readers see.  Marts are stored with their documentation.
        ``reads`` names the tables ``df`` was made from; it is kept with the version.
        """
        is_mart = layer == "marts" and name in MART_MODELS
        if is_mart:
            df = documented(df)
        db = self.ensure_layer(layer)
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        path = self.version_path(layer, name, version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with small_partitions(self.spark):
            writer.parquet(path)
        committed_at = dt.datetime.now(dt.timezone.utc).isoformat()
        record = self.spark.createDataFrame([(version, run_key, committed_at, reads)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.table_dir(layer, name)}/_commits")
        self._register(db, name, path)
        if is_mart:
            self.spark.sql(f"COMMENT ON TABLE `{db}`.`{name}` IS '{_quote(TABLE_DESCRIPTIONS[name])}'")
        if tags:
            self.spark.sql(
                f"ALTER TABLE `{db}`.`{name}` SET TBLPROPERTIES ('tags' = '{','.join(tags)}')"
            )
        return version

    def read_version(self, name: str, layer: str | None, version: str) -> DataFrame:
        """A known committed version, e.g. the one just published; skips reading the commit log."""
        return self.spark.read.parquet(self.version_path(layer, name, version))

    def read(self, name: str, layer: str | None = "marts") -> DataFrame:
        """The current version of a stored table, registering it in the catalog if needed."""
        cur = self.current(layer, name)
        if cur is None:
            raise LookupError(f"{self.database(layer)}.{name} has no committed version")
        path = self.version_path(layer, name, cur[0])
        db = self.ensure_layer(layer)
        self._register(db, name, path)
        return self.spark.read.parquet(path)

    # Views ------------------------------------------------------------------

    def publish_view(self, select_sql: str, name: str, layer: str | None = "staging") -> str:
        """Create or replace a persistent view; it stores no rows."""
        db = self.ensure_layer(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS {select_sql}")
        return f"{db}.{name}"
