"""Tables that outlive lost executors, and running totals over any number of rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.plans.session import shared_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, in the folder that the driver and all executors share."""
    return f"{shared_dir(spark).rstrip('/')}/shoplake-llm/{name}-{uuid.uuid4().hex}"


def durable(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back.

    Cuts the lineage, so a lost executor costs no more than its own tasks.
    The shuffle files behind ``df`` are freed as soon as the table is written.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, order_by: list[str], totals: dict[str, str], name: str) -> DataFrame:
    """``df`` with, for each entry ``new: column``, the sum of ``column`` over all rows before.

    Rows are dealt out by ranges of ``order_by`` (nulls first), summed per
    range, and numbered within their range, so no task sees more than one
    range.  Rows equal in ``order_by`` come in any order; end it with columns
    that tell rows apart.
    """
    parts = durable(df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()), name)
    every_range = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy("_range").agg(
        *[F.sum(column).alias(f"_{new}") for new, column in totals.items()]
    ).select("_range", *[F.coalesce(F.sum(f"_{new}").over(every_range), F.lit(0)).alias(f"_{new}") for new in totals])
    in_range = Window.partitionBy("_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: as many as the exchange had partitions, whatever the number of rows.
    return parts.join(F.broadcast(before), "_range").select(
        *df.columns,
        *[(F.col(f"_{new}") + F.coalesce(F.sum(column).over(in_range), F.lit(0))).alias(new)
          for new, column in totals.items()],
    )


def row_hash(*columns: str) -> Column:
    """A 64-bit hash that names a row by its values; rows equal in these columns share it."""
    return F.xxhash64(*columns).alias("row")


def apply_decisions(documents: DataFrame, columns: list[str], decisions: DataFrame) -> DataFrame:
    """The row of ``documents`` for each decision, with the decision's own columns.

    ``decisions`` has one line per ``row``, the ``row_hash`` of ``columns``, and
    says in ``rows`` how many documents share it.  Only those that do are
    gathered, to keep one of them.
    """
    keyed = documents.withColumn("_row", row_hash(*columns))
    found = keyed.join(decisions.withColumnsRenamed({"row": "_of", "rows": "_rows"}), F.col("_row") == F.col("_of"))
    kept = found.where("_rows = 1").unionByName(found.where("_rows > 1").dropDuplicates(["_row"]))
    return kept.drop("_row", "_of", "_rows")
