"""Session settings the pipeline relies on, and where it may write.

On a cluster the session comes from the platform; these helpers only fill in
what is unset.  Written tables go under a shared folder named by the session
(``shoplake.warehouse.dir``, else ``<spark.checkpoint.dir>/shoplake``), never
a machine-local temporary directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
READ_SIZE = "spark.sql.files.maxPartitionBytes"

# Settings that matter for the marts at scale.  AQE re-plans joins from
# runtime sizes, coalesces small shuffle partitions and splits skewed ones.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    PARTITION_SIZE: "16m",
}

# Bytes of shuffled rows and of files that one task takes.
SMALL_PARTITIONS = {PARTITION_SIZE: SCALE_SETTINGS[PARTITION_SIZE], READ_SIZE: "16m"}


def build_session(
    app_name: str = "shoplake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the pipeline's settings; UI off for batch runs."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in SCALE_SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def small_partitions(spark: SparkSession) -> Iterator[None]:
    """Run what is written or trained in this block in small partitions; sizes that the session sets stay.

    Rows are compressed in files and shuffles: sorted, hashed and joined they
    take some 20 times as much memory, so Spark's usual 64 MB of shuffled rows
    or 128 MB of a file make one task hold over a GB.
    """
    unset = [name for name in SMALL_PARTITIONS if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, SMALL_PARTITIONS[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; required for written results."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir (or shoplake.warehouse.dir) to a folder shared by the cluster"
        )
    return str(path)


def warehouse_dir(spark: SparkSession) -> str:
    """Root of the layered table store."""
    explicit = spark.conf.get("shoplake.warehouse.dir", None)
    if explicit:
        return explicit
    return shared_dir(spark).rstrip("/") + "/shoplake"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the session's shared folder and return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def write_and_reread(df: DataFrame, label: str = "cut") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, survives lost executors, and
    unlike ``checkpoint()`` carries none of the old plan's constraints, which
    otherwise compound over many iterations.  Each call writes a new folder.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/shoplake-rounds/{label}-{uuid.uuid4().hex}"
    with small_partitions(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)
