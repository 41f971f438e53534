"""From a folder of documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, tables_dir)``
and returns the documents that go on, with the columns of ``documents``; the
last returns the pieces of the sequences.  ``run`` applies them, writing every
result as Parquet before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import mixing, packing, personal_data, quality, simhash
from shoplake.llm.jobs import PACKING_END_ID, vocabulary_file
from shoplake.llm.tables import durable


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that fail the quality rules, or whose source fails them as a whole."""
    return quality.judge(quality.measured(docs), "source").where("kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A row for each time the mix takes a document."""
    return mixing.take_mix(docs, mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs, vocabulary_file(), PACKING_END_ID)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = durable(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
