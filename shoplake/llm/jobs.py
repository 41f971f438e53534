"""The training-data operators applied to a folder of tables, one function per job.

Each function takes ``(spark, tables_dir)``, reads ``documents`` (and what its
operator learns from), works on every row and every whole text, and returns a
compact report per document: numbers and checksums in place of texts.
Vocabulary files come from the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    centroids, language, mixing, packing, personal_data, quality, repeats, sampling, search, sentence_pieces, simhash,
    tables, token_store, toxicity,
)

VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
STORE_END_ID = 2
PACKING_END_ID = 1


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all token ids as ORC in a new folder, and report where each document lies in it."""
    path = tables.new_folder(spark, "token-store")
    token_store.write_token_store(read(spark, tables_dir, "documents"), path, vocabulary_file(), STORE_END_ID)
    return token_store.token_positions(token_store.read_token_store(spark, path))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the held-out third."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(documents, labels.where(~sampling.held_out()))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", sampling.held_out().alias("held_out"), "score", "predicted")


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a model that has not seen the held-out third."""
    documents = read(spark, tables_dir, "documents")
    model = language.fit_language(documents.select("doc_id", "text", "lang").where(~sampling.held_out()))
    found = language.predict_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", sampling.held_out().alias("held_out"), "lang_pred", "score")


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix to the default weights takes."""
    mixed = mixing.mix_sources(read(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "finish")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    found = repeats.remove_repeats(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most related to every twentieth one, by BM25 over its whole text."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return search.related_documents(documents, documents.where("doc_id % 20 = 0"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, positions, and a checksum of the positions of the main kinds."""
    main = ("email", "ip", "card", "phone")

    def listed(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda item: F.concat_ws(":", item["kind"], item["start"], item["end"])), ",")

    found = personal_data.find_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("items", lambda item: item["kind"].isin(*main))
    return found.select(
        "doc_id",
        *[F.size(F.filter("items", lambda item: item["kind"] == kind)).cast("long").alias(f"n_{kind}")
          for kind in main],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("items")).alias("spans"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept, taking each source as a host."""
    rows = quality.measured(read(spark, tables_dir, "documents").select("doc_id", "text", "source")).drop("text")
    return quality.judge(rows, "source").select("doc_id", *quality.MEASURES, "base_failed", "kept", "source", "failure_rate")


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(read(spark, tables_dir, "documents"), vocabulary_file(), PACKING_END_ID)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                         "sequence_id", "offset", "context_size", "step_group")


def sentence_pieces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of the SentencePiece ids of every document and of the text they decode to, and the bytes they cover."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = sentence_pieces.encode_pieces(read(spark, tables_dir, "documents"), model_file)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(sentence_pieces.decode_pieces("ids", model_file).cast("binary"), 256).alias("decoded_sha256"),
        F.array_max("ends").cast("long").alias("covered_bytes"))


def clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every complete vector after three rounds around 16 centroids."""
    found = centroids.cluster_vectors(read(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        centroids.centroid_sha256("centroid").alias("centroid_sha256"))
