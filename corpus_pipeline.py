"""A corpus from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it
kept. All but the last return the columns of ``documents``. Decisions hold for a row,
told by its doc_id and text, so that documents without an id or with a repeated one are judged
on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm import decontamination, jobs, near_duplicates, packing, quality, secret_scan
from riskline.llm.storage import small_or_shuffled, stored

ROW = "_row"


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    docs = _with_row(docs)
    labels = jobs.read(spark, tables_dir, "labels").join(docs.select("doc_id", ROW), "doc_id").select(
        F.col(ROW).alias("doc_id"), F.col("quality").alias("label"))
    return _without(docs, quality.quality_scores(_texts(docs), labels).where("predicted = 0"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one of rows with equal doc_id and text."""
    docs = _with_row(docs)
    groups = near_duplicates.near_duplicate_groups(_texts(docs))
    return _without(_one_of_each(docs), groups.where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    docs = _with_row(docs)
    return _without(docs, decontamination.contained_items(_texts(docs), jobs.read(spark, tables_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mark; ``n_chars`` follows."""
    return secret_scan.redacted_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.packed_sequences(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))


def _with_row(docs: DataFrame) -> DataFrame:
    """Add the key by which operators tell rows apart."""
    return docs.withColumn(ROW, F.xxhash64("doc_id", F.col("doc_id").isNull(), "text", F.col("text").isNull()))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def _one_of_each(docs: DataFrame) -> DataFrame:
    """One of the rows with equal keys. Only such rows are shuffled; the texts of all others stay where they are."""
    repeated = stored(docs.groupBy(ROW).count().where("count > 1").select(ROW), "repeated-rows")
    n = repeated.count()
    if not n:
        return docs
    keys = small_or_shuffled(repeated, n)
    return docs.join(keys, ROW, "left_anti").unionByName(docs.join(keys, ROW, "left_semi").dropDuplicates([ROW]))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents but for those whose key is in the ``doc_id`` of ``dropped``; no text is shuffled for a short list."""
    keys = stored(dropped.select(F.col("doc_id").alias(ROW)).distinct(), "dropped-rows")
    return docs.join(small_or_shuffled(keys), ROW, "left_anti").drop(ROW)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each one's result to the shared folder."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
