"""The corpus jobs: each reads its table from a folder and returns the whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm import (
    decontamination, importance, lexical_search, license_scan, near_duplicates, neighbours, packing, personal_data,
    quality, secret_scan, token_count, warc,
)

QUERY_STEP = 50


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate group, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(read(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of each document."""
    return license_scan.license_summary(license_scan.license_notices(read(spark, tables_dir, "documents")))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    path = tokenizer or tokenizer_file("byte_bpe_50k.tiktoken")
    return packing.piece_digests(packing.packed_sequences(read(spark, tables_dir, "documents"), path))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = secret_scan.secret_spans(read(spark, tables_dir, "documents"))
    count = lambda kind: F.expr(f"CAST(size(filter(base_spans, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}")
    listed = lambda spans: F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.contained_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    pages = read(spark, tables_dir, "pages")
    archives = warc.write_archives(pages, warc.archive_folder(pages))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every vector whose id is divisible by 50."""
    vectors = read(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is reserved for evaluation: a third of all, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learned from labelled ones that are not held out."""
    labels = read(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scores = quality.quality_scores(read(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of each document under a unigram vocabulary."""
    return token_count.token_counts(
        read(spark, tables_dir, "documents"), vocabulary or tokenizer_file("piece_bpe_32k.model"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the spans of the base kinds, and all spans."""
    return personal_data.personal_data_summary(personal_data.personal_data(read(spark, tables_dir, "documents")))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents of at least 20 words, drawn towards the words of the benchmark, with all weights."""
    return importance.importance_resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.ranked_search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
