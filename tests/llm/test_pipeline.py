"""Stages of the corpus pipeline on odd rows, an empty table and the whole documents table. Secrets are made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline
from riskline.llm import jobs

LONG = " ".join(f"w{i}" for i in range(60))
ROWS = [
    (1, LONG, "en", "a", 1), (2, LONG + " more", "en", "a", 1), (None, "no id, one text", "en", "a", 1), (None, "no id, another text", "en", "a", 1),
    (3, "first text of the id", "en", "a", 1), (3, "second text of the id", "en", "a", 1), (4, None, None, None, None), (5, "", "en", "a", 0),
    (6, "same row", "en", "a", 1), (6, "same row", "en", "a", 1), (7, "here password = abcdefghijklmnop1 ends", "en", "a", 1)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame([(1, "quick brown"), (2, LONG)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def found(df):
    return sorted((r.doc_id or 0, r.text or "") for r in df.collect())


def rows(*dropped):
    return sorted((r[0] or 0, r[1] or "") for i, r in enumerate(ROWS) if i not in dropped)


def test_quality_keeps_all_without_labels(spark, docs, folder):
    assert found(corpus_pipeline.keep_good_quality(spark, docs, folder)) == rows()


def test_one_of_each_group_stays(spark, docs, folder):
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert found(kept) in (rows(0, 8), rows(1, 8)) and kept.columns == docs.columns


def test_leaks_go_with_or_without_an_id(spark, docs, folder):
    more = docs.union(spark.createDataFrame([(None, "the Quick, brown fox", "en", "a", 1), (8, "brown quick", "en", "a", 1)], SCHEMA))
    assert found(corpus_pipeline.drop_benchmark_leaks(spark, more, folder)) == sorted([*rows(0, 1), (8, "brown quick")])


def test_secrets_are_marked(spark, docs, folder):
    clean = {r.text: r for r in corpus_pipeline.redact_secrets(spark, docs, folder).collect()}
    assert len(clean) == 10 and clean["here [secret] ends"].n_chars == 18


def test_every_stage_takes_an_empty_table(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_all_stages(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001)
    n_docs = jobs.read(spark, sf001, "documents").count()
    assert 0.4 * n_docs < pieces.select("doc_id").distinct().count() < n_docs
