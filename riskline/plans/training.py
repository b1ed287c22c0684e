"""Training jobs: rows and splits, preprocessing, folds, model fits, calibration and importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators import training as tr
from riskline.plans.features import credit_features
from riskline.session import materialize


def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled feature rows with target and split (all feature columns kept)."""
    return tr.training_rows(credit_features(spark, tables_dir))


def materialized_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows computed once and checkpointed, for jobs that read them several times."""
    return materialize(labelled_rows(spark, tables_dir))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled feature rows with a 0/1 target and a time-based split."""
    return labelled_rows(spark, tables_dir).select("application_id", "applied_at", "split", "target")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.split_summary(labelled_rows(spark, tables_dir))


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialized_rows(spark, tables_dir).filter(F.col("split") == "train")


def prepare_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, mean and scale of each numeric input, fitted on the training split only."""
    return tr.fit_numeric_prep(_train(spark, tables_dir))


def prepare_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level list and mode of each text input, fitted on the training split only."""
    return tr.fit_categorical_prep(_train(spark, tables_dir))


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.stratified_folds(_train(spark, tables_dir))


def _fit_and_score(spark: SparkSession, tables_dir: str, family: str, params: dict | None = None) -> DataFrame:
    rows = materialized_rows(spark, tables_dir)
    model = tr.fit_classifier(rows.filter(F.col("split") == "train"), family, params)
    test = rows.filter(F.col("split") == "test")
    return tr.raw_scores(model, test).select("application_id", F.col("raw_score").alias("p_default"))


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-balanced logistic model (C = 0.5) fitted on train; test-split probabilities."""
    return _fit_and_score(spark, tables_dir, "logistic")


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-balanced random forest (300 trees, depth 12, 50 rows per leaf); test-split probabilities."""
    return _fit_and_score(spark, tables_dir, "random_forest")


def fit_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees (500 rounds, depth 5, rate 0.05); test-split probabilities."""
    return _fit_and_score(spark, tables_dir, "boosted_trees")


def fit_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isotonic calibration of the logistic model on validation; calibrated validation and test scores."""
    rows = materialized_rows(spark, tables_dir)
    classifier = tr.fit_classifier(rows.filter(F.col("split") == "train"), "logistic")
    calibrated = tr.fit_calibrated(classifier, rows.filter(F.col("split") == "validation"))
    held = rows.filter(F.col("split").isin("validation", "test"))
    return tr.calibrated_scores(calibrated, held).select(
        "application_id", "split", "raw_score", F.col("p_default").alias("calibrated"))


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the logistic model would have held up, trained anew for each quarter on the labels known by then."""
    return tr.walk_forward(labelled_rows(spark, tables_dir))
