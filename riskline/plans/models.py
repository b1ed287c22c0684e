"""Composed model jobs: train and register, export reports, score by alias, batch scoring, monitoring.

Models are kept in a store under the shared folder, one for each folder of tables,
so that scoring jobs load what a training job registered.
The exported registry table lists versions and aliases but carries no model
artifacts, so when an alias names a version the store does not hold, the job
fits that version's family on the current training split (features, split and
calibration as in training) and saves it under that version before scoring.
"""

from __future__ import annotations

import json
import os
from zlib import crc32

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.contract import DEFAULT_STORED_THRESHOLD, FALLBACK_VERSION, MODEL_INPUTS, SCORING_FROM
from riskline.functions.expressions import decide
from riskline.operators import drift as dr
from riskline.operators import evaluation as ev
from riskline.operators import forecast as fc
from riskline.operators import quality
from riskline.operators import training as tr
from riskline.operators.features import credit_features, lookback_pairs, salting_plan
from riskline.operators.monitoring_log import retrain_signal
from riskline.operators.ordered import exact_quantiles
from riskline.operators.scoring import fallback_scoring
from riskline.plans import monitoring as mon
from riskline.plans.features import production_features
from riskline.plans.training import labelled_rows, materialized_rows
from riskline.session import materialize, shared_dir, work_dir
from riskline.sources import landing as ld
from riskline.sources import model_store as ms
from riskline.sources import tables as tb

MODEL_NAME = "credit_pd"
FAMILIES = ["logistic", "random_forest", "boosted_trees"]


def model_store(spark: SparkSession, tables_dir: str, registry: str = "models") -> str:
    """Where the models trained on a folder of tables are kept, for all later jobs on it.

    Jobs that act on the aliases of the exported registry alone keep their models
    in the store "exported", apart from what other training jobs registered.
    """
    return shared_dir(spark, registry, str(crc32(tables_dir.rstrip("/").encode())))


def select_champion(spark: SparkSession, tables_dir: str, params: dict | None = None) -> DataFrame:
    """Five-fold cross-validated AUC per family, preprocessing refitted per fold; the champion flagged."""
    rows = materialized_rows(spark, tables_dir)
    train = rows.filter(F.col("split") == "train")
    folds = tr.stratified_folds(train)
    fold_auc = materialize(tr.cross_validated_auc(train, folds, params or dict.fromkeys(FAMILIES)))
    return tr.select_champion(fold_auc, FAMILIES)


def _fit_calibrated(rows: DataFrame, family: str, params: dict | None):
    classifier = tr.fit_classifier(rows.filter(F.col("split") == "train"), family, params)
    return classifier, tr.fit_calibrated(classifier, rows.filter(F.col("split") == "validation"))


def test_metrics(scored: DataFrame, threshold: float) -> dict:
    """How well calibrated scores hold on the test split, and what approving up to ``threshold`` would cost."""
    auc = ev.roc_auc_gini(scored, "target", "p_default").first()
    summary = ev.business_summary(scored, "target", "p_default", "amount", threshold).first()
    return {
        "test_auc": auc["auc"], "test_gini": auc["gini"],
        "test_ks": ev.ks_statistic(scored, "target", "p_default").first()["ks"],
        "test_pr_auc": ev.average_precision(scored, "target", "p_default").first()["pr_auc"],
        "test_brier": ev.brier_score(scored, "target", "p_default").first()["brier"],
        "test_ece": ev.calibration_error(scored, "target", "p_default").first()["ece"],
        "approval_rate": summary["approval_rate"], "cost_per_applicant": summary["cost_per_applicant"],
    }


def train_and_register(spark: SparkSession, tables_dir: str, store: str, candidate: bool = False,
                       params: dict | None = None, registered_at: str = "2026-08-01 00:00:00",
                       run_id: str | None = None) -> dict:
    """Select a family by CV, refit, calibrate, choose the threshold on validation, evaluate on test, register."""
    params = params or dict.fromkeys(FAMILIES)
    rows = materialized_rows(spark, tables_dir)
    train = rows.filter(F.col("split") == "train")
    fold_auc = materialize(tr.cross_validated_auc(train, tr.stratified_folds(train), params))
    family = tr.select_champion(fold_auc, FAMILIES).filter("is_champion").first()["family"]
    _, calibrated = _fit_calibrated(rows, family, params.get(family))
    held = materialize(tr.calibrated_scores(calibrated, rows.filter(F.col("split").isin("validation", "test"))))
    validation, test = held.filter(F.col("split") == "validation"), held.filter(F.col("split") == "test")
    threshold = ev.optimal_threshold(validation, "target", "p_default").first()["threshold"]
    metrics = {"family": family, "threshold": threshold, **test_metrics(test, threshold)}
    exported = tb.read_table(spark, tables_dir, "model_versions")
    version = ms.register(spark, store, calibrated, MODEL_NAME, family, threshold, metrics["test_auc"],
                          "candidate" if candidate else "production", registered_at, exported=exported, run_id=run_id)
    metrics.update({"version": version, "alias": "candidate" if candidate else "production"})
    return {"metrics": metrics, "calibrated": calibrated, "held": held, "fold_auc": fold_auc}


def train_scorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, cross-validate, calibrate and register a model; one row of test metrics."""
    result = train_and_register(spark, tables_dir, model_store(spark, tables_dir))
    m = result["metrics"]
    return spark.createDataFrame([(MODEL_NAME, m["version"], m["alias"], m["family"], float(m["threshold"]),
                                   *[None if m[k] is None else float(m[k]) for k in
                                     ["test_auc", "test_gini", "test_ks", "test_pr_auc", "test_brier",
                                      "test_ece", "approval_rate", "cost_per_applicant"]])],
                                 "model_name string, version int, alias string, family string, threshold double, "
                                 "test_auc double, test_gini double, test_ks double, test_pr_auc double, "
                                 "test_brier double, test_ece double, approval_rate double, "
                                 "cost_per_applicant double")


def permutation_importance(spark: SparkSession, tables_dir: str, sample_rows: int = 10_000) -> DataFrame:
    """Mean AUC drop per shuffled raw input on the earliest test rows, uncalibrated logistic model, 3 repeats."""
    rows = materialized_rows(spark, tables_dir)
    classifier = tr.fit_classifier(rows.filter(F.col("split") == "train"), "logistic")
    sample = materialize(rows.filter(F.col("split") == "test").orderBy("applied_at", "application_id")
                         .limit(sample_rows))
    return tr.permutation_importance(classifier, sample, MODEL_INPUTS)


def export_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports on the production model: calibration, importance and forecast as CSV; threshold and metrics as JSON.

    The model is the stored one; only without any is one trained.
    """
    root = work_dir(spark, "reports")
    store = model_store(spark, tables_dir)
    named = _model_for_alias(spark, tables_dir, store, "production")
    if named is None:
        train_and_register(spark, tables_dir, store)
        named = _model_for_alias(spark, tables_dir, store, "production")
    model, version, threshold = named
    test = materialize(labelled_rows(spark, tables_dir).filter(F.col("split") == "test"))
    scored = materialize(tr.calibrated_scores(model, test))
    sample = materialize(test.orderBy("applied_at", "application_id").limit(10_000))
    tables = {
        "calibration": ev.calibration_curve(scored, "target", "p_default"),
        "importance": tr.permutation_importance(PipelineModel(stages=model.stages[:-1]), sample, MODEL_INPUTS),
        "forecast": fc.forecast_default_rate(fc.cohort_series(tb.applications(spark, tables_dir), []), 6),
    }
    listing = []
    for name, df in tables.items():
        path = os.path.join(root, f"{name}_csv")
        df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
        listing.append((name, "csv", path, spark.read.option("header", True).csv(path).count()))
    for name, payload in {"threshold": {"threshold": threshold, "version": version},
                          "metrics": test_metrics(scored, threshold)}.items():
        path = os.path.join(root, f"{name}_json")
        spark.createDataFrame([(json.dumps(payload, default=float),)], "value string").coalesce(1) \
            .write.mode("overwrite").text(path)
        listing.append((name, "json", path, 1))
    return spark.createDataFrame(listing, "report string, format string, path string, n_rows long")


def _model_for_alias(spark: SparkSession, tables_dir: str, store: str, alias: str, fitted: dict[str, PipelineModel] | None = None):
    """The calibrated model, version and threshold an alias names, fitting the version when it has no stored model.

    None if the alias names no version, or if the stored model is missing or damaged: scoring then goes on without it.
    ``fitted`` keeps the models fitted here by family, for a job that asks for several aliases: versions of one family get the same fit.
    """
    exported = tb.read_table(spark, tables_dir, "model_versions")
    named = ms.resolve(spark, store, MODEL_NAME, alias, exported)
    if named is None:
        return None
    if named["path"] is None:
        family, fitted = named["family"] if named["family"] in FAMILIES else "logistic", {} if fitted is None else fitted
        if family not in fitted:
            _, fitted[family] = _fit_calibrated(materialized_rows(spark, tables_dir), family, None)
        ms.register(spark, store, fitted[family], MODEL_NAME, family, named["threshold"], named["test_auc"], None,
                    "2026-08-01 00:00:00", version=named["version"], exported=exported)
        named = ms.resolve(spark, store, MODEL_NAME, alias, exported)
    model = ms.load_usable(spark, named["path"])
    if model is None:
        return None
    threshold = named["threshold"] if named["threshold"] is not None else DEFAULT_STORED_THRESHOLD
    return model, str(named["version"]), float(threshold)


def score_with_alias(features: DataFrame, model, version: str, threshold: float) -> DataFrame:
    """Score feature rows with a calibrated model; add version, threshold and decision."""
    scored = tr.calibrated_scores(model, features)
    return scored.withColumn("score", F.col("p_default")).withColumn("model_version", F.lit(version)).withColumn(
        "threshold", F.lit(threshold)).withColumn("decision", decide(F.col("score"), threshold))


def score_by_alias(spark: SparkSession, tables_dir: str, alias: str = "production") -> DataFrame:
    """Production applications scored with the version the alias names and its stored threshold."""
    store = model_store(spark, tables_dir)
    named = _model_for_alias(spark, tables_dir, store, alias)
    features = production_features(spark, tables_dir, SCORING_FROM)
    scored = fallback_scoring(features) if named is None else score_with_alias(features, *named)
    return scored.select(
        "application_id", "model_version", "score", "threshold", "decision")


def score_requests(features: DataFrame, champion, challenger) -> DataFrame:
    """Champion score and decision plus the candidate's shadow score, in one pass over the features.

    Without a usable champion the fallback rule scores; without a usable candidate only the shadow score is NULL.
    """
    shadow = F.lit(None).cast("double")
    if challenger is not None:
        features = tr.calibrated_scores(challenger[0], features).withColumnRenamed("p_default", "_shadow").drop("raw_score")
        shadow = F.col("_shadow")
    if champion is None:
        return fallback_scoring(features)
    return score_with_alias(features, *champion).withColumn("challenger_score", shadow).drop("_shadow")


def _features_of(spark: SparkSession, tables_dir: str, requested: DataFrame) -> DataFrame:
    """Features of the applications whose ids are in ``requested``, from their clients' transactions only."""
    apps = tb.applications(spark, tables_dir).join(requested.select("application_id"), "application_id", "left_semi")
    return credit_features(apps, tb.raw_transactions(spark, tables_dir), tb.borrowers(spark, tables_dir), only_their_clients=True)


def score_applications(spark: SparkSession, tables_dir: str, decided_at: str = "2026-08-01 00:00:00") -> DataFrame:
    """Score the application ids named in scoring requests, shadow-score, decide and append to the log."""
    store = model_store(spark, tables_dir)
    fitted: dict[str, PipelineModel] = {}
    champion = _model_for_alias(spark, tables_dir, store, "production", fitted)
    challenger = _model_for_alias(spark, tables_dir, store, "candidate", fitted)
    requested = tb.read_table(spark, tables_dir, "score_payloads").select("application_id").dropna().distinct()
    scored = score_requests(_features_of(spark, tables_dir, requested), champion, challenger)
    log_path = os.path.join(work_dir(spark, "decisions"), "decision_log")
    return ld.append_decisions(tb.decision_log(spark, tables_dir), scored, log_path, decided_at)


def rescore_fallback_decisions(spark: SparkSession, tables_dir: str, store: str | None = None,
                               decided_at: str = "2026-08-01 00:00:00") -> DataFrame:
    """Rescore the applications whose latest decision came from the fallback rule, after an outage.

    The production model of the registry scores them, or the rule again if that
    model is unusable. New decisions are appended to a decision log of their own run;
    the result shows old and new decision of each application.
    """
    log = tb.decision_log(spark, tables_dir)
    latest = log.groupBy("application_id").agg(
        F.max_by(F.struct("model_version", "score", "decision"), "decision_id").alias("old"))
    pending = materialize(latest.where(F.col("old.model_version") == FALLBACK_VERSION).select(
        "application_id", F.col("old.score").alias("old_score"), F.col("old.decision").alias("old_decision")))
    champion = _model_for_alias(spark, tables_dir, store or model_store(spark, tables_dir, "exported"), "production")
    scored = materialize(score_requests(_features_of(spark, tables_dir, pending), champion, None).select(
        "application_id", "model_version", "score", "decision", "challenger_score"))
    ld.append_decisions(log, scored, os.path.join(work_dir(spark, "decisions"), "decision_log"), decided_at)
    return pending.join(scored, "application_id").select(
        "application_id", "old_score", "old_decision", "model_version", "score", "decision",
        (F.col("decision") != F.col("old_decision")).alias("changed"))


def correct_redelivery_decisions(spark: SparkSession, tables_dir: str, store: str | None = None,
                                 decided_at: str = "2026-08-01 00:00:00", log_path: str | None = None) -> DataFrame:
    """Rescore decided applications whose features counted payments that had been delivered twice.

    Features are computed with and without the repeated payments, for the
    applications that have any in their look-back window. The model that rescores
    fallback decisions scores both; where the decision changes, the new one is
    appended to a decision log of this run.
    """
    log, txns, clients = tb.decision_log(spark, tables_dir), tb.raw_transactions(spark, tables_dir), tb.borrowers(spark, tables_dir)
    again = materialize(quality.redelivered_rows(txns, "txn_id", long_text="details").select("txn_id", "client_id", "txn_ts"))
    apps = tb.applications(spark, tables_dir).join(log.select("application_id"), "application_id", "left_semi")
    removed = materialize(lookback_pairs(apps, again, hot=salting_plan(again)).groupBy("application_id").agg(
        F.count("*").alias("n_removed")))
    apps = materialize(apps.join(removed, "application_id", "left_semi"))
    cleaned = txns.join(quality.short_list(again.select("txn_id")), "txn_id", "left_anti")
    before, after = (credit_features(apps, rows, clients, only_their_clients=True).select("application_id", F.struct("*").alias(side))
                     for side, rows in (("before", txns), ("after", cleaned)))
    distorted = materialize(before.join(after, "application_id").where("NOT before <=> after"))
    champion = _model_for_alias(spark, tables_dir, store or model_store(spark, tables_dir, "exported"), "production")
    old, new = (score_requests(distorted.select(f"{side}.*"), champion, None).select(
        "application_id", "model_version", F.col("score").alias(f"score_{side}"), F.col("decision").alias(f"decision_{side}"))
        for side in ("before", "after"))
    corrected = materialize(old.join(new.drop("model_version"), "application_id").join(removed, "application_id").select(
        "application_id", "n_removed", "model_version", "score_before", "score_after", "decision_before", "decision_after",
        (F.col("decision_before") != F.col("decision_after")).alias("changed")))
    ld.append_decisions(log, corrected.where("changed").select(
        "application_id", "model_version", F.col("score_after").alias("score"), F.col("decision_after").alias("decision"),
        F.lit(None).cast("double").alias("challenger_score")),
        log_path or os.path.join(work_dir(spark, "decisions"), "decision_log"), decided_at)
    return corrected


def retrain_on_drift(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Train a candidate model if the latest drift report warrants it; list all versions afterwards.

    The production alias stays where it is. Without the signal nothing is trained,
    and a report that led to a new version already does not lead to another when the job runs again.
    """
    store = store or model_store(spark, tables_dir, "exported")
    exported = tb.read_table(spark, tables_dir, "model_versions")
    aliases = {alias: ms.resolve(spark, store, MODEL_NAME, alias, exported) for alias in ("candidate", "production")}
    named = {alias: found["version"] for alias, found in aliases.items() if found}
    events, new = tb.read_table(spark, tables_dir, "monitoring_log"), None
    if retrain_signal(events).first()["retrain"]:
        report = events.where("report_type = 'data_drift'").agg(F.max("event_id")).first()[0]
        trained = ms.registry(spark, store).where(F.col("run_id") == f"drift-{report}").first()
        new = trained["version"] if trained else train_and_register(
            spark, tables_dir, store, candidate=True, run_id=f"drift-{report}")["metrics"]["version"]
        named["candidate"] = new
    alias = F.lit(None).cast("string")
    for name, version in sorted(named.items()):  # production last: it wins where both name one version
        alias = F.when(F.col("version") == version, name).otherwise(alias)
    # A version of the exported registry may have a second row for its stored model.
    versions = ms.registry(spark, store, exported).where(F.col("model_name") == MODEL_NAME).groupBy("version").agg(
        F.min_by(F.struct("family", "threshold", "test_auc"), F.col("path").isNotNull()).alias("row"))
    return versions.select("version", alias.alias("alias"), "row.*", F.coalesce(F.col("version") == F.lit(new), F.lit(False)).alias("is_new"))


def score_summary(scored: DataFrame) -> DataFrame:
    """Per ``batch_name`` a struct ``score``: count, mean, deviation, extremes and exact quantiles of the scores."""
    s = F.col("score")
    moments = scored.groupBy("batch_name").agg(
        F.count("*").cast("double").alias("count"), F.avg(s).alias("mean"), F.stddev_samp(s).alias("std"),
        F.min(s).alias("min"), F.max(s).alias("max"))
    counts = scored.where(s.isNotNull()).groupBy("batch_name", "score").agg(F.count("*").alias("cnt"))
    quantiles = exact_quantiles(counts, ["batch_name"], "score", "cnt", {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    return moments.join(quantiles, "batch_name", "left").select("batch_name", F.struct(
        "count", "mean", "std", "min", F.col("p10").alias("10%"), F.col("p50").alias("50%"), F.col("p90").alias("90%"),
        "max").alias("score"))


def monitor_batches(spark: SparkSession, tables_dir: str, created_at: str = "2026-08-01 00:00:00") -> DataFrame:
    """Score the baseline and each month with the production model; append drift and quality events."""
    store = model_store(spark, tables_dir)
    champion = _model_for_alias(spark, tables_dir, store, "production")
    monitored = mon.monitored_features(spark, tables_dir)
    if champion is None:
        scored = monitored.join(fallback_scoring(monitored).select("application_id", "score"), "application_id")
    else:
        scored = tr.calibrated_scores(champion[0], monitored).withColumn("score", F.col("p_default"))
    features = materialize(scored)
    columns = MODEL_INPUTS + ["score"]
    drift = dr.column_drift(features, mon.BASELINE_START, mon.BASELINE_END, mon.CURRENT_FROM, columns=columns)
    report = dr.drift_report(drift, "value", ascending=False)
    monthly = features.filter(F.col("applied_at") >= F.lit(mon.CURRENT_FROM).cast("timestamp_ntz")).withColumn(
        "batch_name", F.date_format("applied_at", "yyyy-MM"))
    drift_events = report.join(score_summary(monthly), "batch_name", "left").select(
        "batch_name", F.lit("data_drift").alias("report_type"), F.col("dataset_drift").alias("drift_detected"),
        F.to_json(F.struct("drifted_columns", "total_columns", "share_drifted", "dataset_drift",
                           F.transform("top_drifted", lambda p: F.array(p["name"], p["value"].cast("string")))
                           .alias("top_drifted"), "score")).alias("metrics"))
    quality = dr.missing_shares(features)
    quality_events = quality.select(
        "batch_name", F.lit("data_quality").alias("report_type"), F.lit(False).alias("drift_detected"),
        F.to_json(F.struct(*[c for c in quality.columns if c not in ("batch_name", "drift_detected")]))
        .alias("metrics"))
    events = drift_events.unionByName(quality_events)
    log_path = os.path.join(work_dir(spark, "monitoring"), "monitoring_log")
    return ld.append_monitoring_events(tb.read_table(spark, tables_dir, "monitoring_log"), events, log_path,
                                       created_at)


def stream_decisions(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Applications scored as they arrive on a stream, the production model resolved per micro-batch.

    ``root`` holds the stream's progress and decisions; given again, the stream goes on where it stopped.
    """
    from riskline.streaming import decisions as sd

    store = model_store(spark, tables_dir)
    return sd.stream_decisions(
        spark, tables_dir, root or work_dir(spark, "stream_decisions"), tb.raw_transactions(spark, tables_dir),
        tb.borrowers(spark, tables_dir), lambda: _model_for_alias(spark, tables_dir, store, "production"),
        lambda features, champion: score_requests(features, champion, None), files_per_trigger)
