"""Scoring: the fallback rule, the application scorecard, raw payloads and decisions.

Scores are column expressions (or an MLlib ``transform``) inside one lazy plan,
so scoring a table is a map-only stage over the feature rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.contract import (
    APPROVAL_THRESHOLD, FALLBACK_VERSION, MODEL_INPUTS,
)
from riskline.functions.expressions import decide, rule_score, scorecard


def fallback_scoring(features: DataFrame, threshold: float = APPROVAL_THRESHOLD) -> DataFrame:
    """Score feature rows with the documented fallback rule and decide."""
    score = rule_score(F.col("util_income_30d"), F.col("night_share_90d"), F.col("num_open_loans"))
    return features.select(
        "application_id", score.alias("score"), F.lit(float(threshold)).alias("threshold"),
        F.lit(FALLBACK_VERSION).alias("model_version"),
        decide(score, threshold).alias("decision"),
        F.lit(None).cast("double").alias("challenger_score"))


def scorecard_scores(apps: DataFrame, threshold: float = APPROVAL_THRESHOLD) -> DataFrame:
    """Application-only scorecard for every application, with its approval cut-off."""
    s = scorecard(F.col("amount"), F.col("income"), F.col("term_months"), F.col("employment_status"),
                  F.col("purpose"), F.col("num_open_loans"), F.col("credit_history_months"), F.col("age"))
    return apps.select("application_id", s.alias("score")).withColumn(
        "approved", F.col("score") <= F.lit(float(threshold)))


def validate_payloads(payloads: DataFrame, contract: list[str] = MODEL_INPUTS) -> DataFrame:
    """Check raw JSON bodies against the feature contract; list the missing keys in contract order."""
    keys = F.json_object_keys(F.col("body"))
    expected = F.array(*[F.lit(k) for k in contract])
    missing = F.filter(expected, lambda k: ~F.array_contains(keys, k))
    return payloads.select(
        "payload_id", "application_id", keys.isNotNull().alias("parse_ok"),
        F.when(keys.isNotNull(), missing).alias("missing_keys")).withColumn(
        "valid", F.coalesce(F.col("parse_ok") & (F.size("missing_keys") == 0), F.lit(False)))


def _body_number(name: str):
    return F.get_json_object(F.col("body"), f"$.{name}").try_cast("double")


def score_payload_batch(payloads: DataFrame, threshold: float = APPROVAL_THRESHOLD) -> DataFrame:
    """Fallback-rule scores for valid payloads; those with an application id are to be logged."""
    keys = F.json_object_keys(F.col("body"))
    body = payloads.filter(F.size(F.array_except(F.array(*map(F.lit, MODEL_INPUTS)), keys)) == 0)
    score = rule_score(_body_number("util_income_30d"), _body_number("night_share_90d"),
                       _body_number("num_open_loans"))
    return body.select(
        "payload_id", "application_id", score.alias("score"), decide(score, threshold).alias("decision"),
        F.lit(FALLBACK_VERSION).alias("model_version"), F.col("application_id").isNotNull().alias("logged"))


def lookup_features(features: DataFrame, payloads: DataFrame) -> DataFrame:
    """Feature rows for every requested application id; unknown ids come back with known = false."""
    requests = payloads.filter(F.col("application_id").isNotNull()).select(
        "payload_id", F.col("application_id").alias("requested_id"))
    feats = features.withColumn("_known", F.lit(True))
    joined = requests.join(feats, requests["requested_id"] == feats["application_id"], "left")
    cols = [c for c in features.columns if c != "application_id"]
    return joined.select("payload_id", "requested_id",
                         F.coalesce(F.col("_known"), F.lit(False)).alias("known"), *cols)


def assign_arms(apps: DataFrame) -> DataFrame:
    """Stable arms from the id: 0-4 of 100 is A, 5-9 is B, the rest none."""
    r = F.pmod(F.col("application_id"), F.lit(100))
    arm = F.when(r < 5, "A").when(r < 10, "B").otherwise("none")
    return apps.select("application_id", arm.alias("arm"))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate scored batches by column name, keeping duplicates."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out
