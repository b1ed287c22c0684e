"""Schemas for the JSON payloads, so each is parsed once with ``from_json``."""

from __future__ import annotations

from pyspark.sql import types as T

# Transaction payload: only the fields the jobs use.
DETAILS = T.StructType([
    T.StructField("merchant", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("mcc", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("geo", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ])),
])

SCORE_SUMMARY = T.StructType([
    T.StructField(n, T.DoubleType())
    for n in ["count", "mean", "std", "min", "10%", "50%", "90%", "max"]
])

# Drift report metrics; top_drifted is stored as [name, value] pairs.
DRIFT_METRICS = T.StructType([
    T.StructField("drifted_columns", T.LongType()),
    T.StructField("total_columns", T.LongType()),
    T.StructField("share_drifted", T.DoubleType()),
    T.StructField("dataset_drift", T.BooleanType()),
    T.StructField("top_drifted", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("score", SCORE_SUMMARY),
])

# Quality report metrics; shares parsed as exact decimals so they round exactly.
QUALITY_METRICS = T.StructType(
    [T.StructField("n_rows", T.LongType())]
    + [T.StructField(f"missing_{c}", T.DecimalType(38, 18)) for c in [
        "income", "amount", "age", "employment_status", "purpose",
        "credit_history_months", "num_open_loans"]]
)

ALERT_BODY = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
])
