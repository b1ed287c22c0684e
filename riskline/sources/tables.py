"""Declared schemas of the landing tables and readers that enforce them.

Every table is one Parquet file (or folder) named after the table inside a
tables folder. Reading with the declared schema keeps column pruning and filter
pushdown at the scan and fails fast on a drifted file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskline.sources import fs

D14_2 = T.DecimalType(14, 2)
D12_2 = T.DecimalType(12, 2)
D8_6 = T.DecimalType(8, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "borrowers": _schema(
        ("client_id", T.LongType()), ("first_seen_at", T.TimestampNTZType()),
        ("region", T.StringType()), ("segment", T.StringType())),
    "loan_applications": _schema(
        ("application_id", T.LongType()), ("client_id", T.LongType()),
        ("applied_at", T.TimestampNTZType()), ("amount", D14_2), ("term_months", T.IntegerType()),
        ("purpose", T.StringType()), ("income", D14_2), ("employment_status", T.StringType()),
        ("age", T.IntegerType()), ("credit_history_months", T.IntegerType()),
        ("num_open_loans", T.IntegerType()), ("has_default_12m", T.BooleanType())),
    "account_txns": _schema(
        ("txn_id", T.LongType()), ("client_id", T.LongType()), ("txn_ts", T.TimestampNTZType()),
        ("amount", D12_2), ("direction", T.StringType()), ("category", T.StringType()),
        ("details", T.StringType())),
    "decision_log": _schema(
        ("decision_id", T.LongType()), ("application_id", T.LongType()),
        ("model_version", T.StringType()), ("score", D8_6), ("decision", T.StringType()),
        ("challenger_score", D8_6), ("decided_at", T.TimestampNTZType())),
    "score_payloads": _schema(
        ("payload_id", T.LongType()), ("received_at", T.TimestampType()),
        ("application_id", T.LongType()), ("body", T.StringType())),
    "offer_trial": _schema(
        ("application_id", T.LongType()), ("assigned_at", T.TimestampNTZType()),
        ("treatment", T.IntegerType()), ("converted", T.IntegerType())),
    "api_requests": _schema(
        ("request_id", T.LongType()), ("ts", T.TimestampType()), ("instance", T.StringType()),
        ("handler", T.StringType()), ("method", T.StringType()), ("status", T.IntegerType()),
        ("latency_s", T.DoubleType())),
    "health_probes": _schema(
        ("target", T.StringType()), ("probed_at", T.TimestampType()), ("up", T.IntegerType())),
    "alert_webhooks": _schema(
        ("received_at", T.TimestampType()), ("body", T.StringType())),
    "model_versions": _schema(
        ("model_name", T.StringType()), ("version", T.IntegerType()), ("alias", T.StringType()),
        ("threshold", T.DoubleType()), ("test_auc", T.DoubleType()), ("family", T.StringType()),
        ("run_id", T.StringType()), ("registered_at", T.TimestampNTZType())),
    "monitoring_log": _schema(
        ("event_id", T.LongType()), ("batch_name", T.StringType()), ("report_type", T.StringType()),
        ("drift_detected", T.BooleanType()), ("metrics", T.StringType()),
        ("created_at", T.TimestampNTZType())),
}

# Column whose value identifies a row; copies of a row share it (and are identical).
ROW_KEYS = {
    "borrowers": "client_id",
    "loan_applications": "application_id",
    "account_txns": "txn_id",
    "decision_log": "decision_id",
    "score_payloads": "payload_id",
    "offer_trial": "application_id",
    "api_requests": "request_id",
    "monitoring_log": "event_id",
}


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Location of a table: ``<tables_dir>/<name>.parquet`` (file or folder), else a ``<name>`` folder."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    if fs.exists(spark, candidate):
        return candidate
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, tables_dir, name))


def distinct_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Drop identical copies, keeping one.

    Planned as a hash aggregate over the row's columns (map-side partial
    de-duplication, then one shuffle). ``key`` is accepted for callers that
    know the identifying column; rows equal in it are identical copies, so the
    whole-row distinct gives the same rows.
    """
    return df.distinct()


def applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan applications with identical copies counted once."""
    return distinct_rows(read_table(spark, tables_dir, "loan_applications"), "application_id")


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account transactions with identical copies counted once."""
    return distinct_rows(read_table(spark, tables_dir, "account_txns"), "txn_id")


def raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account transactions as landed (copies included), for jobs that de-duplicate after projecting."""
    return read_table(spark, tables_dir, "account_txns")


def borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "borrowers")


def decision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "decision_log")


def register_views(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> list[str]:
    """Register each landing table as a temporary view named after it; returns the names."""
    names = names or list(SCHEMAS)
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return names


def sql_query(spark: SparkSession, tables_dir: str, sql: str, params: dict | None = None) -> DataFrame:
    """Run SQL over the landing tables with named ``:param`` markers bound to ``params``.

    Values are bound as literals by Spark (never spliced into the text), and the
    query is planned by Catalyst like any DataFrame job.
    """
    register_views(spark, tables_dir)
    return spark.sql(sql, args=params or {})
