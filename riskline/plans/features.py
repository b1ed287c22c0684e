"""Feature jobs over a folder of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators import features as feat
from riskline.sources import tables as tb


def credit_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-in-time credit features per eligible application."""
    return feat.credit_features(tb.applications(spark, tables_dir), tb.raw_transactions(spark, tables_dir),
                                tb.borrowers(spark, tables_dir))


def credit_features_integer_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature view with night and mobile shares as truncated integer quotients."""
    return feat.credit_features(tb.applications(spark, tables_dir), tb.raw_transactions(spark, tables_dir),
                                tb.borrowers(spark, tables_dir), integer_shares=True)


def parse_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of each transaction's JSON payload, one row per txn_id."""
    return feat.parse_details(tb.raw_transactions(spark, tables_dir))


def production_features(spark: SparkSession, tables_dir: str, since: str) -> DataFrame:
    """Feature rows of applications on/after ``since``.

    The time filter is applied to the applications before the feature join, so
    only the transactions of those clients' windows are joined.
    """
    apps = tb.applications(spark, tables_dir).filter(F.col("applied_at") >= F.lit(since).cast("timestamp_ntz"))
    return feat.credit_features(apps, tb.raw_transactions(spark, tables_dir), tb.borrowers(spark, tables_dir))


# Reference SQL (DuckDB dialect) of the payload fields; tests compare the job with it.
PARSE_DETAILS_SQL = """
SELECT DISTINCT txn_id,
  CASE WHEN json_type(details) = 'OBJECT' THEN json_extract_string(details, '$.merchant') END AS merchant,
  CASE WHEN json_type(details) = 'OBJECT' THEN json_extract_string(details, '$.channel') END AS channel,
  CASE WHEN json_type(details) = 'OBJECT' THEN TRY_CAST(json_extract(details, '$.mcc') AS INT) END AS mcc,
  CASE WHEN json_type(details) = 'OBJECT' THEN TRY_CAST(json_extract(details, '$.hour') AS INT) END AS hour,
  CASE WHEN json_type(details) = 'OBJECT' THEN json_extract_string(details, '$.geo.city') END AS city,
  CASE WHEN json_type(details) = 'OBJECT' THEN json_extract_string(details, '$.geo.country') END AS country
FROM account_txns
"""
