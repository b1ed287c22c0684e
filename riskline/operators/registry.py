"""Model registry lookups over the exported versions table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.contract import DEFAULT_STORED_THRESHOLD


def latest_model_version(versions: DataFrame) -> DataFrame:
    """Highest registered version per model name, whatever its alias."""
    return versions.groupBy("model_name").agg(F.max("version").alias("version"))


def alias_resolution(versions: DataFrame, default_threshold: float = DEFAULT_STORED_THRESHOLD) -> DataFrame:
    """Version named by each alias: the latest registration carrying it (ties: higher version)."""
    row = F.max_by(F.struct("version", "threshold", "test_auc"), F.struct("registered_at", "version"))
    picked = versions.filter(F.col("alias").isNotNull()).groupBy("model_name", "alias").agg(row.alias("_r"))
    return picked.select("model_name", "alias", F.col("_r.version").alias("version"),
                         F.coalesce(F.col("_r.threshold"), F.lit(default_threshold)).alias("threshold"),
                         F.col("_r.test_auc").alias("test_auc"))
