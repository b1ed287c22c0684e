"""Continuous ingestion: alert webhooks into the alert log, and applications into decisions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskline.sources import landing as ld
from riskline.streaming.sources import read_stream, run_to_end


def alert_ingest(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Webhook deliveries appended to the alert log per micro-batch; rejected ones quarantined.

    Each batch overwrites its own folder (idempotent on replay), so the log
    equals the batch ingestion of the whole table after any restart.
    """
    log, quarantine = os.path.join(root, "log"), os.path.join(root, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        ld.write_alert_batch(batch, log, quarantine, batch_id)

    run_to_end(read_stream(spark, tables_dir, "alert_webhooks").writeStream.foreachBatch(write),
               os.path.join(root, "checkpoint"))
    return spark.read.parquet(log).select(*ld.ALERT_COLUMNS)
