"""Streams equal the batch result across several micro-batches and a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from oracle import assert_same, duck

from riskline.plans import streams as plan_streams
from riskline.streaming import ingest, metrics


def _split(src_dir: str, table: str, dst_dir: str, parts: int) -> list[str]:
    """Copy a table into a folder as ``parts`` files in arrival (row) order."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"part-{table}-{i}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def _arrive(paths, table, dst_dir, upto):
    """Make the first ``upto`` files visible in the stream's folder, as new arrivals."""
    os.makedirs(os.path.join(dst_dir, table), exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(dst_dir, table, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_error_rate_survives_restart(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    paths = _split(sf001, "api_requests", scratch, 3)
    root = os.path.join(scratch, "sink")
    _arrive(paths, "api_requests", landing, 2)
    metrics.error_rate(spark, landing, root)
    _arrive(paths, "api_requests", landing, 3)
    got = metrics.error_rate(spark, landing, root)
    assert_same(got, duck(sf001, plan_streams.ERROR_RATE_SQL), ["window_start"])


def test_alert_ingest_restart_has_no_loss_or_duplicates(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    paths = _split(sf001, "alert_webhooks", scratch, 2)
    root = os.path.join(scratch, "alerts")
    _arrive(paths, "alert_webhooks", landing, 1)
    ingest.alert_ingest(spark, landing, root)
    _arrive(paths, "alert_webhooks", landing, 2)
    got = ingest.alert_ingest(spark, landing, root)
    from riskline.sources import landing as ld
    from riskline.sources import tables as tb
    expected = ld.ingest_alerts(tb.read_table(spark, sf001, "alert_webhooks"))
    key = ["received_at", "title", "message", "state"]
    assert sorted(tuple(r[k] for k in key) for r in got.collect()) == \
        sorted(tuple(r[k] for k in key) for r in expected.collect())


def test_stateful_alert_stream_matches_batch_rules(spark, data_root):
    from pyspark.sql import functions as F

    from riskline.plans import alerts

    tables = os.path.join(data_root, "sf0.1")
    batch = alerts.sustained_alerts(spark, tables).filter(
        (F.col("rule") == "HighErrorRate") & F.col("firing_at").isNotNull())
    stream = alerts.error_rate_alert_stream(spark, tables)
    fired = sorted((r["pending_at"], r["at"]) for r in stream.filter("event = 'firing'").collect())
    assert fired == sorted((r["pending_at"], r["firing_at"]) for r in batch.collect())
    resolved = sorted((r["pending_at"], r["at"], r["end_state"]) for r in stream.filter("event = 'resolved'").collect())
    expected = sorted((r["pending_at"], r["resolved_at"], r["end_state"]) for r in batch.collect()
                      if r["resolved_at"] is not None)
    assert resolved == expected


@pytest.mark.parametrize("table,time,job,key", [
    ("api_requests", "ts", "request_rate", ["window_start", "handler", "status_class"]),
    ("api_requests", "ts", "error_rate", ["window_start"]),
    ("api_requests", "ts", "latency_quantiles", ["window_start"]),
    ("health_probes", "probed_at", "uptime", ["target", "day"]),
    ("decision_log", "decided_at", "daily_decisions", ["day"]),
])
def test_rows_that_are_months_late_count(spark, sf001, scratch, table, time, job, key):
    late_last = pq.read_table(os.path.join(sf001, f"{table}.parquet")).sort_by([(time, "descending")])
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    pq.write_table(late_last, os.path.join(source, f"{table}.parquet"))
    paths, landing = _split(source, table, scratch, 2), os.path.join(scratch, "landing")
    for arrived in (1, 2):
        _arrive(paths, table, landing, arrived)
        got = getattr(metrics, job)(spark, landing, os.path.join(scratch, "sink"))
    name = {"daily_decisions": "stream_daily_decisions"}.get(job, job)
    assert_same(got, duck(sf001, getattr(plan_streams, name.upper() + "_SQL")), key, rel=1e-7)
