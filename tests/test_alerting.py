"""Alerts when data stay away, and notifications by hand. The metric points are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskline.operators import alerting
from riskline.plans import alerts

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(minute, second=0):
    return START + dt.timedelta(minutes=minute, seconds=second)


@pytest.fixture()
def outage(tmp_path):
    """Requests in minutes 0-9 and 40-49 only; one probe target silent in minutes 5-6, the other from minute 20 on."""
    asked = [at(m, 30) for m in [*range(10), *range(40, 50)]]
    stamps = pa.timestamp("us", tz="UTC")
    n = len(asked)
    pq.write_table(pa.table({
        "request_id": list(range(n)), "ts": pa.array(asked, stamps), "instance": ["a"] * n, "handler": ["/v1/score"] * n,
        "method": ["POST"] * n, "status": pa.array([200] * n, pa.int32()), "latency_s": [0.01] * n}), tmp_path / "api_requests.parquet")
    probes = [("a", at(m, 5)) for m in range(50) if m not in (5, 6)] + [("b", at(m, 5)) for m in range(20)]
    pq.write_table(pa.table({
        "target": [t for t, _ in probes], "probed_at": pa.array([t for _, t in probes], stamps),
        "up": pa.array([1] * len(probes), pa.int32())}), tmp_path / "health_probes.parquet")
    pq.write_table(pa.table({
        "event_id": pa.array([], pa.int64()), "batch_name": pa.array([], pa.string()), "report_type": pa.array([], pa.string()),
        "drift_detected": pa.array([], pa.bool_()), "metrics": pa.array([], pa.string()),
        "created_at": pa.array([], pa.timestamp("us"))}), tmp_path / "monitoring_log.parquet")
    return str(tmp_path)


def test_an_outage_raises_alerts(spark, outage):
    rows = spark.createDataFrame(alerts.no_data_alerts(spark, outage).toArrow()).selectExpr(
        "rule", "series", *[f"(unix_seconds({c}) - {int(START.timestamp())}) / 60 AS {c}" for c in ("no_data_since", "alert_at", "data_back_at")])
    # The five-minute windows of the last request end up to minute 14, those of the next begin to end at minute 41.
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("HighErrorRate", "all", 15, 20, 41), ("HighLatencyP95", "all", 15, 20, 41), ("ProbeDown", "b", 21, 23, None)]
    low = alerts.sustained_alerts(spark, outage).where("rule = 'LowRequestRate' AND firing_at IS NOT NULL").selectExpr(
        f"(unix_seconds(firing_at) - {int(START.timestamp())}) / 60 AS m").collect()
    assert [r.m for r in low] and 20 < low[0].m <= 30


def test_no_alert_while_all_data_arrive_and_one_if_none_ever_did(spark):
    points = spark.createDataFrame([("HighErrorRate", "all", at(m)) for m in range(30)], "rule string, series string, t timestamp")
    spans = spark.createDataFrame([("HighErrorRate", "all", at(0), at(29)), ("HighLatencyP95", "all", at(0), at(29))],
                                  "rule string, series string, first timestamp, last timestamp")
    assert [(r.rule, r.data_back_at) for r in alerting.no_data_runs(points, spans).collect()] == [("HighLatencyP95", None)]
    assert alerting.no_data_runs(points.limit(0), spans.limit(0)).count() == 0


def test_notifications(spark):
    """A warning waits 10 s, is looked at every 60 s and repeated after 300 s."""
    firing = spark.createDataFrame(
        [("R", "warning", "a", at(0), at(2)), ("R", "warning", "b", at(1, 30), at(9)), ("R", "warning", "c", at(3, 20), at(3, 50)),
         ("R", "warning", "d", at(30), None), ("R", "warning", "e", None, None)],
        "rule string, severity string, series string, firing_at timestamp, resolved_at timestamp")
    until = spark.createDataFrame([("R", at(36))], "rule string, evaluated_until timestamp")
    rows = alerting.alert_notifications(firing, until).selectExpr(
        f"unix_seconds(sent_at) - {int(START.timestamp())} AS s", "reason", "n_firing", "n_resolved", "title").orderBy("s").collect()
    assert [tuple(r) for r in rows] == [
        (10, "initial", 1, 0, "[FIRING:1] R"),
        (130, "changed", 1, 1, "[FIRING:1] R"),  # b came and a went; c comes and goes between two looks
        (430, "repeat", 1, 0, "[FIRING:1] R"),
        (550, "changed", 0, 1, "[RESOLVED:1] R"),
        (1810, "initial", 1, 0, "[FIRING:1] R"), (2110, "repeat", 1, 0, "[FIRING:1] R")]


def test_notifications_follow_the_alerts_of_the_logs(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    sent = alerts.alert_notifications(spark, tables).collect()
    fired = {r.rule for r in alerts.sustained_alerts(spark, tables).where("firing_at IS NOT NULL").collect()}
    assert {r.rule for r in sent} == fired and all((r.state == "firing") == (r.n_firing > 0) for r in sent)
