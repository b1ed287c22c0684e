"""Hand-computed feature values, window boundaries and invariants of the feature view."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskline.operators.features import client_spend_profile, credit_features
from riskline.sources.tables import SCHEMAS

APPLIED = dt.datetime(2025, 6, 10, 12, 0, 0)
DAY = dt.timedelta(days=1)


def _details(merchant=None, channel="card", city="Oslo", hour=12):
    body = {"channel": channel, "hour": hour, "geo": {"city": city, "country": "NO"}}
    if merchant:
        body["merchant"] = merchant
    return json.dumps(body)


def _tables(spark):
    apps = spark.createDataFrame([
        (1, 10, APPLIED, Decimal("1000.00"), 12, "personal", Decimal("1200.00"), "employed", 30, 10, 1, False),
        (2, 20, APPLIED, Decimal("500.00"), 6, "vehicle", None, "student", 20, 2, 0, True),
        (3, 30, dt.datetime(2026, 2, 1), Decimal("700.00"), 24, "business", Decimal("0.00"), None, 40, 50, 2, None),
        (4, 10, dt.datetime(2025, 3, 1), Decimal("300.00"), 12, "personal", Decimal("900.00"), "employed", 30, 9, 1,
         None),
    ], SCHEMAS["loan_applications"])
    txns = spark.createDataFrame([
        (101, 10, APPLIED - 30 * DAY, Decimal("100.00"), "out", "food", _details("Kafé", "mobile", "Oslo", 23)),
        (102, 10, APPLIED - 30 * DAY - dt.timedelta(seconds=1), Decimal("50.00"), "out", "food",
         _details("Shop", "card", "Bergen", 10)),
        (103, 10, APPLIED, Decimal("20.00"), "out", "food", _details("Late", "card", "Oslo", 12)),
        (104, 10, APPLIED - 89 * DAY, Decimal("500.00"), "in", "salary", "{}"),
        (105, 10, dt.datetime(2025, 6, 1, 23, 30), Decimal("10.00"), "out", None,
         _details("Kafé", "mobile", "Oslo", 1)),
        (106, 10, APPLIED - 180 * DAY, Decimal("5.00"), "out", "travel", _details("Air", "online", "Rome", 5)),
        (107, 10, APPLIED - 180 * DAY - dt.timedelta(microseconds=1), Decimal("7.00"), "out", "travel",
         _details("Air", "online", "Paris", 5)),
        (108, 10, dt.datetime(2025, 7, 1), Decimal("999.00"), "out", "food", _details("Later", "mobile", "Oslo", 2)),
        (101, 10, APPLIED - 30 * DAY, Decimal("100.00"), "out", "food", _details("Kafé", "mobile", "Oslo", 23)),
    ], SCHEMAS["account_txns"]).dropDuplicates(["txn_id"])
    clients = spark.createDataFrame([
        (10, APPLIED - 10 * DAY - dt.timedelta(hours=6), "EU", "existing"),
        (20, APPLIED - 1 * DAY, "UK", None),
    ], SCHEMAS["borrowers"])
    return apps, txns, clients


def _rows(df):
    return {r["application_id"]: r.asDict() for r in df.collect()}


def test_window_boundaries_and_values(spark):
    apps, txns, clients = _tables(spark)
    rows = _rows(credit_features(apps, txns, clients))
    assert set(rows) == {1, 2, 3}  # 4 is unlabelled and before the scoring cut-off
    a = rows[1]
    assert a["out_cnt_30d"] == 2 and a["out_sum_30d"] == Decimal("110.00")  # 101 at exactly -30d, 105
    assert a["out_cnt_90d"] == 3 and a["out_sum_90d"] == Decimal("160.00")
    assert a["out_cnt_180d"] == 4 and a["out_sum_180d"] == Decimal("165.00")  # 106 at exactly -180d counts
    assert a["in_cnt_90d"] == 1 and a["in_sum_90d"] == Decimal("500.00")
    assert a["n_categories_90d"] == 2  # food, salary; NULL category ignored
    assert a["n_merchants_90d"] == 2  # Kafé, Shop; the empty payload has none
    assert a["n_cities_180d"] == 3  # Oslo, Bergen, Rome
    assert a["night_out_cnt_90d"] == 1  # 23:30 by txn_ts; the payload's hour is not used here
    assert a["mobile_out_cnt_90d"] == 2
    assert a["tenure_days"] == pytest.approx(10.25)
    assert a["util_income_30d"] == pytest.approx(110.0 / 100.0)
    assert a["spend_trend_90_30"] == pytest.approx(160.0 / 110.0)
    assert a["night_share_90d"] == pytest.approx(1 / 3)
    assert a["mobile_share_90d"] == pytest.approx(2 / 3)
    assert a["inflow_coverage_90d"] == pytest.approx(500.0 / 160.0)
    assert a["income_missing"] == 0


def test_empty_windows_and_missing_profile(spark):
    apps, txns, clients = _tables(spark)
    rows = _rows(credit_features(apps, txns, clients))
    b = rows[2]
    assert b["out_cnt_30d"] == 0 and b["out_sum_30d"] == Decimal("0.00") and b["n_cities_180d"] == 0
    assert b["util_income_30d"] is None and b["night_share_90d"] is None and b["spend_trend_90_30"] is None
    assert b["income_missing"] == 1 and b["tenure_days"] == pytest.approx(1.0)
    c = rows[3]
    assert c["tenure_days"] is None  # no borrower row
    assert c["util_income_30d"] is None  # income 0


def test_integer_shares_truncate(spark):
    apps, txns, clients = _tables(spark)
    rows = _rows(credit_features(apps, txns, clients, integer_shares=True))
    assert rows[1]["night_share_90d"] == 0.0 and rows[1]["mobile_share_90d"] == 0.0
    assert rows[2]["night_share_90d"] is None
    assert rows[1]["util_income_30d"] == pytest.approx(1.1)


def test_later_transactions_never_change_features(spark):
    apps, txns, clients = _tables(spark)
    extra = spark.createDataFrame([
        (201, 10, APPLIED + dt.timedelta(microseconds=1), Decimal("1.00"), "out", "x", _details("New")),
        (202, 10, APPLIED + 400 * DAY, Decimal("1.00"), "in", "y", _details("New2"))], SCHEMAS["account_txns"])
    before = credit_features(apps, txns, clients).orderBy("application_id").collect()
    after = credit_features(apps, txns.unionByName(extra), clients).orderBy("application_id").collect()
    assert before == after


def test_independent_of_partitioning_and_bucket_width(spark, sf001):
    from riskline.sources import tables as tb

    apps, txns, clients = (tb.applications(spark, sf001), tb.transactions(spark, sf001), tb.borrowers(spark, sf001))
    base = credit_features(apps, txns, clients).orderBy("application_id").collect()
    other = credit_features(apps.repartition(3), txns.repartition(11), clients,
                            bucket_days=7).orderBy("application_id").collect()
    assert base == other
    # Salting hot (client, bucket) keys splits them across join tasks without changing any value.
    salted = credit_features(apps, txns, clients, rows_per_key=20).orderBy("application_id").collect()
    assert base == salted


def test_windows_nest(spark, sf001):
    from riskline.plans.features import credit_features as job

    bad = job(spark, sf001).filter((F.col("out_cnt_30d") > F.col("out_cnt_90d"))
                                   | (F.col("out_cnt_90d") > F.col("out_cnt_180d"))).count()
    assert bad == 0


def test_spend_profile_uses_whole_days_and_payload_hour(spark):
    apps, txns, clients = _tables(spark)
    rows = _rows(client_spend_profile(apps.filter(F.col("application_id") == 1), txns))
    # 30 whole days: 101 (exactly 30 days), 102 (30 days and 1 s, still 30 whole days), 105
    assert rows[1]["spend_util_30d"] == pytest.approx(160.0 / 1200.0)
    # 90-day outflows 101, 102, 105; payload hours 23, 10, 1 -> two at night
    assert rows[1]["night_share_90d"] == pytest.approx(2 / 3)


def test_feature_plan_has_no_cartesian_product_or_python_udf(spark, sf001):
    from riskline.plans.features import credit_features as job

    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feature_plan_reads_a_time_range_and_copies_no_rows(spark, sf001):
    from riskline.plans.features import credit_features as job

    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "txn_ts" in line)
    assert "txn_ts" in scan.split("DataFilters")[1].split(">=")[0] and "Expand" not in plan


def test_no_applications_reach_no_transactions(spark):
    apps, txns, clients = _tables(spark)
    assert credit_features(apps.filter("false"), txns, clients).count() == 0
    assert client_spend_profile(apps.filter("false"), txns).count() == 0
