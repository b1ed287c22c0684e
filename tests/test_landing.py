"""Loading, CSV interchange, log appends and alert ingestion."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskline.operators.quality import duplicate_keys
from riskline.sources import landing as ld
from riskline.sources.tables import SCHEMAS


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    rows = [
        (1, 5, dt.datetime(2025, 1, 2, 3, 4, 5, 123456), Decimal("10.50"), 12, ' personal, "quoted"', None,
         "Retired ", 30, None, 1, True),
        (2, 6, dt.datetime(2025, 1, 3), Decimal("-1.00"), 7, "", Decimal("2000.00"), "självständig\nline", None, 3,
         None, None),
        (3, 7, dt.datetime(2025, 1, 4), Decimal("0.00"), 6, "a\\b", Decimal("1.00"), "x", 1, 1, 1, False),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["loan_applications"])
    path = os.path.join(scratch, "csv")
    ld.write_csv(df, path)
    back = ld.read_csv(spark, path, SCHEMAS["loan_applications"])
    assert sorted(back.collect()) == sorted(df.collect())


def test_load_portfolio_is_idempotent(spark, sf001, scratch):
    from riskline.sources import tables as tb

    landing = {t: tb.read_table(spark, sf001, t) for t in ld.LOAD_ORDER}
    first = sorted(ld.load_portfolio(spark, landing, scratch).collect())
    apps1 = sorted(ld.read_loaded(spark, scratch, "loan_applications").collect())
    second = sorted(ld.load_portfolio(spark, landing, scratch).collect())
    apps2 = sorted(ld.read_loaded(spark, scratch, "loan_applications").collect())
    assert first == second and apps1 == apps2
    for r in first:
        assert r["rows_loaded"] == r["rows_read"] - r["copies_dropped"] - r["rows_rejected"]
    assert ld.read_loaded(spark, scratch, "borrowers").filter(F.col("segment").isNull()).count() == 0


def test_alert_defaults_and_rejections(spark):
    # Webhook bodies below are made up for the test.
    bodies = ['{"title":"A","labels":{"severity":"warning","n":1}}', '{"title":"B","message":null,"state":"resolved"}',
              '{"message":"no title"}', '{"title":5}', '{"title":"C"', '[1]', '{"title":"A","labels":{"severity":"warning","n":1}}']
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, i), b) for i, b in enumerate(bodies)],
                               "received_at timestamp, body string")
    rows = ld.ingest_alerts(df).orderBy("received_at").collect()
    assert [r["title"] for r in rows] == ["A", "B", "A"]
    assert rows[0]["message"] == "" and rows[0]["state"] == "firing" and rows[0]["labels"]["n"] == "1"
    assert rows[1]["state"] == "resolved" and rows[1]["labels"] == {}


def test_append_decisions_ids_above_existing(spark, scratch):
    existing = spark.createDataFrame([(7, 1, "9", Decimal("0.1"), "approve", None, dt.datetime(2026, 1, 1))],
                                     SCHEMAS["decision_log"])
    scored = spark.createDataFrame([(i, "fallback-rule", 0.1234565, "approve", None) for i in range(20)],
                                   "application_id long, model_version string, score double, decision string, "
                                   "challenger_score double")
    out = ld.append_decisions(existing, scored, os.path.join(scratch, "log"), "2026-08-01 00:00:00").collect()
    ids = [r["decision_id"] for r in out]
    assert len(set(ids)) == 20 and min(ids) > 7
    assert out[0]["score"] == Decimal("0.123457")


def test_production_reload_leaves_base_rows(spark, scratch):
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "EU", "new"), (10_000_001, dt.datetime(2025, 1, 1),
                                                                           "UK", "new")], SCHEMAS["borrowers"])
    path = os.path.join(scratch, "b")
    ld.write_ranged(df, path)
    new = spark.createDataFrame([(10_000_002, dt.datetime(2025, 2, 1), "UK", "new")], SCHEMAS["borrowers"])
    ld.replace_production_range(new, path)
    ld.replace_production_range(new, path)
    ids = sorted(r["client_id"] for r in spark.read.parquet(path).collect())
    assert ids == [1, 10_000_002]


def test_sql_query_binds_named_parameters(spark, sf001):
    from riskline.sources.tables import sql_query

    df = sql_query(spark, sf001, "SELECT count(*) AS n FROM decision_log WHERE decision = :d AND score <= :s",
                   {"d": "approve", "s": 0.157})
    direct = spark.read.parquet(os.path.join(sf001, "decision_log.parquet")).filter(
        "decision = 'approve' AND score <= 0.157").count()
    assert df.first()["n"] == direct


def test_union_batches_keeps_duplicates(spark):
    from riskline.operators.scoring import union_batches

    a = spark.createDataFrame([(1, 0.1)], "application_id long, score double")
    b = spark.createDataFrame([(0.1, 1)], "score double, application_id long")
    assert union_batches(a, b, a).count() == 3


def test_failed_load_leaves_the_old_snapshot_readable(spark, scratch):
    def landing(n):
        time = dt.datetime(2025, 1, 2)
        apps = [(i, 1, time, Decimal(5), 12, "car", None, None, 30, 1, 1, None) for i in range(n)]
        return {"borrowers": spark.createDataFrame([(1, time, "north", None)], SCHEMAS["borrowers"]),
                "loan_applications": spark.createDataFrame(apps, SCHEMAS["loan_applications"]),
                "account_txns": spark.createDataFrame([], SCHEMAS["account_txns"])}

    ld.load_portfolio(spark, landing(2), scratch)
    ld.load_portfolio(spark, landing(3), scratch)
    assert ld.read_loaded(spark, scratch, "loan_applications").count() == 3
    broken = landing(4) | {"account_txns": spark.createDataFrame([(1, 1)], "txn_id long, client_id long")}
    with pytest.raises(Exception, match="direction|txn_ts"):
        ld.load_portfolio(spark, broken, scratch)
    assert ld.read_loaded(spark, scratch, "loan_applications").count() == 3


def test_rows_that_differ_only_in_which_value_is_null_are_variants(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, None, "a"), (2, "b", "b")]
    df = spark.createDataFrame(rows, "id long, x string, y string")
    assert [tuple(r) for r in duplicate_keys({"t": (df, "id")}).collect()] == [("t", 1, 3, 2)]


def test_the_cleaned_transactions_hold_each_payment_once(spark, sf001, tmp_path):
    from riskline.plans import landing
    from riskline.sources import tables as tb

    cleaned = tmp_path / "cleaned"
    again = landing.remove_redelivered_txns(spark, sf001, str(cleaned / "account_txns")).count()
    left = tb.read_table(spark, str(cleaned), "account_txns")
    assert again > 0 and left.count() == left.distinct().count() == tb.transactions(spark, sf001).count() - again
    assert landing.remove_redelivered_txns(spark, str(cleaned)).count() == 0
