"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["borrowers", "loan_applications", "account_txns", "decision_log", "score_payloads",
          "offer_trial", "api_requests", "health_probes", "alert_webhooks", "model_versions",
          "monitoring_log"]


def duck(tables_dir: str, sql: str, **views: pd.DataFrame) -> pd.DataFrame:
    """Run SQL over the tables of a folder, and over ``views`` under their names."""
    con = duckdb.connect()
    for name, frame in views.items():
        con.register(name, frame)
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, datetime.datetime) != isinstance(b, datetime.datetime) and \
            isinstance(a, datetime.date) and isinstance(b, datetime.date):
        da = a.date() if isinstance(a, datetime.datetime) else a
        db = b.date() if isinstance(b, datetime.datetime) else b
        return da == db
    if hasattr(a, "replace") and hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], columns: list[str] | None = None,
                rel=1e-9):
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g = got.sort_values(key).reset_index(drop=True)
    e = expected.sort_values(key).reset_index(drop=True)
    bad = []
    for c in columns:
        for i in range(len(g)):
            if not _close(g.at[i, c], e.at[i, c], rel=rel):
                bad.append((c, {k: g.at[i, k] for k in key}, g.at[i, c], e.at[i, c]))
                break
    assert not bad, f"mismatches: {bad[:5]}"
