"""The feature view against a plain Python calculation over each client's transactions."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from riskline.plans import features
from riskline.sources import tables


def payload(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return {}
    return value if isinstance(value, dict) else {}


def expected(app, moves):
    """Window features of one application from the client's distinct transactions."""
    def within(days, direction=None):
        return [m for m in moves if app.applied_at - dt.timedelta(days=days) <= m.txn_ts < app.applied_at
                and direction in (None, m.direction)]

    def total(rows):
        return sum((m.amount for m in rows), Decimal(0))

    def distinct(rows, pick):
        return len({pick(m) for m in rows} - {None})

    out = {days: within(days, "out") for days in (30, 90, 180)}
    return {
        **{f"out_cnt_{d}d": len(rows) for d, rows in out.items()}, **{f"out_sum_{d}d": total(rows) for d, rows in out.items()},
        "in_cnt_90d": len(within(90, "in")), "in_sum_90d": total(within(90, "in")),
        "n_categories_90d": distinct(within(90), lambda m: m.category),
        "n_merchants_90d": distinct(within(90), lambda m: payload(m.details).get("merchant")),
        "n_cities_180d": distinct(within(180), lambda m: (payload(m.details).get("geo") or {}).get("city")),
        "night_out_cnt_90d": sum(m.txn_ts.hour in (23, 0, 1, 2, 3, 4, 5) for m in out[90]),
        "mobile_out_cnt_90d": sum(payload(m.details).get("channel") == "mobile" for m in out[90]),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_equal_a_plain_calculation(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    moves = defaultdict(list)
    for m in tables.transactions(spark, tables_dir).collect():
        moves[m.client_id].append(m)
    rows = features.credit_features(spark, tables_dir).collect()
    apps = {a.application_id for a in tables.applications(spark, tables_dir).collect()
            if a.has_default_12m is not None or a.applied_at >= dt.datetime(2026, 1, 1)}
    assert {r.application_id for r in rows} == apps
    for r in rows[:400]:
        want = expected(r, moves[r.client_id])
        assert {k: r[k] for k in want} == want
        outflow, income = float(want["out_sum_30d"]), r.income
        assert r.util_income_30d == (pytest.approx(outflow / (float(income) / 12)) if income else None)
        assert r.night_share_90d == (pytest.approx(want["night_out_cnt_90d"] / want["out_cnt_90d"]) if want["out_cnt_90d"] else None)
