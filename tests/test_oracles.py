"""Each job compared with oracle SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import importlib

import pytest
from oracle import assert_same, duck

from riskline.plans import features


@pytest.fixture(scope="module")
def reference(spark):
    """Run reference SQL; where it builds on the feature view, that view is the feature job's result."""
    kept = {}

    def run(tables_dir, sql):
        views = {}
        if "credit_features" in sql:
            if tables_dir not in kept:
                kept[tables_dir] = features.credit_features(spark, tables_dir).toArrow()
            views["credit_features"] = kept[tables_dir]
        return duck(tables_dir, sql, **views)
    return run


@pytest.mark.parametrize("module,name,key,columns", [
    ("landing", "load_portfolio", ["table_name"], None),
    ("landing", "ingest_alerts", ["received_at", "title", "message"], None),
    ("experiments", "arm_readout", ["arm"],
     ["arm", "n", "approval_rate", "bad_rate_among_approved", "mean_score", "cost_per_applicant", "z"]),
])
def test_more_jobs_match_oracle_sql(spark, sf001, module, name, key, columns):
    mod = importlib.import_module(f"riskline.plans.{module}")
    assert_same(getattr(mod, name)(spark, sf001), duck(sf001, getattr(mod, name.upper() + "_SQL")), key, columns,
                rel=1e-7)
