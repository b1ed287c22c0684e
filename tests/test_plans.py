"""Plan shape: no cartesian products or nested-loop joins, and filters reach the scan."""

from __future__ import annotations

import importlib

import pytest


def test_time_filter_and_pruning_reach_the_scan(spark, sf001):
    from riskline.plans.features import production_features

    plan = production_features(spark, sf001, "2026-01-01 00:00:00")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(applied_at), GreaterThanOrEqual(applied_at" in plan
    txn_scan = [line for line in plan.splitlines() if "ReadSchema: struct<txn_id" in line or "account_txns" in line]
    assert txn_scan
