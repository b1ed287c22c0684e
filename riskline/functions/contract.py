"""The feature contract shared by training, scoring and monitoring."""

from __future__ import annotations

# Model inputs in contract order: 26 numeric columns, then the 2 categorical ones.
NUMERIC_FEATURES = [
    "tenure_days", "amount", "term_months", "income", "age", "credit_history_months",
    "num_open_loans", "income_missing", "out_cnt_30d", "out_sum_30d", "out_cnt_90d",
    "out_sum_90d", "out_cnt_180d", "out_sum_180d", "in_cnt_90d", "in_sum_90d",
    "n_categories_90d", "n_merchants_90d", "night_out_cnt_90d", "mobile_out_cnt_90d",
    "n_cities_180d", "util_income_30d", "spend_trend_90_30", "night_share_90d",
    "mobile_share_90d", "inflow_coverage_90d",
]
CATEGORICAL_FEATURES = ["employment_status", "purpose"]
MODEL_INPUTS = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Column order of the feature view.
FEATURE_VIEW_COLUMNS = [
    "application_id", "client_id", "applied_at", "purpose", "tenure_days", "amount",
    "term_months", "income", "employment_status", "age", "credit_history_months",
    "num_open_loans", "income_missing", "out_cnt_30d", "out_sum_30d", "out_cnt_90d",
    "out_sum_90d", "out_cnt_180d", "out_sum_180d", "in_cnt_90d", "in_sum_90d",
    "n_categories_90d", "n_merchants_90d", "night_out_cnt_90d", "mobile_out_cnt_90d",
    "n_cities_180d", "util_income_30d", "spend_trend_90_30", "night_share_90d",
    "mobile_share_90d", "inflow_coverage_90d", "has_default_12m",
]

# Columns reported by the data-quality check.
QUALITY_COLUMNS = [
    "income", "amount", "age", "employment_status", "purpose",
    "credit_history_months", "num_open_loans",
]

# Business defaults.
APPROVAL_THRESHOLD = 0.157
DEFAULT_STORED_THRESHOLD = 0.35
SCORING_FROM = "2026-01-01 00:00:00"
COST_FALSE_POSITIVE = 1.0
COST_FALSE_NEGATIVE = 0.2
FALLBACK_VERSION = "fallback-rule"
