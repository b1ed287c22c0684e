"""Reusable column expressions (all JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskline.functions.contract import APPROVAL_THRESHOLD


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clamp ``x`` to [lo, hi]; callers coalesce NULLs first (NULL would clamp to lo)."""
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def rule_score(util_income_30d: Column, night_share_90d: Column, num_open_loans: Column) -> Column:
    """Documented fallback rule: a three-input logistic score used when no model is usable."""
    u = clip(F.coalesce(util_income_30d.cast("double"), F.lit(0.5)), 0.0, 3.0)
    n = clip(F.coalesce(night_share_90d.cast("double"), F.lit(0.1)), 0.0, 1.0)
    k = clip(F.coalesce(num_open_loans.cast("double"), F.lit(1.0)), 0.0, 8.0)
    return sigmoid(F.lit(-3.2) + F.lit(1.5) * u + F.lit(1.2) * n + F.lit(0.35) * k)


def decide(score: Column, threshold: Column | float = APPROVAL_THRESHOLD) -> Column:
    """Approve when the unrounded score is at or below the threshold."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(score <= t, F.lit("approve")).otherwise(F.lit("decline"))


# Application-only scorecard weights, exact-match lookups.
EMPLOYMENT_WEIGHTS = {
    "employed": 0.0, "self_employed": 0.35, "student": 0.55, "retired": 0.65, "unemployed": 1.0,
}
PURPOSE_WEIGHTS = {
    "home_improvement": -0.1, "education": -0.05, "personal": 0.0, "medical": 0.05,
    "vehicle": 0.1, "business": 0.3, "debt_consolidation": 0.35,
}


def lookup(weights: dict[str, float], key: Column) -> Column:
    """Map a text to its weight; an unlisted or NULL text gives NULL."""
    pairs = []
    for name, value in weights.items():
        pairs += [F.lit(name), F.lit(float(value))]
    return F.try_element_at(F.create_map(*pairs), key)


def scorecard(amount: Column, income: Column, term_months: Column, employment_status: Column,
              purpose: Column, num_open_loans: Column, credit_history_months: Column,
              age: Column) -> Column:
    """Application-only scorecard score; NULL when an input is missing, unlisted or not positive."""
    e = lookup(EMPLOYMENT_WEIGHTS, employment_status)
    p = lookup(PURPOSE_WEIGHTS, purpose)
    inc = income.cast("double")
    amt = amount.cast("double")
    util = amt / (inc * term_months.cast("double") / F.lit(12.0))
    z = (F.lit(-2.9) + F.lit(1.1) * e + p
         + F.lit(0.9) * clip(util - F.lit(0.5), 0.0, 3.0)
         + F.lit(0.5) * clip(num_open_loans.cast("double") - F.lit(3.0), 0.0, 5.0)
         - F.lit(0.01) * credit_history_months.cast("double")
         + F.lit(0.004) * clip(age.cast("double") - F.lit(50.0), 0.0, 28.0))
    valid = ((inc > 0) & (amt > 0) & term_months.isNotNull() & (term_months != 0)
             & e.isNotNull() & p.isNotNull() & num_open_loans.isNotNull()
             & credit_history_months.isNotNull() & age.isNotNull())
    return F.when(valid, sigmoid(z))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when the denominator is 0 or NULL."""
    d = den.cast("double")
    return F.when(d.isNotNull() & (d != 0), num.cast("double") / d)


def rounded_share(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator rounded half up to ``places``, exactly, as double.

    Both inputs are non-negative integers; integer arithmetic avoids the
    double-rounding of a floating or fixed-scale division.
    """
    scale = 10 ** places
    x = numerator.cast("decimal(38,0)") * F.lit(scale)
    y = denominator.cast("decimal(38,0)")
    doubled = x * 2 + y
    whole = doubled - doubled % (y * 2)  # a multiple of the divisor, so that the division is exact
    return F.when(y > 0, F.round(whole / (y * 2), 0).cast("double") / F.lit(float(scale)))


def round_half_up_decimal(value: Column, places: int) -> Column:
    """Round a decimal half up (Spark rounds decimals HALF_UP) and return a double."""
    return F.round(value, places).cast("double")


def month_name(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def ts_literal(value: str) -> Column:
    """A timestamp-without-zone literal."""
    return F.lit(value).cast("timestamp_ntz")


def ntz_micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without zone, by calendar arithmetic.

    Built from the date and the wall-clock fields, so daylight-saving rules of
    the session zone never enter (they would in a cast or a timestamp difference).
    """
    return (F.unix_date(F.to_date(ts_ntz)).cast("long") * F.lit(86_400_000_000)
            + F.hour(ts_ntz).cast("long") * F.lit(3_600_000_000)
            + F.minute(ts_ntz).cast("long") * F.lit(60_000_000)
            + (F.date_part(F.lit("SECOND"), ts_ntz) * F.lit(1_000_000)).cast("long"))


def ntz_as_utc(ts_ntz: Column) -> Column:
    """A timestamp without zone read as UTC wall time, as an instant (independent of the session zone)."""
    return F.timestamp_micros(ntz_micros(ts_ntz))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant (independent of the session zone)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))
