"""Alert rules over service and monitoring metrics, and notification grouping.

Rules are evaluated per (rule, series) on each metric's own time grid. A
breach must last the rule's ``for`` duration before the alert fires; a gap in
the series (no data) ends a breach and, if it lasts as long, raises an alert of its own.
Each series is a time-ordered run of at most one point per minute, so the
ordering windows are bounded by the time span covered, not by data volume.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    above: bool
    threshold: float
    for_seconds: int


# Alert rules: error share, latency p95, request rate, probe availability, drift share.
RULES = [
    Rule("HighErrorRate", "critical", True, 0.01, 300),
    Rule("HighLatencyP95", "warning", True, 0.3, 300),
    Rule("LowRequestRate", "warning", False, 0.01, 900),
    Rule("ProbeDown", "critical", False, 0.5, 120),
    Rule("DataDriftHigh", "warning", True, 0.3, 60),
]

# Notification policy per severity: (group wait, group interval, repeat interval) in seconds.
POLICY = {"warning": (10, 60, 300)}
DEFAULT_POLICY = (30, 300, 4 * 3600)

ALERT_SCHEMA = ("rule string, severity string, series string, pending_at timestamp, firing_at timestamp, "
                "resolved_at timestamp, end_state string, peak double")


def evaluate_rules(series: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Breach intervals per (rule, series) from ``series`` (rule, series, t, value, step_seconds).

    ``step_seconds`` is the grid step of a regularly sampled metric (a missing
    step is no data), or NULL for a step function that holds until its next
    point (drift reports).
    """
    spark = series.sparkSession
    rule_df = spark.createDataFrame([(r.name, r.severity, r.above, r.threshold, r.for_seconds) for r in rules],
                                    "rule string, severity string, above boolean, threshold double, for_s long")
    df = series.join(F.broadcast(rule_df), "rule", "inner")
    breach = F.when(F.col("above"), F.col("value") > F.col("threshold")).otherwise(F.col("value") < F.col("threshold"))
    w = Window.partitionBy("rule", "series").orderBy("t")
    secs = F.unix_seconds("t")
    df = df.withColumn("breach", F.coalesce(breach, F.lit(False))).withColumn("_prev_t", F.lag(secs).over(w)) \
        .withColumn("_prev_b", F.lag("breach").over(w)).withColumn("_next_t", F.lead(secs).over(w)) \
        .withColumn("_next_b", F.lead("breach").over(w))
    contiguous = F.col("step_seconds").isNull() | (secs - F.col("_prev_t") == F.col("step_seconds"))
    starts = F.col("breach") & ~(F.coalesce(F.col("_prev_b"), F.lit(False)) & contiguous)
    df = df.withColumn("_island", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    islands = df.filter("breach").groupBy("rule", "series", "_island").agg(
        F.first("severity").alias("severity"), F.first("for_s").alias("for_s"),
        F.first("step_seconds").alias("step_seconds"), F.min(secs).alias("start"),
        F.max_by(F.struct(secs.alias("t"), F.col("_next_t").alias("next_t"), F.col("_next_b").alias("next_b")),
                 secs).alias("last"), F.max("value").alias("peak_high"), F.min("value").alias("peak_low"),
        F.first("above").alias("above"))
    step = F.col("step_seconds")
    next_t, next_b, last_t = F.col("last.next_t"), F.col("last.next_b"), F.col("last.t")
    regular = step.isNotNull()
    # Where the breach stops: the next grid point (regular series) or the next report (step function).
    end = F.when(regular, F.when(next_t.isNull(), F.lit(None)).otherwise(last_t + step)).otherwise(next_t)
    end_state = (F.when(next_t.isNull(), F.lit(None))
                 .when(regular & (next_t == last_t + step) & ~next_b, F.lit("ok"))
                 .when(regular, F.lit("no_data"))
                 .otherwise(F.lit("ok")))
    # Regular series: the breach must still be seen at an evaluation ``for`` after it began.
    # Step functions hold until the next report, which must come later than that (or not at all).
    fires = F.when(regular, (last_t - F.col("start")) >= F.col("for_s")).otherwise(
        end.isNull() | ((end - F.col("start")) > F.col("for_s")))
    return islands.select(
        "rule", "severity", "series", F.timestamp_seconds("start").alias("pending_at"),
        F.when(fires, F.timestamp_seconds(F.col("start") + F.col("for_s"))).alias("firing_at"),
        F.timestamp_seconds(end).alias("resolved_at"), end_state.alias("end_state"),
        F.when(F.col("above"), F.col("peak_high")).otherwise(F.col("peak_low")).alias("peak"))


def no_data_runs(points: DataFrame, spans: DataFrame, rules: list[Rule] = RULES, step: int = 60) -> DataFrame:
    """Runs of missing steps that outlast the rule's duration, per rule and series of a regularly sampled metric.

    ``points`` has ``rule``, ``series`` and ``t``; ``spans`` the ``first`` and ``last`` time at which
    each rule is evaluated. A series without any point in the span belongs in ``spans``
    with its ``series``; all others take the span of their rule. ``data_back_at`` is null if
    the data stay away to the end of the span.
    """
    duration = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.for_seconds)])
    span = spans.select("rule", "series", F.unix_seconds("first").alias("first"), F.unix_seconds("last").alias("last"))
    of_rule = span.groupBy("rule").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    series = points.select("rule", "series").unionByName(span.where("series IS NOT NULL").select("rule", "series")).distinct()
    edges = series.join(F.broadcast(of_rule), "rule").select(
        "rule", "series", F.explode(F.array(
            F.struct((F.col("first") - step).alias("t"), F.lit(False).alias("ends")),
            F.struct((F.col("last") + step).alias("t"), F.lit(True).alias("ends")))).alias("e")).select("rule", "series", "e.*")
    seen = points.select("rule", "series", F.unix_seconds("t").alias("t"), F.lit(False).alias("ends")).unionByName(edges)
    after = Window.partitionBy("rule", "series").orderBy("t")
    gaps = seen.withColumn("next", F.lead(F.struct("t", "ends")).over(after)).where(F.col("next.t") - F.col("t") > step)
    since, lasts = F.col("t") + step, duration[F.col("rule")]
    return gaps.where(F.col("next.t") - step >= since + lasts).select(
        "rule", "series", F.timestamp_seconds(since).alias("no_data_since"), F.timestamp_seconds(since + lasts).alias("alert_at"),
        F.when(~F.col("next.ends"), F.timestamp_seconds("next.t")).alias("data_back_at"))


def alert_notifications(alerts: DataFrame, evaluated_until: DataFrame) -> DataFrame:
    """Notifications sent per rule: after a wait, then whenever the set of firing alerts changed, and as reminders.

    The alerts of a rule form a group until all are resolved. It is looked at once
    its wait is over and at every interval from then on; a change is sent at the next
    look. Without changes, a reminder follows after the repeat time. Times follow
    ``POLICY`` by severity. ``evaluated_until`` gives, per rule, the time up to which
    alerts still firing are followed.
    """
    wait, interval, repeat = (
        reduce(lambda other, s: F.when(F.col("severity") == s, POLICY[s][i]).otherwise(other), POLICY, F.lit(DEFAULT_POLICY[i]))
        for i in range(3))
    seconds = lambda c: F.unix_seconds(F.col(c))
    changes = alerts.where("firing_at IS NOT NULL").select("rule", "severity", "series", F.explode(F.array(
        F.struct(seconds("firing_at").alias("t"), F.lit(1).alias("change")),
        F.struct(seconds("resolved_at").alias("t"), F.lit(-1).alias("change")))).alias("c")).select(
        "rule", "severity", "series", "c.*").where("t IS NOT NULL")
    # One row per time: the alerts firing from then on. A group begins where none fired before.
    order = Window.partitionBy("rule").orderBy("t")
    active = changes.groupBy("rule", "severity", "t").agg(F.sum("change").alias("net")).withColumn(
        "firing", F.sum("net").over(order)).withColumn(
        "begins", F.when(F.col("firing") == F.col("net"), F.col("t"))).withColumn(
        "group", F.last("begins", ignorenulls=True).over(order))
    first = F.col("group") + wait
    look = first + F.greatest(F.lit(0), F.ceil((F.col("t") - first) / interval)) * interval
    looked = active.withColumn("look", look)
    changed = changes.join(looked.select("rule", "t", "group", "look"), ["rule", "t"]).groupBy(
        "rule", "group", "look", "series").agg(F.sum("change").alias("net")).where("net != 0").groupBy(
        "rule", "group", "look").agg(F.count_if(F.col("net") < 0).alias("n_resolved"))
    state = looked.groupBy("rule", "severity", "group", "look").agg(F.max_by("firing", "t").alias("n_firing"))
    by_group = Window.partitionBy("rule", "group").orderBy("look")
    sent = state.join(changed, ["rule", "group", "look"]).join(evaluated_until, "rule").withColumn(
        "reason", F.when(F.row_number().over(by_group) == 1, "initial").otherwise("changed")).withColumn(
        "until", F.coalesce(F.lead("look").over(by_group), seconds("evaluated_until")))
    every = F.ceil(repeat / interval) * interval
    reminders = sent.where(F.col("n_firing") > 0).where(F.col("look") + every < F.col("until")).withColumn(
        "look", F.explode(F.sequence(F.col("look") + every, F.col("until") - 1, every))).withColumn(
        "reason", F.lit("repeat")).withColumn("n_resolved", F.lit(0).cast("long"))
    label = F.when(F.col("n_firing") > 0, "firing").otherwise("resolved")
    number = F.when(F.col("n_firing") > 0, F.col("n_firing")).otherwise(F.col("n_resolved"))
    return sent.unionByName(reminders).select(
        "rule", "severity", F.timestamp_seconds("look").alias("sent_at"), label.alias("state"), F.col("n_firing").cast("long"),
        "n_resolved", "reason", F.concat(F.lit("["), F.upper(label), F.lit(":"), number, F.lit("] "), F.col("rule")).alias("title"))
