"""Running totals and next-value lookups in a global or per-group order.

A window ``partitionBy(group).orderBy(key)`` puts each whole group in one
task. That is right for small groups; for a group too large for one task the
order key is cut into range buckets at approximate quantile edges: each
bucket's totals are summed (a small table), earlier buckets' totals become
offsets, and the running sum runs within ``(group, bucket)`` only. The edges
affect balance only; results are exact either way. The choice is made from the
measured size of the largest group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest group handled by one window task; above it, range buckets of about this size.
ROWS_PER_TASK = 2_000_000


def _largest_group(df: DataFrame, group_cols: list[str]) -> int:
    if group_cols:
        row = df.groupBy(*group_cols).count().agg(F.max("count").alias("m")).first()
    else:
        row = df.agg(F.count("*").alias("m")).first()
    return int(row["m"] or 0)


def _with_totals(df: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Equi-join a small per-group table; without groups, its single row is added as typed literals."""
    if keys:
        return df.join(small, keys, "inner")
    row = small.first()
    return df.withColumns({f.name: F.lit(row[f.name] if row is not None else None).cast(f.dataType)
                           for f in small.schema.fields})


def _buckets(df: DataFrame, group_cols: list[str], key: str, n_buckets: int, descending: bool) -> DataFrame:
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(key).cast("double"), probs, 10 * n_buckets).alias("_edges"))
    staged = _with_totals(df, edges, group_cols)
    k = F.col(key).cast("double")
    if descending:
        bucket = F.size(F.filter(F.col("_edges"), lambda e: e > k))
    else:
        bucket = F.size(F.filter(F.col("_edges"), lambda e: e < k))
    return staged.withColumn("_bucket", bucket).drop("_edges")


def ordered_pass(df: DataFrame, group_cols: list[str], key: str, sums: dict[str, Column] | None = None,
                 descending: bool = False, tie_cols: list[str] | None = None, with_next: bool = False,
                 rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Add inclusive running totals of each ``sums`` expression, and optionally ``_next``.

    Rows are ordered by ``key`` (descending if asked), then ``tie_cols``
    ascending, within each group. ``_next`` is the key of the following row in
    that order (NULL for the last); it assumes one row per (group, key).
    """
    sums = sums or {}
    tie_cols = tie_cols or []
    order = [F.col(key).desc() if descending else F.col(key).asc()] + [F.col(c).asc() for c in tie_cols]
    largest = _largest_group(df, group_cols)
    n_buckets = max(1, -(-largest // rows_per_task))
    staged = df.withColumns({f"_v_{n}": e for n, e in sums.items()})
    if n_buckets == 1:
        within = Window.partitionBy(*group_cols).orderBy(*order)
        running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = staged.withColumns({n: F.sum(f"_v_{n}").over(running) for n in sums})
        if with_next:
            out = out.withColumn("_next", F.lead(key).over(within))
        return out.drop(*[f"_v_{n}" for n in sums])

    staged = _buckets(staged, group_cols, key, n_buckets, descending)
    totals = staged.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums],
        (F.max(key) if descending else F.min(key)).alias("_first"))
    by_bucket = Window.partitionBy(*group_cols).orderBy("_bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums],
        F.lead("_first").over(by_bucket).alias("_next_first"))
    joined = staged.join(offsets, [*group_cols, "_bucket"], "inner")
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumns({n: F.col(f"_o_{n}") + F.sum(f"_v_{n}").over(running) for n in sums})
    if with_next:
        out = out.withColumn("_next", F.coalesce(F.lead(key).over(within), F.col("_next_first")))
    return out.drop("_bucket", "_next_first", *[f"_v_{n}" for n in sums], *[f"_o_{n}" for n in sums])


def running_sums(df: DataFrame, group_cols: list[str], key: str, sums: dict[str, Column],
                 descending: bool = False, tie_cols: list[str] | None = None,
                 rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Inclusive running totals of each ``sums`` expression in key order within each group."""
    return ordered_pass(df, group_cols, key, sums, descending, tie_cols, rows_per_task=rows_per_task)


def exact_quantiles(counts: DataFrame, group_cols: list[str], value: str, count: str,
                    probs: dict[str, float]) -> DataFrame:
    """Quantiles with linear interpolation at position p*(n-1) from per-value counts.

    ``counts`` holds one row per (group, distinct value) with its row count.
    Returns one row per group with a column per entry of ``probs``. Only order
    statistics are located (running counts), so no group is gathered in memory.
    """
    run = running_sums(counts, group_cols, value, {"_cum": F.col(count)})
    totals = counts.groupBy(*group_cols).agg(F.sum(count).alias("_n"))
    run = _with_totals(run, totals, group_cols)
    start = F.col("_cum") - F.col(count)
    aggs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - F.lit(1)).cast("double")
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.min(F.when((start <= lo) & (lo < F.col("_cum")), F.col(value))).alias(f"_{name}_lo"),
                 F.min(F.when((start <= hi) & (hi < F.col("_cum")), F.col(value))).alias(f"_{name}_hi"),
                 F.first(pos - lo).alias(f"_{name}_f")]
    agg = run.groupBy(*group_cols).agg(*aggs)
    return agg.select(*group_cols, *[
        (F.col(f"_{n}_lo").cast("double")
         + F.col(f"_{n}_f") * (F.col(f"_{n}_hi").cast("double") - F.col(f"_{n}_lo").cast("double"))).alias(n)
        for n in probs])
