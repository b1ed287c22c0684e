"""Data-quality checks: declared business rules, orphans, duplicate keys and load counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.session import materialize

ALLOWED_TERMS = [6, 12, 24, 36, 48, 60]

BROADCAST_ROWS = 1_000_000  # ids only: at most some tens of MB on each executor


def _violations(rules: list[tuple[str, Column]]) -> Column:
    """Names of the broken rules, in rule order; a NULL input breaks no rule."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                     for name, cond in rules]))


def application_rules() -> list[tuple[str, Column]]:
    """Declared rules of loan applications, in reporting order."""
    return [
        ("amount_not_positive", F.col("amount") <= 0),
        ("term_not_allowed", ~F.col("term_months").isin(ALLOWED_TERMS)),
        ("purpose_too_long", F.char_length("purpose") > 64),
        ("employment_status_too_long", F.char_length("employment_status") > 32),
    ]


def transaction_rules() -> list[tuple[str, Column]]:
    """Declared rules of account transactions, in reporting order."""
    return [
        ("direction_not_allowed", ~F.col("direction").isin("in", "out")),
        ("category_too_long", F.char_length("category") > 64),
    ]


def check_constraints(apps: DataFrame, txns: DataFrame) -> DataFrame:
    """Distinct rows breaking at least one rule, with every rule each breaks.

    Identical copies collapse after projection to (table, row id, violations).
    """
    a = apps.select(F.lit("loan_applications").alias("table_name"),
                    F.col("application_id").alias("row_id"), _violations(application_rules()).alias("violations"))
    t = txns.select(F.lit("account_txns").alias("table_name"),
                    F.col("txn_id").alias("row_id"), _violations(transaction_rules()).alias("violations"))
    return a.unionByName(t).filter(F.size("violations") > 0).distinct()


def orphan_rows(apps: DataFrame, txns: DataFrame, clients: DataFrame) -> DataFrame:
    """Applications and transactions whose client has no borrowers row (anti-joins)."""
    ids = clients.select("client_id")
    a = apps.join(ids, "client_id", "left_anti").select(
        F.lit("loan_applications").alias("table_name"), F.col("application_id").alias("row_id"), "client_id")
    t = txns.join(ids, "client_id", "left_anti").select(
        F.lit("account_txns").alias("table_name"), F.col("txn_id").alias("row_id"), "client_id")
    return a.unionByName(t).distinct()


def _row_hash(df: DataFrame) -> Column:
    """64-bit hash of a whole row. Hashing skips nulls, so which columns are null is hashed as well."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values on two or more rows, with the number of rows and of distinct rows among them.

    Rows of one key are told apart by their hashes, so that no payload is shuffled.
    """
    parts = []
    for name, (df, key) in tables.items():
        per_row = df.groupBy(key, _row_hash(df).alias("_row")).agg(F.count("*").alias("_n"))
        agg = per_row.groupBy(key).agg(F.sum("_n").alias("n_rows"), F.count("*").alias("n_variants"))
        parts.append(agg.filter(F.col("n_rows") >= 2).select(
            F.lit(name).alias("table_name"), F.col(key).cast("long").alias("key_value"),
            F.col("n_rows").cast("long").alias("n_rows"), F.col("n_variants").cast("long").alias("n_variants")))
    return reduce(DataFrame.unionByName, parts)


def load_summary(clients: DataFrame, apps: DataFrame, txns: DataFrame) -> DataFrame:
    """Distinct row count per base table and the default rate of labelled applications.

    Copies are found by key and row hash, so that no payload is shuffled.
    """
    def distinct(df: DataFrame, key: str, *kept: str) -> DataFrame:
        return df.select(key, _row_hash(df).alias("_row"), *kept).distinct()

    b = distinct(clients, "client_id").agg(F.count("*").alias("n_rows")).select(
        F.lit("borrowers").alias("table_name"), "n_rows", F.lit(None).cast("double").alias("default_rate"))
    a = distinct(apps, "application_id", "has_default_12m").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.col("has_default_12m").cast("double")).alias("default_rate")).select(
        F.lit("loan_applications").alias("table_name"), "n_rows", "default_rate")
    t = distinct(txns, "txn_id").agg(F.count("*").alias("n_rows")).select(
        F.lit("account_txns").alias("table_name"), "n_rows", F.lit(None).cast("double").alias("default_rate"))
    return b.unionByName(a).unionByName(t)


def redelivered_rows(df: DataFrame, key: str, long_text: str) -> DataFrame:
    """Rows that repeat another row under a new ``key``, with ``original_<key>``, the smallest key of that content.

    Identical copies count once. Rows agree if all columns but the key do, nulls
    included. The long text column is compared by its SHA-256, so that no payload
    is shuffled; the result holds the digest in its place.
    """
    content = [c for c in df.columns if c != key]
    rows = df.withColumn(long_text, F.unhex(F.sha2(long_text, 256)))
    originals = rows.groupBy(*content).agg(F.min(key).alias("_first"), F.max(key).alias("_last")).where("_first < _last")
    same = reduce(lambda a, b: a & b, [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in content])
    return rows.alias("r").join(originals.alias("o"), same).where(F.col(f"r.{key}") > F.col("o._first")).select(
        "r.*", F.col("o._first").alias(f"original_{key}")).dropDuplicates([key])


def short_list(ids: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``ids`` computed once, and marked for broadcast if there are at most ``most``, so that what they are joined to is not shuffled."""
    ids = materialize(ids)
    return F.broadcast(ids) if ids.count() <= most else ids


def without_copies(df: DataFrame, key: str) -> DataFrame:
    """One row of each key, where rows of one key are identical copies.

    Only rows of keys that occur several times are shuffled; the others pass straight through.
    """
    repeated = short_list(df.groupBy(key).count().where("count > 1").select(key))
    return df.join(repeated, key, "left_anti").unionByName(df.join(repeated, key, "left_semi").dropDuplicates([key]))
