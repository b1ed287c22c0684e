"""Point-in-time credit features per loan application.

An application's N-day window holds its client's transactions with
``applied_at - N days <= txn_ts < applied_at``: the strict upper bound keeps
anything at or after the application out, so later transactions never change a
feature.

Plan shape (designed for a fact table of billions of transactions where one
client may hold a tenth of them):

* the payload is parsed once, before the join, into the three fields used;
* the interval join is an equi-join on ``(client_id, time bucket, salt)``:
  each application is replicated over the at most seven 30-day buckets its
  180-day window touches, so a very active client's transactions are spread
  over many join keys instead of one; a (client, bucket) key that still holds
  more than a task's budget of rows is salted (its transactions spread by a
  hash of the id, its applications replicated per salt);
* it is an inner join, so either side of a skewed key can be split; clients
  without transactions are restored by the left join to the applications;
* one aggregate computes all thirteen windowed measures per application.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.functions.contract import FEATURE_VIEW_COLUMNS, SCORING_FROM
from riskline.functions.expressions import ntz_micros, safe_ratio, ts_literal
from riskline.functions.json_schemas import DETAILS

BUCKET_DAYS = 30
LOOKBACK_DAYS = 180
SUM_TYPE = T.DecimalType(22, 2)


def parse_details(txns: DataFrame) -> DataFrame:
    """Typed payload fields per transaction; an absent or null key, or a payload that is not an object, gives NULL.

    Identical copies of a transaction give one row (de-duplicated after projection).
    """
    parsed = F.from_json(F.col("details"), DETAILS)
    is_object = F.json_object_keys(F.col("details")).isNotNull()
    fields = {
        "merchant": parsed["merchant"], "channel": parsed["channel"], "mcc": parsed["mcc"],
        "hour": parsed["hour"], "city": parsed["geo"]["city"], "country": parsed["geo"]["country"],
    }
    cols = [F.when(is_object, expr).alias(name) for name, expr in fields.items()]
    return txns.select("txn_id", *cols).distinct()


def eligible_applications(apps: DataFrame, scoring_from: str = SCORING_FROM) -> DataFrame:
    """Applications that get features: labelled, or applied on/after the scoring cut-off."""
    return apps.filter(F.col("has_default_12m").isNotNull()
                       | (F.col("applied_at") >= ts_literal(scoring_from)))


def _bucket(ts: Column, days: int) -> Column:
    """Index of the ``days``-long calendar bucket holding ``ts`` (time-zone free)."""
    return F.floor(F.unix_date(F.to_date(ts)) / F.lit(days)).cast("long")


def _window_start(days: int) -> Column:
    return F.col("applied_at") - F.make_dt_interval(F.lit(days))


# Transactions per join task above which a (client, bucket) key is split across salts.
ROWS_PER_KEY = 2_000_000


def hot_keys(txns: DataFrame, bucket_days: int = BUCKET_DAYS, rows_per_key: int = ROWS_PER_KEY) -> DataFrame:
    """(client, bucket) keys holding more than ``rows_per_key`` transactions, with a salt count each.

    Counted on the landed rows (two columns, partial aggregation), as the count
    only balances work. The result has at most ``total rows / rows_per_key``
    rows, which is the bound that makes it safe to broadcast.
    """
    counts = txns.groupBy(F.col("client_id").alias("t_client_id"),
                          _bucket(F.col("txn_ts"), bucket_days).alias("t_bucket")).agg(F.count("*").alias("_n"))
    return counts.filter(F.col("_n") > rows_per_key).select(
        "t_client_id", "t_bucket", F.ceil(F.col("_n") / F.lit(rows_per_key)).cast("int").alias("_salts"))


def salting_plan(txns: DataFrame, bucket_days: int = BUCKET_DAYS,
                 rows_per_key: int = ROWS_PER_KEY) -> DataFrame | None:
    """Hot keys to salt, or None when the whole table fits one key's budget (no key can be hot)."""
    if txns.count() <= rows_per_key:
        return None
    return hot_keys(txns, bucket_days, rows_per_key)


def transactions_in_reach(apps: DataFrame, txns: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Transactions between the earliest look-back start and the last application: a constant range for the scan.

    The range is read with one small query over ``apps``; without applications
    no transaction is in reach.
    """
    first, last = apps.agg(F.min("applied_at").cast("string"), F.max("applied_at").cast("string")).first()
    start = F.lit(first).cast("timestamp_ntz") - F.make_dt_interval(F.lit(lookback_days))
    return txns.filter((F.col("txn_ts") >= start) & (F.col("txn_ts") < F.lit(last).cast("timestamp_ntz")))


def lookback_pairs(apps: DataFrame, txns: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                   bucket_days: int = BUCKET_DAYS, include_lower: bool = True,
                   hot: DataFrame | None = None) -> DataFrame:
    """Pairs (application, transaction) of the same client with the transaction in the look-back window.

    The window is ``[applied_at - lookback_days, applied_at)``, or open at the
    lower end when ``include_lower`` is false. It is an equi-join on
    ``(client_id, bucket, salt)`` plus the exact range as a residual condition,
    so no nested loop is planned. Keys with more than ``rows_per_key``
    transactions are split: their transactions spread over salts by a hash of
    the transaction id, and their applications are replicated once per salt.
    ``hot`` lists those keys (see :func:`salting_plan`); None means no key is hot.
    """
    tx = txns.withColumnRenamed("client_id", "t_client_id").withColumn(
        "t_bucket", _bucket(F.col("txn_ts"), bucket_days))
    keys = apps.select(
        "application_id", "client_id", "applied_at",
        F.explode(F.sequence(_bucket(_window_start(lookback_days), bucket_days),
                             _bucket(F.col("applied_at"), bucket_days))).alias("bucket"))
    if hot is None:
        tx = tx.withColumn("t_salt", F.lit(0).cast("long"))
        keys = keys.withColumn("salt", F.lit(0))
    else:
        hot = F.broadcast(hot)
        tx = tx.join(hot, ["t_client_id", "t_bucket"], "left").withColumn(
            "t_salt", F.pmod(F.xxhash64(F.col("txn_id")), F.coalesce(F.col("_salts"), F.lit(1)))).drop("_salts")
        keys = keys.join(hot, (keys["client_id"] == hot["t_client_id"]) & (keys["bucket"] == hot["t_bucket"]),
                         "left").select("application_id", "client_id", "applied_at", "bucket",
                                        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
                                        .alias("salt"))
    lower = (tx["txn_ts"] >= _window_start(lookback_days)) if include_lower \
        else (tx["txn_ts"] > _window_start(lookback_days))
    return keys.join(
        tx,
        (keys["client_id"] == tx["t_client_id"]) & (keys["bucket"] == tx["t_bucket"])
        & (keys["salt"] == tx["t_salt"]) & lower & (tx["txn_ts"] < keys["applied_at"]),
        "inner").drop("t_client_id", "t_bucket", "t_salt", "bucket", "salt")


def lookback_aggregates(apps: DataFrame, txns: DataFrame, bucket_days: int = BUCKET_DAYS,
                        rows_per_key: int = ROWS_PER_KEY) -> DataFrame:
    """Windowed transaction measures per application, for applications with any transaction in 180 days.

    ``apps`` needs application_id, client_id, applied_at; ``txns`` are the
    transactions as landed (identical copies are counted once here). Returns one
    row per application that has at least one transaction in its 180-day window.
    """
    txns = transactions_in_reach(apps, txns)
    # One parse per payload; a payload that is not an object parses to NULL fields.
    parsed = F.from_json(F.col("details"), DETAILS)
    # Identical copies are removed after projecting to the few fields used, so
    # the (possibly kB-long) payload never crosses a shuffle.
    tx = txns.select(
        "txn_id", "client_id", "txn_ts", "amount", "direction", "category",
        parsed["merchant"].alias("merchant"), parsed["channel"].alias("channel"),
        parsed["geo"]["city"].alias("city")).distinct()
    joined = lookback_pairs(apps.select("application_id", "client_id", "applied_at"), tx,
                            LOOKBACK_DAYS, bucket_days, hot=salting_plan(txns, bucket_days, rows_per_key))
    out = F.col("direction") == "out"
    inn = F.col("direction") == "in"
    w30 = F.col("txn_ts") >= _window_start(30)
    w90 = F.col("txn_ts") >= _window_start(90)
    hour = F.hour(F.col("txn_ts"))
    night = (hour >= 23) | (hour < 6)

    def total(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("amount")))

    def names(c: Column) -> Column:
        # Several distinct counts would copy every joined row; a set holds only the window's distinct names.
        return F.size(F.collect_set(c)).cast("long")

    return joined.groupBy("application_id").agg(
        F.count_if(out & w30).alias("out_cnt_30d"), total(out & w30).alias("out_sum_30d"),
        F.count_if(out & w90).alias("out_cnt_90d"), total(out & w90).alias("out_sum_90d"),
        F.count_if(out).alias("out_cnt_180d"), total(out).alias("out_sum_180d"),
        F.count_if(inn & w90).alias("in_cnt_90d"), total(inn & w90).alias("in_sum_90d"),
        names(F.when(w90, F.col("category"))).alias("n_categories_90d"),
        names(F.when(w90, F.col("merchant"))).alias("n_merchants_90d"),
        F.count_if(out & w90 & night).alias("night_out_cnt_90d"),
        F.count_if(out & w90 & (F.col("channel") == "mobile")).alias("mobile_out_cnt_90d"),
        names(F.col("city")).alias("n_cities_180d"),
    )


COUNT_COLUMNS = ["out_cnt_30d", "out_cnt_90d", "out_cnt_180d", "in_cnt_90d", "n_categories_90d",
                 "n_merchants_90d", "night_out_cnt_90d", "mobile_out_cnt_90d", "n_cities_180d"]
SUM_COLUMNS = ["out_sum_30d", "out_sum_90d", "out_sum_180d", "in_sum_90d"]


def credit_features(apps: DataFrame, txns: DataFrame, clients: DataFrame,
                    scoring_from: str = SCORING_FROM, integer_shares: bool = False,
                    bucket_days: int = BUCKET_DAYS, rows_per_key: int = ROWS_PER_KEY,
                    only_their_clients: bool = False) -> DataFrame:
    """The 32-column feature view: one row per eligible application.

    ``apps`` must have identical copies removed (see
    :func:`riskline.sources.tables.distinct_rows`); identical copies of
    transactions are removed here, after projection. With
    ``integer_shares=True`` the night and mobile shares are truncated integer
    quotients, as the original database computed them. ``only_their_clients``
    semi-joins the transactions to the applications' clients first, which pays
    off when ``apps`` is a small request set (lookups, micro-batches).
    """
    eligible = eligible_applications(apps, scoring_from)
    if only_their_clients:
        # For a few requested applications, keep only their clients' transactions before any shuffle.
        txns = txns.join(eligible.select("client_id").distinct(), "client_id", "left_semi")
    aggs = lookback_aggregates(eligible, txns, bucket_days, rows_per_key)
    base = eligible.join(aggs, "application_id", "left")
    profile = clients.select("client_id", F.col("first_seen_at"))
    df = base.join(profile, "client_id", "left")
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in COUNT_COLUMNS}
    fills.update({c: F.coalesce(F.col(c), F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE) for c in SUM_COLUMNS})
    df = df.withColumns(fills)
    tenure = (ntz_micros(F.col("applied_at")) - ntz_micros(F.col("first_seen_at"))) / F.lit(86_400_000_000.0)
    if integer_shares:
        def share(num: str) -> Column:
            return F.when(F.col("out_cnt_90d") != 0,
                          (F.col(num) / F.col("out_cnt_90d")).cast("long").cast("double"))
    else:
        def share(num: str) -> Column:
            return safe_ratio(F.col(num), F.col("out_cnt_90d"))
    df = df.withColumns({
        "tenure_days": tenure,
        "income_missing": F.col("income").isNull().cast("int"),
        "util_income_30d": safe_ratio(F.col("out_sum_30d"), F.col("income").cast("double") / F.lit(12.0)),
        "spend_trend_90_30": safe_ratio(F.col("out_sum_90d"), F.col("out_sum_30d")),
        "night_share_90d": share("night_out_cnt_90d"),
        "mobile_share_90d": share("mobile_out_cnt_90d"),
        "inflow_coverage_90d": safe_ratio(F.col("in_sum_90d"), F.col("out_sum_90d")),
    })
    return df.select(*FEATURE_VIEW_COLUMNS)


def client_spend_profile(apps: DataFrame, txns: DataFrame, bucket_days: int = BUCKET_DAYS,
                         rows_per_key: int = ROWS_PER_KEY) -> DataFrame:
    """Last-month outflow over monthly income and the night share of 90-day outflows.

    A transaction counts when it precedes the application and its age in whole
    days is at most 30 (or 90). Night uses the payload's local ``hour``
    (23:00-05:59); a NULL hour is not night. Missing values become 0.
    """
    hour = F.from_json(F.col("details"), DETAILS)["hour"]
    outflows = transactions_in_reach(apps, txns, 91).filter(F.col("direction") == "out")
    tx = outflows.select(
        "txn_id", "client_id", "txn_ts", "amount", hour.alias("hour")).distinct()
    pairs = lookback_pairs(apps.select("application_id", "client_id", "applied_at"), tx, 91, bucket_days,
                           include_lower=False,
                           hot=salting_plan(outflows, bucket_days, rows_per_key))
    in30 = F.col("txn_ts") > _window_start(31)
    aggs = pairs.groupBy("application_id").agg(
        F.sum(F.when(in30, F.col("amount"))).alias("out_30"),
        F.count("*").alias("n_90"),
        F.count_if((F.col("hour") >= 23) | (F.col("hour") < 6)).alias("night_90"))
    df = apps.select("application_id", "income").join(aggs, "application_id", "left")
    util = F.coalesce(safe_ratio(F.col("out_30"), F.col("income")), F.lit(0.0))
    util = F.when(F.col("out_30").isNull(), F.lit(0.0)).otherwise(util)
    night = F.coalesce(safe_ratio(F.col("night_90"), F.col("n_90")), F.lit(0.0))
    return df.select("application_id", util.alias("spend_util_30d"), night.alias("night_share_90d"))
