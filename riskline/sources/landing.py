"""Loaders, reloads and sinks for the landing and log tables.

Parquet has no transactions, so every multi-table write goes to a new
snapshot folder and a small pointer file is switched last; appends write one
Spark job (task outputs are committed together); stream sinks overwrite the
folder of their micro-batch, so a replayed batch replaces itself.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.json_schemas import ALERT_BODY
from riskline.operators.quality import ALLOWED_TERMS
from riskline.session import materialize
from riskline.sources import fs
from riskline.sources.tables import SCHEMAS

LOAD_ORDER = ["borrowers", "loan_applications", "account_txns"]
EVENT_TIME = {"borrowers": "first_seen_at", "loan_applications": "applied_at", "account_txns": "txn_ts"}
PRODUCTION_CLIENT_FROM = 10_000_000


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules]))


def load_rules(table: str, known_client: Column) -> list[tuple[str, Column]]:
    """Business rules a landing row must pass to be loaded (name, condition that must hold)."""
    if table == "loan_applications":
        return [("amount_not_positive", F.col("amount") > 0),
                ("term_not_allowed", F.col("term_months").isin(ALLOWED_TERMS)),
                ("unknown_client", known_client)]
    if table == "account_txns":
        return [("direction_not_allowed", F.col("direction").isin("in", "out")),
                ("unknown_client", known_client)]
    return []


def _pointer(root: str) -> str:
    return os.path.join(root, "CURRENT")


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the snapshot the pointer names, or None before the first load."""
    pointer = _pointer(root)
    if not fs.exists(spark, pointer):
        return None
    latest = spark.read.schema("number long, snapshot string").json(pointer).agg(F.max_by("snapshot", "number")).first()[0]
    return os.path.join(root, "snapshots", latest) if latest else None


def _switch(spark: SparkSession, root: str, snapshot_id: str) -> None:
    """Point readers at the new snapshot with a line of a higher number; older lines stay, so one is always readable."""
    pointer, top = _pointer(root), 0
    if fs.exists(spark, pointer):
        top = spark.read.schema("number long, snapshot string").json(pointer).agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(top + 1, snapshot_id)], "number long, snapshot string").coalesce(1).write.mode("append").json(pointer)


def load_portfolio(spark: SparkSession, landing: dict[str, DataFrame], root: str) -> DataFrame:
    """Validate and load borrowers, applications and transactions into a new month-partitioned snapshot.

    Identical copies are dropped; rows breaking a rule go to ``quarantine``
    with their reasons; accepted rows are written partitioned by event month,
    in files that hold one month each and split large months.
    The pointer switches to the snapshot only after all three tables are
    written. Returns the per-table counts (also written with the snapshot).
    """
    snapshot_id = uuid.uuid4().hex
    folder = os.path.join(root, "snapshots", snapshot_id)
    clients = landing["borrowers"].select("client_id").distinct()
    counts = []
    for table in LOAD_ORDER:
        raw = landing[table]
        distinct = raw.dropDuplicates()
        if table == "borrowers":
            distinct = distinct.withColumn("segment", F.coalesce(F.col("segment"), F.lit("existing")))
            checked = distinct.withColumn("_reasons", F.array().cast("array<string>"))
        else:
            marked = distinct.join(clients.withColumn("_known", F.lit(True)), "client_id", "left")
            known = F.coalesce(F.col("_known"), F.lit(False))
            checked = marked.withColumn("_reasons", _reasons(load_rules(table, known))).drop("_known")
        checked = materialize(checked)
        month = F.date_format(F.col(EVENT_TIME[table]), "yyyy-MM")
        accepted = checked.filter(F.size("_reasons") == 0).drop("_reasons").withColumn("event_month", month)
        rejected = checked.filter(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons")
        accepted.hint("rebalance", "event_month").write.mode("overwrite").partitionBy("event_month").parquet(os.path.join(folder, table))
        rejected.write.mode("overwrite").parquet(os.path.join(folder, "quarantine", table))
        stats = checked.agg(F.count("*").alias("n"), F.count_if(F.size("_reasons") > 0).alias("r")).first()
        n_read = raw.count()
        counts.append((table, n_read, n_read - stats["n"], stats["r"], stats["n"] - stats["r"]))
    result = spark.createDataFrame(
        counts, "table_name string, rows_read long, copies_dropped long, rows_rejected long, rows_loaded long")
    result.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_load_counts"))
    _switch(spark, root, snapshot_id)
    return spark.read.parquet(os.path.join(folder, "_load_counts"))


def read_loaded(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A loaded table of the current snapshot, with its declared schema (partition column dropped)."""
    folder = current_snapshot(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no snapshot loaded under {root}")
    return spark.read.parquet(os.path.join(folder, table)).select(*SCHEMAS[table].fieldNames())


def write_ranged(df: DataFrame, path: str, client_from: int = PRODUCTION_CLIENT_FROM) -> None:
    """Write a base table partitioned by client id range ('base' / 'production')."""
    ranged = df.withColumn("id_range", F.when(F.col("client_id") >= client_from, "production").otherwise("base"))
    ranged.write.mode("overwrite").partitionBy("id_range").parquet(path)


def replace_production_range(batch: DataFrame, path: str, client_from: int = PRODUCTION_CLIENT_FROM) -> None:
    """Idempotently replace the production id range of a table with ``batch``.

    Only the ``id_range=production`` partition is overwritten; base rows are
    untouched, and rerunning with the same batch gives the same table. An empty
    batch leaves no production rows.
    """
    batch.filter(F.col("client_id") >= client_from).write.mode("overwrite").parquet(
        os.path.join(path, "id_range=production"))


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV: booleans as t/f, NULL as an empty field, text quoted when needed."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "boolean":
            c = F.when(c, F.lit("t")).when(~c, F.lit("f"))
        elif field.dataType.typeName() == "timestamp_ntz":
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        cols.append(c.alias(field.name))
    (df.select(*cols).write.mode("overwrite")
     .option("header", False).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


# Marker a quoted empty field reads as, so an empty text stays distinct from NULL (an unquoted empty field).
EMPTY_MARK = "\u0001"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read headerless CSV written by :func:`write_csv` back with the declared schema."""
    text_schema = ", ".join(
        f"`{f.name}` {'string' if f.dataType.typeName() in ('boolean', 'timestamp_ntz') else f.dataType.simpleString()}"
        for f in schema.fields)
    raw = (spark.read.schema(text_schema).option("header", False).option("quote", '"').option("escape", '"')
           .option("nullValue", "").option("emptyValue", EMPTY_MARK)
           .option("multiLine", True).option("mode", "FAILFAST")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "boolean":
            c = F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))
        elif f.dataType.typeName() == "timestamp_ntz":
            c = F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
        elif f.dataType.typeName() == "string":
            c = F.when(c == EMPTY_MARK, F.lit("")).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def alert_rows(webhooks: DataFrame) -> DataFrame:
    """Parse webhook deliveries; ``accepted`` marks bodies that are objects with a string title."""
    v = F.try_parse_json(F.col("body"))
    is_object = F.json_object_keys(F.col("body")).isNotNull()
    title_type = F.schema_of_variant(F.try_variant_get(v, "$.title", "variant"))
    parsed = F.from_json(F.col("body"), ALERT_BODY)
    labels = F.try_variant_get(v, "$.labels", "map<string,string>")
    return webhooks.select(
        "received_at", "body",
        (is_object & F.coalesce(title_type == "STRING", F.lit(False))).alias("accepted"),
        parsed["title"].alias("title"),
        F.coalesce(F.try_variant_get(v, "$.message", "string"), F.lit("")).alias("message"),
        F.coalesce(F.try_variant_get(v, "$.state", "string"), F.lit("firing")).alias("state"),
        F.coalesce(labels, F.create_map().cast("map<string,string>")).alias("labels"))


ALERT_COLUMNS = ["received_at", "title", "message", "state", "labels"]


def ingest_alerts(webhooks: DataFrame) -> DataFrame:
    """Accepted alert rows with the receiver's defaults (empty message, 'firing', empty labels)."""
    return alert_rows(webhooks).filter("accepted").select(*ALERT_COLUMNS)


def _highest(spark: SparkSession, log_path: str, column: str, where: str = "true") -> int:
    """The highest id in a log folder so far; 0 for a new log."""
    if not fs.exists(spark, log_path):
        return 0
    log = spark.read.option("basePath", log_path).parquet(os.path.join(log_path, "*"))
    return int(log.where(where).agg(F.max(column)).first()[0] or 0)


def write_alert_batch(webhooks: DataFrame, log_path: str, quarantine_path: str, batch_id: int) -> None:
    """Append one batch to the alert log with increasing event ids; rejected deliveries are quarantined.

    Each batch overwrites its own ``batch_id`` folder, so replaying a batch does
    not duplicate rows. Event ids continue above the highest id of earlier batches.
    """
    top = _highest(webhooks.sparkSession, log_path, "event_id", f"batch_id < {int(batch_id)}")
    rows = alert_rows(webhooks)
    accepted = rows.filter("accepted").select(*ALERT_COLUMNS).withColumn(
        "event_id", F.lit(top + 1) + F.monotonically_increasing_id())
    accepted.write.mode("overwrite").parquet(os.path.join(log_path, f"batch_id={batch_id}"))
    rows.filter(~F.col("accepted")).select("received_at", "body").write.mode("overwrite").parquet(
        os.path.join(quarantine_path, f"batch_id={batch_id}"))


def append_decisions(existing_log: DataFrame, scored: DataFrame, log_path: str, decided_at: str) -> DataFrame:
    """Append scored rows to a decision log folder in one write; returns the appended rows.

    Ids are distinct and greater than every existing id: the current maximum
    plus a per-row id unique across tasks. Scores are stored as decimal(8,6).
    """
    top = max(existing_log.agg(F.max("decision_id").alias("m")).first()["m"] or 0,
              _highest(existing_log.sparkSession, log_path, "decision_id"))
    rows = scored.select(
        (F.lit(int(top)) + F.lit(1) + F.monotonically_increasing_id()).alias("decision_id"),
        F.col("application_id").cast("long"), F.col("model_version").cast("string"),
        F.col("score").cast("decimal(8,6)").alias("score"), "decision",
        F.col("challenger_score").cast("decimal(8,6)").alias("challenger_score"),
        F.lit(decided_at).cast("timestamp_ntz").alias("decided_at"))
    target = os.path.join(log_path, f"append-{uuid.uuid4().hex}")
    rows.write.mode("errorifexists").parquet(target)
    return existing_log.sparkSession.read.schema(SCHEMAS["decision_log"]).parquet(target)


def read_log_folder(spark: SparkSession, log_path: str, table: str) -> DataFrame:
    """Read every appended batch under a log folder with the table's declared schema."""
    return spark.read.schema(SCHEMAS[table]).option("recursiveFileLookup", True).parquet(log_path)


def append_monitoring_events(existing_log: DataFrame, events: DataFrame, log_path: str, created_at: str) -> DataFrame:
    """Append (batch_name, report_type, drift_detected, metrics) events in one write; returns them.

    Event ids continue above the existing log's highest id, so "latest per
    batch and type" picks the new reports.
    """
    top = max(existing_log.agg(F.max("event_id").alias("m")).first()["m"] or 0,
              _highest(existing_log.sparkSession, log_path, "event_id"))
    rows = events.select((F.lit(int(top)) + F.lit(1) + F.monotonically_increasing_id()).alias("event_id"),
                         "batch_name", "report_type", "drift_detected", "metrics",
                         F.lit(created_at).cast("timestamp_ntz").alias("created_at"))
    target = os.path.join(log_path, f"append-{uuid.uuid4().hex}")
    rows.write.mode("errorifexists").parquet(target)
    return existing_log.sparkSession.read.schema(SCHEMAS["monitoring_log"]).parquet(target)
