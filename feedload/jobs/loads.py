"""Load jobs: each run loads into a fresh catalog database seeded from the warehouse catalog and ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.plans.ledger import interrupted_loads, pending_replays
from feedload.plans.loader import MISSING, Loader, unrouted_paths, work_items
from feedload.session import stage
from feedload.sinks.warehouse import SOURCE_FILE, Warehouse
from feedload.tables import FeedTables

OUTCOME_COLUMNS = ["path", "target_table", "status", "rows_loaded"]


def prepare_warehouse(spark: SparkSession, t: FeedTables) -> Warehouse:
    """A fresh database holding the catalog's target tables, the ledger so far and an audit table."""
    wh = Warehouse.fresh(spark)
    wh.create_from_catalog(t.target_columns)
    wh.ensure_ledger(t.load_ledger)
    wh.ensure_audit()
    return wh


def run_load(spark: SparkSession, folder: str, routes_where=None, include_unrouted: bool = False):
    """Load every new routed file; returns (outcomes, warehouse)."""
    t = FeedTables(spark, folder)
    wh = prepare_warehouse(spark, t)
    routes = t.feed_routes if routes_where is None else t.feed_routes.where(routes_where)
    out = Loader(spark, wh, t.feed_lines).load(work_items(t.feed_files, routes))
    if include_unrouted:
        out = out.unionByName(unrouted_paths(t.feed_files, t.feed_routes))
    return out, wh


def _chain_is(name: str):
    return F.to_json("transformers") == F.lit(f'["{name}"]')


def load_tracking_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Load new files of tracking routes; one outcome per (path, table)."""
    out, _ = run_load(spark, folder, _chain_is("tracking"))
    return out.select(*OUTCOME_COLUMNS)


def load_email_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load new files of the mail route with the email preset."""
    out, _ = run_load(spark, folder, _chain_is("email"))
    return out.select(*OUTCOME_COLUMNS)


def load_reader_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load new files of reader routes, one row per reader event."""
    out, _ = run_load(spark, folder, _chain_is("reader"))
    return out.select(*OUTCOME_COLUMNS)


def load_csv_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load new files of CSV routes without transformers as untyped string columns."""
    where = (F.col("file_format") == "csv") & (F.coalesce(F.size("transformers"), F.lit(0)) <= 0)
    out, _ = run_load(spark, folder, where)
    return out.select(*OUTCOME_COLUMNS)


def load_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The whole load over the listing, unrouted files included."""
    out, _ = run_load(spark, folder, include_unrouted=True)
    return out.select(*OUTCOME_COLUMNS)


def _audit(spark: SparkSession, folder: str, msg_type: str) -> DataFrame:
    _, wh = run_load(spark, folder, include_unrouted=True)
    return wh.table("audit").where(F.col("msg_type") == msg_type)


def audit_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load audit events of a full load: one per loaded (file, table) with its row count."""
    return _audit(spark, folder, "load").select("msg_type", "fileName", "tableName", "count", "timestamp")


def audit_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-column audit events of a full load: one per column added to an existing table."""
    return _audit(spark, folder, "missing_column").select("msg_type", "column", "fileName", "tableName", "timestamp")


def audit_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Error audit events of a full load: one per failed (file, table) with its message."""
    return _audit(spark, folder, "error").select("msg_type", "fileName", "tableName", "error", "timestamp")


def dead_letter_files(spark: SparkSession, folder: str) -> DataFrame:
    """Failed (file, table) pairs of a full load, as the ledger rows that queue them for replay."""
    out, wh = run_load(spark, folder, include_unrouted=True)
    failed = out.where(F.col("status") == "failed").select("path", "target_table", "load_id")
    return (
        wh.table("load_ledger")
        .where(F.col("status") == "failed")
        .join(failed, ["path", "target_table", "load_id"], "left_semi")
        .select("path", "target_table", "load_id", "status", "error")
    )


def bisect_failing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of JSON routes with transformers that fail when loaded alone."""
    t = FeedTables(spark, folder)
    wh = prepare_warehouse(spark, t)
    routes = t.feed_routes.where((F.col("file_format") == "json") & (F.size("transformers") > 0))
    out = Loader(spark, wh, t.feed_lines).load(work_items(t.feed_files, routes), skip_loaded=False)
    return out.where(F.col("status") == "failed").select("path", "target_table")


def _reload(spark: SparkSession, t: FeedTables, wh: Warehouse, pairs: DataFrame) -> DataFrame:
    """Load (path, target_table[, load_id]) pairs once each; unlisted paths are ``missing``."""
    items = work_items(t.feed_files, t.feed_routes).join(pairs, ["path", "target_table"])
    gone = pairs.join(items.select("path", "target_table"), ["path", "target_table"], "left_anti")
    out = Loader(spark, wh, t.feed_lines).load(items, skip_loaded=False)
    lid = F.col("load_id") if "load_id" in pairs.columns else F.lit(None).cast("string")
    missing = gone.select(
        "path", "target_table", F.lit(MISSING).alias("status"), F.lit(None).cast("long").alias("rows_loaded"),
        lid.alias("load_id"), F.lit(None).cast("string").alias("error"),
    )
    return out.unionByName(missing)


def replay_failed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Reload every pending (path, table) of the ledger once and report the new outcomes."""
    t = FeedTables(spark, folder)
    wh = prepare_warehouse(spark, t)
    pending = stage(pending_replays(wh.table("load_ledger")).select("path", "target_table"))
    return _reload(spark, t, wh, pending).select(*OUTCOME_COLUMNS)


def recover_interrupted_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Finish loads that started and never ended, under their recorded load ids."""
    t = FeedTables(spark, folder)
    wh = prepare_warehouse(spark, t)
    stuck = stage(interrupted_loads(wh.table("load_ledger")).select("path", "target_table", "load_id"))
    return _reload(spark, t, wh, stuck).select("path", "target_table", "load_id", "status", "rows_loaded")


def reconcile_loaded_counts(spark: SparkSession, folder: str) -> DataFrame:
    """After a full load: rows per table and file against the load audit counts."""
    out, wh = run_load(spark, folder)
    audit = wh.table("audit").where(F.col("msg_type") == "load").groupBy(
        F.col("tableName").alias("target_table"), F.col("fileName").alias("path")
    ).agg(F.sum("count").alias("audit_rows"))
    tables = [r.target_table for r in audit.select("target_table").distinct().collect() if wh.exists(r.target_table)]
    counted = None
    for name in tables:
        part = wh.table(name).groupBy(F.lit(name).alias("target_table"), F.col(SOURCE_FILE).alias("path")).agg(
            F.count(F.lit(1)).alias("table_rows")
        )
        counted = part if counted is None else counted.unionByName(part)
    if counted is None:
        counted = spark.createDataFrame([], "target_table string, path string, table_rows bigint")
    joined = audit.join(counted, ["target_table", "path"], "full")
    return joined.select(
        "target_table", "path",
        F.coalesce("table_rows", F.lit(0)).cast("long").alias("table_rows"),
        F.coalesce("audit_rows", F.lit(0)).cast("long").alias("audit_rows"),
        (F.coalesce("table_rows", F.lit(0)) == F.coalesce("audit_rows", F.lit(0))).alias("matches"),
    )
