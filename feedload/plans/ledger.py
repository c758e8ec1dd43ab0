"""Views over the load ledger: current state, pending retries, stuck loads.

The ledger has one row per state change of a (path, target table) load:
``started``, then ``loaded`` or ``failed``, each under a ``load_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.functions.text import canonical_uri
from feedload.functions.time import utc_date
from feedload.sources.routing import route_files

LOADED, FAILED, STARTED = "loaded", "failed", "started"


def _latest(col_name: str):
    return F.max_by(col_name, F.struct("at", "entry_id"))


def current_status(ledger: DataFrame) -> DataFrame:
    """Per (path, target_table): status, attempts and first/last time.

    Status is ``loaded`` if any row is loaded, else the status of the latest
    row by ``at`` then ``entry_id``.
    """
    any_loaded = F.max((F.col("status") == LOADED).cast("int")) == 1
    return ledger.groupBy("path", "target_table").agg(
        F.when(any_loaded, F.lit(LOADED)).otherwise(_latest("status")).alias("status"),
        F.count_distinct("load_id").alias("attempts"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )


def pending_replays(ledger: DataFrame) -> DataFrame:
    """(path, target_table) pairs with a failed or started row and no loaded row."""
    grouped = ledger.groupBy("path", "target_table").agg(
        F.max((F.col("status") == LOADED).cast("int")).alias("_loaded"),
        F.max(F.col("status").isin(FAILED, STARTED).cast("int")).alias("_open"),
        _latest("status").alias("last_status"),
        F.count_distinct("load_id").alias("attempts"),
        _latest("load_id").alias("last_load_id"),
    )
    return grouped.where((F.col("_open") == 1) & (F.col("_loaded") == 0)).drop("_loaded", "_open")


def stuck_loads(ledger: DataFrame) -> DataFrame:
    """Load ids with a started row and no loaded or failed row."""
    started = F.col("status") == STARTED
    first_start = F.min_by(
        F.struct("path", "target_table", F.col("at").alias("started_at")),
        F.when(started, F.struct("at", "entry_id")),
    )
    grouped = ledger.groupBy("load_id").agg(
        F.max(started.cast("int")).alias("_started"),
        F.max(F.col("status").isin(LOADED, FAILED).cast("int")).alias("_ended"),
        first_start.alias("s"),
    )
    return grouped.where((F.col("_started") == 1) & (F.col("_ended") == 0)).select(
        "load_id", "s.path", "s.target_table", "s.started_at"
    )


def interrupted_loads(ledger: DataFrame) -> DataFrame:
    """(path, target_table, load_id) started but never ended, for pairs never loaded."""
    per_load = ledger.groupBy("path", "target_table", "load_id").agg(
        F.max((F.col("status") == STARTED).cast("int")).alias("_started"),
        F.max(F.col("status").isin(LOADED, FAILED).cast("int")).alias("_ended"),
        F.min(F.when(F.col("status") == STARTED, F.col("at"))).alias("started_at"),
    )
    loaded_pairs = ledger.where(F.col("status") == LOADED).select("path", "target_table").distinct()
    return (
        per_load.where((F.col("_started") == 1) & (F.col("_ended") == 0))
        .join(loaded_pairs, ["path", "target_table"], "left_anti")
        .select("path", "target_table", "load_id", "started_at")
    )


def loaded_pairs(ledger: DataFrame) -> DataFrame:
    """Distinct (path, target_table) with a loaded row (paths compared exactly)."""
    return ledger.where(F.col("status") == LOADED).select("path", "target_table").distinct()


def select_new_files(files: DataFrame, routes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Routed (path, target_table) pairs without a loaded ledger row.

    ``arrived_at`` is the path's latest arrival and ``files`` its number of
    listings (re-deliveries count).
    """
    routed = route_files(files, routes, ["dir", "target_table"])
    pairs = routed.groupBy("path", "target_table").agg(
        F.max("arrived_at").alias("arrived_at"), F.count("file_id").alias("files")
    )
    return pairs.join(loaded_pairs(ledger), ["path", "target_table"], "left_anti")


def normalize_file_uris(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Canonical URI per listed file and the tables it was loaded into under any scheme."""
    loaded = (
        ledger.where(F.col("status") == LOADED)
        .groupBy(canonical_uri(F.col("path")).alias("canonical_path"))
        .agg(F.array_sort(F.collect_set("target_table")).alias("loaded_tables"))
    )
    canon = files.select("file_id", "path", canonical_uri(F.col("path")).alias("canonical_path"))
    return canon.join(loaded, "canonical_path", "left").select(
        "file_id", "path", "canonical_path",
        F.coalesce("loaded_tables", F.array().cast("array<string>")).alias("loaded_tables"),
    )


def failures_by_cause(ledger: DataFrame) -> DataFrame:
    """Failed loads grouped by target table and cause, with the paths that each cause still holds back.

    The cause is the first line of the error with numbers made ``#``, so that
    messages differing only in numbers fall together; failures without an error share a null cause.
    """
    line = F.regexp_replace(F.split_part("error", F.lit("\n"), F.lit(1)), r"^\s+|\s+$", "")
    failed = ledger.where(F.col("status") == FAILED).groupBy("target_table", F.regexp_replace(line, "[0-9]+", "#").alias("cause"), "path").agg(
        F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    loaded = ledger.where(F.col("status") == LOADED).select("target_table", "path", F.lit(True).alias("loaded")).distinct()
    return failed.join(loaded, ["target_table", "path"], "left").groupBy("target_table", "cause").agg(
        F.sum("n").alias("failures"), F.count("*").alias("paths"), F.count_if(F.col("loaded").isNull()).alias("still_waiting"),
        F.min("first").alias("first_at"), F.max("last").alias("last_at"))


def file_load_latency(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Seconds from a path's first arrival to its first successful load, per table and day."""
    first_load = ledger.where(F.col("status") == LOADED).groupBy("path", "target_table").agg(
        F.min("at").alias("loaded_at")
    )
    first_arrival = files.groupBy("path").agg(F.min("arrived_at").alias("arrived_at"))
    latency = (F.unix_micros("loaded_at") - F.unix_micros("arrived_at")) / F.lit(1_000_000.0)
    return (
        first_load.join(first_arrival, "path")
        .groupBy("target_table", utc_date(F.col("arrived_at")).alias("arrival_day"))
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.avg(latency).alias("avg_latency_s"),
            F.max(latency).alias("max_latency_s"),
        )
    )


# Equivalent DuckDB SQL of pending_replays: pairs with a failed or started row and no loaded row.
PENDING_REPLAYS_SQL = """
SELECT path, target_table,
       arg_max(status, ("at", entry_id)) AS last_status,
       count(DISTINCT load_id) AS attempts,
       arg_max(load_id, ("at", entry_id)) AS last_load_id
FROM load_ledger
GROUP BY path, target_table
HAVING bool_or(status IN ('failed', 'started')) AND NOT bool_or(status = 'loaded')
"""

# Equivalent DuckDB SQL of stuck_loads: load ids that started and never ended.
STUCK_LOADS_SQL = """
SELECT load_id,
       arg_min(path, ("at", entry_id)) FILTER (WHERE status = 'started') AS path,
       arg_min(target_table, ("at", entry_id)) FILTER (WHERE status = 'started') AS target_table,
       min("at") FILTER (WHERE status = 'started') AS started_at
FROM load_ledger
GROUP BY load_id
HAVING bool_or(status = 'started') AND NOT bool_or(status IN ('loaded', 'failed'))
"""

# Equivalent DuckDB SQL of ledger_current_status: latest state of every (path, table).
LEDGER_CURRENT_STATUS_SQL = """
SELECT path, target_table,
       CASE WHEN bool_or(status = 'loaded') THEN 'loaded' ELSE arg_max(status, ("at", entry_id)) END AS status,
       count(DISTINCT load_id) AS attempts, min("at") AS first_at, max("at") AS last_at
FROM load_ledger
GROUP BY path, target_table
"""

# Equivalent DuckDB SQL of select_new_files: routed pairs without a loaded ledger row.
SELECT_NEW_FILES_SQL = """
WITH pairs AS (
  SELECT f.path, r.target_table, max(f.arrived_at) AS arrived_at, count(*) AS files
  FROM feed_files f JOIN feed_routes r ON strpos(f.path, r.dir) > 0
  GROUP BY f.path, r.target_table)
SELECT * FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l
                  WHERE l.status = 'loaded' AND l.path = p.path AND l.target_table = p.target_table)
"""

# Equivalent DuckDB SQL of file_load_latency: arrival-to-first-load seconds per table and arrival day.
FILE_LOAD_LATENCY_SQL = """
WITH l AS (SELECT path, target_table, min("at") AS loaded_at FROM load_ledger WHERE status = 'loaded' GROUP BY ALL),
a AS (SELECT path, min(arrived_at) AS arrived_at FROM feed_files GROUP BY path)
SELECT target_table, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day, count(*) AS loads,
       avg((epoch_us(loaded_at) - epoch_us(arrived_at)) / 1000000.0) AS avg_latency_s,
       max((epoch_us(loaded_at) - epoch_us(arrived_at)) / 1000000.0) AS max_latency_s
FROM l JOIN a USING (path) GROUP BY ALL
"""

# Equivalent DuckDB SQL of normalize_file_uris: canonical URI per file and the tables loaded under any scheme.
NORMALIZE_FILE_URIS_SQL = """
WITH c AS (
  SELECT regexp_replace(path, '^s3[an]://', 's3://') AS canonical_path,
         list_sort(list(DISTINCT target_table)) AS loaded_tables
  FROM load_ledger WHERE status = 'loaded' GROUP BY 1)
SELECT f.file_id, f.path, regexp_replace(f.path, '^s3[an]://', 's3://') AS canonical_path,
       coalesce(c.loaded_tables, []::VARCHAR[]) AS loaded_tables
FROM feed_files f LEFT JOIN c ON c.canonical_path = regexp_replace(f.path, '^s3[an]://', 's3://')
"""

# Failed ledger rows by the first line of their error, digits masked.
FAILURES_BY_CAUSE_SQL = """
SELECT l.target_table, regexp_replace(trim(split_part(l.error, chr(10), 1), ' ' || chr(9) || chr(13)), '[0-9]+', '#', 'g') AS cause,
       count(*) AS failures, count(DISTINCT l.path) AS paths,
       count(DISTINCT l.path) FILTER (NOT EXISTS (
         SELECT 1 FROM load_ledger o WHERE o.path = l.path AND o.target_table = l.target_table AND o.status = 'loaded')) AS still_waiting,
       min(l.at) AS first_at, max(l.at) AS last_at
FROM load_ledger l WHERE l.status = 'failed' GROUP BY 1, 2
"""
