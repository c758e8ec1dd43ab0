"""Monitoring of landed files: volume, freshness and size distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedload.functions.time import utc_date
from feedload.sources.routing import line_counts, route_files

# The first /YYYY/MM/DD/HH/ folder group of a landed path.
FOLDER_HOUR_PATTERN = r"/(\d{4})/(\d{2})/(\d{2})/(\d{2})/"


def folder_hour(path):
    """The UTC hour named by a path's first /YYYY/MM/DD/HH/ group, else null."""
    parts = [F.regexp_extract(path, FOLDER_HOUR_PATTERN, i) for i in range(1, 5)]
    has = path.rlike(FOLDER_HOUR_PATTERN)
    ts = F.try_make_timestamp(
        parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"),
        parts[3].cast("int"), F.lit(0), F.lit(0), F.lit("UTC"),
    )
    return F.when(has, ts)


def volume_by_route_day(files: DataFrame, lines: DataFrame, routes: DataFrame) -> DataFrame:
    """Files, lines and bytes per target table and UTC arrival day.

    Each listing counts under every route that claims it; unrouted files
    are left out.
    """
    routed = route_files(files, routes, ["dir", "target_table"])
    # Nearly every file is routed, so count lines per file first: the partial aggregate
    # shrinks the largest table to one row per file and task before anything shuffles.
    counts = line_counts(lines)
    return (
        routed.join(counts, "file_id", "left")
        .groupBy("target_table", utc_date(F.col("arrived_at")).alias("arrival_day"))
        .agg(
            F.count("file_id").alias("files"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
            F.sum("size_bytes").cast("long").alias("bytes"),
        )
    )


def feed_freshness(files: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route: files, newest arrival and the largest arrival lag behind the folder hour."""
    routed = route_files(files, routes, ["route_id", "dir"])
    hour = folder_hour(F.col("path"))
    lag = F.floor((F.unix_micros("arrived_at") - F.unix_micros(hour)) / F.lit(1_000_000))
    per_route = routed.groupBy("route_id").agg(
        F.count("file_id").alias("files"),
        F.max("arrived_at").alias("last_arrival"),
        F.max(lag).cast("long").alias("max_lag_seconds"),
    )
    return (
        routes.select("route_id", "target_table")
        .join(per_route, "route_id", "left")
        .select(
            "route_id", "target_table",
            F.coalesce("files", F.lit(0)).cast("long").alias("files"),
            "last_arrival", "max_lag_seconds",
        )
    )


def landing_gaps(files: DataFrame, routes: DataFrame) -> DataFrame:
    """Longest runs of hours without a file, between the first and last folder hour of each route.

    The hour comes from the path, so a file that lands late still fills it.
    """
    hours = route_files(files.select("path"), routes, ["route_id", "dir", "target_table"]).select(
        "route_id", "target_table", folder_hour(F.col("path")).alias("hour")).where("hour is not null").distinct()
    following = F.lead("hour").over(Window.partitionBy("route_id", "target_table").orderBy("hour"))
    missing = F.floor((F.unix_seconds("following") - F.unix_seconds("hour")) / 3600) - 1
    return hours.withColumn("following", following).select(
        "route_id", "target_table", F.timestamp_seconds(F.unix_seconds("hour") + 3600).alias("gap_start"), missing.cast("long").alias("hours"),
    ).where("hours > 0")


def file_size_quantiles(files: DataFrame, routes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p25, p50, p75 and p99 of file sizes per target table.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so the rank error is at most 1/accuracy of the count.
    """
    routed = route_files(files, routes, ["dir", "target_table"])
    q = F.percentile_approx("size_bytes", [0.25, 0.5, 0.75, 0.99], accuracy).alias("q")
    return routed.groupBy("target_table").agg(q).select(
        "target_table",
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )


def unrouted_with_lines(files: DataFrame, lines: DataFrame, routes: DataFrame) -> DataFrame:
    """Listed files no route picks up, with their number of lines (0 if none)."""
    from feedload.sources.routing import unrouted_files

    lost = unrouted_files(files, routes).select("file_id", "path", "arrived_at")
    counts = line_counts(lines, lost)
    return lost.join(counts, "file_id", "left").select(
        "file_id", "path", "arrived_at", F.coalesce("lines", F.lit(0)).cast("long").alias("lines")
    )


# Equivalent DuckDB SQL of volume_by_route_day: files, lines and bytes per table and UTC arrival day.
VOLUME_BY_ROUTE_DAY_SQL = """
WITH lc AS (SELECT file_id, count(*) AS n FROM feed_lines GROUP BY file_id),
routed AS (
  SELECT r.target_table, f.file_id, f.size_bytes, CAST(timezone('UTC', f.arrived_at) AS DATE) AS arrival_day
  FROM feed_files f JOIN feed_routes r ON strpos(f.path, r.dir) > 0)
SELECT target_table, arrival_day, count(*) AS files, CAST(coalesce(sum(lc.n), 0) AS BIGINT) AS lines,
       CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM routed LEFT JOIN lc USING (file_id)
GROUP BY target_table, arrival_day
"""

# Equivalent DuckDB SQL of list_unrouted_files: files no route folder occurs in, with their line counts.
LIST_UNROUTED_FILES_SQL = """
SELECT f.file_id, f.path, f.arrived_at,
       (SELECT count(*) FROM feed_lines l WHERE l.file_id = f.file_id) AS lines
FROM feed_files f
WHERE NOT EXISTS (SELECT 1 FROM feed_routes r WHERE strpos(f.path, r.dir) > 0)
"""

# Equivalent DuckDB SQL of feed_freshness: per route, files, newest arrival and largest lag behind the folder hour.
FEED_FRESHNESS_SQL = r"""
WITH m AS (
  SELECT r.route_id, f.file_id, f.arrived_at,
         try_strptime(regexp_extract(f.path, '/(\d{4}/\d{2}/\d{2}/\d{2})/', 1), '%Y/%m/%d/%H') AS hour
  FROM feed_routes r JOIN feed_files f ON strpos(f.path, r.dir) > 0)
SELECT r.route_id, r.target_table, count(m.file_id) AS files, max(m.arrived_at) AS last_arrival,
       CAST(floor(max(epoch_us(timezone('UTC', m.arrived_at)) - epoch_us(m.hour)) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM feed_routes r LEFT JOIN m USING (route_id)
GROUP BY r.route_id, r.target_table
"""

# Every hour between a route's first and last folder hour, less those with a file; runs of the rest are gaps.
LANDING_GAPS_SQL = """
WITH parts AS (
  SELECT r.route_id, r.target_table, regexp_extract(f.path, '/(\\d{4}/\\d{2}/\\d{2}/\\d{2})/', 1) AS p
  FROM feed_files f JOIN feed_routes r ON strpos(f.path, r.dir) > 0
), seen AS (
  SELECT DISTINCT route_id, target_table, try_strptime(p, '%Y/%m/%d/%H') AS h FROM parts WHERE try_strptime(p, '%Y/%m/%d/%H') IS NOT NULL
), every AS (
  SELECT route_id, target_table, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM seen GROUP BY route_id, target_table
), missing AS (
  SELECT *, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY route_id, target_table ORDER BY h) AS run
  FROM every ANTI JOIN seen USING (route_id, target_table, h)
)
SELECT route_id, target_table, min(h) AT TIME ZONE 'UTC' AS gap_start, count(*) AS hours FROM missing GROUP BY route_id, target_table, run
"""
