"""Routing of listed files to their target tables.

A route claims every file whose path contains the route's folder fragment
as a case-sensitive substring, so one file may go to several routes. Routes
are configuration (a handful of rows); the join broadcasts them after
checking their number, and the file listing is streamed past them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Routes are broadcast to every task; more than this is not configuration.
MAX_BROADCAST_ROUTES = 10_000


def _checked_routes(routes: DataFrame) -> DataFrame:
    n = routes.count()
    if n > MAX_BROADCAST_ROUTES:
        raise ValueError(f"{n} routes exceed the broadcast bound of {MAX_BROADCAST_ROUTES}")
    return F.broadcast(routes)


def route_files(files: DataFrame, routes: DataFrame, route_columns=None) -> DataFrame:
    """Pair each listed file with every route whose ``dir`` occurs in its path.

    Returns the file columns followed by the chosen route columns (all by
    default). Files that match no route are absent.
    """
    route_columns = list(route_columns or routes.columns)
    wanted = route_columns + ([] if "dir" in route_columns else ["dir"])
    r = _checked_routes(routes.select(*wanted).withColumnRenamed("dir", "_route_dir"))
    joined = files.join(r, F.instr(files["path"], F.col("_route_dir")) > 0, "inner")
    if "dir" in route_columns:
        return joined.withColumnRenamed("_route_dir", "dir")
    return joined.drop("_route_dir")


def unrouted_files(files: DataFrame, routes: DataFrame) -> DataFrame:
    """Listed files that no route picks up."""
    r = _checked_routes(routes.select("dir"))
    return files.join(r, F.instr(files["path"], r["dir"]) > 0, "left_anti")


def latest_listing(files: DataFrame) -> DataFrame:
    """One row per path: its latest listing by ``arrived_at`` (then ``file_id``).

    Re-delivered files repeat a path with a new ``file_id``; loads treat the
    path once, by its newest copy.
    """
    cols = [c for c in files.columns if c != "path"]
    latest = F.max_by(F.struct(*cols), F.struct("arrived_at", "file_id")).alias("latest")
    return files.groupBy("path").agg(latest).select("path", "latest.*")


def line_counts(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Number of lines per ``file_id``, optionally only for the given files.

    The per-file count is a partial (map-side) aggregate, so one very large
    file does not land in a single task unaggregated.
    """
    if files is not None:
        lines = lines.join(files.select("file_id").distinct(), "file_id", "left_semi")
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))


# Equivalent DuckDB SQL of route_files: each (file, route) where the route folder occurs in the path.
ROUTE_FILES_SQL = """
SELECT f.file_id, f.path, r.route_id, r.target_table, r.file_format
FROM feed_files f JOIN feed_routes r ON strpos(f.path, r.dir) > 0
"""
