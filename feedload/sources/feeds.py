"""Selecting the landed lines each route reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.session import stage
from feedload.sources.routing import route_files

#: Lines of one file that are kept together at most.
LINES_TOGETHER = 10_000
#: Lines that a task gets on average when lines are brought together by file.
LINES_PER_TASK = 50_000


def routes_of_format(routes: DataFrame, formats=("json",), transformers: bool | None = None) -> DataFrame:
    """Routes reading one of ``formats``; optionally only those with (or without) transformers."""
    r = routes.where(F.col("file_format").isin(*formats))
    if transformers is True:
        r = r.where(F.size("transformers") > 0)
    elif transformers is False:
        r = r.where(F.coalesce(F.size("transformers"), F.lit(0)) <= 0)
    return r


def file_routes(files: DataFrame, routes: DataFrame, formats=("json",), transformers: bool | None = None) -> DataFrame:
    """(file columns, route_id, target_table, file_format, transformers) per matching route."""
    r = routes_of_format(routes, formats, transformers)
    return route_files(files, r, ["route_id", "dir", "target_table", "file_format", "transformers"]).drop("dir")


def lines_of(lines: DataFrame, routed: DataFrame) -> DataFrame:
    """Lines of the routed files; a line of a file matched by several routes counts once.

    The files' ids go to all tasks, so the lines needn't be moved and a very large file stays spread.
    """
    return lines.join(F.broadcast(routed.select("file_id").distinct()), "file_id", "left_semi")


def lines_by_file(lines: DataFrame, routed: DataFrame) -> DataFrame:
    """Lines of the routed files, each file's together but for those of very large files, which are dealt out in parts.

    Aggregates by file then have few partial results, and no task gets a whole large file.
    """
    return lines_of(lines, routed).repartition("file_id", F.floor(F.col("line_no") / LINES_TOGETHER))


def together(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines joined with the columns of ``files`` by file_id, each file's together but for those of very large files.

    Both sides of the join are dealt out by file and part, so neither the
    lines of one file nor the columns of all files must fit into one task.
    """
    sizes = stage(lines.groupBy("file_id").agg(F.count("*").alias("n")))
    tasks = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // LINES_PER_TASK
    large = F.broadcast(sizes.where(F.col("n") > LINES_TOGETHER).select("file_id", F.ceil(F.col("n") / LINES_TOGETHER).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    part_of_line = F.pmod(F.xxhash64("line_id"), parts).alias("_part")
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("_part")
    dealt = lines.join(large, "file_id", "left").select(*lines.columns, part_of_line).repartition(tasks, "file_id", "_part")
    known = files.join(large, "file_id", "left").select(*files.columns, every_part).repartition(tasks, "file_id", "_part")
    return dealt.join(known.hint("merge"), ["file_id", "_part"]).drop("_part")
