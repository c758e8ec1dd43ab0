"""Visits: runs of one user's events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A later event than this, in seconds, begins a new visit.
PAUSE = 30 * 60
#: One user's events are put in order one such range of seconds at a time.
RANGE = 24 * 3600


def user_sessions(events: DataFrame, pause: int = PAUSE) -> DataFrame:
    """One row per visit from normalized tracking events; events without a user or time are left out.

    A very active user's events are spread over time ranges. Each range is
    ordered by itself; where it borders on earlier ones only their last event
    and last beginning are needed, one row per user and range. Re-deliveries of
    an event count once.
    """
    events = events.where("user__id is not null and timestamp is not null").select("user__id", "timestamp", "event_id", "collection")
    events = events.withColumn("_range", F.floor(F.unix_seconds("timestamp") / RANGE))
    in_range = Window.partitionBy("user__id", "_range").orderBy("timestamp")
    by_range = Window.partitionBy("user__id").orderBy("_range")

    ends = events.groupBy("user__id", "_range").agg(F.max("timestamp").alias("end"))
    ends = ends.select("user__id", "_range", F.lag("end").over(by_range).alias("_end"))
    last = F.coalesce(F.lag("timestamp").over(in_range), "_end")
    apart = F.unix_micros("timestamp") - F.unix_micros(last) > pause * 1_000_000
    marked = events.join(ends, ["user__id", "_range"]).withColumn("_begins", F.when(last.isNull() | apart, F.col("timestamp")))

    begun = marked.groupBy("user__id", "_range").agg(F.max("_begins").alias("begun"))
    begun = begun.select("user__id", "_range", F.last("begun", True).over(by_range.rowsBetween(Window.unboundedPreceding, -1)).alias("_begun"))
    start = F.coalesce(F.max("_begins").over(in_range), "_begun")
    return (
        marked.join(begun, ["user__id", "_range"]).withColumn("session_start", start)
        .groupBy("user__id", "session_start").agg(
            F.max("timestamp").alias("session_end"), F.count_distinct("event_id").alias("events"),
            F.array_sort(F.collect_set("collection")).alias("collections"))
    )
