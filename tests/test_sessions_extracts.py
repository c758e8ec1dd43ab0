"""Visits against a plain walk over each user's events, and extracts that come back as they were."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from feedload.jobs import batch
from feedload.plans.sessions import user_sessions
from feedload.sinks import extracts


def walk(rows):
    """(user, start, end, distinct events, collections) by going through each user's events in order."""
    found, current = [], None
    for user, at, event, collection in sorted((r for r in rows if r[0] is not None and r[1] is not None), key=lambda r: r[:2]):
        if current is None or current[0] != user or at - current[2] > timedelta(minutes=30):
            current = [user, at, at, set(), set()]
            found.append(current)
        current[2] = at
        current[3].add(event)
        current[4].add(collection)
    return sorted((u, a, b, len(e), sorted(c)) for u, a, b, e, c in found)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sessions_of_the_feed(spark, data_dir, scale):
    events = batch.normalize_tracking_events(spark, f"{data_dir}/{scale}").select("user__id", "timestamp", "event_id", "collection")
    got = batch.user_sessions(spark, f"{data_dir}/{scale}").collect()
    assert sorted(map(tuple, got)) == walk([tuple(r) for r in events.collect()])


def test_sessions_across_days(spark):
    """Made-up events: exactly 30 minutes still joins, a second more does not, and one visit lasts for four days."""
    start = datetime(2026, 3, 1, 23, 45, tzinfo=timezone.utc)
    rows = [(1, start + timedelta(minutes=30 * i), i, "wa") for i in range(200)]
    rows += [(2, start, 1, "wa"), (2, start + timedelta(minutes=30), 1, "push"), (2, start + timedelta(minutes=60, seconds=1), 2, "wa")]
    rows += [(3, start, 5, "wa"), (3, start + timedelta(days=3), 6, "wa"), (None, start, 7, "wa"), (3, None, 8, "wa")]
    table = spark.createDataFrame(rows, "user__id long, timestamp timestamp, event_id long, collection string")
    got = [(r[0], r.events, r.collections) for r in user_sessions(table).orderBy("user__id", "session_start").collect()]
    assert got == [(1, 200, ["wa"]), (2, 1, ["push", "wa"]), (2, 1, ["wa"]), (3, 1, ["wa"]), (3, 1, ["wa"])]


@pytest.mark.parametrize("file_format, options", [("csv", {"header": "true", "sep": ";", "compression": "gzip"}), ("json", {}), ("parquet", {})])
def test_any_text_comes_back(spark, tmp_path, file_format, options):
    """Made-up texts with white space, quotes, separators and line ends, in two neighbouring columns."""
    texts = [None, "", " a ", "\t", '"', '""', 'a"b', "\\", '\\"', "a\\", "a;b", "a\r\nb", "\r", "\n", "é日😀", "null", "#x", "a\0b", '"\n;', " ", "﻿"]
    rows = [(a, b, datetime(1890, 1, 1) if b else None) for a in texts for b in texts]
    table = spark.createDataFrame(rows, "a string, b string, t timestamp").withColumn("day", F.to_date("t"))
    for _ in range(2):
        extracts.write_extract(table, f"{tmp_path}/x", "day", file_format, options)
    back = extracts.read_extract(spark, f"{tmp_path}/x", table.schema, file_format, options)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, table.collect()))
    assert {p.name for p in (tmp_path / "x").glob("day=*")} == {"day=1890-01-01", "day=__HIVE_DEFAULT_PARTITION__"}


def test_mail_extract_equals_the_normalized_events(spark, data_dir):
    events = batch.normalize_email_events(spark, f"{data_dir}/odd")
    got = batch.export_mail_extract(spark, f"{data_dir}/odd")
    assert got.columns == ["day", *batch.MAIL_COLUMNS]
    shared = [c for c in batch.MAIL_COLUMNS if c in events.columns]
    assert Counter(map(tuple, got.select(shared).collect())) == Counter(map(tuple, events.select(shared).collect()))
    assert got.where("not (day <=> to_date(timestamp))").count() == 0
