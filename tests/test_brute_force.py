"""Queries checked against brute-force versions computed in plain Python or exact Spark aggregates."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedload.jobs import batch
from feedload.tables import FeedTables


def _records(body):
    """Records of one line under the JSON reader's rules: (records, corrupt)."""
    text = body.strip()
    if not text:
        return [], False
    try:
        value, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return [None], True
    if isinstance(value, dict):
        return [value], False
    if isinstance(value, list) and all(isinstance(v, dict) for v in value):
        return value, False
    return [None], True


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fraction"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object_empty" if not v else "object"


def _walk(obj, prefix, out):
    for k, v in obj.items():
        path = prefix + (k,)
        kind = _kind(v)
        if kind == "object":
            _walk(v, path, out)
        else:
            out.append(("/".join(path), kind))


def _routed_lines(spark, folder, formats=("json",)):
    t = FeedTables(spark, folder)
    r = t.feed_routes.where(F.col("file_format").isin(*formats))
    routed = t.feed_files.join(r, F.instr(F.col("path"), F.col("dir")) > 0).select(
        "file_id", "target_table", "transformers", "arrived_at")
    lines = t.feed_lines.join(routed.select("file_id").distinct(), "file_id", "left_semi")
    return routed.collect(), lines.select("file_id", "line_id", "body").collect()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_distinct_users_within_bound(spark, folder):
    from feedload.functions.time import parse_iso_millis, utc_date

    t = FeedTables(spark, folder).tracking_events
    day = utc_date(parse_iso_millis(F.col("keen").getField("timestamp")))
    exact = {
        (r.collection, r.day): r.n
        for r in t.select("collection", day.alias("day"), F.col("user.id").alias("uid"))
        .where("day IS NOT NULL AND uid IS NOT NULL").groupBy("collection", "day")
        .agg(F.count_distinct("uid").alias("n")).collect()
    }
    got = {(r.collection, r.day): r.users for r in batch.approx_distinct_users_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
