from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedload.operators import presets, reshape
from feedload.sources import json_lines


def json_frame(spark, lines):
    """Parse made-up JSON lines the way the loader does (inferred schema)."""
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, body string")
    recs = json_lines.variant_records(df, ["line_id"])
    row = json_lines.infer_schemas(recs.withColumn("g", F.lit(1)), ["g"]).first()
    schema = json_lines.reader_schema(json_lines.parse_variant_schema(row.variant_schema), row.corrupt_records > 0)
    return json_lines.parse_records(df, schema, ["line_id"]).orderBy("line_id", "pos").drop("line_id", "pos", "_corrupt")


TRACKING = [
    '{"event_id":1,"keen":{"timestamp":"2024-01-05T19:42:05.987Z","id":"k1","created_at":"x"},"user":{"id":8,"geo":{"city":"Oslo"}},"tags":["a",null],"active_ab_tests":{"mock-test":"on","layout":"b"}}',
    '{"event_id":2,"keen":{"timestamp":"2024-01-05T12:00:01.000Z"},"user":null,"tags":[]}',
    '{"event_id":3,"keen":{"timestamp":"2024-01-05T01:02:03Z"},"user":{"id":9}}',
]


def test_tracking_preset_golden(spark):
    out = presets.normalize_tracking_events(json_frame(spark, TRACKING))
    assert out.columns == ["active_ab_tests__layout", "event_id", "tags", "user__geo__city", "user__id", "timestamp"]
    rows = [tuple(r) for r in out.collect()]
    assert rows == [
        ("b", 1, '["a","null"]', "Oslo", 8, datetime(2024, 1, 5, 19, 42, 5)),
        ("", 2, "[]", "", None, datetime(2024, 1, 5, 12, 0, 1)),
        ("", 3, "[]", "", 9, None),
    ]


def test_tracking_preset_without_keen_timestamp_keeps_keen_fields(spark):
    out = presets.normalize_tracking_events(json_frame(spark, ['{"keen":{"id":"k"},"a":1}']))
    assert "keen__id" in out.columns and "timestamp" not in out.columns


def test_email_preset_golden(spark):
    lines = [
        '{"event":"click","timestamp":1704483725,"smtp-id":"<1@example.com>","category":["news","daily"],"url_offset":{"index":0}}',
        '{"event":null,"timestamp":null}',
    ]
    out = presets.normalize_email_events(json_frame(spark, lines))
    assert out.columns == ["category", "event", "timestamp", "url_offset__index"]
    assert [tuple(r) for r in out.collect()] == [
        ('["news","daily"]', "click", datetime(2024, 1, 5, 19, 42, 5), 0),
        ("[]", None, None, None),
    ]


def test_reader_preset_golden(spark):
    lines = [
        '{"batch_id":1,"events":[{"articleId":"x/articles/42/s","authors":["A","B"],"sections":["news"],"openedAt":"2024-01-05T12:30:00Z"},{"articleId":"x/previews/v7?t=1","authors":[],"openedAt":"bad"}]}',
        '{"batch_id":2,"events":[]}',
        '{"batch_id":3,"events":null}',
        '{"batch_id":4,"events":[{"articleId":"x/articles/42"}]}',
    ]
    out = presets.normalize_reader_events(json_frame(spark, lines))
    assert out.columns == ["batch_id", "articleId", "authors", "openedAt", "sections", "article_id", "video_id", "timestamp"]
    assert [tuple(r) for r in out.collect()] == [
        (1, "x/articles/42/s", '["A","B"]', "2024-01-05T12:30:00Z", '["news"]', "42", "", datetime(2024, 1, 5, 12, 30)),
        (1, "x/previews/v7?t=1", "[]", "bad", "[]", "", "v7?t=1", None),
        (4, "x/articles/42", "[]", None, "[]", "", "", None),
    ]


def test_flatten_collisions_and_dots(spark):
    with pytest.raises(reshape.FlattenCollisionError):
        reshape.flatten_prefixed(json_frame(spark, ['{"a":{"b":1},"a__b":2}']))
    with pytest.raises(reshape.FlattenCollisionError):
        reshape.flatten_leaf(json_frame(spark, ['{"id":1,"e":{"id":2}}']))
    assert reshape.flatten_prefixed(json_frame(spark, ['{"a":{"b.c":1}}'])).columns == ["a__b__c"]


def test_explode_drops_null_and_empty(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "k int, xs array<int>")
    assert [tuple(r) for r in reshape.explode_records(df, "xs", pos="pos").collect()] == [(1, 0, 1), (1, 1, 2)]


def test_fill_null_strings_and_relax_nullability(spark):
    df = spark.createDataFrame([(None, None, None, " ")], "s string, n bigint, a array<string>, w string")
    assert tuple(reshape.fill_null_strings(df).first()) == ("", None, None, " ")
    strict = spark.range(3).select(F.col("id"))
    assert not strict.schema["id"].nullable
    relaxed = reshape.relax_nullability(strict)
    assert relaxed.schema["id"].nullable and relaxed.count() == 3


def test_apply_chain_composes(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    add = lambda d: d.withColumn("c", F.col("a") + 1)
    drop = lambda d: d.drop("b")
    assert reshape.apply_chain(df, []).collect() == df.collect()
    assert reshape.apply_chain(df, [add, drop]).collect() == drop(add(df)).collect()


def test_declare_string_width_keeps_values(spark):
    df = spark.createDataFrame([("x" * 9000, 1)], "s string, n int")
    out = reshape.declare_string_width(df)
    assert out.schema["s"].metadata == {"maxlength": 8192} and out.schema["n"].metadata == {}
    assert len(out.first().s) == 9000


@pytest.mark.parametrize("table,preset", [("tracking_events", "tracking"), ("email_events", "email"),
                                          ("reader_batches", "reader")])
def test_preset_schema_plan_matches_spark(spark, data_dir, table, preset):
    df = spark.read.parquet(f"{data_dir}/odd/{table}.parquet")
    planned = presets.chain_schema([preset], df.schema)
    actual = presets.PRESETS[preset](df).schema
    assert [(f.name, f.dataType) for f in planned.fields] == [(f.name, f.dataType) for f in actual.fields]


def test_preset_schema_plan_matches_spark_on_inferred_feed_schemas(spark, data_dir):
    from feedload.tables import FeedTables

    t = FeedTables(spark, f"{data_dir}/sf0.001")
    routed = t.feed_files.join(t.feed_routes.where("file_format = 'json'"), F.instr(F.col("path"), F.col("dir")) > 0)
    lines = t.feed_lines.join(routed.select("file_id", "transformers"), "file_id")
    recs = json_lines.variant_records(lines, ["file_id"])
    checked = 0
    for r in json_lines.infer_schemas(recs, ["file_id"]).collect():
        schema = json_lines.reader_schema(json_lines.parse_variant_schema(r.variant_schema), r.corrupt_records > 0)
        for name in ("tracking", "email", "reader"):
            try:
                planned = presets.chain_schema([name], schema)
            except (reshape.MissingColumnError, reshape.FlattenCollisionError):
                planned = None
            try:
                actual = presets.PRESETS[name](spark.createDataFrame([], schema)).schema
            except Exception:
                actual = None
            if planned is None or actual is None:
                assert planned is None and actual is None, name
            else:
                assert [(f.name, f.dataType) for f in planned.fields] == [(f.name, f.dataType) for f in actual.fields]
                checked += 1
    assert checked > 0
