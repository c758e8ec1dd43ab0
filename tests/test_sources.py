import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from feedload.plans.oracle import ORACLE_SQL
from feedload.sources import csv_lines, json_lines

# Made-up lines covering the JSON reader's record rules.
ODD_LINES = [
    '{"a":1,"b":{"c":"x"}}', '{"a":1.5}{"b":2}', '[{"a":2},{"z":true}]', "", "   ", '{"a":', "5", "null",
    '{"e":{}}', '{"f":[{}]}', '{"g":[]}', '{"h":null}', '{"i":12345678901234567890}', '{"j":1e5}',
    '{"k":[1,"x"]}', '{"b":"str"}', '{"l":[1,2.5]}', '[]', '[1,2]', '{"m":{"n":{"o":[{"p":1}]}}}',
    '{"w":12.0}', '{"w":5}', '{"x":[1.0, 2]}', '{"y":-0.0}', '{"s":"t:1.0,"}', '{"big":9223372036854775808}',
]


def reader_schema_of(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, body string")
    recs = json_lines.variant_records(df, ["line_id"]).withColumn("g", F.lit(1))
    row = json_lines.infer_schemas(recs, ["g"]).first()
    return json_lines.reader_schema(json_lines.parse_variant_schema(row.variant_schema), row.corrupt_records > 0), df


def test_inference_matches_spark_json_reader(spark):
    mine, df = reader_schema_of(spark, ODD_LINES)
    theirs = spark.read.json(spark.sparkContext.parallelize(ODD_LINES)).schema
    assert mine.simpleString() == theirs.simpleString()
    records = json_lines.parse_records(df, mine, ["line_id"]).drop("line_id", "pos", "_corrupt")
    expected = spark.read.json(spark.sparkContext.parallelize(ODD_LINES))
    assert sorted(map(str, records.collect())) == sorted(map(str, expected.collect()))


def test_record_frame_positions(spark):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(ODD_LINES)], "line_id long, body string")
    rows = {(r.line_id, r.pos): r for r in json_lines.record_frame(df, ["line_id"]).collect()}
    assert (2, 0) in rows and (2, 1) in rows and not rows[(2, 1)].corrupt
    assert rows[(5, 0)].corrupt and rows[(5, 0)].corrupt_record == '{"a":'
    assert rows[(7, 0)].corrupt and (3, 0) not in rows and (17, 0) not in rows
    assert not rows[(1, 0)].corrupt


def test_repeated_keys_and_fractions_in_arrays(spark):
    """Made-up lines: an object that repeats a key is one record, and a fraction in an array stays a fraction."""
    lines = ['{"a":1,"a":2}', '[{"a":1,"a":2},{"b":3}]', '{"c":{"a":1,"a":2}}', '["{}"]', '[{"a":1},null]', '{"a":1,"a":}', '[{"a":5.0}]', '[{"a":5}]']
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, body string")
    got = sorted((r.line_id, r.pos, r.corrupt) for r in json_lines.record_frame(df, ["line_id"]).collect())
    assert got == [(0, 0, False), (1, 0, False), (1, 1, False), (2, 0, False), (3, 0, True), (4, 0, True), (5, 0, True), (6, 0, False), (7, 0, False)]
    recs = json_lines.variant_records(df, ["line_id"]).select("line_id", "pos", F.to_json("rec").alias("rec")).collect()
    assert {(r.line_id, r.pos): r.rec for r in recs if r.line_id < 2} == {(0, 0): '{"a":2}', (1, 0): '{"a":2}', (1, 1): '{"b":3}'}
    schema = T.StructType([T.StructField("a", T.LongType())])
    fit = {(r.line_id, r.pos): (r.a, r.corrupt) for r in json_lines.parse_with_declared_schema(df, schema, ["line_id"]).collect()}
    assert (fit[0, 0], fit[6, 0], fit[7, 0]) == ((2, False), (None, True), (5, False))


def test_csv_reader_defaults(spark):
    # Made-up partner lines: header as data, quoted comma, empty and missing fields.
    lines = spark.createDataFrame([(1, "id,name"), (2, "1,"), (3, '2,"a,b"'), (4, "")], "line_id long, body string")
    out = csv_lines.parse_csv_lines(lines, csv_lines.csv_width(lines), ["line_id"]).orderBy("line_id")
    assert [tuple(r) for r in out.collect()] == [(1, "id", "name"), (2, "1", None), (3, "2", "a,b")]


def _norm(v):
    if getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float):
        v = round(v, 6)
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        v = tuple(_norm(x) for x in v)
    return v


def _key(row):
    return repr(row)
