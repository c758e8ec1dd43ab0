from datetime import datetime

from pyspark.sql import functions as F

from feedload import functions as FN


def one(spark, expr_col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr_col).collect()]


def test_array_to_json_string(spark):
    rows = [(["a", None],), ([],), (None,), (['q"r', "x\\y", "é"],)]
    got = one(spark, FN.array_to_json_string(F.col("a")), rows, "a array<string>")
    assert got == ['["a","null"]', "[]", "[]", '["q\\"r","x\\\\y","é"]']
    nums = one(spark, FN.array_to_json_string(F.col("a")), [([1, None, 2],)], "a array<bigint>")
    assert nums == ['["1","null","2"]']


def test_parse_iso_millis(spark):
    texts = [
        ("2024-01-05T19:42:05.987Z",), ("2024-01-05T00:00:01.000Z",), ("2024-01-05T12:30:00.5Z",),
        ("2024-01-05T01:02:03Z",), ("2024-02-30T01:00:00.000Z",), ("2024-01-05T10:00:00.123+02:00",),
        ("2024-01-05T10:00:00.123456Z",), (None,), ("bad",),
    ]
    got = one(spark, FN.parse_iso_millis(F.col("t")), texts, "t string")
    assert got == [
        datetime(2024, 1, 5, 19, 42, 5), datetime(2024, 1, 5, 0, 0, 1), datetime(2024, 1, 5, 12, 30, 0),
        None, None, datetime(2024, 1, 5, 8, 0, 0), None, None, None,
    ]


def test_parse_iso_seconds(spark):
    texts = [("2024-01-05T12:30:00Z",), ("2024-01-05T19:00:00+02:00",), ("2024-01-05T00:00:00Z",),
             ("2024-01-05T12:30:00.5Z",), ("2024-01-05T12:30:00",), ("2026-02-30T01:00:00Z",), ("bad",)]
    got = one(spark, FN.parse_iso_seconds(F.col("t")), texts, "t string")
    assert got == [datetime(2024, 1, 5, 12, 30), datetime(2024, 1, 5, 17, 0), datetime(2024, 1, 5, 0, 0),
                   None, None, None, None]


def test_epoch_to_timestamp_guards_range_and_zone(spark):
    rows = [(1704483725,), (None,), (9223372036854775807,), (-62135596801,)]
    got = one(spark, FN.epoch_to_timestamp(F.col("e")), rows, "e bigint")
    assert got == [datetime(2024, 1, 5, 19, 42, 5), None, None, None]
    texts = one(spark, FN.epoch_to_timestamp(F.col("e")), [("x",), ("1704483725",)], "e string")
    assert texts == [None, datetime(2024, 1, 5, 19, 42, 5)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1541313000,)], "e bigint").select(FN.epoch_to_timestamp(F.col("e")).alias("t"))
        assert df.select(F.unix_seconds("t")).first()[0] == 1541313000
        assert df.select(FN.utc_date(F.col("t"))).first()[0].isoformat() == "2018-11-04"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_url_ids_and_uris(spark):
    urls = [("x/articles/42/s",), ("x/articles/42",), ("x/previews/v7?t=1",), (None,), ("a/articles//b",)]
    assert one(spark, FN.extract_article_id(F.col("u")), urls, "u string") == ["42", "", "", None, ""]
    assert one(spark, FN.extract_video_id(F.col("u")), urls, "u string") == ["", "", "v7?t=1", None, ""]
    paths = [("s3a://b/k",), ("s3n://b/k",), ("s3://b/k",), ("S3A://b/k",)]
    assert one(spark, FN.canonical_uri(F.col("u")), paths, "u string") == ["s3://b/k", "s3://b/k", "s3://b/k", "S3A://b/k"]
