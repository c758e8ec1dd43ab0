from datetime import datetime

from pyspark.sql import functions as F

from feedload.plans.loader import Loader, work_items
from feedload.sinks.warehouse import Warehouse

ROUTES = [
    (1, "feeds/wa", "wa", "json", ["tracking"], "db", "s"),
    (2, "feeds/mail", "mail", "json", ["email"], "db", "s"),
    (3, "feeds/old", "old", "xml", [], "db", "s"),
]
CATALOG = [
    ("mail", "url_offset__index", "BIGINT", 1, True),
    ("wa", "event_type", "VARCHAR(8192)", 1, True),
    ("wa", "value", "BIGINT", 2, True),
    ("wa", "timestamp", "TIMESTAMP", 3, True),
]
T0 = datetime(2026, 5, 1, 12, 0, 0)


def _ev(et, value, extra=""):
    return '{"keen":{"timestamp":"2026-05-01T10:00:00.000Z"},"event_type":"%s","value":%s%s}' % (et, value, extra)


# Made-up landed files: (file_id, path, lines)
FILES = [
    (1, "s3://b/feeds/wa/good.json", [_ev("view", 1), _ev("click", 2, ',"session":{"id":"s1"}')]),
    (2, "s3://b/feeds/wa/frac.json", [_ev("view", 1.5)]),
    (3, "s3://b/feeds/wa/wide.json", [_ev("view", 1, ',"page":{"title":"%s"}' % ("é" * 4097))]),
    (4, "s3://b/feeds/wa/case.json", ['{"event_type":"a","Event_Type":"b"}']),
    (5, "s3://b/feeds/wa/empty.json", []),
    (6, "s3://b/feeds/wa/name.json", [_ev("view", 3, ',"bad key":1')]),
    (7, "s3://b/feeds/wa/nulls.json", ['{"event_type":"x","value":null}', "{not json"]),
    (8, "s3://b/feeds/mail/m.json", ['{"event":"open","timestamp":1704483725,"smtp-id":"<x>"}']),
    (9, "s3://b/feeds/mail/nots.json", ['{"event":"open"}']),
    (13, "s3://b/feeds/mail/noindex.json", ['{"event":"open","timestamp":1,"url_offset":{"index":null}}']),
    (10, "s3://b/feeds/old/x.xml", ["<a/>"]),
    (11, "s3://b/elsewhere/x.json", ["{}"]),
    (12, "s3://b/feeds/wa/done.json", [_ev("view", 1)]),
]


def setup(spark):
    routes = spark.createDataFrame(ROUTES, "route_id bigint, dir string, target_table string, file_format string, "
                                   "transformers array<string>, db_name string, schema_name string")
    catalog = spark.createDataFrame(CATALOG, "target_table string, column_name string, data_type string, ordinal int, is_nullable boolean")
    files = spark.createDataFrame([(f, p, 10, T0) for f, p, _ in FILES],
                                  "file_id bigint, path string, size_bytes bigint, arrived_at timestamp")
    lines = spark.createDataFrame(
        [(f * 100 + i, f, i + 1, body) for f, _, bodies in FILES for i, body in enumerate(bodies)],
        "line_id bigint, file_id bigint, line_no int, body string")
    ledger = spark.createDataFrame([(1, "s3://b/feeds/wa/done.json", "wa", "L0", "loaded", None, T0)],
                                   "entry_id bigint, path string, target_table string, load_id string, status string, error string, at timestamp")
    wh = Warehouse.fresh(spark, "loadtest")
    wh.create_from_catalog(catalog)
    wh.ensure_ledger(ledger)
    wh.ensure_audit()
    return routes, files, lines, wh


def test_files_are_judged_alone_and_loaded(spark):
    routes, files, lines, wh = setup(spark)
    loader = Loader(spark, wh, lines)
    out = {(r.path.rsplit("/", 1)[1], r.target_table): (r.status, r.rows_loaded)
           for r in loader.load(work_items(files, routes)).collect()}
    assert out[("good.json", "wa")] == ("loaded", 2)
    assert out[("frac.json", "wa")][0] == "failed"
    assert out[("wide.json", "wa")][0] == "failed"
    assert out[("case.json", "wa")][0] == "failed"
    assert out[("empty.json", "wa")] == ("loaded", 0)
    assert out[("name.json", "wa")][0] == "failed"
    # Judged alone, an always-null value infers as text and is filled with "", which BIGINT rejects.
    assert out[("nulls.json", "wa")][0] == "failed"
    # Without filling, a column null in every row fits any target type.
    assert out[("noindex.json", "mail")] == ("loaded", 1)
    assert out[("m.json", "mail")] == ("loaded", 1)
    assert out[("nots.json", "mail")][0] == "failed"
    assert out[("x.xml", "old")][0] == "failed"
    assert out[("done.json", "wa")] == ("skipped", None)
    assert ("x.json", "wa") not in out

    wa = wh.table("wa")
    assert wa.count() == 2
    assert "session__id" in set(wa.columns)
    audit = wh.table("audit")
    added = {r.column for r in audit.where("msg_type = 'missing_column' AND tableName = 'wa'").collect()}
    assert "session__id" in added and "event_type" not in added
    per_file = {r._source_file: r.n for r in wa.groupBy("_source_file").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = {r.fileName: r["count"] for r in audit.where("msg_type = 'load' AND tableName = 'wa'").collect()}
    assert all(counts[p] == n for p, n in per_file.items())
    errors = audit.where("msg_type = 'error'").count()
    assert errors == sum(1 for s, _ in out.values() if s == "failed")

    ledger = wh.table("load_ledger")
    assert ledger.where("status = 'started'").count() == sum(1 for s, _ in out.values() if s != "skipped")

    again = Loader(spark, wh, lines).load(work_items(files, routes))
    statuses = {(r.path.rsplit("/", 1)[1], r.status) for r in again.collect()}
    assert ("good.json", "skipped") in statuses and ("frac.json", "failed") in statuses
    assert wh.table("wa").count() == 2


def test_rerun_of_a_load_id_replaces_its_rows(spark):
    routes, files, lines, wh = setup(spark)
    items = work_items(files.where("file_id = 1"), routes).withColumn("load_id", F.lit("L-retry"))
    Loader(spark, wh, lines).load(items, skip_loaded=False)
    Loader(spark, wh, lines).load(items, skip_loaded=False)
    assert wh.table("wa").where("_load_id = 'L-retry'").count() == 2


def test_object_and_scalar_at_one_key_load_as_if_alone(spark):
    routes = spark.createDataFrame([(1, "feeds/wa", "wa", "json", ["tracking"], "db", "s")],
                                   "route_id bigint, dir string, target_table string, file_format string, "
                                   "transformers array<string>, db_name string, schema_name string")
    # Made-up files: one holds "user" as an object, the other as plain text.
    files = spark.createDataFrame([(1, "s3://b/feeds/wa/obj.json", 1, T0), (2, "s3://b/feeds/wa/text.json", 1, T0)],
                                  "file_id bigint, path string, size_bytes bigint, arrived_at timestamp")
    lines = spark.createDataFrame([(10, 1, 1, '{"event_type":"a","user":{"id":7}}'),
                                   (20, 2, 1, '{"event_type":"b","user":"anonymous"}')],
                                  "line_id bigint, file_id bigint, line_no int, body string")
    wh = Warehouse.fresh(spark, "shapetest")
    wh.ensure_ledger(None)
    wh.ensure_audit()
    out = {r.path.rsplit("/", 1)[1]: r.status for r in Loader(spark, wh, lines).load(work_items(files, routes)).collect()}
    assert out == {"obj.json": "loaded", "text.json": "loaded"}
    rows = {r.event_type: (r.user__id, r.user) for r in wh.table("wa").collect()}
    assert rows == {"a": (7, None), "b": (None, "anonymous")}


def test_new_column_type_covers_every_loaded_file(spark):
    routes = spark.createDataFrame([(1, "feeds/wa", "wa", "json", ["tracking"], "db", "s")],
                                   "route_id bigint, dir string, target_table string, file_format string, "
                                   "transformers array<string>, db_name string, schema_name string")
    # Made-up files: the same new key holds integers in one file and fractions in the other.
    files = spark.createDataFrame([(1, "s3://b/feeds/wa/ints.json", 1, T0), (2, "s3://b/feeds/wa/fracs.json", 1, T0)],
                                  "file_id bigint, path string, size_bytes bigint, arrived_at timestamp")
    lines = spark.createDataFrame([(10, 1, 1, '{"event_type":"a","score":3}'),
                                   (20, 2, 1, '{"event_type":"b","score":2.5}')],
                                  "line_id bigint, file_id bigint, line_no int, body string")
    catalog = spark.createDataFrame([("wa", "event_type", "VARCHAR(8192)", 1, True)],
                                    "target_table string, column_name string, data_type string, ordinal int, is_nullable boolean")
    wh = Warehouse.fresh(spark, "typetest")
    wh.create_from_catalog(catalog)
    wh.ensure_ledger(None)
    wh.ensure_audit()
    out = {r.path.rsplit("/", 1)[1]: r.status for r in Loader(spark, wh, lines).load(work_items(files, routes)).collect()}
    assert out == {"ints.json": "loaded", "fracs.json": "loaded"}
    assert wh.table("wa").schema["score"].dataType.simpleString() == "double"
    assert sorted(r.score for r in wh.table("wa").collect()) == [2.5, 3.0]
