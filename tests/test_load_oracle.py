"""The full load against a file-by-file oracle built on Spark's own JSON and CSV readers."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload.jobs import loads
from feedload.operators.presets import preset_chain
from feedload.operators.reshape import apply_chain
from feedload.plans import evolve
from feedload.tables import FeedTables


def _case_clash(dt):
    if isinstance(dt, T.ArrayType):
        return _case_clash(dt.elementType)
    if isinstance(dt, T.StructType):
        names = [f.name.lower() for f in dt.fields]
        return len(names) != len(set(names)) or any(_case_clash(f.dataType) for f in dt.fields)
    return False


def _judge_alone(spark, bodies, file_format, transformers, layout):
    """(status, rows) of one file loaded by itself."""
    if file_format not in ("json", "csv"):
        return "failed", None
    if not [b for b in bodies if b.strip()] and file_format == "json":
        return "loaded", 0
    rdd = spark.sparkContext.parallelize(bodies or [""])
    if file_format == "csv":
        df = spark.read.csv(rdd)
    else:
        df = spark.read.json(rdd)
        if _case_clash(df.schema):
            return "failed", None
    try:
        out = apply_chain(df, preset_chain(transformers))
        schema = out.schema
    except Exception:
        return "failed", None
    names = [f.name.lower() for f in schema.fields]
    if len(names) != len(set(names)) or not all(evolve.sink_name_ok(f.name) for f in schema.fields):
        return "failed", None
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    conflicts = [bf.name for bf, tc in evolve.matched_columns(schema, layout) if not evolve.fits(bf.dataType, tc.ddl)]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.max(F.octet_length(F.col(f"`{s}`"))).alias(f"w{i}") for i, s in enumerate(strings)]
    aggs += [F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(conflicts)]
    row = out.agg(*aggs).first()
    if any((row[f"w{i}"] or 0) > evolve.STRING_WIDTH_BYTES for i in range(len(strings))):
        return "failed", None
    if any(row[f"n{i}"] > 0 for i in range(len(conflicts))):
        return "failed", None
    return "loaded", row["rows"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_feeds_equals_file_by_file_oracle(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    t = FeedTables(spark, folder)
    layouts = evolve.target_layouts(t.target_columns)
    loaded = {(r.path, r.target_table) for r in t.load_ledger.where("status = 'loaded'").collect()}
    routes = t.feed_routes.collect()
    listing = {}
    for f in t.feed_files.orderBy("arrived_at", "file_id").collect():
        listing[f.path] = f
    bodies = {}
    for ln in t.feed_lines.orderBy("line_no").collect():
        bodies.setdefault(ln.file_id, []).append(ln.body)
    expected = {}
    for path, f in listing.items():
        matched = [r for r in routes if r.dir in path]
        if not matched:
            expected[(path, None)] = ("unrouted", None)
        for r in matched:
            if (path, r.target_table) in loaded:
                expected[(path, r.target_table)] = ("skipped", None)
                continue
            expected[(path, r.target_table)] = _judge_alone(
                spark, bodies.get(f.file_id, []), r.file_format, list(r.transformers), layouts.get(r.target_table, []))
    got = {(r.path, r.target_table): (r.status, r.rows_loaded) for r in loads.load_feeds(spark, folder).collect()}
    assert got == expected
