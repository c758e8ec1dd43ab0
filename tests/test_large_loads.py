import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from feedload.plans import loader
from feedload.plans.loader import Loader, work_items
from feedload.sinks.warehouse import Warehouse

ROUTE = "route_id long, dir string, target_table string, file_format string, transformers array<string>"


def test_load_leaves_no_plain_copy_of_its_lines(spark, large_tables):
    # Made-up events with long texts.
    body = json.dumps({"keen": {"timestamp": "2026-05-01T10:00:00.000Z"}, "event_type": "view", "text": "long " * 800})
    lines = spark.range(2000).select(F.col("id").alias("line_id"), (F.col("id") % 4).alias("file_id"), F.lit(body).alias("body"))
    files = spark.createDataFrame([(i, f"s3://b/feeds/wa/{i}.json", datetime(2026, 5, 1)) for i in range(4)], "file_id long, path string, arrived_at timestamp")
    routes = spark.createDataFrame([(1, "feeds/wa", "wa", "json", ["tracking"])], ROUTE)
    warehouse = Warehouse.named(spark, "large_files")
    kept = spark.conf.get("spark.checkpoint.dir")
    size = lambda: sum(os.path.getsize(os.path.join(top, name)) for top, _, names in os.walk(kept) for name in names)
    before = size()
    out = Loader(spark, warehouse, lines).load(work_items(files, routes)).collect()
    assert [(r.status, r.rows_loaded) for r in out] == [("loaded", 500)] * 4
    assert size() - before < 2000 * len(body) / 4
    assert {r.tableName for r in spark.sql("SHOW TABLES IN large_files").collect()} == {"wa", "audit", "load_ledger"}


def test_files_in_storage_are_read_in_lots(spark, monkeypatch):
    monkeypatch.setattr(loader, "FILES_PER_LOT", 3)
    files = spark.createDataFrame([(i, f"s3://b/feeds/wa/{i}.json", datetime(2026, 5, 1)) for i in range(10)], "file_id long, path string, arrived_at timestamp")
    routes = spark.createDataFrame([(1, "feeds/wa", "wa", "json", ["tracking"])], ROUTE)
    body = json.dumps({"keen": {"timestamp": "2026-05-01T10:00:00.000Z"}, "event_type": "view"})
    lots = []

    def read(wanted):
        lots.append({r.file_id for r in wanted.collect()})
        return wanted.select(F.col("file_id").alias("line_id"), "file_id", F.lit(body).alias("body"))

    out = Loader(spark, Warehouse.named(spark, "lots"), read).load(work_items(files, routes)).collect()
    assert len(lots) == 4 and sorted(i for lot in lots for i in lot) == list(range(10))
    assert [(r.status, r.rows_loaded) for r in out] == [("loaded", 1)] * 10
