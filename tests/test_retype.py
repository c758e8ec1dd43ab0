"""Column types that change with what feeds carry."""

import pytest
from pyspark.sql import functions as F
from feedload.plans.loader import Loader, work_items
from tests.test_loader import setup


def outcome(frame):
    return [tuple(row) for row in frame.collect()]


def wa_items(files, routes, *names):
    return work_items(files, routes).where(F.col("path").isin(*(f"s3://b/feeds/wa/{name}.json" for name in names)))


def test_a_failure_midway_leaves_the_old_table(spark, monkeypatch):
    routes, files, lines, wh = setup(spark)
    Loader(spark, wh, lines).load(wa_items(files, routes, "good"))
    monkeypatch.setattr(wh, "write_load", lambda *parts: (_ for _ in ()).throw(OSError("disk full")))
    with pytest.raises(OSError):
        wh.change_types("wa", {"value": "VARCHAR(8192)"})
    assert sorted(r.value for r in wh.table("wa").collect()) == [1, 2]
    assert not [t.name for t in spark.catalog.listTables(wh.database) if "__" in t.name]
