"""Loads that crash, fail in part or overlap leave every line in its table once."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedload.plans.loader import Loader, work_items
from tests.test_loader import setup

GOOD = "s3://b/feeds/wa/good.json"


def _items(files, routes, *paths):
    return work_items(files, routes).where(F.col("path").isin(*paths))


def test_rows_of_a_crashed_load_are_not_doubled(spark, monkeypatch):
    routes, files, lines, wh = setup(spark)
    crashed = Loader(spark, wh, lines)
    monkeypatch.setattr(crashed, "_finish", lambda *parts: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        crashed.load(_items(files, routes, GOOD))
    assert wh.table("wa").count() == 2
    Loader(spark, wh, lines).load(_items(files, routes, GOOD))
    assert wh.table("wa").count() == 2


def test_a_failing_write_leaves_other_routes_alone(spark, monkeypatch):
    routes, files, lines, wh = setup(spark)
    write = wh.write_load

    def failing(table, batch):
        if table == "mail":
            raise PySparkException("no space left")
        write(table, batch)

    monkeypatch.setattr(wh, "write_load", failing)
    out = Loader(spark, wh, lines).load(_items(files, routes, GOOD, "s3://b/feeds/mail/m.json"))
    assert {r.target_table: (r.status, r.rows_loaded) for r in out.collect()} == {"wa": ("loaded", 2), "mail": ("failed", None)}
    last = wh.table("load_ledger").where("path like '%m.json'").groupBy().agg(F.max_by("status", "entry_id")).first()[0]
    assert last == "failed" and wh.table("wa").count() == 2


def test_routes_into_one_table(spark):
    """Different files by different routes are all kept; one file by two routes counts once."""
    routes, files, lines, wh = setup(spark)
    more = [(7, "feeds/wa/good", "wa", "json", ["tracking"], "db", "s"), (8, "elsewhere", "wa", "json", [], "db", "s")]
    routes = routes.unionByName(spark.createDataFrame(more, routes.schema))
    lines = lines.where("file_id != 11").unionByName(spark.createDataFrame([(1, 11, 1, '{"event_type":"plain","own":"x"}')], lines.schema))
    out = Loader(spark, wh, lines).load(_items(files, routes, GOOD, "s3://b/elsewhere/x.json")).collect()
    assert sorted((r.status, r.rows_loaded) for r in out) == [("loaded", 1), ("loaded", 2)]
    assert sorted(r.event_type for r in wh.table("wa").collect()) == ["click", "plain", "view"]
    assert wh.table("wa").where("own = 'x'").count() == 1


def test_overlapping_loads_keep_every_row_once(spark, monkeypatch):
    """A load that begins while another has written but not ended leaves that one's files alone."""
    routes, files, lines, wh = setup(spark)
    first, finish, second = Loader(spark, wh, lines), Loader._finish, []

    def finish_late(*parts):
        if not second:
            second.append(Loader(spark, wh, lines).load(_items(files, routes, GOOD, "s3://b/feeds/wa/empty.json")).collect())
        return finish(first, *parts)

    monkeypatch.setattr(first, "_finish", finish_late)
    assert [r.status for r in first.load(_items(files, routes, GOOD)).collect()] == ["loaded"]
    assert sorted((r.path[-10:], r.status) for r in second[0]) == [("/good.json", "skipped"), ("empty.json", "loaded")]
    assert wh.table("wa").count() == 2


def test_a_dead_loads_rows_go_once_its_claim_is_over(spark, monkeypatch):
    """Rows of other files that the dead load had brought before stay."""
    routes, files, lines, wh = setup(spark)
    nulls = "s3://b/feeds/wa/half.json"
    files = files.unionByName(spark.createDataFrame([(20, nulls, 1, None)], files.schema))
    lines = lines.unionByName(spark.createDataFrame([(2000, 20, 1, '{"event_type":"half"}')], lines.schema))
    ours = _items(files, routes, GOOD, nulls).withColumn("load_id", F.lit("L1"))
    Loader(spark, wh, lines).load(ours.where(F.col("path") == nulls))
    dead = Loader(spark, wh, lines)
    monkeypatch.setattr(dead, "_finish", lambda *parts: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        dead.load(ours)
    assert wh.table("wa").count() == 3
    out = Loader(spark, wh, lines, lease=timedelta(0)).load(_items(files, routes, GOOD))
    assert [(r.status, r.rows_loaded) for r in out.collect()] == [("loaded", 2)]
    assert sorted(r.event_type for r in wh.table("wa").collect()) == ["click", "half", "view"]


def test_recovery_in_two_steps_under_one_load_id(spark):
    """The second step keeps the first step's rows, and a repeated step reports and keeps what it loaded."""
    routes, files, lines, wh = setup(spark)
    mine = work_items(files, routes).where("target_table = 'wa'").withColumn("load_id", F.lit("L9"))
    extra = spark.createDataFrame([(2000, 12, 1, '{"event_type":"late"}')], lines.schema)
    wh.ensure_ledger()
    Loader(spark, wh, lines).load(mine.where(F.col("path") == GOOD))
    late = mine.where("path like '%done.json'")
    Loader(spark, wh, extra).load(late, skip_loaded=False)
    assert sorted(r.event_type for r in wh.table("wa").collect()) == ["click", "late", "view"]
    again = Loader(spark, wh, lines).load(mine.where(F.col("path") == GOOD)).collect()
    assert [(r.status, r.rows_loaded) for r in again] == [("loaded", 2)]
    assert wh.table("wa").count() == 3


def test_loading_again_replaces_only_files_that_load(spark):
    """Forced reload: a good file's rows are replaced by its new ones, a now failing file keeps its rows."""
    routes, files, lines, wh = setup(spark)
    other = "s3://b/feeds/wa/done.json"
    Loader(spark, wh, lines).load(_items(files, routes, GOOD, other), skip_loaded=False)
    # Made-up correction: one file now holds a single event, the other a value that no longer fits.
    changed = spark.createDataFrame([(100, 1, 1, '{"event_type":"fixed"}'), (1200, 12, 1, '{"event_type":"x","value":0.5}')], lines.schema)
    out = Loader(spark, wh, changed).load(_items(files, routes, GOOD, other), skip_loaded=False)
    assert sorted((r.path[-9:], r.status) for r in out.collect()) == [("done.json", "failed"), ("good.json", "loaded")]
    assert sorted(r.event_type for r in wh.table("wa").collect()) == ["fixed", "view"]
    Loader(spark, wh, changed).load(_items(files, routes, GOOD), skip_loaded=False)
    assert sorted(r.event_type for r in wh.table("wa").collect()) == ["fixed", "view"]
