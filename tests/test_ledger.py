from datetime import datetime, timedelta

from feedload.plans import ledger

T0 = datetime(2026, 5, 1)
SCHEMA = "entry_id bigint, path string, target_table string, load_id string, status string, error string, at timestamp"


def rows(spark, entries):
    # Made-up ledger histories, one state change per row.
    data = [(i, p, t, lid, st, "boom" if st == "failed" else None, T0 + timedelta(minutes=i))
            for i, (p, t, lid, st) in enumerate(entries)]
    return spark.createDataFrame(data, SCHEMA)


HISTORY = [
    ("a", "wa", "L1", "started"), ("a", "wa", "L1", "failed"), ("a", "wa", "L2", "started"), ("a", "wa", "L2", "failed"),
    ("b", "wa", "L3", "started"), ("b", "wa", "L3", "failed"), ("b", "wa", "L4", "started"), ("b", "wa", "L4", "loaded"),
    ("c", "wa", "L5", "started"),
    ("d", "wa", "L6", "started"), ("d", "wa", "L6", "loaded"), ("d", "rd", "L7", "started"), ("d", "rd", "L7", "failed"),
]


def test_pending_replays(spark):
    got = {(r.path, r.target_table): (r.last_status, r.attempts, r.last_load_id)
           for r in ledger.pending_replays(rows(spark, HISTORY)).collect()}
    assert got == {("a", "wa"): ("failed", 2, "L2"), ("c", "wa"): ("started", 1, "L5"), ("d", "rd"): ("failed", 1, "L7")}


def test_current_status_and_stuck(spark):
    status = {(r.path, r.target_table): r.status for r in ledger.current_status(rows(spark, HISTORY)).collect()}
    assert status == {("a", "wa"): "failed", ("b", "wa"): "loaded", ("c", "wa"): "started",
                      ("d", "wa"): "loaded", ("d", "rd"): "failed"}
    assert [r.load_id for r in ledger.stuck_loads(rows(spark, HISTORY)).collect()] == ["L5"]
    interrupted = [(r.path, r.load_id) for r in ledger.interrupted_loads(rows(spark, HISTORY)).collect()]
    assert interrupted == [("c", "L5")]
