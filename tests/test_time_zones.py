"""Day and hour boundaries are UTC whatever the session time zone."""

import pytest

from feedload.jobs import batch


def _instants(df):
    out = []
    for r in df.collect():
        out.append(tuple(v.timestamp() if hasattr(v, "hour") and hasattr(v, "timestamp") else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("job", [batch.events_per_day_and_type, batch.late_events
                                 ])
def test_results_do_not_depend_on_session_zone(spark, data_dir, job):
    folder = f"{data_dir}/sf0.001"
    results = []
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(_instants(job(spark, folder)))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
