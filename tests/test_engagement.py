"""Reports on notifications, adverts and key paths against plain Python over the same rows."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from feedload.jobs import batch
from feedload.plans.engagement import mail_suppression_list, page_views_after_push

START = datetime(2026, 3, 1, 22, tzinfo=timezone.utc)
DAY = timedelta(days=1)


def credit(rows):
    """(day, openings, followed, views), each view looking through all earlier openings of its user."""
    events = {r for r in rows if r[1] is not None and r[3] is not None}
    openings, views = [[e for e in events if e[2] == kind] for kind in ("push_open", "page_view")]
    of_user, found = defaultdict(list), defaultdict(int)
    for event, user, _, at in openings:
        of_user[user].append((at, event))
    for _, user, _, at in views:
        latest = max((o for o in of_user[user] if o[0] <= at), default=None)
        if latest and at - latest[0] <= DAY:
            found[user, latest] += 1
    days = defaultdict(lambda: [0, 0, 0])
    for event, user, _, at in openings:
        n, day = found.get((user, (at, event)), 0), days[at.date()]
        day[0], day[1], day[2] = day[0] + 1, day[1] + (n > 0), day[2] + n
    return sorted((day, *n) for day, n in days.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_views_of_the_feed(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = batch.normalize_tracking_events(spark, folder).selectExpr("event_id", "user__id", "event_type", "unix_micros(timestamp)").collect()
    at = lambda micros: None if micros is None else datetime.fromtimestamp(micros / 1e6, timezone.utc)
    assert sorted(map(tuple, batch.page_views_after_push(spark, folder).collect())) == credit([(*r[:3], at(r[3])) for r in rows])


def test_page_views_at_the_limits(spark):
    """Made-up events: exactly a day later still counts, ties go to the larger id, repeats count once."""
    rows = [(1, 1, "push_open", START), (2, 1, "page_view", START + DAY), (3, 1, "page_view", START + DAY + timedelta(seconds=1)),
            (4, 2, "push_open", START), (5, 2, "push_open", START), (6, 2, "page_view", START), (6, 2, "page_view", START),
            (7, 3, "page_view", START), (8, None, "push_open", START), (9, 3, "push_open", None), (10, 3, "push_open", START + DAY)]
    got = page_views_after_push(spark.createDataFrame(rows, "event_id long, user__id long, event_type string, timestamp timestamp")).collect()
    assert sorted(map(tuple, got)) == credit(rows) == [(START.date(), 3, 2, 2), ((START + DAY).date(), 1, 0, 0)]


def test_suppressed_addresses(spark):
    """Made-up mail events with ties, spaces, capitals and missing times."""
    at = lambda hours: START + timedelta(hours=hours)
    rows = [(" A@x ", "Unsubscribe", at(1), "1"), ("a@x", "bounce", at(1), "2"), ("a@x", "spamreport", None, "3"), ("a@x", "processed", at(1), "4"),
            ("a@x", "processed", at(2), "5"), ("A@x", "processed ", at(3), "5"), ("b@x", "bounce", None, "6"), ("b@x", "processed", at(2), "7"),
            ("c@x", "group_unsubscribe", at(1), "8"), (" ", "bounce", at(1), "9"), (None, "bounce", at(1), "10"), ("d@x", None, at(1), "11")]
    got = mail_suppression_list(spark.createDataFrame(rows, "email string, event string, timestamp timestamp, sg_event_id string"))
    assert sorted((r.email, r.reason, r.since is None, r.mails_after) for r in got.collect()) == [("a@x", "bounce", False, 1), ("b@x", "bounce", True, 0)]


def _objects(body):
    try:
        value = json.loads(body)
    except ValueError:
        return []
    return [v for v in (value if isinstance(value, list) else [value]) if isinstance(v, dict)]
