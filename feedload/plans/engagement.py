"""What readers do with mail, notifications and adverts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedload.functions.time import parse_iso_millis, utc_date

#: Mail events after which an address must get no more mail.
SUPPRESSING = ("bounce", "spamreport", "unsubscribe")
#: A page view counts for a notification opened at most this many seconds earlier.
CREDIT = 24 * 3600


def mail_suppression_list(mail: DataFrame) -> DataFrame:
    """Addresses that must get no more mail: reason, date, and mails sent all the same, from normalized email events.

    Addresses and kinds of events are compared trimmed and in lower case.
    Events without a time come last; repeated ones count once.
    """
    events = mail.select(F.lower(F.trim("email")).alias("email"), F.lower(F.trim("event")).alias("event"), "timestamp", "sg_event_id").where("email != ''")
    order = F.struct(F.col("timestamp").isNull(), "timestamp", "event")
    stopped = events.where(F.col("event").isin(*SUPPRESSING)).groupBy("email").agg(F.min_by(F.struct("event", "timestamp"), order).alias("by"))
    sent = events.where("event = 'processed'").groupBy("email", "sg_event_id").agg(F.max("timestamp").alias("sent"))
    return stopped.join(sent, "email", "left").groupBy("email", F.col("by.event").alias("reason"), F.col("by.timestamp").alias("since")).agg(
        F.count_if(F.col("sent") > F.col("by.timestamp")).alias("mails_after"))


def page_views_after_push(events: DataFrame) -> DataFrame:
    """Opened notifications per UTC day and the page views that followed them, from normalized tracking events.

    A view is credited to its user's latest opening within ``CREDIT`` seconds.
    A very active user's events are spread over ranges of that length: the
    opening is in the view's own range or is the last one of the range before.
    Re-deliveries of an event count once.
    """
    events = events.where("user__id is not null and timestamp is not null and event_type in ('push_open', 'page_view')")
    events = events.select("event_id", "user__id", "event_type", "timestamp").distinct()
    events = events.withColumns({
        "_range": F.floor(F.unix_seconds("timestamp") / CREDIT),
        "_opening": F.when(F.col("event_type") == "push_open", F.struct("timestamp", "event_id"))})
    before = events.groupBy("user__id", (F.col("_range") + 1).alias("_range")).agg(F.max("_opening").alias("_before"))
    so_far = Window.partitionBy("user__id", "_range").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    views = events.withColumn("_latest", F.max("_opening").over(so_far)).where("event_type = 'page_view'")
    views = views.join(before, ["user__id", "_range"], "left").withColumn("_latest", F.coalesce("_latest", "_before"))
    near = F.unix_micros("timestamp") - F.unix_micros("_latest.timestamp") <= CREDIT * 1_000_000
    credited = views.where(near).groupBy("user__id", F.col("_latest").alias("_opening")).agg(F.count("*").alias("views"))
    followed = credited.groupBy(utc_date(F.col("_opening.timestamp")).alias("day")).agg(F.count("*").alias("openings_followed"), F.sum("views").alias("page_views"))
    openings = events.where("event_type = 'push_open'").groupBy(utc_date(F.col("timestamp")).alias("day")).agg(F.count("*").alias("openings"))
    return openings.join(followed, "day", "left").fillna(0).select("day", "openings", "openings_followed", "page_views")


def ad_delivery_by_slot(records: DataFrame) -> DataFrame:
    """Ad requests, impressions and clicks per UTC day and slot, from the variant records ``rec`` of the ad feeds.

    An event counts once, however often its file or line was delivered; events
    without an id don't count. A rate without a divisor is null.
    """
    part = lambda path: F.try_variant_get("rec", path, "string")
    kinds = {"requests": "ad_request", "impressions": "ad_impression", "clicks": "ad_click"}
    events = records.select(utc_date(parse_iso_millis(part("$.keen.timestamp"))).alias("day"), part("$.ad.slot").alias("slot"),
                            part("$.keen.id").alias("id"), part("$.event_type").alias("kind"))
    events = events.where(F.col("kind").isin(*kinds.values())).dropna().distinct()
    counts = events.groupBy("day", "slot").agg(*[F.count_if(F.col("kind") == kind).alias(name) for name, kind in kinds.items()])
    return counts.withColumns({"fill_rate": F.try_divide("impressions", "requests"), "click_rate": F.try_divide("clicks", "impressions")})


# Addresses with a suppressing event, by their earliest one.
MAIL_SUPPRESSION_LIST_SQL = """
WITH mail AS (
  SELECT lower(trim(email)) AS email, lower(trim(event)) AS event, sg_event_id,
         CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(timestamp) END AS moment
  FROM email_events WHERE trim(email) <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY moment NULLS LAST, event) AS place
  FROM mail WHERE event IN ('bounce', 'spamreport', 'unsubscribe')
)
SELECT r.email, r.event AS reason, r.moment AS since, (
  SELECT count(DISTINCT m.sg_event_id) FROM mail m WHERE m.email = r.email AND m.event = 'processed' AND m.moment > r.moment) AS mails_after
FROM ranked r WHERE place = 1
"""
