"""Jobs over the already-parsed feed tables (tracking, email and reader events)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload import functions as FN
from feedload.functions.time import utc_date
from feedload.operators import presets, reshape
from feedload.plans import engagement, reports, sessions
from feedload.session import checkpoint_dir, new_run_id
from feedload.sinks import extracts
from feedload.tables import FeedTables

MAIL_COLUMNS = ("sg_event_id", "event", "email", "timestamp", "category", "url", "url_offset__index", "url_offset__type",
                "useragent", "ip", "reason", "sg_message_id")


def normalize_tracking_events(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking preset over the tracking events table."""
    return presets.normalize_tracking_events(FeedTables(spark, folder).tracking_events)


def normalize_email_events(spark: SparkSession, folder: str) -> DataFrame:
    """Email preset over the email webhook events table."""
    return presets.normalize_email_events(FeedTables(spark, folder).email_events)


def normalize_reader_events(spark: SparkSession, folder: str) -> DataFrame:
    """Reader preset: one row per reader event of every batch."""
    return presets.normalize_reader_events(FeedTables(spark, folder).reader_batches)


def flatten_leaf(spark: SparkSession, folder: str) -> DataFrame:
    """Reader batches flattened by last key (device.os becomes os)."""
    return reshape.flatten_leaf(FeedTables(spark, folder).reader_batches)


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Reader batches exploded into one row per event, with its position."""
    out = reshape.explode_records(FeedTables(spark, folder).reader_batches, "events", pos="pos")
    return out.withColumnRenamed("events", "event")


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Email events without the relay id; an absent name is ignored."""
    return reshape.drop_columns(FeedTables(spark, folder).email_events, ["smtp_id", "not_present"])


def fill_null_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened tracking events with null strings as ""."""
    flat = reshape.flatten_prefixed(FeedTables(spark, folder).tracking_events)
    return reshape.fill_null_strings(flat).select(
        "event_id", "event_type", "user__id", "user__geo__city", "page__referrer",
        "tags", "active_ab_tests__layout", "value",
    )


def array_to_json_string(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking tags rendered as a JSON array of strings."""
    t = FeedTables(spark, folder).tracking_events
    tags_type = t.schema["tags"].dataType.elementType
    return t.select("event_id", FN.array_to_json_string(F.col("tags"), tags_type).alias("tags_json"))


def stringify_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Email events with every top-level array rendered as JSON text."""
    out = reshape.stringify_arrays(FeedTables(spark, folder).email_events)
    return out.select("sg_event_id", "event", "category", "timestamp", "url_offset")


def _reader_events(spark: SparkSession, folder: str) -> DataFrame:
    out = reshape.explode_records(FeedTables(spark, folder).reader_batches, "events", pos="pos")
    return out.select("batch_id", "pos", F.col("events").getField("articleId").alias("articleId"),
                      F.col("events").getField("openedAt").alias("openedAt"))


def extract_article_id(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric article id of every reader event's URL."""
    e = _reader_events(spark, folder)
    return e.select("batch_id", "pos", "articleId", FN.extract_article_id(F.col("articleId")).alias("article_id"))


def extract_video_id(spark: SparkSession, folder: str) -> DataFrame:
    """Preview (video) id of every reader event's URL."""
    e = _reader_events(spark, folder)
    return e.select("batch_id", "pos", "articleId", FN.extract_video_id(F.col("articleId")).alias("video_id"))


def parse_iso_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Opening time of every reader event, parsed in whole seconds."""
    e = _reader_events(spark, folder)
    return e.select("batch_id", "pos", "openedAt", FN.parse_iso_seconds(F.col("openedAt")).alias("ts"))


def parse_iso_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Keen timestamp of every tracking event, parsed and cut to seconds."""
    t = FeedTables(spark, folder).tracking_events
    text = F.col("keen").getField("timestamp")
    return t.select("event_id", text.alias("keen_timestamp"), FN.parse_iso_millis(text).alias("ts"))


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Email event epochs as timestamps; out-of-range values are null."""
    e = FeedTables(spark, folder).email_events
    return e.select("sg_event_id", FN.epoch_to_timestamp(F.col("timestamp")).alias("timestamp"))


def apply_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Email events through [drop relay id, stringify arrays, epoch to timestamp]."""
    steps = [
        lambda df: reshape.drop_columns(df, ["smtp_id"]),
        reshape.stringify_arrays,
        lambda df: df.withColumn("timestamp", FN.epoch_to_timestamp(F.col("timestamp"))),
    ]
    return reshape.apply_chain(FeedTables(spark, folder).email_events, steps)


def relax_nullability(spark: SparkSession, folder: str) -> DataFrame:
    """Route definitions with every column declared nullable."""
    return reshape.relax_nullability(FeedTables(spark, folder).feed_routes)


def events_per_day_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized tracking events per UTC day and event type."""
    return reports.events_per_day_and_type(FeedTables(spark, folder).tracking_events)


def email_events_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Email events per UTC day and kind, retries removed."""
    return reports.email_events_per_day(FeedTables(spark, folder).email_events)


def dedupe_email_events(spark: SparkSession, folder: str) -> DataFrame:
    """One normalized email event per webhook event id."""
    return reports.dedupe_email_events(FeedTables(spark, folder).email_events)


def reader_opens_per_article_day(spark: SparkSession, folder: str) -> DataFrame:
    """Reader opens per article and UTC day."""
    return reports.reader_opens_per_article_day(FeedTables(spark, folder).reader_batches)


def top_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most opened articles."""
    return reports.top_articles(FeedTables(spark, folder).reader_batches, 10)


def null_rate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null and empty rates per collection and flattened tracking column."""
    return reports.null_rate_profile(FeedTables(spark, folder).tracking_events)


def approx_distinct_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per collection and UTC day."""
    return reports.approx_distinct_users_per_day(FeedTables(spark, folder).tracking_events)


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of every flattened tracking column."""
    return reports.approx_column_cardinality(FeedTables(spark, folder).tracking_events)


def timestamp_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Unparsable keen timestamps per collection and received day."""
    return reports.timestamp_parse_failures(FeedTables(spark, folder).tracking_events)


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking events received over a day late, per collection and event day."""
    return reports.late_events(FeedTables(spark, folder).tracking_events)


def find_duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking events delivered more than once."""
    return reports.find_duplicate_events(FeedTables(spark, folder).tracking_events)


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every user over all tracking collections, with their events and collections."""
    return sessions.user_sessions(presets.normalize_tracking_events(FeedTables(spark, folder).tracking_events))


def page_views_after_push(spark: SparkSession, folder: str) -> DataFrame:
    """Opened notifications per UTC day, and the page views that followed them."""
    return engagement.page_views_after_push(presets.normalize_tracking_events(FeedTables(spark, folder).tracking_events))


def mail_suppression_list(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses that must get no more mail, why and since when, and mails sent after that."""
    return engagement.mail_suppression_list(presets.normalize_email_events(FeedTables(spark, folder).email_events))


def export_mail_extract(
    spark: SparkSession, folder: str, target: str | None = None, file_format: str = "csv",
    options: dict[str, str] = {"header": "true", "sep": ";", "compression": "gzip"},
) -> DataFrame:
    """Normalized email events written as daily files, read back from there.

    ``target`` is the extract's folder, by default a new one in the session's
    checkpoint or warehouse folder.
    """
    target = target or f"{checkpoint_dir(spark) or spark.conf.get('spark.sql.warehouse.dir')}/extract-{new_run_id()}"
    events = presets.normalize_email_events(FeedTables(spark, folder).email_events)
    events = events.select(utc_date(F.col("timestamp")).alias("day"), *MAIL_COLUMNS)
    extracts.write_extract(events, target, "day", file_format, options)
    return extracts.read_extract(spark, target, events.schema, file_format, options)
