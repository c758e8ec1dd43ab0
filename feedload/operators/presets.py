"""Feed presets: short chains of the general operators for each feed kind.

``tracking`` serves page and ad tracking collections, ``email`` the mail
webhook feed and ``reader`` the reader-app batches. ``PRESETS`` maps the
names used in route definitions to the preset functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedload.functions.text import extract_article_id, extract_video_id
from feedload.functions.time import epoch_to_timestamp, parse_iso_millis, parse_iso_seconds
from feedload.operators.projection import MissingColumnError, Projection, leaf_name, prefixed_name
from feedload.operators.reshape import Transformer, explode_records

# Tracking fields replaced by the parsed event time.
KEEN_FIELDS = ("keen__created_at", "keen__id", "keen__timestamp")
# Experiment flag that is never loaded.
MOCK_TEST_FIELD = "active_ab_tests__mock-test"
# Mail relay id, in its feed spelling and its table spelling.
SMTP_ID_FIELDS = ("smtp-id", "smtp_id")


def tracking_plan(schema: T.StructType) -> Projection:
    """The tracking preset planned on a batch schema (see ``normalize_tracking_events``)."""
    p = Projection.of(schema).flatten(prefixed_name).stringify()
    keen = p.find("keen__timestamp", exact=True)
    if keen is not None:
        p = p.with_column("timestamp", lambda: parse_iso_millis(keen.make()), T.TimestampType()).drop(KEEN_FIELDS)
    p = p.fill_strings()
    if p.find(MOCK_TEST_FIELD, exact=True) is not None:
        p = p.drop([MOCK_TEST_FIELD])
    return p


def normalize_tracking_events(df: DataFrame) -> DataFrame:
    """Tracking preset.

    Flatten with prefixes and render every array as JSON text. Only when a
    ``keen__timestamp`` column exists (exact name): parse it with
    millisecond precision into ``timestamp`` and drop the keen fields. Then
    every null string becomes ``""`` and the mock-test flag is dropped.
    Planned on the schema and applied as one projection.
    """
    return tracking_plan(df.schema).apply(df)


def email_plan(schema: T.StructType) -> Projection:
    """The email preset planned on a batch schema (see ``normalize_email_events``)."""
    p = Projection.of(schema).flatten(prefixed_name).stringify()
    ts = p.require("timestamp")
    p = p.with_column(ts.name, lambda: epoch_to_timestamp(ts.make()), T.TimestampType())
    return p.drop(SMTP_ID_FIELDS)


def normalize_email_events(df: DataFrame) -> DataFrame:
    """Email preset.

    Flatten with prefixes, render arrays as JSON text, turn the epoch
    ``timestamp`` into a timestamp in place and drop the relay id. Nulls
    are kept. A batch without ``timestamp`` fails.
    """
    return email_plan(df.schema).apply(df)


def exploded_schema(schema: T.StructType, column: str = "events") -> T.StructType:
    """The schema after ``explode_records`` on ``column``: the array replaced by its element."""
    fields = []
    for f in schema.fields:
        if f.name == column:
            if not isinstance(f.dataType, T.ArrayType):
                raise MissingColumnError(f"{column!r} is not an array")
            fields.append(T.StructField(column, f.dataType.elementType, True))
        else:
            fields.append(f)
    if all(f.name != column for f in schema.fields):
        raise MissingColumnError(f"required column {column!r} is missing")
    return T.StructType(fields)


def reader_plan(schema: T.StructType) -> Projection:
    """The reader preset planned on an already exploded batch schema."""
    p = Projection.of(schema)
    events = p.require("events")
    names = {f.name.lower(): f.name for f in events.dtype.fields} if isinstance(events.dtype, T.StructType) else {}
    if "articleid" not in names:
        raise MissingColumnError("reader events need an articleId field")
    key = names["articleid"]
    p = p.with_column("article_id", lambda: extract_article_id(events.make().getField(key)), T.StringType())
    p = p.with_column("video_id", lambda: extract_video_id(events.make().getField(key)), T.StringType())
    p = p.flatten(leaf_name).stringify(["authors", "sections"])
    opened = p.require("openedat")
    return p.with_column("timestamp", lambda: parse_iso_seconds(opened.make()), T.TimestampType())


def normalize_reader_events(df: DataFrame) -> DataFrame:
    """Reader preset.

    One row per element of ``events`` (null or empty arrays give none),
    ``article_id`` and ``video_id`` from the event's ``articleId``, leaves
    named by their last key, ``authors`` and ``sections`` as JSON text and
    ``timestamp`` parsed from ``openedAt`` (kept). No null filling, no drops.
    A batch lacking any of these fields fails.
    """
    plan = reader_plan(exploded_schema(df.schema))
    return plan.apply(explode_records(df, "events"))


PRESETS: dict[str, Transformer] = {
    "tracking": normalize_tracking_events,
    "email": normalize_email_events,
    "reader": normalize_reader_events,
}


# Output schema of each preset for a given input schema, computed without Spark.
PRESET_SCHEMAS = {
    "tracking": lambda schema: tracking_plan(schema).schema(),
    "email": lambda schema: email_plan(schema).schema(),
    "reader": lambda schema: reader_plan(exploded_schema(schema)).schema(),
}


def chain_schema(names: Sequence[str] | None, schema: T.StructType) -> T.StructType:
    """The schema a named chain of presets produces from ``schema``; raises when a preset rejects it."""
    for name in names or []:
        if name not in PRESET_SCHEMAS:
            raise ValueError(f"unknown transformer {name!r}")
        schema = PRESET_SCHEMAS[name](schema)
    return schema


def transformer_chain(names: Sequence[str] | None, own: dict[str, Transformer]) -> list[Transformer]:
    """The transformers a route names, in order; the caller's ``own`` come before presets of the same name."""
    known = PRESETS | own
    for name in names or []:
        if name not in known:
            raise ValueError(f"unknown transformer {name!r}")
    return [known[name] for name in names or []]


def preset_chain(names: Sequence[str] | None) -> list[Transformer]:
    """The chain of presets a route names, in order."""
    return transformer_chain(names, {})
