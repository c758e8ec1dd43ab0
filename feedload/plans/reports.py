"""Reports over normalized feeds: daily volumes, duplicates, lateness, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import ArrayType, StringType

from feedload.functions.arrays import array_to_json_string
from feedload.functions.sketches import approx_distinct
from feedload.functions.time import parse_iso_millis, utc_date
from feedload.operators.presets import (
    normalize_email_events,
    normalize_reader_events,
    normalize_tracking_events,
)
from feedload.operators.reshape import flatten_prefixed
from feedload.session import quote_ident

MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_MICROS = 24 * MICROS_PER_HOUR


def events_per_day_and_type(tracking: DataFrame) -> DataFrame:
    """Normalized tracking events per UTC day and event type, with distinct users."""
    n = normalize_tracking_events(tracking)
    return n.groupBy(utc_date(F.col("timestamp")).alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user__id").alias("users")
    )


def email_events_per_day(email: DataFrame) -> DataFrame:
    """Email events per UTC day and event kind, exact repeats removed.

    The kind is lower-cased and trimmed; recipients are distinct trimmed,
    lower-cased addresses.
    """
    n = normalize_email_events(email).distinct()
    return n.groupBy(
        utc_date(F.col("timestamp")).alias("day"), F.lower(F.trim("event")).alias("event")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.lower(F.trim("email"))).alias("recipients"),
    )


def dedupe_email_events(email: DataFrame) -> DataFrame:
    """One normalized row per ``sg_event_id``: the first by timestamp (nulls last), then by value.

    Written as a grouped ``min`` over a struct whose field order is the
    ordering, so duplicates collapse map-side before the shuffle.
    """
    n = normalize_email_events(email)
    rest = [c for c in n.columns if c != "sg_event_id"]
    key = F.struct(
        F.col("timestamp").isNull().alias("_ts_null"),
        F.col("timestamp").alias("_ts"),
        *[F.col(quote_ident(c)).alias(c) for c in rest],
    )
    return n.groupBy("sg_event_id").agg(F.min(key).alias("k")).select(
        "sg_event_id", *[F.col("k").getField(c).alias(c) for c in rest]
    ).select(*n.columns)


def reader_opens(reader: DataFrame) -> DataFrame:
    """Normalized reader events of distinct batches that name an article and a time."""
    n = normalize_reader_events(reader.distinct())
    return n.where(
        F.col("article_id").isNotNull() & (F.col("article_id") != "") & F.col("timestamp").isNotNull()
    )


def reader_opens_per_article_day(reader: DataFrame) -> DataFrame:
    """Opens and distinct batches per article and UTC day."""
    return reader_opens(reader).groupBy("article_id", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("opens"), F.count_distinct("batch_id").alias("batches")
    )


def top_articles(reader: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most opened articles; ties by article id."""
    per_article = reader_opens(reader).groupBy("article_id").agg(F.count(F.lit(1)).alias("opens"))
    top = per_article.orderBy(F.col("opens").desc(), F.col("article_id").asc()).limit(k)
    w = Window.orderBy(F.col("opens").desc(), F.col("article_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "article_id", "opens")


def approx_distinct_users_per_day(tracking: DataFrame) -> DataFrame:
    """HyperLogLog sketch estimate of distinct users per collection and UTC event day."""
    day = utc_date(parse_iso_millis(F.col("keen").getField("timestamp")))
    user = F.col("user").getField("id")
    return (
        tracking.select("collection", day.alias("day"), user.alias("uid"))
        .where(F.col("day").isNotNull() & F.col("uid").isNotNull())
        .groupBy("collection", "day")
        .agg(approx_distinct(F.col("uid"), T.LongType()).alias("users"))
    )


def _unpivot(agg_row: DataFrame, id_cols: list[str], names: list[str], fields: list[str]) -> DataFrame:
    """Turn per-column aggregate columns ``{i}_{field}`` into one row per column."""
    entries = [
        F.struct(F.lit(name).alias("column"), *[F.col(f"c{i}_{f}").alias(f) for f in fields])
        for i, name in enumerate(names)
    ]
    return agg_row.select(*id_cols, F.explode(F.array(*entries)).alias("e")).select(*id_cols, "e.*")


def approx_column_cardinality(tracking: DataFrame) -> DataFrame:
    """Estimated distinct non-null values and exact nulls of every flattened column.

    Arrays are compared by their JSON text. One aggregate pass over the
    table, then one row per column.
    """
    flat = flatten_prefixed(tracking)
    aggs = []
    for i, field in enumerate(flat.schema.fields):
        c = F.col(quote_ident(field.name))
        value, dt = c, field.dataType
        if isinstance(field.dataType, ArrayType):
            value, dt = F.when(c.isNotNull(), array_to_json_string(c, field.dataType.elementType)), StringType()
        aggs.append(F.coalesce(approx_distinct(value, dt), F.lit(0.0)).alias(f"c{i}_distinct"))
        aggs.append(F.sum(c.isNull().cast("long")).alias(f"c{i}_nulls"))
    row = flat.agg(*aggs)
    out = _unpivot(row, [], flat.columns, ["distinct", "nulls"])
    return out.select("column", "distinct", F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"))


def null_rate_profile(tracking: DataFrame, keys=("event_id", "collection")) -> DataFrame:
    """Null and empty counts per collection and flattened column.

    Empty means a string that is "" after trimming, or an array of length 0.
    """
    flat = flatten_prefixed(tracking)
    fields = [f for f in flat.schema.fields if f.name not in keys]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(fields):
        c = F.col(quote_ident(field.name))
        if isinstance(field.dataType, StringType):
            empty = F.trim(c) == ""
        elif isinstance(field.dataType, ArrayType):
            empty = F.size(c) == 0
        else:
            empty = F.lit(False)
        aggs.append(F.sum(c.isNull().cast("long")).alias(f"c{i}_nulls"))
        aggs.append(F.sum(F.coalesce(empty, F.lit(False)).cast("long")).alias(f"c{i}_empties"))
    per = flat.groupBy("collection").agg(*aggs)
    out = _unpivot(per, ["collection", "rows"], [f.name for f in fields], ["nulls", "empties"])
    return out.select(
        "collection", "column", F.col("rows").cast("long").alias("rows"),
        F.col("nulls").cast("long").alias("nulls"), F.col("empties").cast("long").alias("empties"),
        (F.col("nulls") / F.col("rows")).alias("null_rate"),
    )


def timestamp_parse_failures(tracking: DataFrame) -> DataFrame:
    """Tracking rows whose keen timestamp text does not parse, per collection and received day."""
    text = F.col("keen").getField("timestamp")
    bad = tracking.where(text.isNotNull() & parse_iso_millis(text).isNull())
    return bad.groupBy("collection", utc_date(F.col("received_at")).alias("received_day")).agg(
        F.count(F.lit(1)).alias("failures"), F.min(text).alias("example")
    )


def late_events(tracking: DataFrame) -> DataFrame:
    """Rows received more than 24 hours after their event time, per collection and event day."""
    event_time = parse_iso_millis(F.col("keen").getField("timestamp"))
    t = tracking.select("collection", "received_at", event_time.alias("event_time")).where(
        F.col("event_time").isNotNull()
    )
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    late = t.where(delay > F.lit(LATE_AFTER_MICROS))
    return late.groupBy("collection", utc_date(F.col("event_time")).alias("event_day")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(delay / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


def find_duplicate_events(tracking: DataFrame, key: str = "event_id", received: str = "received_at") -> DataFrame:
    """Events delivered more than once: copies, receipt span and whether payloads agree."""
    payload = F.struct(*[F.col(quote_ident(c)) for c in tracking.columns if c not in (key, received)])
    grouped = tracking.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(received).alias("first_received"),
        F.max(received).alias("last_received"),
        F.min(payload).alias("_lo"),
        F.max(payload).alias("_hi"),
    )
    return grouped.where(F.col("copies") > 1).select(
        key, "copies", "first_received", "last_received",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_payload"),
    )


# DuckDB text of "ISO-8601 with a 1-3 digit fraction and an offset, as a UTC timestamp cut to seconds",
# for a column written as {x}; used by the equivalent SQL below.
_ISO_MILLIS_DUCKDB = r"""(CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}\.\d{{1,3}}(Z|[+-]\d{{2}}:\d{{2}})')
  THEN try_cast(replace(substr({x}, 1, 19), 'T', ' ') AS TIMESTAMP)
     - CASE WHEN {x} LIKE '%Z' THEN to_minutes(0)
            ELSE to_minutes((CASE WHEN substr({x}, -6, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr({x}, -5, 2) AS INTEGER) * 60 + CAST(substr({x}, -2, 2) AS INTEGER))) END END)"""
_ISO_SECONDS_DUCKDB = r"""(CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(Z|[+-]\d{{2}}:\d{{2}})')
  THEN try_cast(replace(substr({x}, 1, 19), 'T', ' ') AS TIMESTAMP)
     - CASE WHEN {x} LIKE '%Z' THEN to_minutes(0)
            ELSE to_minutes((CASE WHEN substr({x}, -6, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr({x}, -5, 2) AS INTEGER) * 60 + CAST(substr({x}, -2, 2) AS INTEGER))) END END)"""

# Equivalent DuckDB SQL of events_per_day_and_type: tracking events per UTC day and event type.
EVENTS_PER_DAY_AND_TYPE_SQL = f"""
WITH n AS (
  SELECT coalesce(event_type, '') AS event_type, "user".id AS uid,
         {_ISO_MILLIS_DUCKDB.format(x='keen."timestamp"')} AS ts
  FROM tracking_events)
SELECT CAST(ts AS DATE) AS day, event_type, count(*) AS events, count(DISTINCT uid) AS users
FROM n GROUP BY ALL
"""

# Equivalent DuckDB SQL of timestamp_parse_failures: unparsable keen timestamps per collection and received day.
TIMESTAMP_PARSE_FAILURES_SQL = f"""
SELECT collection, CAST(timezone('UTC', received_at) AS DATE) AS received_day,
       count(*) AS failures, min(keen."timestamp") AS example
FROM tracking_events
WHERE keen."timestamp" IS NOT NULL AND {_ISO_MILLIS_DUCKDB.format(x='keen."timestamp"')} IS NULL
GROUP BY ALL
"""

# Equivalent DuckDB SQL of late_events: rows received over 24 hours after their event time.
LATE_EVENTS_SQL = f"""
WITH t AS (
  SELECT collection, timezone('UTC', received_at) AS r, {_ISO_MILLIS_DUCKDB.format(x='keen."timestamp"')} AS e
  FROM tracking_events)
SELECT collection, CAST(e AS DATE) AS event_day, count(*) AS late_rows,
       max(epoch_us(r) - epoch_us(e)) / 3600000000.0 AS max_delay_hours
FROM t WHERE e IS NOT NULL AND epoch_us(r) - epoch_us(e) > 86400000000
GROUP BY ALL
"""

# Equivalent DuckDB SQL of parse_iso_millis: keen timestamps parsed and cut to seconds, row by row.
PARSE_ISO_MILLIS_SQL = f"""
SELECT event_id, keen."timestamp" AS keen_timestamp, {_ISO_MILLIS_DUCKDB.format(x='keen."timestamp"')} AS ts
FROM tracking_events
"""

# Equivalent DuckDB SQL of parse_iso_seconds: reader opening times parsed, one row per event.
PARSE_ISO_SECONDS_SQL = f"""
WITH e AS (SELECT batch_id, generate_subscripts(events, 1) - 1 AS pos, unnest(events) AS ev FROM reader_batches)
SELECT batch_id, pos, ev.openedAt AS openedAt, {_ISO_SECONDS_DUCKDB.format(x='ev.openedAt')} AS ts FROM e
"""

# Equivalent DuckDB SQL of extract_article_id: the article id of every reader event's URL.
EXTRACT_ARTICLE_ID_SQL = """
WITH e AS (SELECT batch_id, generate_subscripts(events, 1) - 1 AS pos, unnest(events) AS ev FROM reader_batches)
SELECT batch_id, pos, ev.articleId AS articleId, regexp_extract(ev.articleId, 'articles/([0-9]*)/', 1) AS article_id FROM e
"""

# Equivalent DuckDB SQL of extract_video_id: the preview id of every reader event's URL.
EXTRACT_VIDEO_ID_SQL = """
WITH e AS (SELECT batch_id, generate_subscripts(events, 1) - 1 AS pos, unnest(events) AS ev FROM reader_batches)
SELECT batch_id, pos, ev.articleId AS articleId, regexp_extract(ev.articleId, '(?s)previews/(.*)', 1) AS video_id FROM e
"""

_READER_OPENS_DUCKDB = f"""
WITH b AS (SELECT DISTINCT * FROM reader_batches),
e AS (SELECT batch_id, unnest(events) AS ev FROM b),
n AS (
  SELECT batch_id, regexp_extract(ev.articleId, 'articles/([0-9]*)/', 1) AS article_id,
         {_ISO_SECONDS_DUCKDB.format(x='ev.openedAt')} AS ts
  FROM e),
o AS (SELECT * FROM n WHERE article_id <> '' AND ts IS NOT NULL)
"""

# Equivalent DuckDB SQL of reader_opens_per_article_day: opens per article and UTC day of distinct batches.
READER_OPENS_PER_ARTICLE_DAY_SQL = _READER_OPENS_DUCKDB + """
SELECT article_id, CAST(ts AS DATE) AS day, count(*) AS opens, count(DISTINCT batch_id) AS batches
FROM o GROUP BY ALL
"""

# Equivalent DuckDB SQL of top_articles: the ten most opened articles, ties by id.
TOP_ARTICLES_SQL = _READER_OPENS_DUCKDB + """
SELECT CAST(row_number() OVER (ORDER BY opens DESC, article_id) AS INTEGER) AS rank, article_id, opens
FROM (SELECT article_id, count(*) AS opens FROM o GROUP BY article_id)
ORDER BY opens DESC, article_id LIMIT 10
"""

# Equivalent DuckDB SQL of find_duplicate_events: events delivered more than once.
FIND_DUPLICATE_EVENTS_SQL = """
SELECT event_id, count(*) AS copies, min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT (collection, keen, event_type, "user", page, tags, active_ab_tests, "value")) = 1 AS same_payload
FROM tracking_events GROUP BY event_id HAVING count(*) > 1
"""

# Equivalent DuckDB SQL of email_events_per_day: normalized email events per day and kind, exact repeats once.
EMAIL_EVENTS_PER_DAY_SQL = """
WITH n AS (
  SELECT DISTINCT sg_event_id, event, email,
    CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799 THEN to_timestamp("timestamp") END AS ts,
    CASE WHEN category IS NULL OR len(category) = 0 THEN '[]'
         ELSE to_json(list_transform(category, lambda x: coalesce(x, 'null'))) END AS category,
    url, url_offset."index" AS url_index, url_offset."type" AS url_type, useragent, ip, reason, sg_message_id
  FROM email_events)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, lower(trim(event)) AS event, count(*) AS events,
       count(DISTINCT lower(trim(email))) AS recipients
FROM n GROUP BY ALL
"""

# Equivalent DuckDB SQL of epoch_to_timestamp: email epochs as instants; out-of-range values null.
EPOCH_TO_TIMESTAMP_SQL = """
SELECT sg_event_id, CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
                         THEN to_timestamp("timestamp") END AS "timestamp"
FROM email_events
"""

# Flattened tracking leaves as DuckDB expressions: (column, expression, kind of value).
_TRACKING_LEAVES = [
    ("keen__id", "keen.id", "string"),
    ("keen__timestamp", 'keen."timestamp"', "string"),
    ("keen__created_at", "keen.created_at", "string"),
    ("event_type", "event_type", "string"),
    ("user__id", '"user".id', "number"),
    ("user__geo__city", '"user".geo.city', "string"),
    ("user__geo__country", '"user".geo.country', "string"),
    ("page__url", "page.url", "string"),
    ("page__title", "page.title", "string"),
    ("page__referrer", "page.referrer", "string"),
    ("tags", "tags", "array"),
    ("active_ab_tests__layout", "active_ab_tests.layout", "string"),
    ("active_ab_tests__mock-test", 'active_ab_tests."mock-test"', "string"),
    ("value", '"value"', "number"),
    ("received_at", "received_at", "time"),
]


def _null_rate_branch(name: str, expr: str, kind: str) -> str:
    empty = {"string": f"trim({expr}) = ''", "array": f"len({expr}) = 0"}.get(kind, "false")
    return (
        f"SELECT collection, '{name}' AS \"column\", count(*) AS rows, count(*) - count({expr}) AS nulls, "
        f"count(*) FILTER (WHERE {empty}) AS empties, (count(*) - count({expr})) / count(*) AS null_rate "
        f"FROM tracking_events GROUP BY collection"
    )


# Equivalent DuckDB SQL of null_rate_profile: nulls and empties per collection and flattened column.
NULL_RATE_PROFILE_SQL = "\nUNION ALL\n".join(_null_rate_branch(*leaf) for leaf in _TRACKING_LEAVES)

# Equivalent DuckDB SQL of bound_strings: normalized tracking strings wider than 8192 UTF-8 bytes.
BOUND_STRINGS_SQL = (
    "SELECT event_id, \"column\", max(b) AS bytes FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT event_id, '{name}' AS \"column\", strlen({expr}) AS b FROM tracking_events"
        for name, expr, kind in _TRACKING_LEAVES
        if kind == "string" and not name.startswith("keen__") and name != "active_ab_tests__mock-test"
    )
    + "\nUNION ALL\nSELECT event_id, 'collection' AS \"column\", strlen(collection) AS b FROM tracking_events"
    + "\n) WHERE b > 8192 GROUP BY ALL"
)

# Equivalent DuckDB SQL of dedupe_email_events: one normalized row per event id, first by time (nulls last), then by value.
DEDUPE_EMAIL_EVENTS_SQL = """
WITH n AS (
  SELECT sg_event_id, event, email,
    CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799 THEN to_timestamp("timestamp") END AS "timestamp",
    CASE WHEN category IS NULL OR len(category) = 0 THEN '[]'
         ELSE to_json(list_transform(category, lambda x: coalesce(x, 'null'))) END AS category,
    url, url_offset."index" AS url_offset__index, url_offset."type" AS url_offset__type,
    useragent, ip, reason, sg_message_id
  FROM email_events),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY sg_event_id
    ORDER BY "timestamp" IS NULL, "timestamp", event NULLS FIRST, email NULLS FIRST, category NULLS FIRST,
             url NULLS FIRST, url_offset__index NULLS FIRST, url_offset__type NULLS FIRST, useragent NULLS FIRST,
             ip NULLS FIRST, reason NULLS FIRST, sg_message_id NULLS FIRST) AS rn
  FROM n)
SELECT sg_event_id, event, email, "timestamp", category, url, url_offset__index, url_offset__type,
       useragent, ip, reason, sg_message_id
FROM r WHERE rn = 1
"""

_JSON_TEXT_DUCKDB = (
    "(CASE WHEN {x} IS NULL OR len({x}) = 0 THEN '[]' "
    "ELSE to_json(list_transform({x}, lambda e: coalesce(CAST(e AS VARCHAR), 'null'))) END)"
)

# Equivalent DuckDB SQL of normalize_tracking_events: the tracking preset, row by row.
NORMALIZE_TRACKING_EVENTS_SQL = f"""
SELECT event_id, collection, coalesce(event_type, '') AS event_type, "user".id AS user__id,
       coalesce("user".geo.city, '') AS user__geo__city, coalesce("user".geo.country, '') AS user__geo__country,
       coalesce(page.url, '') AS page__url, coalesce(page.title, '') AS page__title,
       coalesce(page.referrer, '') AS page__referrer, {_JSON_TEXT_DUCKDB.format(x='tags')} AS tags,
       coalesce(active_ab_tests.layout, '') AS active_ab_tests__layout, "value", received_at,
       {_ISO_MILLIS_DUCKDB.format(x='keen."timestamp"')} AS "timestamp"
FROM tracking_events
"""

# Equivalent DuckDB SQL of normalize_email_events: the email preset, row by row.
NORMALIZE_EMAIL_EVENTS_SQL = f"""
SELECT sg_event_id, event, email,
       CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799 THEN to_timestamp("timestamp") END AS "timestamp",
       {_JSON_TEXT_DUCKDB.format(x='category')} AS category, url,
       url_offset."index" AS url_offset__index, url_offset."type" AS url_offset__type,
       useragent, ip, reason, sg_message_id
FROM email_events
"""

# Equivalent DuckDB SQL of normalize_reader_events: one row per reader event, leaf-named.
NORMALIZE_READER_EVENTS_SQL = f"""
WITH e AS (SELECT batch_id, device, unnest(events) AS ev, received_at FROM reader_batches)
SELECT batch_id, device.os AS os, device.app_version AS app_version, ev.articleId AS articleId,
       {_JSON_TEXT_DUCKDB.format(x='ev.authors')} AS authors, {_JSON_TEXT_DUCKDB.format(x='ev.sections')} AS sections,
       ev.openedAt AS openedAt, received_at,
       regexp_extract(ev.articleId, 'articles/([0-9]*)/', 1) AS article_id,
       regexp_extract(ev.articleId, '(?s)previews/(.*)', 1) AS video_id,
       {_ISO_SECONDS_DUCKDB.format(x='ev.openedAt')} AS "timestamp"
FROM e
"""

# Equivalent DuckDB SQL of flatten_leaf: reader batches with device leaves named by their last key.
FLATTEN_LEAF_SQL = """
SELECT batch_id, device.os AS os, device.app_version AS app_version, events, received_at FROM reader_batches
"""

# Equivalent DuckDB SQL of explode_records: one row per element of events, with its position.
EXPLODE_RECORDS_SQL = """
SELECT batch_id, device, CAST(generate_subscripts(events, 1) - 1 AS INTEGER) AS pos, unnest(events) AS event, received_at
FROM reader_batches
"""

# Equivalent DuckDB SQL of drop_columns: email events without the relay id.
DROP_COLUMNS_SQL = """
SELECT sg_event_id, event, email, "timestamp", category, url, url_offset, useragent, ip, reason, sg_message_id
FROM email_events
"""

# Equivalent DuckDB SQL of fill_null_strings: flattened tracking strings with nulls as "".
FILL_NULL_STRINGS_SQL = """
SELECT event_id, coalesce(event_type, '') AS event_type, "user".id AS user__id,
       coalesce("user".geo.city, '') AS user__geo__city, coalesce(page.referrer, '') AS page__referrer,
       tags, coalesce(active_ab_tests.layout, '') AS active_ab_tests__layout, "value"
FROM tracking_events
"""

# Equivalent DuckDB SQL of array_to_json_string: tracking tags as a JSON array of strings.
ARRAY_TO_JSON_STRING_SQL = f"""
SELECT event_id, {_JSON_TEXT_DUCKDB.format(x='tags')} AS tags_json FROM tracking_events
"""

# Equivalent DuckDB SQL of stringify_arrays: email events with the category array as JSON text.
STRINGIFY_ARRAYS_SQL = f"""
SELECT sg_event_id, event, {_JSON_TEXT_DUCKDB.format(x='category')} AS category, "timestamp", url_offset
FROM email_events
"""

# Equivalent DuckDB SQL of apply_chain: email events through drop, stringify and epoch conversion.
APPLY_CHAIN_SQL = f"""
SELECT sg_event_id, event, email,
       CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799 THEN to_timestamp("timestamp") END AS "timestamp",
       {_JSON_TEXT_DUCKDB.format(x='category')} AS category, url, url_offset, useragent, ip, reason, sg_message_id
FROM email_events
"""

# Equivalent DuckDB SQL of relax_nullability: the routes, values unchanged.
RELAX_NULLABILITY_SQL = """
SELECT route_id, dir, target_table, file_format, transformers, db_name, schema_name FROM feed_routes
"""
