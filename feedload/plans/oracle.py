"""Equivalent DuckDB SQL of the queries whose result plain SQL can state, by query name.

The statements live beside the code of each query; this module only
collects them for comparison runs (DuckDB over the same tables).
"""

from feedload.plans import engagement, ledger, monitor, reports
from feedload.sources import routing

ORACLE_SQL = {
    "mail_suppression_list": engagement.MAIL_SUPPRESSION_LIST_SQL,
    "events_per_day_and_type": reports.EVENTS_PER_DAY_AND_TYPE_SQL,
    "timestamp_parse_failures": reports.TIMESTAMP_PARSE_FAILURES_SQL,
    "late_events": reports.LATE_EVENTS_SQL,
    "parse_iso_millis": reports.PARSE_ISO_MILLIS_SQL,
    "parse_iso_seconds": reports.PARSE_ISO_SECONDS_SQL,
    "extract_article_id": reports.EXTRACT_ARTICLE_ID_SQL,
    "extract_video_id": reports.EXTRACT_VIDEO_ID_SQL,
    "reader_opens_per_article_day": reports.READER_OPENS_PER_ARTICLE_DAY_SQL,
    "top_articles": reports.TOP_ARTICLES_SQL,
    "find_duplicate_events": reports.FIND_DUPLICATE_EVENTS_SQL,
    "email_events_per_day": reports.EMAIL_EVENTS_PER_DAY_SQL,
    "epoch_to_timestamp": reports.EPOCH_TO_TIMESTAMP_SQL,
    "null_rate_profile": reports.NULL_RATE_PROFILE_SQL,
    "dedupe_email_events": reports.DEDUPE_EMAIL_EVENTS_SQL,
    "normalize_tracking_events": reports.NORMALIZE_TRACKING_EVENTS_SQL,
    "normalize_email_events": reports.NORMALIZE_EMAIL_EVENTS_SQL,
    "normalize_reader_events": reports.NORMALIZE_READER_EVENTS_SQL,
    "flatten_leaf": reports.FLATTEN_LEAF_SQL,
    "explode_records": reports.EXPLODE_RECORDS_SQL,
    "drop_columns": reports.DROP_COLUMNS_SQL,
    "fill_null_strings": reports.FILL_NULL_STRINGS_SQL,
    "array_to_json_string": reports.ARRAY_TO_JSON_STRING_SQL,
    "stringify_arrays": reports.STRINGIFY_ARRAYS_SQL,
    "apply_chain": reports.APPLY_CHAIN_SQL,
    "relax_nullability": reports.RELAX_NULLABILITY_SQL,
}
