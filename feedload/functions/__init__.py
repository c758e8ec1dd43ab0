"""Column functions: arrays as JSON text, URL ids, timestamps, URIs."""

from feedload.functions.arrays import array_to_json_string
from feedload.functions.sketches import approx_distinct
from feedload.functions.text import (
    canonical_uri,
    extract_article_id,
    extract_video_id,
    utf8_bytes,
)
from feedload.functions.time import (
    epoch_to_timestamp,
    parse_iso_millis,
    parse_iso_seconds,
    utc_date,
    utc_hour,
)

__all__ = [
    "approx_distinct",
    "array_to_json_string",
    "canonical_uri",
    "epoch_to_timestamp",
    "extract_article_id",
    "extract_video_id",
    "parse_iso_millis",
    "parse_iso_seconds",
    "utc_date",
    "utc_hour",
    "utf8_bytes",
]
