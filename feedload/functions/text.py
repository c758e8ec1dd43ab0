"""String functions over reader URLs, file URIs and UTF-8 widths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits between "articles/" and a required closing "/".
ARTICLE_ID_PATTERN = r"articles/([0-9]*)/"
# Everything after the first "previews/", slashes and query string included.
VIDEO_ID_PATTERN = r"(?s)previews/(.*)"
# Object-store schemes that name the same objects as s3://.
S3_ALIAS_SCHEME_PATTERN = r"^s3[an]://"


def extract_article_id(c: Column) -> Column:
    """Digits of the first ``articles/<digits>/`` in a URL; "" if none; null stays null."""
    return F.regexp_extract(c, ARTICLE_ID_PATTERN, 1)


def extract_video_id(c: Column) -> Column:
    """Text after the first ``previews/`` in a URL; "" if none; null stays null."""
    return F.regexp_extract(c, VIDEO_ID_PATTERN, 1)


def canonical_uri(c: Column) -> Column:
    """The path with a leading ``s3a://`` or ``s3n://`` written as ``s3://``."""
    return F.regexp_replace(c, S3_ALIAS_SCHEME_PATTERN, "s3://")


def utf8_bytes(c: Column) -> Column:
    """Width of a string in UTF-8 bytes (what a warehouse VARCHAR limit counts)."""
    return F.octet_length(c).cast("long")
