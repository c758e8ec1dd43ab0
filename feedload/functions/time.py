"""Timestamp parsing for feed time fields.

All parsers are strict and never raise on bad input: text that is not in
the accepted form, or names an impossible date, gives null. Hours use the
24-hour clock and the zone offset in the text decides the instant, so the
session time zone plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 with a 1-3 digit fraction and a Z or +hh:mm offset.
ISO_MILLIS_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,3}(Z|[+-]\d{2}:\d{2})$"
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
# ISO-8601 in whole seconds with a Z or +hh:mm offset.
ISO_SECONDS_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"
ISO_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def parse_iso_millis(c: Column) -> Column:
    """ISO text with a millisecond fraction to a timestamp cut to whole seconds."""
    text = c.cast("string")
    parsed = F.try_to_timestamp(text, F.lit(ISO_MILLIS_FORMAT))
    return F.when(text.rlike(ISO_MILLIS_SHAPE), F.date_trunc("second", parsed)).cast(
        "timestamp"
    )


def parse_iso_seconds(c: Column) -> Column:
    """ISO text in whole seconds with a zone offset to a timestamp."""
    text = c.cast("string")
    parsed = F.try_to_timestamp(text, F.lit(ISO_SECONDS_FORMAT))
    return F.when(text.rlike(ISO_SECONDS_SHAPE), parsed).cast("timestamp")


def epoch_to_timestamp(c: Column) -> Column:
    """Epoch seconds (number or numeric text) to a timestamp.

    Fractions are cut toward zero. Values whose instant falls outside years
    1 to 9999, and text that is not a number, give null.
    """
    seconds = c.try_cast("double").try_cast("long")
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def utc_date(c: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    micros_per_day = F.lit(86_400_000_000)
    days = F.floor(F.unix_micros(c.cast("timestamp")) / micros_per_day).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(c: Column) -> Column:
    """A timestamp cut to its UTC hour, independent of the session zone."""
    micros_per_hour = F.lit(3_600_000_000)
    micros = F.unix_micros(c.cast("timestamp"))
    return F.timestamp_micros(micros - F.pmod(micros, micros_per_hour))
