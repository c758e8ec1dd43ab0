"""CSV records from landed text lines, with the CSV reader's defaults.

No header (a header line is data), comma separator, double-quote quoting,
every field a string named ``_c0.._cN``; an empty field is null and a
missing trailing field is null. White space inside values is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quoted runs, removed before counting separators.
QUOTED_RUN = r'"[^"]*"'


def field_count(lines: DataFrame, body: str = "body") -> DataFrame:
    """Number of fields of each line (separators outside quotes, plus one)."""
    unquoted = F.regexp_replace(F.col(body), QUOTED_RUN, "")
    return lines.withColumn("_fields", F.size(F.split(unquoted, ",", -1)))


def csv_width(lines: DataFrame, body: str = "body") -> int:
    """Number of columns of a CSV feed: the most fields of any of its lines, so that no field is lost."""
    n = field_count(lines.where(F.col(body) != ""), body).agg(F.max("_fields")).first()[0]
    return int(n or 1)


def csv_schema(width: int) -> str:
    return ", ".join(f"_c{i} string" for i in range(width))


def parse_csv_lines(lines: DataFrame, width: int, keys: list[str], body: str = "body") -> DataFrame:
    """One record per non-empty line with string columns ``_c0.._c{width-1}``."""
    parsed = F.from_csv(F.col(body), csv_schema(width))
    return lines.where(F.col(body) != "").select(*keys, parsed.alias("_r")).select(*keys, "_r.*")
