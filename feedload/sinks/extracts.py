"""Extracts for other tools: files in any format that Spark writes, one folder for each day."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Options with which values of each format come back as they were. The caller's own options come on top.
FAITHFUL = {
    "csv": {
        "quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true", "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "maxCharsPerColumn": "-1",
    },
    "json": {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"},
}


def write_extract(rows: DataFrame, folder: str, day: str, file_format: str, options: dict[str, str] | None = None) -> None:
    """Write ``rows`` below ``folder``, those of each value of the column ``day`` in a folder of their own.

    An extract already there is replaced. Days are spread over tasks by size,
    so a large one becomes several files.
    """
    options = FAITHFUL.get(file_format, {}) | (options or {})
    rows.write.format(file_format).options(**options).partitionBy(day).mode("overwrite").save(folder)


def read_extract(spark: SparkSession, folder: str, schema: T.StructType, file_format: str, options: dict[str, str] | None = None) -> DataFrame:
    """The rows of an extract, given the schema and the options it was written with."""
    # A CSV reader takes text that equals its null value for null, also if quoted; no text equals this one.
    options = {"nullValue": uuid.uuid4().hex} | FAITHFUL.get(file_format, {}) | (options or {})
    return spark.read.format(file_format).options(**options).schema(schema).load(folder).select(*schema.fieldNames())
