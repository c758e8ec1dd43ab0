"""Access to the feed tables kept as Parquet files in one folder.

``FeedTables(spark, folder)`` exposes each table by name, for example
``FeedTables(spark, "/data/feeds").feed_files``. Only the folder is taken
from the caller; nothing here names a particular location.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "feed_routes",
    "target_columns",
    "feed_files",
    "feed_lines",
    "tracking_events",
    "email_events",
    "reader_batches",
    "load_ledger",
)


class FeedTables:
    """Lazy readers for the tables of one feed folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def feed_routes(self) -> DataFrame:
        return self.read("feed_routes")

    @cached_property
    def target_columns(self) -> DataFrame:
        return self.read("target_columns")

    @cached_property
    def feed_files(self) -> DataFrame:
        return self.read("feed_files")

    @cached_property
    def feed_lines(self) -> DataFrame:
        return self.read("feed_lines")

    @cached_property
    def tracking_events(self) -> DataFrame:
        return self.read("tracking_events")

    @cached_property
    def email_events(self) -> DataFrame:
        return self.read("email_events")

    @cached_property
    def reader_batches(self) -> DataFrame:
        return self.read("reader_batches")

    @cached_property
    def load_ledger(self) -> DataFrame:
        return self.read("load_ledger")
