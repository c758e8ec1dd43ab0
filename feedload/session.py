"""Session helpers: staging of reused intermediates and per-run databases."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder the session names, if any.

    Uses the context's directory when one is set, otherwise the
    ``spark.checkpoint.dir`` setting (which is then applied to the context).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def stage(df: DataFrame) -> DataFrame:
    """Materialize an intermediate that later steps read several times.

    With a checkpoint folder configured the rows are written there (eager
    reliable checkpoint), which cuts the lineage and survives executor loss.
    Without one the rows are persisted in memory and on disk; lost blocks are
    then recomputed from the lineage.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    staged.count()
    return staged


def release(*frames: DataFrame) -> None:
    """Drop cached blocks of staged intermediates once their consumers are materialized."""
    for df in frames:
        df.unpersist(blocking=False)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query when it ends, for the duration of the block.

    Else they stay until the driver happens to collect its garbage. For large
    queries that write their result and aren't run again.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def new_run_id() -> str:
    """A fresh identifier for one load run (used in load ids and databases)."""
    return uuid.uuid4().hex[:12]


def quote_ident(name: str) -> str:
    """Back-quote one SQL identifier, doubling embedded back-quotes."""
    return "`" + name.replace("`", "``") + "`"
