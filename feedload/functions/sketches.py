"""Mergeable sketches for approximate distinct counts.

``hll_sketch_agg`` keeps one compact binary HyperLogLog sketch per group
and merges partial sketches across tasks, so the estimate is computed in a
single partially-aggregated pass whatever the data size. At ``lg_k=14`` the
relative standard error is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_LG_K = 14


def sketch_input(c: Column, dt: T.DataType) -> Column:
    """A value the sketch accepts (integer, long, string or binary) that keeps distinctness."""
    if isinstance(dt, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return c
    if isinstance(dt, (T.ShortType, T.ByteType)):
        return c.cast("int")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dt, T.DateType):
        return F.unix_date(c)
    if isinstance(dt, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def approx_distinct(c: Column, dt: T.DataType = T.StringType(), lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-null values of a column, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(c, dt), lg_k)).cast("double")
