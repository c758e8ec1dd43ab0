"""Schema evolution: warehouse types, drift against a target, type fit, width and name rules.

Targets compare column names in lower case. A batch column the target
lacks is *new* and is added with the warehouse type of its Spark type; a
column the target has must *fit* the declared type. String values are
bounded in UTF-8 bytes, and names must match the sink's identifier rule.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload.functions.text import utf8_bytes
from feedload.session import quote_ident

# Declared width of every warehouse string column, in bytes.
STRING_WIDTH_BYTES = 8192
# Identifier rule of the sink: letters, digits and _, not starting with a digit, at most 127 bytes.
SINK_NAME_PATTERN = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
SINK_NAME_MAX_BYTES = 127

# Warehouse DDL type of each Spark type (short widens to INTEGER, byte to SMALLINT).
DDL_OF_SPARK = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "smallint": "INTEGER",
    "tinyint": "SMALLINT",
    "double": "DOUBLE PRECISION",
    "float": "REAL",
    "boolean": "BOOLEAN",
    "string": f"VARCHAR({STRING_WIDTH_BYTES})",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
    "date": "DATE",
}
INTEGER_RANK_SPARK = {"tinyint": 1, "smallint": 2, "int": 3, "bigint": 4}
INTEGER_RANK_DDL = {"SMALLINT": 2, "INTEGER": 3, "BIGINT": 4}


class UnsupportedTypeError(ValueError):
    """A batch column has no warehouse type (array, struct, map, binary, ...)."""


def ddl_type(dt: T.DataType) -> str | None:
    """Warehouse DDL for a Spark type, or None when the warehouse has no such type."""
    if isinstance(dt, T.DecimalType):
        return f"DECIMAL({dt.precision},{dt.scale})"
    if isinstance(dt, T.VarcharType):
        return f"VARCHAR({dt.length})"
    return DDL_OF_SPARK.get(dt.simpleString())


def spark_type_of_ddl(ddl: str) -> T.DataType:
    """Spark type used to store a warehouse DDL type."""
    d = ddl.strip().upper()
    if d.startswith("VARCHAR") or d in ("TEXT", "CHAR") or d.startswith("CHAR"):
        return T.StringType()
    m = re.fullmatch(r"DECIMAL\((\d+),\s*(\d+)\)", d)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    table = {
        "BIGINT": T.LongType(), "INTEGER": T.IntegerType(), "SMALLINT": T.ShortType(),
        "DOUBLE PRECISION": T.DoubleType(), "REAL": T.FloatType(), "BOOLEAN": T.BooleanType(),
        "TIMESTAMP": T.TimestampType(), "DATE": T.DateType(),
    }
    if d not in table:
        raise UnsupportedTypeError(f"unknown warehouse type {ddl!r}")
    return table[d]


def is_scalar(dt: T.DataType) -> bool:
    return not isinstance(dt, (T.ArrayType, T.StructType, T.MapType, T.BinaryType, T.VariantType))


def fits(batch_type: T.DataType, target_ddl: str) -> bool:
    """Whether values of ``batch_type`` can go into a column declared ``target_ddl``.

    Same type; an integer into a wider integer, DOUBLE PRECISION or REAL;
    any scalar into VARCHAR. (A column null in every row also fits; that
    needs the data and is checked by the caller.)
    """
    target = target_ddl.strip().upper()
    mine = ddl_type(batch_type)
    if mine is not None and mine.upper() == target:
        return True
    if target.startswith("VARCHAR"):
        return is_scalar(batch_type) and mine is not None
    rank = INTEGER_RANK_SPARK.get(batch_type.simpleString())
    if rank is not None:
        if target in ("DOUBLE PRECISION", "REAL"):
            return True
        return target in INTEGER_RANK_DDL and rank <= INTEGER_RANK_DDL[target]
    return False


def sink_name_ok(name: str) -> bool:
    """Whether the sink accepts a column name."""
    return bool(SINK_NAME_PATTERN.match(name)) and len(name.encode("utf-8")) <= SINK_NAME_MAX_BYTES


@dataclass(frozen=True)
class TargetColumn:
    name: str
    ddl: str


def target_layouts(target_columns: DataFrame) -> dict[str, list[TargetColumn]]:
    """Declared columns of every existing target table, in ordinal order.

    The warehouse catalog is metadata (one row per column), so it is
    brought to the driver to plan DDL.
    """
    rows = (
        target_columns.select("target_table", "column_name", "data_type", "ordinal")
        .distinct()
        .orderBy("target_table", "ordinal", "column_name")
        .collect()
    )
    out: dict[str, list[TargetColumn]] = {}
    for r in rows:
        cols = out.setdefault(r.target_table, [])
        if all(c.name.lower() != r.column_name.lower() for c in cols):
            cols.append(TargetColumn(r.column_name, r.data_type))
    return out


def new_columns(batch_schema: T.StructType, existing: list[TargetColumn]) -> list[T.StructField]:
    """Batch fields whose lower-cased name matches no existing column; none for a table with no columns."""
    if not existing:
        return []
    have = {c.name.lower() for c in existing}
    return [f for f in batch_schema.fields if f.name.lower() not in have]


def matched_columns(batch_schema: T.StructType, existing: list[TargetColumn]):
    """(batch field, target column) pairs matched by lower-cased name."""
    by_lower = {c.name.lower(): c for c in existing}
    return [(f, by_lower[f.name.lower()]) for f in batch_schema.fields if f.name.lower() in by_lower]


def non_null_counts(batch: DataFrame, names: list[str], by: list[str] | None = None) -> DataFrame:
    """One aggregate pass counting non-null values of the named columns."""
    aggs = [F.count(F.col(quote_ident(n))).alias(n) for n in names] or [F.count(F.lit(1)).alias("_rows")]
    return batch.groupBy(*(by or [])).agg(*aggs)


def detect_drift(batch: DataFrame, existing: list[TargetColumn]) -> DataFrame:
    """New batch columns with their Spark type and number of non-null rows."""
    spark = batch.sparkSession
    fresh = new_columns(batch.schema, existing)
    schema = "column string, spark_type string, rows_non_null bigint"
    if not fresh:
        return spark.createDataFrame([], schema)
    counts = non_null_counts(batch, [f.name for f in fresh])
    entries = [
        F.struct(
            F.lit(f.name.lower()).alias("column"),
            F.lit(f.dataType.simpleString()).alias("spark_type"),
            F.col(quote_ident(f.name)).cast("long").alias("rows_non_null"),
        )
        for f in fresh
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def planned_additions(batch_schema: T.StructType, existing: list[TargetColumn]) -> list[tuple[str, str]]:
    """(column, DDL type) to add for a batch; raises if any new column has no warehouse type."""
    out = []
    for f in new_columns(batch_schema, existing):
        ddl = ddl_type(f.dataType)
        if ddl is None:
            raise UnsupportedTypeError(
                f"column {f.name!r} of type {f.dataType.simpleString()} has no warehouse type"
            )
        out.append((f.name, ddl))
    return out


def over_wide_strings(batch: DataFrame, key_cols: list[str], limit: int = STRING_WIDTH_BYTES) -> DataFrame:
    """(keys..., column, bytes) for every string value wider than ``limit`` UTF-8 bytes.

    Each row yields only its over-wide values, so the output is small.
    """
    strings = [f.name for f in batch.schema.fields if isinstance(f.dataType, T.StringType)]
    entries = [
        F.when(
            utf8_bytes(F.col(quote_ident(n))) > limit,
            F.struct(F.lit(n).alias("column"), utf8_bytes(F.col(quote_ident(n))).alias("bytes")),
        )
        for n in strings
    ]
    if not entries:
        return batch.sparkSession.createDataFrame(
            [], T.StructType([batch.schema[k] for k in key_cols] + [
                T.StructField("column", T.StringType()), T.StructField("bytes", T.LongType())])
        )
    wide = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return batch.select(*key_cols, F.explode(wide).alias("w")).select(*key_cols, "w.column", "w.bytes")


def profile_values(batch: DataFrame, columns: list[str], by: list[str], top: int = 20) -> DataFrame:
    """Rows per value (as text, null kept) of each named column, ranked, up to ``top`` per column.

    The rank filter lets Spark apply a per-partition group limit before the
    shuffle, so wide columns do not move every distinct value to one task.
    """
    if not columns:
        spark = batch.sparkSession
        fields = [batch.schema[b] for b in by] + [
            T.StructField("column", T.StringType()), T.StructField("value", T.StringType()),
            T.StructField("rows", T.LongType()), T.StructField("rank", T.IntegerType())]
        return spark.createDataFrame([], T.StructType(fields))
    entries = [
        F.struct(F.lit(c.lower()).alias("column"), F.col(quote_ident(c)).cast("string").alias("value"))
        for c in columns
    ]
    long_form = batch.select(*by, F.explode(F.array(*entries)).alias("e")).select(*by, "e.column", "e.value")
    counted = long_form.groupBy(*by, "column", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(*by, "column").orderBy(F.col("rows").desc(), F.col("value").asc_nulls_last())
    return counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
