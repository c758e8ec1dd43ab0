"""Projections that reshape nested batches into flat, warehouse-ready rows.

Each operator builds one ``select`` from the batch schema, so Catalyst sees
a single projection per step and no data is touched until an action.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedload.operators.projection import (
    FlattenCollisionError,
    MissingColumnError,
    Projection,
    leaf_name,
    prefixed_name,
)
from feedload.session import quote_ident

Transformer = Callable[[DataFrame], DataFrame]


def _leaves(schema: StructType, path: tuple[str, ...] = ()):
    """Struct leaves depth-first in schema order, as (path, field)."""
    for f in schema.fields:
        here = path + (f.name,)
        if isinstance(f.dataType, StructType) and f.dataType.fields:
            yield from _leaves(f.dataType, here)
        elif isinstance(f.dataType, StructType):
            continue
        else:
            yield here, f


def leaf_column(path: tuple[str, ...]) -> Column:
    """The column expression of a struct leaf given its key path."""
    c = F.col(quote_ident(path[0]))
    for key in path[1:]:
        c = c.getField(key)
    return c


def flat_names(schema: StructType, naming: Callable[[Sequence[str]], str]) -> list[tuple[str, tuple]]:
    """(flat name, path) of every leaf of a schema, in flatten order."""
    return [(naming(path), path) for path, _ in _leaves(schema)]


def flatten_prefixed(df: DataFrame) -> DataFrame:
    """Each struct leaf ``a.b.c`` becomes column ``a__b__c``.

    Depth-first in schema order; arrays are leaves and are not entered; a
    null parent gives null leaves; a ``.`` inside a key also becomes ``__``.
    Raises ``FlattenCollisionError`` naming both paths when two names are
    equal ignoring case.
    """
    return Projection.of(df).flatten(prefixed_name).apply(df)


def flatten_leaf(df: DataFrame) -> DataFrame:
    """Each struct leaf ``a.b.c`` becomes column ``c`` (last key only).

    Same walk as ``flatten_prefixed``; raises on a case-insensitive clash.
    """
    return Projection.of(df).flatten(leaf_name).apply(df)


def explode_records(df: DataFrame, column: str = "events", pos: str | None = None) -> DataFrame:
    """One row per element of an array column, the element replacing the array.

    The other columns repeat for every element. Rows whose array is null or
    empty produce no row. With ``pos`` the 0-based element position is added
    as a column of that name just before the element.
    """
    out: list[Column] = []
    for field in df.schema.fields:
        if field.name == column:
            if pos is None:
                out.append(F.explode(F.col(quote_ident(column))).alias(column))
            else:
                out.append(F.posexplode(F.col(quote_ident(column))).alias(pos, column))
        else:
            out.append(F.col(quote_ident(field.name)))
    return df.select(*out)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove named top-level columns; names the batch does not have are ignored."""
    names = list(names)
    return df.drop(*names) if names else df


def fill_null_strings(df: DataFrame) -> DataFrame:
    """Null becomes ``""`` in top-level string columns; other types keep their nulls."""
    return Projection.of(df).fill_strings().apply(df)


def stringify_arrays(df: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Render top-level array columns as JSON text in place.

    All top-level arrays by default, or only the named ones (matched
    ignoring case, as Spark resolves names). See ``array_to_json_string``.
    """
    return Projection.of(df).stringify(names).apply(df)


def relax_nullability(df: DataFrame) -> DataFrame:
    """Declare every top-level column nullable, keeping values and metadata.

    Later batches may then omit any column. Nested types are unchanged.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(quote_ident(field.name))
        out.append(F.when(c.isNotNull(), c).alias(field.name, metadata=field.metadata))
    return df.select(*out)


def apply_chain(df: DataFrame, steps: Sequence[Transformer]) -> DataFrame:
    """Apply batch transformers left to right; an empty chain is the identity."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)


def nullable_schema(schema: StructType) -> StructType:
    """The same schema with every top-level field nullable."""
    return StructType([StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


def declare_string_width(df: DataFrame, width: int = 8192) -> DataFrame:
    """Declare every top-level string column ``width`` wide in its metadata (``maxlength``).

    Warehouse connectors read this to size ``VARCHAR`` columns. Values are
    not truncated: over-wide values are found by ``over_wide_strings`` and
    fail their load instead.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(quote_ident(f.name))
        if isinstance(f.dataType, StringType):
            c = c.alias(f.name, metadata={**(f.metadata or {}), "maxlength": width})
        out.append(c)
    return df.select(*out)
