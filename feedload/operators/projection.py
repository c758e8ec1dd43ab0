"""Column-wise reshaping planned on the schema and applied as one ``select``.

A ``Projection`` is the list of output columns of a step: name, type,
metadata and a recipe that builds the column expression over the input
DataFrame. Flattening, stringifying, filling, dropping and adding columns
only rewrite that list, so a whole preset becomes a single projection:
Catalyst analyzes one ``Project`` instead of one per step. Because the
expressions are only built by ``apply``, the output schema of a preset can
be computed from an input schema alone, in plain Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from feedload.functions.arrays import array_to_json_string
from feedload.session import quote_ident


class FlattenCollisionError(ValueError):
    """Two struct leaves would get the same flat name (ignoring case)."""


class MissingColumnError(ValueError):
    """A step needs a column the batch does not have."""


@dataclass(frozen=True)
class OutColumn:
    name: str
    make: Callable[[], Column]
    dtype: DataType
    metadata: dict = field(default_factory=dict)
    path: tuple = ()

    @property
    def expr(self) -> Column:
        return self.make()


def _top(name: str) -> Callable[[], Column]:
    return lambda: F.col(quote_ident(name))


def _field(parent: Callable[[], Column], key: str) -> Callable[[], Column]:
    return lambda: parent().getField(key)


def prefixed_name(path: Sequence[str]) -> str:
    """Flat name of a leaf: keys joined by ``__``; a ``.`` inside a key also becomes ``__``."""
    return "__".join(key.replace(".", "__") for key in path)


def leaf_name(path: Sequence[str]) -> str:
    """Flat name of a leaf keeping only its last key."""
    return path[-1]


class Projection:
    """The planned output columns of a reshaping step."""

    def __init__(self, columns: list[OutColumn]):
        self.columns = columns

    @classmethod
    def of(cls, df_or_schema) -> "Projection":
        schema = df_or_schema.schema if isinstance(df_or_schema, DataFrame) else df_or_schema
        return cls([
            OutColumn(f.name, _top(f.name), f.dataType, dict(f.metadata or {}), (f.name,))
            for f in schema.fields
        ])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def find(self, name: str, exact: bool = False) -> OutColumn | None:
        for c in self.columns:
            if c.name == name or (not exact and c.name.lower() == name.lower()):
                return c
        return None

    def require(self, name: str) -> OutColumn:
        c = self.find(name)
        if c is None:
            raise MissingColumnError(f"required column {name!r} is missing")
        return c

    def flatten(self, naming: Callable[[Sequence[str]], str]) -> "Projection":
        """Replace struct columns by their leaves, depth-first; raise on a case-insensitive clash."""
        out: list[OutColumn] = []

        def walk(c: OutColumn) -> None:
            if isinstance(c.dtype, StructType):
                for f in c.dtype.fields:
                    walk(OutColumn("", _field(c.make, f.name), f.dataType, {}, c.path + (f.name,)))
            else:
                out.append(replace(c, name=naming(c.path)))

        for c in self.columns:
            walk(c)
        seen: dict[str, OutColumn] = {}
        clashes = []
        for c in out:
            key = c.name.lower()
            if key in seen:
                clashes.append(f"{'.'.join(seen[key].path)} and {'.'.join(c.path)} both flatten to {key!r}")
            else:
                seen[key] = c
        if clashes:
            raise FlattenCollisionError("flattened column names collide: " + "; ".join(clashes))
        return Projection(out)

    def stringify(self, names: Iterable[str] | None = None) -> "Projection":
        """Render array columns (all, or the named ones) as JSON text in place."""
        wanted = None if names is None else {n.lower() for n in names}
        if wanted is not None:
            missing = sorted(wanted - {n.lower() for n in self.names})
            if missing:
                raise MissingColumnError(f"columns to stringify are missing: {missing}")
        out = []
        for c in self.columns:
            if isinstance(c.dtype, ArrayType) and (wanted is None or c.name.lower() in wanted):
                make = (lambda m, et: lambda: array_to_json_string(m(), et))(c.make, c.dtype.elementType)
                c = replace(c, make=make, dtype=StringType(), metadata={})
            out.append(c)
        return Projection(out)

    def fill_strings(self, value: str = "") -> "Projection":
        """Null becomes ``value`` in string columns."""
        def filled(m):
            return lambda: F.coalesce(m(), F.lit(value))

        return Projection([
            replace(c, make=filled(c.make)) if isinstance(c.dtype, StringType) else c
            for c in self.columns
        ])

    def drop(self, names: Iterable[str]) -> "Projection":
        """Remove columns by name (ignoring case, as Spark resolves names); absent names are ignored."""
        gone = {n.lower() for n in names}
        return Projection([c for c in self.columns if c.name.lower() not in gone])

    def with_column(self, name: str, make: Callable[[], Column], dtype: DataType) -> "Projection":
        """Replace the column of that name in place, or append it; ``make`` builds its expression."""
        out, done = [], False
        for c in self.columns:
            if c.name.lower() == name.lower() and not done:
                out.append(OutColumn(name, make, dtype, {}, (name,)))
                done = True
            else:
                out.append(c)
        if not done:
            out.append(OutColumn(name, make, dtype, {}, (name,)))
        return Projection(out)

    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True, c.metadata) for c in self.columns])

    def apply(self, df: DataFrame) -> DataFrame:
        return df.select(*[c.make().alias(c.name, metadata=c.metadata) if c.metadata else c.make().alias(c.name)
                           for c in self.columns])
