"""Rendering of array columns as JSON text for string-typed warehouse columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def array_to_json_string(c: Column, element_type: DataType | None = None) -> Column:
    """Render an array as a JSON array of strings.

    A null or empty array gives ``[]``. Every element becomes a JSON string
    of its text and a null element the string ``"null"``; order is kept and
    separators carry no spaces. Quotes, backslashes and control characters
    are escaped, so the result always parses as JSON; other characters are
    kept as they are. Nested elements (structs, arrays, maps) are rendered
    as their JSON text first.
    """
    nested = isinstance(element_type, (ArrayType, StructType, MapType))

    def element_text(x: Column) -> Column:
        text = F.to_json(x) if nested else x.cast("string")
        return F.coalesce(text, F.lit("null"))

    return F.coalesce(F.to_json(F.transform(c, element_text)), F.lit("[]"))
