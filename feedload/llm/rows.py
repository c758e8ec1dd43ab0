"""Whole rows carried beside the columns that an operator works with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.session import quote_ident


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one column ``row``, which keeps their names apart from those that an operator adds."""
    return F.struct(*(F.col(quote_ident(name)) for name in docs.columns)).alias("row")


def row_columns(docs: DataFrame, without: str) -> list[Column]:
    """The columns of ``docs`` taken from ``row`` again, but for one."""
    return [F.col("row")[name].alias(name) for name in docs.columns if name != without]
