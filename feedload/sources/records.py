"""What readers of typed records share: the columns that they add, and reasons to set a line aside."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Id of the line that a record came from; target tables keep it.
SOURCE_LINE = "_source_line"
#: Why a line is set aside; null for records that load.
REASON = "_reason"


def first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The text beside the first condition that holds, else null."""
    return F.coalesce(*[F.when(failed, F.lit(text)) for failed, text in checks], F.lit(None).cast("string"))
