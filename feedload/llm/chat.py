"""Chat formatting that survives a round trip: rendered conversations parse back to the turns they came from.

A turn is written as a heading with its role, its text and a closing line:

    ### assistant
    the text
    </turn>

The grammar's two control strings, ``### `` and ``</turn>``, stand for
themselves in a text only behind a backslash. Every turn is first rendered as
it is and parsed again; if the parser does not give back the same turn, the
control strings in it are escaped by one more backslash each. Everything is
plain SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
END = f"\n{CLOSE}\n"
TRAINED_ROLE = "assistant"

_CONTROL = f"(?:{OPEN}|{CLOSE})"


def escape(text: Column) -> Column:
    """One more backslash before every control string and the backslashes that precede it."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*{_CONTROL})", r"\\$1")


def _heading(role: Column) -> Column:
    return F.concat(F.lit(OPEN), F.url_encode(role), F.lit("\n"))


def render(role: Column, text: Column) -> Column:
    """One turn in the grammar, its text as given."""
    return F.concat(_heading(role), text, F.lit(END))


def parse_turn(turn: Column) -> Column:
    """(role, text) of one rendered turn without its closing line; null if the text holds a bare control string."""
    role = F.url_decode(F.substring_index(F.substring(turn, len(OPEN) + 1, 2**31 - 1), "\n", 1))
    text = F.substring(turn, F.instr(turn, "\n") + 1, F.lit(2**31 - 1))
    told = F.regexp_replace(text, rf"(?<!\\)\\(\\*{_CONTROL})", "$1")
    return F.struct(role.alias("role"), F.when(~text.rlike(rf"(?<!\\){_CONTROL}"), told).alias("text"))


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """(id, formatted, loss_mask) for each conversation.

    ``loss_mask`` lists the stretches of ``formatted``, as first and last code
    point + 1, that hold what the assistant says. Turns are ordered by number,
    then by role and text, so repeated numbers have one order; repeated rows
    stay. Null roles and texts are empty, rows without an id are one
    conversation, and an empty table has none.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    turns = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    plain = render(F.col("role"), F.col("text"))
    parsed = parse_turn(F.substring_index(plain, END, 1))
    same = parsed.eqNullSafe(F.struct("role", "text"))
    body = F.when(same, F.col("text")).otherwise(escape(F.col("text")))
    before = Window.partitionBy("id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("body", body).withColumn("size", F.char_length(render(F.col("role"), F.col("body"))))
    turns = turns.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    told_from = F.col("start") + F.char_length(_heading(F.col("role")))
    told = F.when(F.col("role") == TRAINED_ROLE, F.struct(told_from.alias("start"), (told_from + F.char_length("body")).alias("end")))
    rows = F.array_sort(F.collect_list(F.struct("start", render(F.col("role"), F.col("body")).alias("turn"), told.alias("told"))))
    return turns.groupBy("id").agg(rows.alias("rows")).select(
        F.col("id").alias(id_col), F.array_join("rows.turn", "").alias("formatted"),
        F.filter("rows.told", lambda span: span.isNotNull()).alias("loss_mask"),
    )


def read_conversations(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, turns) read back from formatted conversations: role, text and whether the loss mask covers the text.

    The text is cut once, at its closing lines, and each part is matched to
    the mask by where it starts.
    """
    before = Window.partitionBy("id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    whole = formatted.select(F.col(id_col).alias("id"), "formatted", "loss_mask")
    parts = whole.select("id", F.posexplode(F.split("formatted", END)).alias("at", "part")).where("part != ''")
    heading = F.instr("part", "\n")
    start = F.coalesce(F.sum(F.char_length("part") + len(END)).over(before), F.lit(0)) + heading
    turns = parts.select(
        "id", "at", parse_turn(F.col("part")).alias("turn"), start.alias("start"), (start + F.char_length("part") - heading).alias("end"),
    )
    mask = whole.select(F.col("id").alias("of"), F.explode("loss_mask").alias("span"), F.lit(True).alias("told"))
    same = turns["id"].eqNullSafe(mask["of"]) & (turns["start"] == mask["span.start"]) & (turns["end"] == mask["span.end"])
    turns = turns.join(mask, same, "left")
    rows = F.array_sort(F.collect_list(F.struct("at", "turn", F.coalesce("told", F.lit(False)).alias("masked"))))
    return turns.groupBy("id").agg(rows.alias("rows")).select(
        F.col("id").alias(id_col),
        F.transform("rows", lambda r: F.struct(r.turn.role.alias("role"), r.turn.text.alias("text"), r.masked.alias("masked"))).alias("turns"),
    )
