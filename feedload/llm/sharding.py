"""Uniform shuffling into shards of exact sizes, by a hypergeometric communication matrix.

How many rows of each input partition a uniformly random shuffle sends to
each shard follows a multivariate hypergeometric law. The matrix of these
counts is drawn first, so shard sizes are exact before any row moves. Every
partition then puts its rows in random order and deals them out by its counts;
rows move to their shards and are put in random order once more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.session import stage

#: A task of the last step orders about this many rows of one shard.
ROWS_PER_TASK = 250_000
#: Up to this many counts the matrix is sent to all tasks; beyond it, it is joined by a shuffle.
MATRIX_CELLS_TO_SEND = 2_000_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _uniform(*of: Column) -> Column:
    """A number in [0, 1) that depends only on the given values."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) * F.lit(2.0**-53)


def hypergeometric(marked: Column, others: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` rows, taken from ``marked`` and ``others`` at random, are marked.

    The law's distribution function is inverted at ``uniform``. Counts over
    nine standard deviations and twenty rows from the mean are left out: all
    of them together are less likely than the smallest step of a double.
    """
    total = F.greatest(marked + others, F.lit(1)).cast("double")
    mean = drawn * (marked / total)
    reach = F.sqrt(mean * (others / total) * ((total - drawn) / F.greatest(total - 1, F.lit(1.0)))) * 9 + 20
    least = F.greatest(F.lit(0).cast("long"), drawn - others, F.floor(mean - reach).cast("long"))
    most = F.least(marked, drawn, F.ceil(mean + reach).cast("long"))

    def likelier(k: Column) -> Column:
        """How much likelier a count of k + 1 is than one of k."""
        return (marked - k).cast("double") * (drawn - k) / ((k + 1).cast("double") * (others - drawn + k + 1))

    def invert(ends: Column) -> Column:
        counts = F.sequence(ends["least"], ends["most"])
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"))
        whole = F.aggregate(
            counts, start,
            lambda s, k: F.struct(
                F.when(k < ends["most"], s["weight"] * likelier(k)).otherwise(0.0).alias("weight"),
                (s["sum"] + s["weight"]).alias("sum")),
            lambda s: s["sum"],
        )

        def pick(goal: Column) -> Column:
            start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), ends["least"].alias("found"))
            return F.aggregate(
                counts, start,
                lambda s, k: F.struct(
                    F.when(k < ends["most"], s["weight"] * likelier(k)).otherwise(0.0).alias("weight"),
                    (s["sum"] + s["weight"]).alias("sum"),
                    F.when(s["sum"] <= goal, k).otherwise(s["found"]).alias("found")),
                lambda s: s["found"],
            )

        return _let(whole * uniform, pick)

    return _let(F.struct(least.alias("least"), most.alias("most")), invert)


def _deal_one(free: Column, size: Column, name: Column) -> Column:
    """Counts that one batch of ``size`` rows puts on each shard, ``free`` being the places left on each."""
    start = F.struct(
        size.alias("left"), F.aggregate(free, F.lit(0).cast("long"), lambda a, b: a + b).alias("places"),
        F.array().cast("array<bigint>").alias("counts"))

    def next_shard(s: Column, places: Column) -> Column:
        others = s["places"] - places
        count = hypergeometric(places, others, s["left"], _uniform(name, F.size(s["counts"])))
        return _let(count, lambda n: F.struct(
            (s["left"] - n).alias("left"), others.alias("places"), F.concat(s["counts"], F.array(n)).alias("counts")))

    return F.aggregate(free, start, next_shard, lambda s: s["counts"])


def _deal(batches: Column, free: Column) -> Column:
    """(id, counts by shard) of all ``batches`` (id, size, name) that together fill the ``free`` places."""
    counts = "array<struct<id:int,counts:array<bigint>>>"
    start = F.struct(free.alias("free"), F.array().cast(counts).alias("dealt"))

    def next_batch(s: Column, batch: Column) -> Column:
        return _let(_deal_one(s["free"], batch["size"], batch["name"]), lambda n: F.struct(
            F.zip_with(s["free"], n, lambda a, b: a - b).alias("free"),
            F.concat(s["dealt"], F.array(F.struct(batch["id"].alias("id"), n.alias("counts")))).alias("dealt")))

    return F.aggregate(batches, start, next_batch, lambda s: s["dealt"])


def communication_matrix(sizes: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """(part, counts): how many rows each partition sends to each shard under a uniform shuffle.

    ``sizes`` has (part int, size long), one row each. Shards differ by one row
    at most. About the square root of the number of partitions are dealt
    together as one group first; then every group deals to its own members,
    all groups at a time. An empty table gives an empty matrix.
    """
    total, parts = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    free = F.array(*(F.lit(total // shards + (s < total % shards)).cast("long") for s in range(shards)))
    groups = max(1, round(parts**0.5))
    member = F.struct(F.col("part").alias("id"), "size", F.xxhash64(F.lit(seed), F.lit("part"), "part").alias("name"))
    grouped = sizes.groupBy((F.col("part") % groups).cast("int").alias("id")).agg(
        F.sum("size").alias("size"), F.array_sort(F.collect_list(member)).alias("members"))
    whole = F.struct("id", "size", F.xxhash64(F.lit(seed), F.lit("group"), "id").alias("name"))
    tops = grouped.agg(F.array_sort(F.collect_list(whole)).alias("groups")).select(F.inline(_deal(F.col("groups"), free)))
    dealt = grouped.join(tops, "id").repartition(groups, "id")
    return dealt.select(F.inline(_deal(F.col("members"), F.col("counts")))).select(F.col("id").alias("part"), "counts")


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """All ``rows`` in a uniformly random order, cut into ``shards`` whose sizes differ by one row at most.

    Adds ``shard`` (from 0) and ``slot``, the place in the shard, without gaps
    from 0. Columns of these names are replaced, in any case; all others may have any name,
    nulls or repeated rows, and each row of a repeated one is placed by itself.
    With fewer rows than shards some shards are empty. The rows are written to
    the checkpoint folder once, in their partitions' random order, so that a
    lost executor changes nothing that was drawn before.
    """
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    kept = rows.select(F.struct(*(rows[_quoted(c)].alias(c) for c in names)).alias("row"))
    mixed = kept.sortWithinPartitions(F.rand(seed)).select("row", F.monotonically_increasing_id().alias("at"))
    place = F.col("at").bitwiseAND((1 << 33) - 1)
    mixed = stage(mixed).select("row", "at", F.shiftright("at", 33).cast("int").alias("part"), place.alias("place"))

    sizes = stage(mixed.groupBy("part").agg(F.count("*").alias("size")))
    total, parts = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda n: F.aggregate(
        F.slice("counts", 1, n), F.lit(0).cast("long"), lambda a, b: a + b))
    matrix = stage(communication_matrix(sizes, shards, seed).select("part", ends.alias("ends")))
    if parts * shards <= MATRIX_CELLS_TO_SEND:
        matrix = F.broadcast(matrix)
    shard = F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard")
    tasks = max(1, -(-total // (shards * rows_per_task)))
    order = F.xxhash64(F.lit(seed), F.lit("order"), "at")
    moved = mixed.join(matrix, "part").select("row", "at", shard, order.alias("order"))
    moved = moved.withColumn("stretch", F.floor((F.col("order") / 2.0**64 + 0.5) * tasks))

    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = moved.groupBy("shard", "stretch").agg(F.count("*").alias("n")).select(
        "shard", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("order", "at")) - 1
    placed = moved.select("row", "shard", "stretch", within.alias("within")).join(starts, ["shard", "stretch"])
    slot = (F.col("start") + F.col("within")).cast("long").alias("slot")
    return placed.select(*(F.col("row")[c].alias(c) for c in names), "shard", slot)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
