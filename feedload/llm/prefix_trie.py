"""Prefix trie of conversations, built by van Emde Boas recursion.

Conversations are sequences of turns. To find the nodes of their trie, all
sequences are cut at half depth at once. What lies above a cut is named, so
sequences that share it continue as one; the upper trie and the forest of
lower tries under the named cuts are then built in the same way, together, so
that a trie of depth d takes log2(d) steps. Totals are grafted upward: every
conversation sums what it brought to the trie from its last turn up, and each
node gathers these sums from the conversations that run through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.session import stage

#: Turns that one row holds at most; a power of two. Longer conversations go on in further rows.
STRETCH = 1024
#: Turn numbers that are ordered in one group.
TURN_BLOCK = 1024
#: Groups over which children of one much-shared node are spread to look it up.
SPREAD = 16
ROOT = "0" * 32
WORD = r"[^\x20\x09-\x0D]+"

Path = tuple[str, tuple[str, ...]]


def _digest(text: str) -> str:
    return blake2b(text.encode(), digest_size=16).hexdigest()


def name_nodes(paths: set[Path], height: int) -> dict[Path, list[str]]:
    """Names of the nodes on every path (tree, steps) of up to ``height`` steps; ``height`` is a power of two.

    Paths are cut at half the height. Upper parts that are alike become one
    path, lower parts hang under the name of their cut, and both are named in
    one further call. Equal prefixes get equal names wherever they are met.
    """
    if height == 1:
        return {(tree, steps): [_digest(tree + step) for step in steps] for tree, steps in paths}
    half, cut = height // 2, {}
    for path in paths:
        tree, steps = path
        if len(steps) > half:
            above = steps[:half]
            cut[path] = (tree, above), (_digest(tree + "".join(above)), steps[half:])
    named = name_nodes({part for parts in cut.values() for part in parts} | (paths - cut.keys()), half)
    return {path: named[cut[path][0]] + named[cut[path][1]] if path in cut else named[path] for path in paths}


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, each turn's number within its conversation from 0.

    Turns are ordered by turn (null first), then role, then text. Blocks of
    turn numbers are ordered on their own and then moved by the sizes of
    earlier blocks, so a very long conversation is spread over tasks.
    """
    block = F.coalesce(F.floor(F.col("turn") / TURN_BLOCK).cast("long"), F.lit(-(1 << 62)))
    turns = turns.withColumn("_block", block)
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = turns.groupBy("conv_id", "_block").agg(F.count("*").alias("n")).select(
        "conv_id", "_block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("conv_id", "_block").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = turns.withColumn("_within", F.row_number().over(within) - 1).join(starts, ["conv_id", "_block"])
    return numbered.withColumn("place", (F.col("_start") + F.col("_within")).cast("long")).drop("_block", "_within", "_start")


def _stretches(turns: DataFrame, conversations: DataFrame, stretch: int) -> DataFrame:
    """One row for each ``stretch`` turns: their digests, the name of all that precedes them, and of all up to their end."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    step = F.substring(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256), 1, 32)
    steps = number_turns(turns).select(
        "conv_id", F.floor(F.col("place") / stretch).cast("long").alias("stretch"),
        F.struct("place", step.alias("step"), F.regexp_count("text", F.lit(WORD)).alias("words")).alias("turn"))
    rows = steps.groupBy("conv_id", "stretch").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(
        turns.select("conv_id").distinct(), "conv_id", "left_anti")
    rows = rows.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("stretch"), F.array().cast(rows.schema["turns"].dataType).alias("turns")))

    content = F.sha2(F.concat_ws(":", F.col("stretch").cast("string"), F.array_join("turns.step", "")), 256)
    by_conversation = Window.partitionBy("conv_id").orderBy("stretch")

    def name(window: Window) -> Column:
        """Digest of the sums of two independent hashes of all stretches in the window."""
        halves = [F.conv(F.substring(content, at, 15), 16, 10).cast("decimal(38,0)") for at in (1, 16)]
        return F.md5(F.concat_ws(":", *(F.sum(half).over(window).cast("string") for half in halves)).cast("binary"))

    earlier = by_conversation.rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(
        "conv_id", "stretch", "turns", F.lead("stretch").over(by_conversation).isNull().alias("last"),
        F.when(F.col("stretch") == 0, F.lit(ROOT)).otherwise(name(earlier)).alias("tree"),
        name(by_conversation.rowsBetween(Window.unboundedPreceding, 0)).alias("next"))


_VISIT = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.string()), ("parent", pa.string()), ("words", pa.int64()), ("ends", pa.bool_())])


def _visits(stretch: int):
    """Every node that a conversation runs through, the root included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), max(1, 200_000 // stretch)):
                rows = batch.slice(first, max(1, 200_000 // stretch)).to_pylist()
                for row in rows:
                    row["path"] = row["tree"], tuple(turn["step"] for turn in row["turns"])
                named, out = name_nodes({row["path"] for row in rows}, stretch), []
                for row in rows:
                    nodes, conv, depth = named[row["path"]], row["conv_id"], row["stretch"] * stretch
                    if len(nodes) == stretch:
                        nodes = [*nodes[:-1], row["next"]]
                    if depth == 0:
                        out.append((conv, 0, ROOT, None, 0, row["last"] and not nodes))
                    for i, (node, turn) in enumerate(zip(nodes, row["turns"])):
                        ends = row["last"] and i == len(nodes) - 1
                        out.append((conv, depth + i + 1, node, nodes[i - 1] if i else row["tree"], turn["words"], ends))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _VISIT)], schema=_VISIT)

    return run


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, which come in order and in blocks; only the running hash is kept."""
    node, running = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name == node:
                running.update(b",")
            else:
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running = name, sha256()
            running.update(ids.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.string()), "ends_sha256": pa.array([h for _, h in done], pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [running.hexdigest()]})


def build(turns: DataFrame, conversations: DataFrame | None = None, stretch: int = STRETCH) -> DataFrame:
    """One row for each distinct sequence of first turns (role, text) of any conversation.

    ``turns`` has conv_id, turn, role and text. Null roles and texts are empty,
    turns without a conv_id belong to no conversation, and repeated turns each
    count. ``conversations`` may name further ids (conv_id) that have no turns;
    they end at the root. Without any conversation there is no row.

    Returns node and parent (names of the sequence and of the one without its
    last turn), conv_id (least member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (words that the subtree's conversations
    needn't repeat) and ends_sha256 (of the ids that end here, in order, joined
    by commas).
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    rows = _stretches(turns, conversations if conversations is not None else turns, stretch)
    visits = stage(rows.mapInArrow(_visits(stretch), "conv_id long, depth long, node string, parent string, words long, ends boolean"))

    found = visits.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.min("words").alias("words"), F.count("*").alias("n_convs"))
    children = found.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stage(found.join(children, "node", "left").fillna(0, ["n_children"]))

    # A node's own share belongs to its least conversation, so it counts once.
    saved, leaf = (F.col("n_convs") - 1) * F.col("words"), (F.col("n_children") == 0).cast("long")
    share = nodes.select("conv_id", "depth", saved.alias("saved"), leaf.alias("leaves"))
    brought = visits.select("conv_id", "depth", "node", F.floor(F.col("depth") / stretch).alias("part")).join(share, ["conv_id", "depth"], "left")
    up = Window.partitionBy("conv_id", "part").orderBy(F.desc("depth"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = brought.groupBy("conv_id", "part").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    parts = parts.select("conv_id", "part", *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("saved", "leaves")))
    grafted = brought.select("conv_id", "part", "node", *(F.coalesce(F.sum(c).over(up), F.lit(0)).alias(c) for c in ("saved", "leaves")))
    totals = grafted.join(parts, ["conv_id", "part"]).groupBy("node").agg(
        F.sum(F.col("saved") + F.col("saved_below")).alias("saved_tokens"), F.sum(F.col("leaves") + F.col("leaves_below")).alias("n_leaves"))

    block = F.shiftright("conv_id", 16).alias("block")
    ids = visits.where("ends").groupBy("node", block).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ids = ids.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    ends = ids.mapInArrow(_ends, "node string, ends_sha256 string")
    return (
        _with_parents(nodes).join(totals, "node").join(ends, "node", "left")
        .fillna({"ends_sha256": sha256().hexdigest()})
        .select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with parent_conv_id, the least conversation of each node's parent.

    Mostly it is the node's own. Only where a conversation leaves what it
    shares with lesser ones is the parent looked up, and as very many may leave
    at one node, each such node is there to be found in SPREAD groups.
    """
    above = nodes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.lit(True).alias("own"))
    known = nodes.join(above, ["conv_id", "depth"], "left")
    group = F.when(F.col("own").isNull(), F.pmod(F.xxhash64("node"), F.lit(SPREAD)))
    shared = nodes.where("n_convs > 1").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("group"))
    return known.withColumn("group", group).join(shared, ["parent", "group"], "left").withColumn(
        "parent_conv_id", F.when(F.col("own"), F.col("conv_id")).otherwise(F.col("other"))).drop("own", "group", "other")
