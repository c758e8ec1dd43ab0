"""Exact removal of repeated passages: every byte inside a long enough string that also starts earlier.

Comparing all suffixes of a corpus would move every text many times over, so
suffixes are compared only where repeats can be:

1. Anchors. In every stretch of LENGTH bytes, the GRAM bytes with the least
   hash are an anchor. Equal stretches have equal anchors at equal places.
2. An anchor whose whole surroundings also occur earlier settles all stretches
   around it. This takes two hashes for each anchor and no text.
3. Where anchors agree but surroundings differ, which is at the edges of
   repeats, the surroundings are gathered in shards. Each shard sorts its
   suffixes by Larsson-Sadakane refinement. An anchor with more surroundings
   than a shard holds has several shards, in any tasks; the first place of
   each of their stretches then meets those of the others in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.llm.batches import packed_bytes, utf8_chunks
from feedload.llm.rows import row_columns, whole_row
from feedload.session import stage

LENGTH = 100
GRAM = 32
REACH = LENGTH - GRAM
SHARD_BYTES = 1 << 17
SHARD_ROWS = 4096
BLOCK = 1 << 16

_MAX = np.iinfo(np.uint32).max
_BYTE_HASHES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on; meaningless near the end."""
    found, factor, size = _BYTE_HASHES[data], np.uint64(0x9E3779B97F4A7C15), 1
    while size < GRAM:
        found[:-size] = found[:-size] * factor + found[size:]
        factor, size = factor * factor, size * 2
    return found ^ (found >> np.uint64(29))


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of anchors: each is the least of some REACH + 1 grams in a row, all in one text."""
    at, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    # Blocks overlap by what an anchor depends on, and are small enough for the processor's cache.
    for first in range(0, len(data), BLOCK):
        low, high = max(first - REACH, 0), first + BLOCK + REACH + GRAM
        part = data[low:high]
        if len(part) < LENGTH:
            continue
        with np.errstate(over="ignore"):
            grams = _gram_hashes(part)
        order = (grams >> np.uint64(32)).astype(np.uint32)
        for end in (ends[np.searchsorted(ends, low, "right") : np.searchsorted(ends, low + len(part) + GRAM)] - low).tolist():
            order[max(end - GRAM + 1, 0) : end] = _MAX
        order[len(part) - GRAM + 1 :] = _MAX
        least = _slide(np.minimum, order, REACH + 1)
        edge = np.zeros(REACH, np.uint32)
        found = np.flatnonzero((_slide(np.maximum, np.concatenate([edge, least, edge]), REACH + 1) == order) & (order != _MAX))
        found = found[(found >= first - low) & (found < first - low + BLOCK)]
        at.append(found + low)
        hashes.append(grams[found])
    return np.concatenate(at), np.concatenate(hashes)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (gram, around, id, tag, at, known); of equal surroundings in one chunk only the first is not yet known."""
    for batch in batches:
        done = 0
        for data, ends in utf8_chunks(batch.column(2)):
            rows = slice(done, done + len(ends) - 1)
            ids, tags = batch.column(0).to_numpy()[rows], batch.column(1).to_numpy()[rows]
            done = rows.stop
            at, gram = anchors(data, ends)
            row = np.searchsorted(ends, at, "right") - 1
            first, last = np.maximum(at - REACH, ends[row]), np.minimum(at + LENGTH, ends[row + 1])
            use = last - first >= LENGTH
            at, gram, row, first, last = at[use], gram[use], row[use], first[use], last[use]
            raw, digest = data.tobytes(), xxhash.xxh3_64_intdigest
            around = np.array([digest(raw[a:b], b - p) for a, b, p in zip(first.tolist(), last.tolist(), at.tolist())], np.uint64)
            place = np.stack([ids[row], tags[row], at - ends[row]])
            order = np.lexsort((*place[::-1], around))
            heads = np.flatnonzero(np.r_[True, around[order[1:]] != around[order[:-1]]][: len(at)])
            first = np.repeat(order[heads], np.diff(np.r_[heads, len(at)]))
            known = np.zeros(len(at), bool)
            # A repeated row has the same places; it does not repeat itself.
            known[order] = (place[:, order] != place[:, first]).any(0)
            # Settled rows need no meeting with others; a key of their own spreads them.
            gram = np.where(known, around + at.astype(np.uint64), gram)
            yield pa.record_batch(
                [pa.array(gram.view(np.int64)), pa.array(around.view(np.int64)), pa.array(ids[row]), pa.array(tags[row]),
                 pa.array((at - ends[row]).astype(np.int32)), pa.array(known)],
                ["gram", "around", "id", "tag", "at", "known"],
            )


def sort_suffixes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all positions by the LENGTH bytes from there on, and which equal the one before in that order.

    Ranks by 8 bytes are refined to 16, 32, 64 and LENGTH bytes by the rank of
    the position so much further on; only groups that still tie are sorted.
    """
    eight = packed_bytes(data).byteswap()
    order = np.argsort(eight)
    rank = np.empty(len(data) + LENGTH, np.int64)
    rank[len(data) :] = -1
    eight = eight[order]
    new = np.r_[True, eight[1:] != eight[:-1]][: len(data)]
    for step in (8, 16, 32, LENGTH - 64):
        starts = np.flatnonzero(new)
        rank[order] = np.repeat(starts, np.diff(np.r_[starts, len(data)]))
        tied = np.flatnonzero(~new | np.r_[~new[1:], False])
        at = order[tied]
        key = (rank[at] << 32) + rank[at + step] + 1
        inner = np.argsort(key)
        order[tied], key = at[inner], key[inner]
        new[tied] = np.r_[True, key[1:] != key[:-1]][: len(tied)]
    return order, ~new


def shard_repeats(texts: list[bytes], places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of LENGTH bytes in ``texts``, by their places, where ``places`` says where each text starts.

    A place is a text's rank by document, times 2**32, plus an offset. Returns
    the places of stretches that equal one at an earlier place, the first
    place of every distinct stretch, and where that lies in the joined texts.
    """
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    ends = np.cumsum(np.r_[0, sizes])
    order, same = sort_suffixes(data)
    text = np.repeat(np.arange(len(texts)), sizes)[order]
    whole = order + LENGTH <= ends[text + 1]
    group, order, text = np.cumsum(~same)[whole], order[whole], text[whole]
    place = places[text] + order - ends[text]
    heads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][: len(group)])
    if not len(heads):
        return place, place, order
    first = np.minimum.reduceat(place, heads)
    # A place can be in the surroundings of several anchors; it does not repeat itself.
    repeat = place > np.repeat(first, np.diff(np.r_[heads, len(group)]))
    return np.unique(place[repeat]), first, order[heads]


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans (id, tag, start, end) from surroundings (gram, shard, id, tag, start, bytes) sorted by gram and shard.

    Shard 0 is the only one of its anchor, and several such are sorted at
    once. Other shards are sorted alone and also give the first place of each
    stretch, with ``gram`` and a hash of the stretch, for the other shards.
    """
    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if held and row[:2] != held[-1][:2] and (size >= SHARD_BYTES or row[1] or held[-1][1]):
                yield _shard_spans(held)
                held, size = [], 0
            held.append(row)
            size += len(row[5])
    if held:
        yield _shard_spans(held)


def _shard_spans(rows: list[tuple]) -> pa.RecordBatch:
    texts, own = [r[5] for r in rows], np.array([r[2:5] for r in rows], np.int64)
    docs, rank = np.unique(own[:, :2], axis=0, return_inverse=True)
    found, first, at = shard_repeats(texts, (rank.ravel() << 32) + own[:, 2])
    apart = np.diff(found) > LENGTH
    starts, lasts = found[np.r_[True, apart][: len(found)]], found[np.r_[apart, True][: len(found)]]
    gram, stretch = [None] * len(starts), [None] * len(starts)
    if rows[0][1]:
        joined, digest = b"".join(texts), xxhash.xxh3_64_intdigest
        gram += [rows[0][0]] * len(at)
        stretch += np.array([digest(joined[a : a + LENGTH]) for a in at.tolist()], np.uint64).view(np.int64).tolist()
        starts, lasts = np.r_[starts, first], np.r_[lasts, first]
    of, start = docs[starts >> 32], (starts & 0xFFFFFFFF).astype(np.int32)
    return pa.record_batch(
        [pa.array(of[:, 0]), pa.array(of[:, 1]), pa.array(start), pa.array((lasts & 0xFFFFFFFF).astype(np.int32) + np.int32(LENGTH)),
         pa.array(gram, pa.int64()), pa.array(stretch, pa.int64())],
        ["id", "tag", "start", "end", "gram", "stretch"],
    )


def _cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (gram, shard, id, tag, start, bytes) for the anchors listed with each text."""
    for batch in batches:
        for first in range(0, batch.num_rows, 200):
            rows = []
            for own, tag, text, open_anchors in zip(*(c.to_pylist() for c in batch.slice(first, 200).columns)):
                raw = text.encode()
                rows += [(a["gram"], a["shard"], own, tag, max(a["at"] - REACH, 0), raw[max(a["at"] - REACH, 0) : a["at"] + LENGTH]) for a in open_anchors]
            yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["gram", "shard", "id", "tag", "start", "bytes"])


def repeated_anchors(docs: DataFrame) -> DataFrame:
    """(id, tag, settled, open) of the texts in ``docs`` (id, tag, text) with anchors that occur elsewhere.

    ``settled`` holds the places of anchors whose surroundings occur earlier,
    ``open`` those whose surroundings must be compared, with their shard.
    """
    by_gram = Window.partitionBy("gram")
    rows = docs.mapInArrow(_anchor_rows, "gram long, around long, id long, tag long, at int, known boolean")
    in_order, place = by_gram.orderBy("around", "id", "tag", "at"), F.struct("id", "tag", "at")
    begins = F.when(~F.col("around").eqNullSafe(F.lag("around").over(in_order)), place)
    rows = rows.withColumn("begins", begins).withColumns({
        "first": F.last("begins", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "least": F.min("around").over(by_gram), "most": F.max("around").over(by_gram),
    })
    settled = F.col("known") | (F.col("first") != place)
    shards = F.ceil(F.count_if(~settled).over(by_gram) / SHARD_ROWS)
    shard = F.when(shards > 1, F.pmod(F.xxhash64("id", "tag", "at"), shards) + 1).otherwise(0).cast("int")
    return rows.where(settled | (F.col("least") != F.col("most"))).withColumn("shard", shard).groupBy("id", "tag").agg(
        F.collect_list(F.when(settled, F.col("at"))).alias("settled"),
        F.collect_list(F.when(~settled, F.struct("gram", "shard", "at"))).alias("open"),
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``repeats``: the sorted, disjoint spans of bytes to remove, as (start, end).

    A byte is removed if LENGTH bytes around it also start earlier: in a row
    with a smaller id, or further ahead in the same text. Ids are whole
    numbers; rows without one come first. Rows that share an id are ordered by
    a checksum of their text; rows equal in both count as one text and get the
    same spans. Null and short texts have no spans. A column that has the new name already is replaced.
    """
    return _with_repeats(docs, id_col, text_col).select(*row_columns(docs, without="repeats"), "repeats")


def _with_repeats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, repeats), where ``row`` holds all columns of ``docs``; the text is carried only there."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = [F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"), F.crc32(text.cast("binary")).alias("tag")]
    texts = docs.select(*key, text.alias("text"))
    found = stage(repeated_anchors(texts))
    open_anchors = found.where(F.size("open") > 0).select(F.col("id").alias("of"), F.col("tag").alias("of_tag"), "open")
    same = (F.col("id") == F.col("of")) & (F.col("tag") == F.col("of_tag"))
    around = texts.join(open_anchors, same).select("id", "tag", "text", "open")
    around = around.mapInArrow(_cut_surroundings, "gram long, shard int, id long, tag long, start int, bytes binary")
    edges = stage(around.repartition("gram", "shard").sortWithinPartitions("gram", "shard").mapInArrow(
        _repeats, "id long, tag long, start int, end int, gram long, stretch long"))
    place = F.struct("id", "tag", "start")
    first = F.first(place).over(Window.partitionBy("gram", "stretch").orderBy("id", "tag", "start"))
    met = edges.where("stretch is not null").withColumn("first", first).where(F.col("first") != place)
    edges = edges.where("stretch is null").unionByName(met.drop("first"))
    whole = found.where(F.size("settled") > 0).select("id", "tag", F.transform("settled", lambda at: F.struct(
        F.greatest(at - REACH, F.lit(0)).alias("start"), (at + LENGTH).alias("end"))).alias("spans"))
    edges = edges.groupBy("id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = whole.unionByName(edges).groupBy(F.col("id").alias("of"), F.col("tag").alias("of_tag")).agg(
        F.flatten(F.collect_list("spans")).alias("spans"))
    rows = docs.select(whole_row(docs), *key, F.octet_length(text).alias("size")).join(spans, same, "left")
    return rows.select("row", _joined("spans", "size").alias("repeats"))


def _joined(spans: str, size: str) -> Column:
    """Overlapping and touching spans as one, none past the end of the text."""

    def run(spans: pa.Array, sizes: pa.Array) -> pa.Array:
        found = []
        for own, size in zip(spans, sizes.to_pylist()):
            joined: list[list[int]] = []
            for start, end in sorted((s["start"], min(s["end"], size)) for s in own.as_py() or ()):
                if joined and start <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], end)
                else:
                    joined.append([start, end])
            found.append([{"start": a, "end": b} for a, b in joined])
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(run, "array<struct<start:int,end:int>>")(spans, size)


def kept_bytes(text: str | Column, repeats: str | Column) -> Column:
    """The bytes of a text outside of ``repeats``. A character cut in part leaves some of its bytes."""

    def run(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return pa.array((_kept(t.as_py(), r.as_py()) for t, r in zip(texts, repeats)), pa.binary())

    return F.arrow_udf(run, "binary")(text, repeats)


def _kept(text: str | None, spans: list[dict] | None) -> bytes:
    raw, spans = (text or "").encode(), spans or []
    starts, ends = [0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(starts, ends))


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size_col: str | None = None) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; rows of which nothing is left go.

    A character cut in part goes whole. Texts that were empty or null before
    stay as they are. ``size_col`` names a column with the number of
    characters, to be kept right.
    """
    rows = _with_repeats(docs, id_col, text_col).withColumn("cut", F.size("repeats") > 0)
    rows = rows.select("row", "cut", _kept_text(F.when(F.col("cut"), F.col("row")[text_col]), F.col("repeats")).alias("left"))
    rows = rows.where("not cut or left != ''")
    new = {text_col: F.col("left")} | ({size_col: F.char_length("left").cast(docs.schema[size_col].dataType)} if size_col else {})
    return rows.select(*(F.when(F.col("cut"), new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))


def _kept_text(text: Column, repeats: Column) -> Column:
    """The whole characters of a text outside of ``repeats``; null for null.

    Declared nondeterministic so that a filter on the result does not make
    Spark compute it twice.
    """

    def run(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return pa.array((_kept(t.as_py(), r.as_py()).decode(errors="ignore") if t.is_valid else None for t, r in zip(texts, repeats)), pa.string())

    return F.arrow_udf(run, "string").asNondeterministic()(text, repeats)
