"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked within a few differing bits.

Linked pairs are found by pigeonring filtering. The 64 bits are a ring of
four segments; if two fingerprints differ in at most three bits, some segment
starts a chain whose first one, two, three and four segments differ in at
most 0, 1, 2 and 3 bits. Candidates therefore share a whole segment and half
of the next one, and are dropped as soon as a longer chain exceeds its budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.llm.components import components
from feedload.llm.rows import whole_row
from feedload.session import stage

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SMALL_BUCKET = 24

_LANES = np.arange(8, dtype=np.uint16) * 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text as a long: each bit is set if it is in over half of the shingle hashes.

    Words are separated by ASCII white space and compared with A-Z in lower
    case. A text with fewer words than a shingle is one shingle; null and
    empty texts have fingerprint 0.
    """

    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t or "", shingle_words) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return F.arrow_udf(hashes, "long")(text)


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = (np.cumsum([len(w) for w in words]) + np.arange(len(words))).tolist()
    starts, lasts = [0, *(e + 1 for e in ends)], ends[shingle_words - 1 :] or ends[-1:]
    found = np.array([digest(line[a:b], SEED) for a, b in zip(starts, lasts)], np.uint64)
    counts = np.bincount((found.view(np.uint8).reshape(-1, 8) + _LANES).ravel(), minlength=2048).reshape(8, 256)
    bits = (counts @ _BITS).ravel() * 2 > len(found)
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def _close(differ: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Which pairs keep every chain's budget, where ``differ`` holds their differing bits.

    ``turn`` is the bit at which the chain starts on the ring of 64 bits.
    """
    turn = turn.astype(np.uint64)
    ring = (differ >> turn) | (differ << ((np.uint64(64) - turn) % np.uint64(64)))
    near = np.ones(len(differ), bool)
    for segments in (1, 2, 3, 4):
        at = np.flatnonzero(near)
        chain = np.uint64((1 << 16 * segments) - 1)
        near[at] = np.bitwise_count(ring[at] & chain) <= segments * MAX_BITS // 4
    return near


def _large_bucket(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that keep connected what is close in one bucket: one for each member but the first of a group."""
    a, b, waiting, left = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [], prints
    while len(left):
        if not waiting:
            waiting, left = [left[0]], left[1:]
        seed = waiting.pop()
        near = np.bitwise_count(left ^ seed) <= MAX_BITS
        if near.any():
            found, left = left[near], left[~near]
            a.append(np.full(len(found), seed, np.uint64))
            b.append(found)
            waiting.extend(found)
    return np.concatenate(a), np.concatenate(b)


def bucket_links(bucket: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Close pairs among distinct fingerprints with equal ``bucket``; rows are sorted by it.

    Small buckets compare their members pair by pair, all buckets at once.
    Larger ones return only links that keep the same members connected.
    """
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(bucket)])
    a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    small = np.repeat((sizes <= SMALL_BUCKET) & (sizes > 1), sizes)
    key, value = bucket[small], prints[small]
    for apart in range(1, SMALL_BUCKET):
        at = np.flatnonzero(key[apart:] == key[:-apart])
        if not len(at):
            break
        at = at[_close(value[at] ^ value[at + apart], _chain_start(key[at]))]
        a.append(value[at])
        b.append(value[at + apart])
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        for side, found in zip((a, b), _large_bucket(prints[start : start + size])):
            side.append(found)
    return np.concatenate(a), np.concatenate(b)


def _chain_start(bucket: np.ndarray) -> np.ndarray:
    return (bucket >> 25) * 16


def _buckets(value: Column) -> Column:
    """Eight bucket numbers of a fingerprint: a whole segment and either half of the next one on the ring."""
    segment = [F.shiftrightunsigned(value, 16 * i).bitwiseAND(0xFFFF) for i in range(4)]
    return F.array(*(
        F.lit((2 * i + half) << 24) + segment[i] * 256 + F.shiftright(segment[(i + 1) % 4], 8 * half).bitwiseAND(0xFF)
        for i in range(4) for half in (0, 1)
    ))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from rows (bucket, value) sorted by bucket; a bucket may span batches."""
    bucket, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        bucket = np.concatenate([bucket, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
        yield _as_batch(*bucket_links(bucket[:whole], prints[:whole]))
        bucket, prints = bucket[whole:], prints[whole:]
    yield _as_batch(*bucket_links(bucket, prints))


def _as_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``value``) that connect all within MAX_BITS bits.

    Rows of a bucket are distinct fingerprints, eight bytes each, however many documents share one.
    """
    return (
        prints.select(F.explode(_buckets(F.col("value"))).alias("bucket"), "value")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_scan, "a long, b long").distinct()
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Rows are linked if their fingerprints differ in at most three bits;
    component_id is the least id that links reach. Equal fingerprints are
    one node, so groups of copies cost one row. Texts without words have
    fingerprint 0 and are linked like any others. Null ids are never chosen
    as component_id unless the group has no other.
    """
    return _groups(docs, id_col, text_col, shingle_words).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _groups(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(value, id, root, component_id) for every row: its fingerprint and id, and the fingerprint and least id of its group."""
    prints = stage(docs.select(F.col(id_col).alias("id"), fingerprint(docs[text_col], shingle_words).alias("value")))
    firsts = prints.groupBy("value").agg(F.min("id").alias("first"))
    groups = components(close_links(firsts.select("value")))
    rooted = firsts.join(groups, F.col("value") == F.col("node"), "left").select("value", "first", F.coalesce("component", "value").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("value", "root", "component_id")
    return prints.join(named, "value")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of every group of near-duplicates, with all its columns: the row whose id is the group's least.

    Rows of one group that repeat that id are reduced to the one with the least
    text; rows that share an id but not a group are judged apart. Rows without
    an id cannot be told apart and are all kept.
    """
    found = stage(_groups(docs, id_col, text_col, shingle_words))
    chosen = F.col("id") == F.col("component_id")
    ids = found.groupBy("id").agg(F.count("*").alias("rows"), F.max(chosen).alias("chosen")).where("chosen")
    rows = docs.select(whole_row(docs), F.col(id_col).alias("id"))
    once = rows.join(ids.where("rows = 1"), "id", "left_semi")
    again = rows.join(ids.where("rows > 1"), "id", "left_semi")
    again = again.withColumn("value", fingerprint(F.col("row")[text_col], shingle_words))
    again = again.join(found.where(chosen).select("id", "value", "root").distinct(), ["id", "value"])
    again = again.groupBy("id", "root").agg(F.min(F.struct(F.col("row")[text_col].alias("text"), "row")).alias("least"))
    return once.select("row.*").unionByName(again.select("least.row.*")).unionByName(docs.where(F.col(id_col).isNull()))
