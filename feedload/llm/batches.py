"""Arrow text columns as flat numpy buffers, and bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedload.session import stage

CHUNK_BYTES = 4 << 20


def utf8_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts of an Arrow column, in order, as (bytes, offsets) of consecutive whole rows.

    A chunk ends with the row that takes it over ``chunk_bytes``, so a text
    is never cut. ``offsets`` has one more entry than the chunk has rows and
    starts at 0; null texts are empty.
    """
    texts = pa.array(texts) if not isinstance(texts, (pa.Array, pa.ChunkedArray)) else texts
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.fill_null("").cast(pa.large_string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + chunk_bytes, "left"))
        last = min(max(last, first + 1), len(texts))
        yield data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def packed_bytes(data: np.ndarray) -> np.ndarray:
    """For each byte, the eight bytes from there on as one little-endian integer (zeros past the end)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), "<u8", buffer=padded.data, strides=(1,))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
    rows_per_class: int, bytes_per_class: int,
) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of a bounded, repeatable sample for fitting a classifier.

    The first ``rows_per_class`` rows of each class in the order of a hash of
    their id are taken whole, but for those that would exceed
    ``bytes_per_class`` bytes of text. Only sizes are looked at before the
    choice is made.
    """
    key = F.xxhash64(F.col(id_col).cast("string"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    sized = docs.select(F.col(id_col).alias("id"), F.octet_length(text_col).alias("size"), key.alias("k")).where("size > 0")
    known = stage(sized.join(known.groupBy("id").agg(F.max("label").alias("label")), "id"))
    chosen: dict[int, int] = {}
    for label in (0, 1):
        total = 0
        for row in _least_hashes(known.where(F.col("label") == label), rows_per_class):
            if total + row["size"] <= bytes_per_class:
                total += row["size"]
                chosen[row["id"]] = label
    if not chosen:
        return [], np.empty(0)
    spark = docs.sparkSession
    ids = spark.createDataFrame([(i,) for i in chosen], f"id {docs.schema[id_col].dataType.simpleString()}")
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
        .join(F.broadcast(ids), "id").orderBy("id", "text").limit(2 * rows_per_class).collect()
    )
    return [r["text"] for r in rows], np.array([chosen[r["id"]] for r in rows], float)


def _least_hashes(rows: DataFrame, count: int) -> list[Row]:
    """The first ``count`` rows in the order of ``k``, a uniform 64-bit hash, then ``size``.

    Only hashes that about twice as many rows should reach are sorted first,
    so that tasks send few rows of no use; all are if these are too few.
    """
    share = min(2 * count / max(rows.count(), 1), 1)
    first = rows.orderBy("k", "size").limit(count)
    found = rows.where(F.col("k") < share * 2.0**64 - 2.0**63).orderBy("k", "size").limit(count).collect() if share < 1 else []
    return found if len(found) == count else first.collect()


def label_share(labels: DataFrame, label_col: str) -> float:
    """Share of ones among all labels that are 0 or 1, with one of each added."""
    known = labels.where(F.col(label_col).isin(0, 1))
    return float(known.agg(F.coalesce((F.sum(label_col) + 1) / (F.count("*") + 2), F.lit(0.5))).first()[0])


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts, by the CRC-32 of its id written as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))
