"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by looking only at nearby symbols: deterministic
coin tossing gives each symbol a small label that depends on itself and its
left neighbour, and phrases begin at local maxima of the labels. Each phrase
becomes one symbol, named by a hash of what it holds, and the next level
parses these names. Equal substrings therefore get equal names everywhere but
near their ends, at whatever offset they stand. The fingerprint keeps, for
each of SLOTS parts of the range of names, the least name in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedload.llm.batches import utf8_chunks

LEVELS = 4
#: Names of this level and above describe a text; those below are too common.
FIRST_LEVEL = 2
SLOTS = 64
DIGITS = 6

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each symbol, twice the lowest bit in which it differs from its left neighbour, plus that bit's value."""
    left = np.empty_like(symbols)
    left[1:], left[first] = symbols[:-1], ~symbols[first]
    differ = symbols ^ left
    lowest = differ & (~differ + symbols.dtype.type(1))
    place = np.bitwise_count(lowest - symbols.dtype.type(1)).astype(np.uint8)
    return place * 2 + ((symbols & lowest) != 0)


def parse(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: names of the phrases of every text, and where each text starts among them.

    ``starts`` holds where the texts start among ``symbols``; no text is empty.
    Repeats of one symbol are first merged into one run.
    """
    first = np.zeros(len(symbols), bool)
    first[starts] = True
    begins = np.flatnonzero(first | np.r_[True, symbols[1:] != symbols[:-1]])
    lengths = np.diff(np.r_[begins, len(symbols)])
    runs, first = symbols[begins], first[begins]
    at = np.flatnonzero(first)
    labels = _toss(_toss(runs, at), at)
    before, after = np.r_[np.uint8(0), labels[:-1]], np.r_[labels[1:], np.uint8(0)]
    cut = first | ((labels > before) & (labels >= after) & ~np.r_[True, first[:-1]])
    cuts = np.flatnonzero(cut)
    within = np.arange(len(runs)) - np.repeat(cuts, np.diff(np.r_[cuts, len(runs)]))
    named = _mixed(runs.astype(np.uint64) + lengths.astype(np.uint64) * _MIX + _mixed(within.astype(np.uint64)))
    return _mixed(np.add.reduceat(named, cuts)), np.searchsorted(cuts, at)


def _sketches(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each text, the least name in each slot; the largest number where a slot has none."""
    least = np.full((len(ends) - 1) * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    rows = np.flatnonzero(np.diff(ends))
    symbols, starts = data, ends[rows]
    for level in range(1, LEVELS + 1) if len(rows) else ():
        symbols, starts = parse(symbols, starts)
        if level >= FIRST_LEVEL:
            row = np.repeat(rows, np.diff(np.r_[starts, len(symbols)]))
            np.minimum.at(least, row * SLOTS + (symbols % np.uint64(SLOTS)).astype(np.int64), symbols)
    return least.reshape(-1, SLOTS)


def fingerprint(text: str | Column) -> Column:
    """SLOTS groups of DIGITS hexadecimal digits; a slot without a name has dashes. Null texts are empty texts."""

    def run(texts: pa.Array) -> pa.Array:
        found = []
        for chunk in utf8_chunks(texts, 1 << 20):
            least = _sketches(*chunk)
            known = least != np.iinfo(np.uint64).max
            digits = (least[:, :, None] >> (np.uint64(8) + np.uint64(4) * np.arange(DIGITS, dtype=np.uint64))) & np.uint64(15)
            signs = np.where(known[:, :, None], np.frombuffer(b"0123456789abcdef", np.uint8)[digits.astype(np.int64)], ord("-"))
            found += [row.tobytes().decode() for row in signs.astype(np.uint8).reshape(len(least), -1)]
        return pa.array(found, pa.string())

    return F.arrow_udf(run, "string")(text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of slots in which two fingerprints agree, of those that either fills; 1 for two equal ones, such as empty texts'."""

    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer("".join(side.to_pylist()).encode(), np.uint8).reshape(len(side), SLOTS, DIGITS) for side in (a, b))
        filled = (x[:, :, 0] != ord("-")) | (y[:, :, 0] != ord("-"))
        same = (x == y).all(2) & filled
        return pa.array(np.where(filled.any(1), same.sum(1) / np.maximum(filled.sum(1), 1), 1.0))

    return F.arrow_udf(run, "double")(a, b)
