"""Quality: a generalised additive model with pairwise interactions over measures of a text.

Each measure is cut into bins. Shallow trees, boosted one measure after the
other in turns, add up to one lookup table per measure; further trees on
pairs of measures give small two-way tables. A score is a sum of table cells.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.llm.batches import label_share, labelled_sample, sigmoid, utf8_chunks

MEASURES = (
    "length", "upper", "digits", "stops", "symbols", "breaks", "beyond_ascii", "word_length", "distinct_words", "distinct_lines",
)
ROWS_PER_CLASS = 4_000
BYTES_PER_CLASS = 16 << 20
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
STEP = 0.15

#: Kinds of bytes: 0 lower case and the rest, 1 upper case, 2 digits, 3 marks that end or part sentences, 4 other signs, 5 line breaks, 6 other white space, 7 beyond ASCII.
_KIND = np.zeros(256, np.int64)
_KIND[65:91], _KIND[48:58], _KIND[128:] = 1, 2, 7
_KIND[list(b".,;:'\"()-?")] = 3
_KIND[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = 4
_KIND[list(b"\n\r")], _KIND[list(b" \t\v\f")] = 5, 6

_BYTE_HASH = np.random.default_rng(1).integers(1, 2**64, 256, np.uint64)


def measure(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of MEASURES for each text between consecutive ``ends`` of ``data``; zeros for an empty text."""
    rows, sizes = len(ends) - 1, np.diff(ends)
    row = np.repeat(np.arange(rows), sizes)
    kind = _KIND[data]
    share = np.bincount(row * 8 + kind, minlength=rows * 8).reshape(rows, 8) / np.maximum(sizes, 1)[:, None]
    first = np.zeros(len(data) + 1, bool)
    first[ends] = True
    first = first[:-1]
    blank = (kind == 5) | (kind == 6)
    word = ~blank & (first | np.r_[True, blank[:-1]][: len(data)])
    line = first | np.r_[True, kind[:-1] == 5][: len(data)]
    words = np.bincount(row[word], minlength=rows)
    word_ends = np.flatnonzero(~blank & np.r_[(blank | first)[1:], True][: len(data)]) + 1
    line_ends = np.r_[np.flatnonzero(line), len(data)][1:]
    line_ends = line_ends - (kind[line_ends - 1] == 5)
    word_hash, line_hash = _hashes(data, (np.flatnonzero(word), word_ends), (np.flatnonzero(line), line_ends))
    return np.column_stack([
        np.log1p(sizes), share[:, 1], share[:, 2], share[:, 3], share[:, 4], share[:, 5], share[:, 7],
        sizes * (1 - share[:, 5] - share[:, 6]) / np.maximum(words, 1),
        _distinct(row[word], word_hash, rows), _distinct(row[line], line_hash, rows),
    ])


def _hashes(data: np.ndarray, *spans: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """For each (starts, ends), a polynomial hash of all bytes of each span, equal wherever the same bytes stand."""
    power = np.full(len(data) + 1, 0x9E3779B97F4A7C15, np.uint64)
    power[0] = 1
    np.cumprod(power, out=power)
    total = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_BYTE_HASH[data], power[:-1], out=total[1:])
    np.cumsum(total, out=total)
    return [(total[ends] - total[starts]) * power[len(data) - starts] for starts, ends in spans]


def _distinct(row: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """For each row, the share of its values that are distinct."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (value[1:] != value[:-1])][: len(row)]
    return np.bincount(row, new, rows) / np.maximum(np.bincount(row, minlength=rows), 1)


@dataclass
class QualityModel:
    """Bin edges and a table for each measure, tables for pairs of measures, and the intercept."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int, np.ndarray]]
    intercept: float

    def margin(self, measures: np.ndarray) -> np.ndarray:
        bins = to_bins(measures, self.edges)
        total = np.full(len(bins), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for i, j, table in self.pairs:
            total += table[bins[:, i] * PAIR_BINS // BINS, bins[:, j] * PAIR_BINS // BINS]
        return total

    def score(self, text: str | Column) -> Column:
        """Probability that a text is of good quality, between 0 and 1; null texts are empty texts."""

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([*(sigmoid(self.margin(measure(*chunk))) for chunk in utf8_chunks(texts)), np.empty(0)]))

        return F.arrow_udf(score, "double")(text)


def to_bins(measures: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, measures[:, k], "right") for k, e in enumerate(edges)])


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    rows_per_class: int = ROWS_PER_CLASS, bytes_per_class: int = BYTES_PER_CLASS,
) -> QualityModel:
    """Fit on the labelled rows, at most ``rows_per_class`` texts and ``bytes_per_class`` bytes of each class.

    The intercept is moved to the share of good texts among all labels. With
    labels of one class or none, every text gets that share.
    """
    texts, good = labelled_sample(docs, labels, id_col, text_col, label_col, rows_per_class, bytes_per_class)
    return fit_texts(texts, good, label_share(labels, label_col))


def fit_texts(texts: list[str], good: np.ndarray, share: float) -> QualityModel:
    """Fit on texts at hand, ``good`` holding 1 or 0 for each; ``share`` is that of good texts where the model is used."""
    prior = float(np.log(share / (1 - share)))
    if not 0 < good.sum() < len(good):
        return QualityModel([np.empty(0)] * len(MEASURES), np.zeros((len(MEASURES), BINS)), [], prior)
    measures = np.concatenate([measure(*chunk) for chunk in utf8_chunks(pa.array(texts))])
    edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in measures.T]
    bins = to_bins(measures, edges)
    start = float(np.log(good.mean() / (1 - good.mean())))
    margin, tables = np.full(len(good), start), np.zeros((len(MEASURES), BINS))
    for _ in range(ROUNDS):
        for k in range(len(MEASURES)):
            chance = sigmoid(margin)
            step = STEP * _tree(*_sums(bins[:, k], BINS, good - chance, chance * (1 - chance)))
            tables[k] += step
            margin += step[bins[:, k]]
    coarse, chance = bins * PAIR_BINS // BINS, sigmoid(margin)
    gain = {}
    for i, j in combinations(range(len(MEASURES)), 2):
        miss, weight = _sums(coarse[:, i] * PAIR_BINS + coarse[:, j], PAIR_BINS**2, good - chance, chance * (1 - chance))
        gain[i, j] = float((miss**2 / (weight + 1)).sum())
    pairs = [(i, j, np.zeros((PAIR_BINS, PAIR_BINS))) for i, j in sorted(gain, key=gain.get, reverse=True)[:PAIRS]]
    for _ in range(ROUNDS // 3):
        for i, j, table in pairs:
            chance = sigmoid(margin)
            miss, weight = _sums(coarse[:, i] * PAIR_BINS + coarse[:, j], PAIR_BINS**2, good - chance, chance * (1 - chance))
            step = STEP * _pair_tree(miss.reshape(PAIR_BINS, -1), weight.reshape(PAIR_BINS, -1))
            table += step
            margin += step[coarse[:, i], coarse[:, j]]
    return QualityModel(edges, tables, pairs, prior)


def _sums(cell: np.ndarray, cells: int, miss: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.bincount(cell, miss, cells), np.bincount(cell, weight, cells)


def _tree(miss: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values, by bin, of a tree that cuts the bins where the loss falls most."""
    if depth and len(miss) > 1:
        left, spread = np.cumsum(miss)[:-1], np.cumsum(weight)[:-1]
        cut = int(np.argmax(left**2 / (spread + 1) + (miss.sum() - left) ** 2 / (weight.sum() - spread + 1))) + 1
        return np.concatenate([_tree(miss[:cut], weight[:cut], depth - 1), _tree(miss[cut:], weight[cut:], depth - 1)])
    return np.full(len(miss), miss.sum() / (weight.sum() + 1))


def _pair_tree(miss: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values of a tree that cuts one measure and then each part along the other."""
    left, spread = np.cumsum(miss.sum(1))[:-1], np.cumsum(weight.sum(1))[:-1]
    cut = int(np.argmax(left**2 / (spread + 1) + (miss.sum() - left) ** 2 / (weight.sum() - spread + 1))) + 1
    parts = [(slice(0, cut), cut), (slice(cut, None), len(miss) - cut)]
    return np.concatenate([np.tile(_tree(miss[part].sum(0), weight[part].sum(0), 1), (n, 1)) for part, n in parts])
