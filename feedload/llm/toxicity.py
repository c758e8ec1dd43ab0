"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

The classifier is fitted on a bounded sample of labelled texts and then
scores whole texts inside Spark tasks. Letters are lower-cased and every run
of anything else that is ASCII counts as a space, so n-grams see word edges.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.llm.batches import label_share, labelled_sample, packed_bytes, sigmoid, utf8_chunks

GRAM_SIZES = (4, 5, 6)
ROWS_PER_CLASS = 4_000
BYTES_PER_CLASS = 6 << 20
MAX_FEATURES = 8_192

_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


@dataclass
class ToxicityModel:
    """Sorted n-grams (packed bytes), a weight for each, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str | Column) -> Column:
        """Probability that a text is toxic, between 0 and 1; null and empty texts get the intercept's."""
        return F.arrow_udf(self.scorer(), "double")(text)

    def scorer(self) -> Callable[[pa.Array], pa.Array]:
        grams, weights, intercept = self.grams, self.weights, self.intercept

        def score(texts: pa.Array) -> pa.Array:
            sums = (_present(data, ends, grams) for data, ends in utf8_chunks(texts, 1 << 18))
            sums = [np.bincount(row, weights[gram], n) for row, gram, n in sums]
            return pa.array(sigmoid(np.concatenate([*sums, np.empty(0)]) + intercept))

        return score


def _starts(grams: np.ndarray) -> np.ndarray:
    """Which hashes of four leading bytes can begin one of the n-grams."""
    table = np.zeros(1 << 20, bool)
    table[_start_hash(grams.astype(np.uint32))] = True
    return table


def _start_hash(four: np.ndarray) -> np.ndarray:
    return (four * np.uint32(2654435761)) >> np.uint32(12)


def _present(data: np.ndarray, ends: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(row, index of n-gram) once for each n-gram that a row holds, and the number of rows."""
    rows, n = len(ends) - 1, len(grams)
    if not n or not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), rows
    eight = packed_bytes(_FOLD[data])
    at = np.flatnonzero(_starts(grams)[_start_hash(eight.astype(np.uint32))])
    row, eight, found = np.searchsorted(ends, at, "right") - 1, eight[at], []
    for size in GRAM_SIZES:
        gram = eight & np.uint64((1 << 8 * size) - 1)
        place = np.minimum(np.searchsorted(grams, gram), n - 1)
        hit = (grams[place] == gram) & (at + size <= ends[row + 1])
        found.append(row[hit] * n + place[hit])
    found = np.unique(np.concatenate(found))
    return found // n, found % n, rows


def _distinct_grams(text: str) -> np.ndarray:
    eight = packed_bytes(_FOLD[np.frombuffer(text.encode(), np.uint8)])
    return np.concatenate([np.unique(eight[: max(len(eight) - size + 1, 0)] & np.uint64((1 << 8 * size) - 1)) for size in GRAM_SIZES])


def _texts_with(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams, number of texts that hold each), for n-grams of three texts at least. Texts are counted a few at a time."""
    grams, counts, waiting = np.empty(0, np.uint64), np.empty(0, np.int64), []
    for i, text in enumerate(texts, 1):
        waiting.append(_distinct_grams(text))
        if sum(map(len, waiting)) > 1 << 20 or i == len(texts):
            new, times = np.unique(np.concatenate(waiting), return_counts=True)
            every = np.union1d(grams, new)
            total = np.zeros(len(every), np.int64)
            total[np.searchsorted(every, grams)] = counts
            total[np.searchsorted(every, new)] += times
            grams, counts, waiting = every, total, []
    return grams[counts >= 3], counts[counts >= 3]


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    rows_per_class: int = ROWS_PER_CLASS, bytes_per_class: int = BYTES_PER_CLASS,
) -> ToxicityModel:
    """Fit on the labelled rows; rows without a label, with a null label or without text teach nothing.

    At most ``rows_per_class`` texts and ``bytes_per_class`` bytes of each
    class are used. The intercept is moved to the share of toxic texts among
    all labels. The ``MAX_FEATURES`` n-grams that tell the classes apart best
    are kept as features. Without both classes every text gets that share (0.5 without
    any label).
    """
    texts, toxic = labelled_sample(docs, labels, id_col, text_col, label_col, rows_per_class, bytes_per_class)
    return fit_texts(texts, toxic, label_share(labels, label_col))


def fit_texts(texts: list[str], toxic: np.ndarray, share: float | None = None) -> ToxicityModel:
    """Fit on texts at hand, ``toxic`` holding 1 for a toxic text and 0 for another.

    ``share`` is that of toxic texts where the model is used, by default that of these texts.
    """
    seen = (toxic.sum() + 1) / (len(toxic) + 2)
    share = seen if share is None else share
    prior = float(np.log(share / (1 - share)))
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), prior)
    counts = {label: _texts_with([t for t, y in zip(texts, toxic) if y == label]) for label in (0, 1)}
    grams = np.union1d(counts[0][0], counts[1][0])
    with_gram = np.zeros((2, len(grams)))
    for label in (0, 1):
        with_gram[label, np.searchsorted(grams, counts[label][0])] = counts[label][1]
    size = np.array([len(toxic) - toxic.sum(), toxic.sum()])
    rate, both = with_gram / size[:, None], with_gram.sum(0) / size.sum()
    tell = np.abs(rate[1] - rate[0]) / np.sqrt(both * (1 - both) + 1 / size.sum())
    best = np.sort(np.argsort(-tell, kind="stable")[:MAX_FEATURES])
    grams, with_gram = grams[best], with_gram[:, best] + 1
    ratio = np.log(with_gram[1] / with_gram[1].sum()) - np.log(with_gram[0] / with_gram[0].sum())

    row, gram, n = [], [], 0
    for data, ends in utf8_chunks(texts, 1 << 20):
        rows, held, more = _present(data, ends, grams)
        row.append((rows + n).astype(np.int32))
        gram.append(held.astype(np.int32))
        n += more
    row, gram = np.concatenate(row), np.concatenate(gram)
    weight, intercept = _logistic(row, gram, ratio[gram], toxic, len(grams))
    return ToxicityModel(grams, weight * ratio, intercept + prior - float(np.log(seen / (1 - seen))))


def _logistic(row, feature, value, label, n_features, rounds: int = 400, step: float = 0.05, ridge: float = 1e-4):
    """Logistic regression on sparse (row, feature, value) entries by Adam steps over all rows."""
    w, moment, spread = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    for t in range(1, rounds + 1):
        miss = sigmoid(np.bincount(row, value * w[feature], len(label)) + w[-1]) - label
        slope = np.append(np.bincount(feature, value * miss[row], n_features), miss.sum()) / len(label)
        slope[:-1] += ridge * w[:-1]
        moment, spread = 0.9 * moment + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        w -= step * (moment / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Rows whose text scores below ``threshold``, with all their columns."""
    return docs.where(model.score(docs[text_col]) < threshold)
