"""Language-model scores from a class-based bigram model in the manner of Brown et al.

Every token has one class. The model gives a token the probability of its
class after the class before, times the probability of the token in its class.
The most frequent tokens, HEAD at most, are dealt into classes by exchange clustering:
each in turn moves to the class that raises the likelihood of neighbouring
classes most. The CORE most frequent ones are clustered first, by themselves,
and the others start among tokens of like frequency. Then all of them are
exchanged in rounds: every task moves its share of the tokens, and the counts
of neighbouring classes are taken anew between rounds. The tail of rare tokens
has one class of its own, which also holds all unseen ones. These share what is
kept for them as if they were as many as the tokens seen, and none is likelier
than half of a token seen once. Counts cover all of the training texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.session import stage

END = b"\n"
CORE = 500
CORE_CLASSES = 40
HEAD = 65_536
BANDS = 88
SWEEPS = 5
ROUNDS = 6
HELD_WORDS = 200_000
HELD_PAIRS = 2_000_000


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and an end."""
    return [*(text or "").encode().lower().split(), END]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter[bytes] = Counter()

    def out() -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            held.update(tokens(text.as_py()))
            if len(held) > HELD_WORDS:
                yield out()
                held.clear()
    yield out()


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _exchange(table: np.ndarray, old: int, after: np.ndarray, before: np.ndarray, loop: float, classes: int) -> int:
    """Move a token of class ``old`` to the best of the first ``classes`` classes; changes ``table`` and returns the class.

    ``table`` counts neighbouring classes. ``after`` and ``before`` count the
    classes that follow and precede the token, without the ``loop`` times that
    it follows itself.
    """
    table[old] -= after
    table[:, old] -= before
    table[old, old] -= loop
    right, left = np.flatnonzero(after), np.flatnonzero(before)
    columns, rows = table[:classes, right], table[left, :classes]
    gain = (_entropy(columns + after[right]) - _entropy(columns)).sum(1) + (_entropy(rows + before[left, None]) - _entropy(rows)).sum(0)
    cell, to, of = np.diag(table)[:classes], after[:classes], before[:classes]
    gain += _entropy(cell + to + of + loop) - _entropy(cell + to) - _entropy(cell + of) + _entropy(cell)
    for total, part in ((table.sum(1) + before, after.sum() + loop), (table.sum(0) + after, before.sum() + loop)):
        gain -= _entropy(total[:classes] + part) - _entropy(total[:classes])
    new = int(np.argmax(gain))
    table[new] += after
    table[:, new] += before
    table[new, new] += loop
    return new


def cluster(pairs: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Exchange clustering of tokens 0, 1, ... by their table of neighbours; the class of each."""
    size = len(pairs)
    own = np.arange(size) % classes
    member = np.eye(classes)[own]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for word in range(size):
            old, loop = own[word], pairs[word, word]
            after = np.bincount(own, pairs[word], classes)
            before = np.bincount(own, pairs[:, word], classes)
            after[old] -= loop
            before[old] -= loop
            own[word] = _exchange(table, old, after, before, loop, classes)
            moved += own[word] != old
        if not moved:
            break
    return own


@dataclass
class ClassModel:
    """Tables for the most frequent tokens; ``rare`` holds (word hash, count) of all others."""

    symbols: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    steps: np.ndarray
    emit: np.ndarray
    total: int
    distinct: int
    discount: float
    rare_total: int
    rare_distinct: int
    rare: DataFrame


def _summed(code: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the sum of ``n`` for each."""
    order = np.argsort(code, kind="stable")
    code, n = code[order], n[order]
    first = np.flatnonzero(np.r_[True, code[1:] != code[:-1]][: len(code)])
    return code[first], np.add.reduceat(n, first) if len(first) else n


def _as_rows(code: np.ndarray, n: np.ndarray, size: int) -> pa.RecordBatch:
    """One row (word, other, n) for each symbol, from sorted codes ``word * 2 * size + other``."""
    word = code // (2 * size)
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][: len(word)])
    ends = pa.array(np.r_[first, len(word)], pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in ((code % (2 * size)).astype(np.int32), n.astype(np.int64))]
    return pa.record_batch([pa.array(word[first].astype(np.int32)), *lists], ["word", "other", "n"])


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a batch of such rows, where the entries of each begin and end, and all entries (other, n)."""
    other, n = batch.column(1), batch.column(2)
    sizes = other.value_lengths().to_numpy(zero_copy_only=False)
    return batch.column(0).to_numpy(), np.r_[0, np.cumsum(sizes)].astype(np.int64), other.flatten().to_numpy(), n.flatten().to_numpy()


def neighbours(texts: DataFrame, symbols: dict[bytes, int]) -> DataFrame:
    """(word, other, n) for each symbol: the symbols next to it and how often each is.

    Tokens without a symbol share the one after the last. With ``size``
    symbols in all, entries from ``size`` on are symbols that come before the word.
    """
    rest, size, kind = len(symbols), len(symbols) + 1, "word int, other array<int>, n array<long>"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, end = symbols.get, symbols[END]
        line = [end]

        def out() -> pa.RecordBatch:
            at = np.array(line, np.int64)
            pair, n = np.unique(at[:-1] * size + at[1:], return_counts=True)
            a, b = pair // size, pair % size
            return _as_rows(*_summed(np.concatenate([a * 2 * size + b, b * 2 * size + size + a]), np.tile(n, 2)), size)

        for batch in batches:
            for text in batch.column(0):
                line += [find(word, rest) for word in tokens(text.as_py())]
                if len(line) > HELD_PAIRS:
                    yield out()
                    line = [end]
        yield out()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, n = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            word, ends, other, more = _flat(batch)
            code, n = _summed(np.r_[code, np.repeat(word.astype(np.int64), np.diff(ends)) * 2 * size + other], np.r_[n, more])
            whole = int(np.searchsorted(code, code[-1] // (2 * size) * 2 * size)) if len(code) else 0
            yield _as_rows(code[:whole], n[:whole], size)
            code, n = code[whole:], n[whole:]
        yield _as_rows(code, n, size)

    parts = max(32, texts.sparkSession.sparkContext.defaultParallelism * 4)
    rows = texts.mapInArrow(count, kind).repartition(parts, "word").sortWithinPartitions("word")
    return stage(rows.mapInArrow(merge, kind))


def class_table(pairs: DataFrame, own: np.ndarray, classes: int) -> np.ndarray:
    """How often each class follows each other one, where ``own`` has the class of every symbol in ``pairs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(classes * classes)
        for batch in batches:
            word, ends, other, n = _flat(batch)
            follows = other < len(own)
            row = np.repeat(own[word], np.diff(ends))[follows]
            table += np.bincount(row * classes + own[other[follows]], n[follows], classes * classes)
        at = np.flatnonzero(table)
        yield pa.record_batch([pa.array(at), pa.array(table[at].astype(np.int64))], ["cell", "n"])

    cells = pairs.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(classes * classes)
    table[cells["cell"].to_numpy(np.int64)] = cells["n"].to_numpy(float)
    return table.reshape(classes, classes)


def exchange(pairs: DataFrame, own: np.ndarray, classes: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Exchange clustering of all symbols but the last, from the classes ``own``; the best classes found and their table.

    The last symbol stays alone in the last class. Tasks do not see each
    other's moves until the round ends, so a round can lose likelihood; the
    search then ends.
    """

    def moves(own: np.ndarray, table: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, counts = np.r_[own, own + classes], table.copy()
            for batch in batches:
                words, ends, others, n = _flat(batch)
                found = []
                for word, start, end in zip(words.tolist(), ends[:-1].tolist(), ends[1:].tolist()):
                    old, other, times = int(now[word]), others[start:end], n[start:end]
                    if word < len(own) - 1:
                        near = np.bincount(now[other], times, 2 * classes)
                        loop = float(times[other == word].sum())
                        near[[old, classes + old]] -= loop
                        old = _exchange(counts, old, near[:classes], near[classes:], loop, classes - 1)
                        now[word], now[len(own) + word] = old, classes + old
                    found.append(old)
                yield pa.record_batch([pa.array(words), pa.array(found, pa.int32())], ["word", "class"])

        return run

    def likelihood(table: np.ndarray) -> float:
        return float(_entropy(table).sum() - _entropy(table.sum(0)).sum() - _entropy(table.sum(1)).sum())

    table = class_table(pairs, own, classes)
    for _ in range(rounds):
        moved = pairs.mapInArrow(moves(own, table), "word int, class int").toPandas()
        new = own.copy()
        new[moved["word"].to_numpy(np.int64)] = moved["class"].to_numpy(np.int64)
        new_table = class_table(pairs, new, classes)
        if likelihood(new_table) <= likelihood(table):
            break
        own, table = new, new_table
    return own, table


def frequent(words: DataFrame, size: int) -> list[tuple[bytes, int]]:
    """The end and the ``size`` most frequent tokens, most frequent first; tokens of the last count that would be split stay out."""
    of_count = words.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    least = of_count["n"][of_count["words"].cumsum() <= size].min()
    wanted = F.col("word") == F.lit(END)
    head = words.where(wanted if np.isnan(least) else wanted | (F.col("n") >= int(least))).select("word", "n").collect()
    return sorted(((bytes(r["word"]), r["n"]) for r in head), key=lambda row: (row[0] != END, -row[1], row[0]))


def fit(texts: DataFrame) -> ClassModel:
    """Fit on every row of ``texts`` (text). Null texts are an end alone; without rows every token is unknown."""
    words = texts.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = stage(words.select("word", F.xxhash64("word").alias("hash"), "n"))
    head = frequent(words, HEAD) or [(END, 0)]
    names, counts = [name for name, _ in head], np.array([n for _, n in head], np.int64)
    all_of = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    symbols = {name: i for i, name in enumerate(names)}
    pairs = neighbours(texts, symbols)
    core, tail = min(CORE, len(names)), CORE_CLASSES + BANDS
    first = class_table(pairs, np.r_[np.arange(core), np.full(len(names) + 1 - core, core)], core + 1)[:core, :core]
    rank = np.log(np.arange(core, len(names)) / core) / np.log(max(len(names) / core, 2))
    own = np.r_[cluster(first, min(CORE_CLASSES, core)), CORE_CLASSES + np.minimum((rank * BANDS).astype(int), BANDS - 1), tail]
    own, steps = exchange(pairs, own, tail + 1)
    share = (steps.sum(0) + 1) / (steps.sum() + len(steps))
    steps = (steps + 10 * share) / (steps.sum(1, keepdims=True) + 10)
    classes = own[:-1]
    emit = np.maximum(counts, 1) / np.maximum(np.bincount(classes, np.maximum(counts, 1), len(steps)), 1)[classes]
    rare_total = int(all_of[0] - counts.sum())
    return ClassModel(
        symbols=symbols, counts=counts, classes=classes, steps=np.log10(steps), emit=np.log10(emit),
        total=int(all_of[0]), distinct=int(all_of[1]), discount=all_of[2] / max(all_of[2] + 2 * all_of[3], 1) * 0.98 + 0.01,
        rare_total=rare_total, rare_distinct=int(all_of[1] - (counts > 0).sum()),
        rare=words.select("hash", "n"),
    )


def score(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) for every row of ``docs``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of single tokens with one added to each count. Frequent tokens are scored
    where the text is read; the others meet their counts in a join. Equal
    texts are scored once there. A null text is an end alone.
    """
    symbols, counts, classes, steps, emit = model.symbols, model.counts, model.classes, model.steps, model.emit
    base = np.log10(counts + 1) - np.log10(model.total + model.distinct + 1)
    tail, end = len(steps) - 1, model.symbols[END]

    def run(texts: pa.Array) -> pa.Array:
        find, digest, found, rare, sizes = symbols.get, xxhash.xxh64_intdigest, [], [], [0]
        for text in texts:
            words = tokens(text.as_py())
            at = np.array([find(word, -1) for word in words])
            own = np.where(at < 0, tail, classes[at])
            seen = at[at >= 0]
            rare += [digest(words[i], 42) for i in np.flatnonzero(at < 0).tolist()]
            sizes.append(len(rare))
            moves = steps[np.r_[classes[end], own[:-1]], own].sum()
            found.append((len(words), int((counts[seen] > 0).sum()), base[seen].sum(), moves + emit[seen].sum()))
        columns = [pa.array(c) for c in zip(*found)] if found else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
        hashes = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.array(rare, np.uint64).view(np.int64)))
        return pa.StructArray.from_arrays([*columns, hashes], ["n_tokens", "n_known", "base", "score", "rare"])

    kind = "n_tokens long, n_known long, base double, score double, rare array<long>"
    own = stage(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.arrow_udf(run, kind)(docs[text_col]).alias("of")))
    rare = own.groupBy("text_hash").agg(F.first("of.rare").alias("rare")).select("text_hash", F.explode("rare").alias("hash"))
    total, mass = F.lit(model.total + model.distinct + 1), F.lit(model.rare_total + 1.0)
    kept = (model.discount * model.rare_distinct + 1) / (model.rare_total + 1)
    unseen = min(kept / (model.distinct + 1), (1 - model.discount) / (2 * (model.rare_total + 1)))
    rare = rare.groupBy("text_hash", "hash").count().join(model.rare, "hash", "left").groupBy("text_hash").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("count")).otherwise(0)).alias("known"),
        F.sum(F.col("count") * F.log10((F.coalesce("n", F.lit(0)) + 1) / total)).alias("base"),
        F.sum(F.col("count") * F.coalesce(F.log10((F.col("n") - model.discount) / mass), F.lit(float(np.log10(unseen))))).alias("emit"),
    )
    return own.join(rare, "text_hash", "left").select(
        F.col("id").alias(id_col), "of.n_tokens", (F.col("of.n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("of.base") + F.coalesce(rare["base"], F.lit(0.0))).alias("base_score"),
        (F.col("of.score") + F.coalesce("emit", F.lit(0.0))).alias("score"),
    )
