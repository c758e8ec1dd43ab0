"""Benchmark decontamination by winnowing.

Both sides are reduced to fingerprints: of every window of WINDOW words, the
least hash of the short word sequences in it. Equal windows have equal
fingerprints, so joining them finds every document that shares a window with
the benchmark; hits are then extended to whole windows and compared word by
word. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.llm.rows import row_columns, whole_row

WINDOW = 13
GRAM = 4
#: Benchmarks of more distinct windows than this are joined by a shuffle instead of a broadcast.
BROADCAST_WINDOWS = 500_000

_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Words of a text, A-Z in lower case: runs of letters, digits and anything beyond ASCII; none for null."""
    return _parts(F.translate(text, _LETTERS, _LETTERS.lower()))


def _parts(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` and its own lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _positions(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def _least_hashes(hashes: Column, width: int) -> Column:
    """For every ``width`` consecutive hashes, the least."""
    return _once(hashes, lambda h: F.transform(
        _positions(F.size(h) - (width - 1)), lambda at: F.least(*(F.get(h, at + (k - 1)) for k in range(width)))))


def _gram_hashes(own: Column) -> Column:
    return _once(_word_hashes(own), lambda h: F.transform(
        _positions(F.size(h) - (GRAM - 1)), lambda at: F.xxhash64(*(F.get(h, at + (k - 1)) for k in range(GRAM)))))


def _word_hashes(own: Column) -> Column:
    return F.transform(own, lambda word: F.xxhash64(F.lit("word"), word))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(key, size, text, items): every distinct window, its fingerprint and the items that hold it.

    An item of fewer than WINDOW words is one window of its own size, whose
    fingerprint is its least word hash.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(WINDOW))
    windows = items.withColumn("size", size).select(
        "item", "size", F.explode(F.transform(_positions(F.size("words") - size + 1), lambda at: F.slice("words", at, F.col("size")))).alias("window")
    )
    key = F.when(F.col("size") < WINDOW, F.array_min(_word_hashes(F.col("window")))).otherwise(F.array_min(_gram_hashes(F.col("window"))))
    return windows.groupBy(key.alias("key"), "size", F.array_join("window", " ").alias("text")).agg(F.collect_set("item").alias("items"))


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with a column ``contamination``: n_words, n_hit and the sorted ids of the items found.

    A word is hit if it lies in any occurrence of a benchmark window. Rows
    that share an id are each judged by their own text; null and empty texts
    have no words. Whatever other columns ``docs`` has are kept, but for one that has the new name already.
    """
    windows = benchmark_windows(benchmark, item_col, item_text_col)
    # A bounded set: the sizes below WINDOW that items have.
    short = sorted(r["size"] for r in windows.select("size").distinct().collect() if r["size"] < WINDOW)
    by_key = windows.groupBy("key").agg(F.collect_list(F.struct("size", "text", "items")).alias("windows"))
    if windows.count() <= BROADCAST_WINDOWS:
        by_key = F.broadcast(by_key)

    own = F.col("words")

    def keys(own: Column) -> Column:
        grams = _least_hashes(_gram_hashes(own), WINDOW - GRAM + 1)
        return F.concat(grams, _word_hashes(own)) if short else grams

    found = (
        docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
        .select("id", F.explode(F.array_distinct(_once(own, keys))).alias("key"))
        .join(by_key, "key").groupBy("id").agg(F.flatten(F.collect_set("windows")).alias("windows"))
    )

    rows = docs.select(whole_row(docs), F.col(id_col).alias("own_id"), F.col(text_col).alias("text"))
    rows = rows.join(found, F.col("own_id").eqNullSafe(F.col("id")), "left")
    rows = rows.withColumn("words", F.when(F.col("windows").isNotNull(), words(F.col("text"))))

    def hits(size: int) -> Column:
        """(at, size, text) of the document's windows that are among the joined ones."""
        wanted = F.transform(F.filter("windows", lambda w: w.size == size), lambda w: w.text)
        every = _once(own, lambda own: F.transform(_positions(F.size(own) - (size - 1)), lambda at: F.struct(
            at.alias("at"), F.lit(size).alias("size"), F.array_join(F.slice(own, at, size), " ").alias("text"))))
        return _once(wanted, lambda wanted: F.filter(every, lambda w: F.array_contains(wanted, w.text)))

    rows = rows.withColumn("hits", F.when(F.col("windows").isNotNull(), F.concat(*(hits(size) for size in [*short, WINDOW]))))
    hit = F.size(F.array_distinct(F.flatten(F.transform("hits", lambda w: F.sequence(w.at, w.at + w.size - 1)))))
    items = _once(F.array_distinct("hits.text"), lambda texts: F.flatten(
        F.transform(F.filter("windows", lambda w: F.array_contains(texts, w.text)), lambda w: w["items"])))
    return rows.select(*row_columns(docs, without="contamination"), F.struct(
        F.size(_parts(F.col("text"))).alias("n_words"), F.coalesce(hit, F.lit(0)).alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(items)), F.array().cast("array<string>")).alias("items"),
    ).alias("contamination"))


def is_contaminated(found: Column, least_share: int = 20) -> Column:
    """Whether at least one word in ``least_share`` is hit, given a ``contamination`` column."""
    return (found["n_hit"] > 0) & (found["n_hit"].cast("long") * least_share >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that are not contaminated by the benchmark, with all their columns."""
    found = contamination(docs.select(whole_row(docs), F.col(id_col).alias("id"), F.col(text_col).alias("text")), benchmark, "id", "text")
    return found.where(~is_contaminated(F.col("contamination"))).select("row.*")
