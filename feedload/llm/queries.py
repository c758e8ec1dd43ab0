"""The operators of this package on the tables of one folder.

Every function takes a session and the folder that holds ``documents``,
``labels``, ``benchmark``, ``pages`` and ``conversations`` as Parquet, reads
the whole tables and returns one row per document, page or conversation.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from feedload.llm import (
    chat, class_lm, clustering, decontaminate, html_text, phrases, pieces, prefix_trie, quality, sharding, simhash, suffixes, toxicity,
)
from feedload.llm.batches import in_fold
from feedload.session import stage


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a classifier that saw four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~in_fold("doc_id", 5, 0))
    model = toxicity.fit(docs, labels)
    return docs.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), model.score(docs["text"]).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the least doc_id that close fingerprints link it to."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that saw four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~in_fold("doc_id", 5, 0))
    model = quality.fit(docs, labels)
    return docs.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), model.score(docs["text"]).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def encode_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to.

    ``model_file`` defaults to piece_bpe_32k.model in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(table(spark, folder, "documents"), model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a window shared with the benchmark, and the items concerned."""
    found = decontaminate.contamination(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    hit = F.col("contamination")
    return found.select(
        "doc_id", hit["n_words"].cast("long").alias("n_words"), hit["n_hit"].cast("long").alias("n_hit"),
        F.size(hit["items"]).cast("long").alias("n_items"), F.sha2(F.array_join(hit["items"], ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(hit).alias("contaminated"),
    )


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, folder, "pages")
    return pages.select("page_id", "url", html_text.extract(pages["html"]).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Digests of conversations as read back from their formatted text and its loss mask."""
    formatted = chat.format_conversations(turns)
    told = F.array_join(F.transform(F.filter("turns", lambda t: t.masked), lambda t: t.text), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    sizes = formatted.select(F.col("conv_id").alias("of"), F.char_length("formatted").cast("long").alias("formatted_chars"))
    read = chat.read_conversations(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length(told).cast("long").alias("loss_chars"), F.sha2(told, 256).alias("loss_sha256"),
    )
    return read.join(sizes, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")


def compare_fingerprints(texts: DataFrame, order: WindowSpec) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are to these and to the next text's.

    ``texts`` has doc_id, text and edited; other columns are kept. The next
    text is that of the following row in ``order``; the last row has none, so
    its near_next is null. Null texts are empty texts, repeated ids count as
    rows of their own, and an empty table gives an empty result.
    """
    own = texts.withColumns({
        "n_chars": F.coalesce(F.char_length("text"), F.lit(0)).cast("long"), "edited_sha256": F.sha2(F.coalesce("edited", F.lit("")), 256),
        "fingerprint": phrases.fingerprint("text"), "edited_fingerprint": phrases.fingerprint("edited"),
    }).drop("text", "edited")
    following = F.lead("fingerprint").over(order)
    near = own.withColumn("next_fingerprint", following).withColumns({
        "near_edited": phrases.likeness("fingerprint", "edited_fingerprint"),
        "near_next": phrases.likeness("fingerprint", F.coalesce("next_fingerprint", "fingerprint")),
    })
    return near.withColumn("near_next", F.when(F.col("next_fingerprint").isNotNull(), F.col("near_next"))).drop("next_fingerprint")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that also start earlier."""
    docs = suffixes.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"), F.sha2(suffixes.kept_bytes("text", "repeats"), 256).alias("kept_sha256"),
    )


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a class-based model of six sevenths of them, beside single-token scores."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 7, 2)
    model = class_lm.fit(docs.where(~held_out).select("text"))
    return class_lm.score(docs, model).withColumns({"held_out": held_out, "train_tokens": F.lit(model.total).cast("long")})


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every shared or single beginning of conversations, with what lies under it."""
    return prefix_trie.build(turns, conversations).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of eight centroids for every embedding after ten rounds, with the inertia of its cluster and of all."""
    found, centroids = clustering.cluster(table(spark, folder, "embeddings"))
    found = stage(found.select(F.col("id").alias("vec_id"), "cluster", "distance"))
    inertia = {row["cluster"]: row["d"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    names = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    of = F.col("cluster") + 1
    return found.withColumns({
        "cluster_inertia": F.element_at(F.lit([inertia.get(i, 0) for i in range(len(names))]).cast("array<long>"), of),
        "inertia": F.lit(sum(inertia.values())).cast("long"),
        "centroid_sha256": F.element_at(F.lit(names).cast("array<string>"), of),
    })


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order in 24 shards whose counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(docs, 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
