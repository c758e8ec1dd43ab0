"""Prefix tries, clusters and shards against brute force, on small rows made up here."""

import collections
import hashlib
import random
import re
from math import comb

import numpy as np
from pyspark.sql import functions as F

from feedload.llm import clustering, prefix_trie, sharding


def brute_trie(conversations):
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)).encode()).hexdigest())
        for n, m in members.items())


def found_trie(*args, **options):
    return sorted(tuple(r)[2:] for r in prefix_trie.build(*args, **options).collect())


def test_trie_equals_brute_force(spark):
    """Conversations that branch off each other, longer than one stretch, some without turns."""
    pick, made = random.Random(1), {}
    for conv in range(60):
        base = list(made[pick.randrange(conv)]) if conv and pick.random() < 0.7 else []
        new = [(pick.choice("ua"), pick.choice(["x", "y z", ""])) for _ in range(pick.randrange(30))]
        made[conv] = tuple(base[: pick.randrange(len(base) + 1)] + new)
    turns = [(c, i, *turn) for c, turns in made.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert found_trie(turns, ids, stretch=4) == brute_trie(made)
    assert found_trie(turns, ids) == brute_trie(made)


def test_trie_of_odd_turns(spark):
    """Null turns come first, null roles and texts are empty, repeated turns count, turns of no conversation don't."""
    rows = [(1, 2000, "a", "late"), (1, None, "u", None), (1, 5, None, "b"), (1, 5, None, "b"), (None, 1, "u", "lost"),
            (2, 1, "u", ""), (-3, 0, "u", "word " * 5000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit("clash"))
    made = {1: (("u", ""), ("", "b"), ("", "b"), ("a", "late")), 2: (("u", ""),), -3: (("u", "word " * 5000),)}
    assert found_trie(turns) == brute_trie(made)
    assert found_trie(turns.where("false")) == []


def brute_clusters(rows, clusters, rounds):
    kept = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v in rows
            if v is not None and len(v) == 5 and all(x is not None and np.isfinite(x) for x in v)]
    at = np.array([v for _, v in kept], np.int64)
    order = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = np.array([v for _, v in order[:clusters]], np.int64)
    for n in range(rounds + 1):
        far = ((at[:, None] - centroids[None]) ** 2).sum(2)
        nearest = far.argmin(1)
        for c in set(nearest) if n < rounds else ():
            centroids[c] = at[nearest == c].sum(0) // (nearest == c).sum()
    return sorted(((i is not None, i or 0), int(c), int(d)) for (i, _), c, d in zip(kept, nearest, far.min(1))), centroids


def test_clusters_equal_brute_force(spark):
    """Among odd vectors: copies, ties, a repeated id, nulls inside and outside, other lengths and infinities."""
    made = np.random.default_rng(2)
    rows = [(i, [float(x) for x in made.normal(made.integers(4), 0.5, 5)]) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 600)] + [(7, rows[9][1]), (7, rows[9][1]), (None, rows[3][1])]
    rows += [(900, None), (901, []), (902, [1.0] * 4), (903, [1.0, None, 1.0, 1.0, 1.0]), (904, [float("nan")] * 5), (905, [float("inf")] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash")).repartition(3)
    for clusters in (1, 6):
        found, centroids = clustering.cluster(table, clusters, rounds=4, size=5)
        expected, means = brute_clusters(rows, clusters, 4)
        assert sorted(((r.id is not None, r.id or 0), r.cluster, r.distance) for r in found.collect()) == expected
        assert (centroids == means).all()
    assert clustering.cluster(table.where("false"), size=5)[0].collect() == []
    few, _ = clustering.cluster(table.where("vec_id < 3"), size=5)
    assert sorted(tuple(r)[1:] for r in few.collect()) == [(0, 0), (1, 0), (2, 0)]


def test_bounds_enclose_distances_and_filter():
    made = np.random.default_rng(4)
    vectors, centroids = (made.integers(-2000, 2000, (n, 64)) for n in (300, 8))
    vectors[:150] = centroids[made.integers(8, size=150)] + made.integers(-50, 50, (150, 64))
    simplex = clustering.Simplex.of(np.vstack([centroids, centroids[:1]]))
    assert len(simplex.pivots) == 8
    a, b = simplex.apexes(vectors), simplex.apexes(centroids)
    base = ((a[:, None, :-1] - b[None, :, :-1]) ** 2).sum(2)
    true = np.sqrt(((vectors[:, None] - centroids[None]) ** 2).sum(2))
    lower, upper = (np.sqrt(base + (a[:, None, -1] + sign * b[None, :, -1]) ** 2) for sign in (-1, 1))
    assert (lower <= true + 1e-2).all() and (true <= upper + 1e-2).all()
    assert (lower[:150] <= upper[:150].min(1, keepdims=True) + 1e-2).sum() < 160


def test_draws_follow_the_hypergeometric_law(spark):
    n = 20_000
    drawn = spark.range(n).select(sharding.hypergeometric(
        *(F.lit(x).cast("long") for x in (7, 13, 6)), F.shiftrightunsigned(F.xxhash64("id"), 11) * F.lit(2.0**-53)).alias("k"))
    counts = {r.k: r["count"] for r in drawn.groupBy("k").count().collect()}
    expected = {k: n * comb(7, k) * comb(13, 6 - k) / comb(20, 6) for k in range(7)}
    assert sum((counts.get(k, 0) - e) ** 2 / e for k, e in expected.items()) < 25


def test_large_draws_stay_near_their_mean(spark):
    drawn = spark.range(200).select(sharding.hypergeometric(
        *(F.lit(x).cast("long") for x in (10**10, 3 * 10**10, 10**6)), (F.col("id") + 0.5) / 200).alias("k"))
    counts = [r.k for r in drawn.collect()]
    assert counts == sorted(counts) and abs(np.mean(counts) - 250_000) < 20 and 350 < np.std(counts) < 450


def test_communication_matrix_fills_every_partition_and_shard(spark):
    sizes = {part: part % 7 * 13 for part in range(40)}
    rows = sharding.communication_matrix(spark.createDataFrame(list(sizes.items()), "part int, size long"), 9, seed=1).collect()
    assert {r.part: sum(r.counts) for r in rows} == sizes
    by_shard = np.array([r.counts for r in rows]).sum(0)
    assert by_shard.sum() == sum(sizes.values()) and by_shard.max() - by_shard.min() <= 1


def test_shards_hold_every_row_once_in_new_order(spark):
    """Copies, nulls, and columns named like the new ones or with a dot."""
    rows = [(i, f"t{i}") for i in range(500)] + [(None, None)] * 3 + [(7, "same")] * 300
    table = spark.createDataFrame(rows, "id long, text string").withColumns({"a.b": F.lit(1), "Slot": F.lit("old"), "part": F.lit(None)}).repartition(6)
    placed = sharding.shuffle_into_shards(table, 7, rows_per_task=20)
    assert placed.columns == ["id", "text", "a.b", "part", "shard", "slot"]
    got = placed.collect()
    assert collections.Counter((r.id, r.text) for r in got) == collections.Counter(rows)
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values())) == [114] * 2 + [115] * 5
    copies = collections.Counter(r.shard for r in got if r.text == "same")
    assert len(copies) == 7 and max(copies.values()) < 75
    assert sharding.shuffle_into_shards(table.where("false"), 7).collect() == []
