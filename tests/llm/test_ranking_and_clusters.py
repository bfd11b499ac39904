"""Shards, ranked search and clusters against brute-force versions, on rows made up here."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillcraft.llm import centroids, lexical, sharding


def jump(key: int, shards: int) -> int:
    """Jump consistent hash of one key, step by step."""
    at, to = -1, 0
    while to < shards:
        at = to
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        to = int((at + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return at


def test_shards_grow_by_moving_rows_into_the_new_one(spark, tmp_path):
    rows = [(i, "x", str(i)) for i in range(3000)] + [(None, "x", "a"), (None, "y", "b"), (7, "x", "7"), (7, "x", "7")]
    df = spark.createDataFrame(rows, "doc_id bigint, slot string, Key_Hash string").repartition(5)
    dealt = sharding.assign(df, 24).cache()
    got = dealt.collect()
    hashes = {r[0]: r[1] % (1 << 64) for r in df.select("doc_id", F.xxhash64("doc_id")).distinct().collect()}
    assert len(got) == len(rows) and sorted((r.doc_id or -1, r.Key_Hash) for r in got) == sorted((i or -1, k) for i, _, k in rows)
    for r in got:
        assert (r.shard, r.grown_shard) == (jump(hashes[r.doc_id], 24), jump(hashes[r.doc_id], 25))
        assert r.grown_shard in (r.shard, 24)
    for shard in range(24):
        mine = sorted((r.slot, r.doc_id) for r in got if r.shard == shard and r.doc_id is not None)
        assert [i for _, i in mine] == sorted(i for _, i in mine)
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert 0.01 < sum(r.grown_shard == 24 for r in got) / len(got) < 0.08
    assert sharding.assign(df.limit(0), 3).count() == 0
    sharding.write_shards(dealt, f"{tmp_path}/shards", file_rows=50)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(str, back.select(dealt.columns).collect())) == sorted(map(str, got))
    with pytest.raises(ValueError):
        sharding.assign(df, 0)


def brute_ranking(documents, items, k):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in pattern.findall(text or "")]
    counted = [(i, Counter(terms(t))) for i, t in documents]
    n, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    result = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 100 - 50 + (50 * sum(c.values()) * n) // total
            scores.append((sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                               for t in set(terms(text)) & c.keys()), doc))
        best = sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], s[1] is None, s[1] or 0))[:k]
        result += [(item, place, doc, score) for place, (score, doc) in enumerate(best, 1)]
    return result


@pytest.mark.parametrize("cells, block", [(1 << 18, 1 << 20), (16, 400)])
def test_ranked_search(spark, monkeypatch, cells, block):
    """Also with so few cells that most terms share one, and in several blocks."""
    monkeypatch.setattr(lexical, "BLOCK_BYTES", block)
    r = random.Random(6)
    words = ["".join(r.choice("abcdeéñ的") for _ in range(r.randint(1, 4))) for _ in range(400)] + ["B2", "A", "İ", "x_y", "ß"]
    documents = [(i, " ".join(r.choices(words, k=r.randint(1, 60)))) for i in range(300)]
    documents += [(500 + i, documents[3][1]) for i in range(90)] + [(900, None), (901, ""), (902, "... !"), (903, "a " * 3000), (None, documents[3][1])]
    items = [(i, " ".join(r.choices(words, k=12))) for i in range(20)] + [(30, documents[3][1]), (31, None), (32, "absent"), (33, "A a")]
    df = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id bigint, text string, rank int").repartition(4)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    got = sorted(tuple(x) for x in lexical.rank(df, asked, k=10, cells=cells).collect())
    assert got == sorted(brute_ranking(documents, items, 10))
    assert lexical.rank(df.limit(0), asked, k=10).count() == 0 and lexical.rank(df, asked.limit(0), k=10).count() == 0


def test_bounds_are_never_too_low():
    """A sketch in which two terms share a cell still covers both."""
    question = lexical.Question(np.searchsorted(np.array([5, 5]), np.arange(lexical.CELLS + 1)), np.array([0, 1]), np.array([3.0, 2.0]), 2)
    batch = pa.RecordBatch.from_arrays([pa.array([4]), pa.array([np.array([5], np.uint32).tobytes()]), pa.array([np.array([9], np.uint8).tobytes()])],
                                       names=["length", "cells", "peaks"])
    (_, bounds), = lexical._bounds(batch, question, 10, 40)
    assert bounds.tolist() == [[3 * lexical.impact(9, 100), 2 * lexical.impact(9, 100)]]


def brute_clusters(vectors, k, rounds):
    x = {i: [math.floor(64 * float(np.float32(c))) for c in v] for i, v in vectors}
    middles = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def assigned():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middles)) for i, v in x.items()}
    for _ in range(rounds):
        clusters = assigned()
        for c in range(len(middles)):
            mine = [x[i] for i in x if clusters[i][1] == c]
            middles[c] = [sum(column) // len(mine) for column in zip(*mine)] if mine else middles[c]
    return {i: (c, d) for i, (d, c) in assigned().items()}, middles


def test_clusters(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK", 64)
    random_ = np.random.default_rng(3)
    spots = random_.normal(size=(9, 8))
    vectors = [(i, (spots[i % 9] + random_.normal(size=8) * 0.4).tolist()) for i in range(500)]
    vectors += [(600 + i, vectors[0][1]) for i in range(80)]
    odd = [(700, None), (701, [1.0] * 7), (702, [None] * 8), (703, [float("nan")] * 8), (704, [float("inf")] * 8)]
    df = spark.createDataFrame([(i, v, 0) for i, v in vectors + odd], "vec_id bigint, embedding array<float>, cluster int").repartition(3)
    for rounds in (0, 1, 6):
        members, middles = centroids.cluster(df, k=12, rounds=rounds, dimensions=8)
        want, want_middles = brute_clusters(vectors, 12, rounds)
        assert {r.vec_id: (r.cluster, r.distance) for r in members.collect()} == want and middles.tolist() == want_middles
    assert centroids.cluster(df.where("vec_id >= 700"), dimensions=8)[0].count() == 0
    assert {r.distance for r in centroids.cluster(df.limit(5), dimensions=8)[0].collect()} == {0}
    large = spark.createDataFrame([(None, [1e30] * 8), (None, [-1e30] * 8), (None, [-1e30] * 8)], "vec_id bigint, embedding array<double>")
    assert centroids.cluster(large, k=1, rounds=0, dimensions=8)[0].count() == 3


def test_only_expired_vectors_are_compared_again():
    cluster, expires = np.array([0, 1, 0, 1, 1]), np.array([3.0, 1.0, 0.5, 9.0, 2.0])
    heaps = centroids.heaped(cluster, expires)
    assert centroids.expired(heaps, cluster, np.array([1.0, 2.0])).tolist() == [2, 1, 4]
