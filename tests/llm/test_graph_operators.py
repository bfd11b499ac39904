"""URL verdicts, connected components and nearest vectors, on rows made up here."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillcraft.llm import aliases, forest
from tillcraft.llm.components import connected_components


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(50)] + [(5, 5), (None, 7)]
    random.Random(1).shuffle(edges)
    found = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect())
    assert found == {i: 0 for i in range(61)} | {1000 + i: 1000 for i in range(50)}


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://Shop.Example.com/en/a?x#y", None), (2, "https://www.example.com/en/b", ""), (3, None, None), (4, "no host", "x"),
             (5, "http://a.org/1", link.format("http://shop.example.com/en/a?x")), (6, "http://www.a.org/1/", ""),
             (7, "http://b.org/2", '<meta http-equiv="refresh" content="0; url=http://b.org/3">'),
             (8, "http://b.org/3", link.format("http://x.net/fr/9")), (9, "http://x.net/fr/9", ""),
             (10, "http://c.org/", link.format("http://x.net/fr/9") + link.format("http://fine.com/1")), (11, "http://fine.com/1", "")]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id bigint, url string, html string, verdict string")
    rows = {r.page_id: r for r in aliases.judge(df).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("shop.example.com", "/en/a", "example.com/en/", "block")
    assert (rows[2].rule, rows[2].verdict) == ("www.example.com/en/", "allow")
    assert all((rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) == ("", "", None, "allow") for i in (3, 4))
    assert [rows[i].verdict for i in (5, 6)] == ["block", "block"]
    # An allowed alias outweighs the blocked one for pages that no rule fits.
    assert [rows[i].verdict for i in (7, 8, 9, 10, 11)] == ["allow", "allow", "block", "allow", "allow"]


def test_nearest_vectors(spark):
    random_ = np.random.default_rng(4)
    vectors = random_.normal(size=(1500, 12)).round(3)
    vectors[200:500] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2050, [0.0] * 12), (2100, [float("nan")] * 12), (2150, [None] * 12)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = forest.nearest(df, F.col("vec_id") % 50 == 0).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        scores = (units * units[query]).sum(1).round(12)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:5]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5] and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(best))
    assert hits >= 0.9 * 150 and {r.query_id for r in got} == set(range(0, 1500, 50))
    assert forest.nearest(df.limit(0), F.lit(True)).count() == 0
    assert forest.nearest(df.limit(3), F.lit(True)).count() == 6
