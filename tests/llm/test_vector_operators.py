"""Vector search, hard negatives and clusters against plain Python over the same rows."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortscope.llm import centroid_clusters, hard_negatives, vector_search

SCHEMA = "vec_id bigint, label int, embedding array<double>, score string"


def rows_of(values, labels=lambda i: i % 3):
    return [(i, labels(i), [float(x) for x in v], "x") for i, v in enumerate(values)]


ODD = [(900, 1, None, "x"), (901, 1, [math.nan] * 16, "x"), (902, 1, [None] * 16, "x"), (903, 1, [], "x"),
       (904, 1, [math.inf] + [0.0] * 15, "x"), (None, 1, [1.0] * 16, "x")]


def floored(value, scale):
    return math.floor(value * scale)


def best(query_id, query, others, k):
    """The k greatest integer products among (id, vector), ties to the smaller id."""
    scored = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in others if i != query_id]
    return [(i, -s) for s, i in sorted(scored)[:k]]


def values(rows, size=16, spread=1.0):
    found = (np.random.default_rng(2).normal(size=(rows, size)) * spread).round(1)
    found[7] = found[5]  # ties
    found[9] = 0
    return found


@pytest.mark.parametrize("spread", [1.0, 1e6])
def test_nearest_vectors_match_brute_force(spark, spread):
    rows = rows_of(values(300, spread=spread))
    table = spark.createDataFrame([*rows, *ODD, rows[50], rows[3]], SCHEMA)
    whole = [(i, [floored(x, 256) for x in v]) for i, _, v, _ in rows]
    expected = {(q, rank, i, s) for q in range(0, 300, 50) for rank, (i, s) in enumerate(best(q, whole[q][1], whole, 5), 1)}
    for block_rows in (20_000, 70):
        got = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0, block_rows=block_rows)
        assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_products_beyond_a_double_are_exact_and_beyond_a_long_an_error(spark):
    vectors = [(0, 0, [3e5, 1.0], "x"), (1, 0, [3e5 + 1 / 256, 1.0], "x"), (2, 0, [4e5, 3.0], "x"), (3, 0, [4e8, 0.0], "x")]
    table = spark.createDataFrame(vectors, SCHEMA)
    got = vector_search.nearest_vectors(table, F.col("vec_id") == 0).collect()
    whole = {i: [floored(x, 256) for x in v] for i, _, v, _ in vectors}
    assert {r.vec_id: r.score for r in got} == {i: sum(a * b for a, b in zip(whole[0], whole[i])) for i in (1, 2, 3)}
    for too_long in ([1e18, 0.0], [3e16, 0.0]):
        larger = table.union(spark.createDataFrame([(9, 0, too_long, "x")], SCHEMA))
        with pytest.raises(PySparkException, match="exceeds 64 bits"):
            vector_search.nearest_vectors(larger, F.col("vec_id") == 9).collect()


def negatives(rows, anchors, k):
    whole = {i: (label, [floored(x, 256) for x in v]) for i, label, v, _ in rows if label is not None}
    for anchor in anchors:
        if anchor not in whole:
            continue
        label, query = whole[anchor]
        same = [(i, v) for i, (own, v) in whole.items() if own == label]
        others = best(anchor, query, [(i, v) for i, (own, v) in whole.items() if own != label], len(whole))
        for positive, most in best(anchor, query, same, k):
            fits = [(i, s) for i, s in others if 80 * most <= 100 * s <= 100 * most]
            for rank, (i, s) in enumerate(fits[:k], 1):
                yield anchor, positive, rank, i, most, s


@pytest.mark.parametrize("size", [16, 70])
def test_hard_negatives_match_brute_force(spark, size):
    rows = rows_of(values(400, size), lambda i: None if i == 20 else i % 3)
    alike = [(500 + i, i % 2, rows[40][2], "x") for i in range(12)]  # a group of copies over two labels
    table = spark.createDataFrame([*rows, *alike, *ODD, rows[40], rows[41]], SCHEMA)
    expected = sorted(negatives([*rows, *alike], range(0, 600, 20), 5))
    assert len({row[0] for row in expected}) > 15
    for block_rows in (20_000, 90):
        got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0, block_rows=block_rows)
        assert sorted(tuple(r) for r in got.collect()) == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_code_intervals_hold_the_product_and_narrow():
    vectors = np.round(values(200, 64) * 256).astype(np.int64)
    codes, along, left = hard_negatives.encoded(vectors)
    rows = hard_negatives.CodedRows(vectors, codes, along, left)
    seen = []

    def inside(low, high):
        seen.append((low, high))
        return np.ones(len(low), bool)

    rows.survivors(vectors[3], np.arange(200), inside)
    exact = vectors @ vectors[3]
    assert all((low <= exact).all() and (exact <= high).all() for low, high in seen)
    widths = [(high - low).mean() for low, high in seen]
    assert widths == sorted(widths, reverse=True) and widths[-1] < widths[0] / 5


def clustered(rows, clusters, rounds, size):
    kept = [(i, [floored(x, 64) for x in v]) for i, _, v, _ in rows if v is not None and len(v) == size]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {n: sum(d for _, d, m in found if m == n) for _, _, n in found}
    return [(i, n, d, inertia[n], sum(inertia.values()), centroids[n]) for i, d, n in found]


@pytest.mark.parametrize("spread", [1.0, 3e5])
def test_clusters_match_brute_force(spark, spread):
    rows = rows_of(values(200, spread=spread))
    rows += [rows[11], rows[11], (950, 0, [1.0, 2.0], "x"), *[(600 + i, 0, [0.5] * 16, "x") for i in range(20)]]
    table = spark.createDataFrame([*rows, *(r for r in ODD if r[0])], SCHEMA)
    got = centroid_clusters.cluster_vectors(table, clusters=5, rounds=3, components=16)
    assert sorted(tuple(r) for r in got.collect()) == sorted(clustered(rows, 5, 3, 16))


def test_few_vectors_and_none(spark):
    rows = rows_of(values(10)[:3])
    table = spark.createDataFrame(rows, SCHEMA)
    got = centroid_clusters.cluster_vectors(table, components=16)
    assert sorted(tuple(r) for r in got.collect()) == sorted(clustered(rows, 16, 3, 16))
    empty = centroid_clusters.cluster_vectors(table.limit(0), components=16)
    assert empty.count() == 0 and empty.schema.simpleString() == got.schema.simpleString()
