"""Exact search for the vectors of greatest inner product, pruned by segment statistics.

For a segment of ``n`` components, the product of two vectors is at most
``n * (mean * mean' + deviation * deviation')``. Sums over few long segments give a coarse
bound, sums over many short ones a finer bound; with the vectors' lengths, each bound on the
product is a lower bound on the distance. Only pairs that pass every bound are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.llm.integer_vectors import against_all, floored, is_finite, matrix, one_per_id, products

SEGMENTS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that their product is a bound."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    scales = [np.sqrt(p.shape[1]) for p in parts]
    means = [s * p.mean(axis=1) if p.shape[1] else np.zeros(len(p)) for s, p in zip(scales, parts)]
    spreads = [s * p.std(axis=1) if p.shape[1] else np.zeros(len(p)) for s, p in zip(scales, parts)]
    return np.column_stack(means + spreads)


def best_products(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[int, int, int]]:
    """The ``k`` greatest products of each query with the vectors of other ids.

    Yields ``query id, id, product``, ties going to the smaller id.
    """
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    coarse = levels[0][0] @ levels[0][1].T
    longest = np.linalg.norm(vectors.astype(np.float64), axis=1).max(initial=0)
    for row, query in enumerate(queries):
        left = np.flatnonzero(ids != query_ids[row])
        if len(left) > k:
            bound = coarse[row, left]
            slack = 1 + 1e-9 * longest * np.linalg.norm(query.astype(np.float64))  # for rounding of the bounds
            worst = products(vectors[left[np.argpartition(-bound, k - 1)[:k]]], query).min()
            left = left[bound + slack >= worst]
            for mine, theirs in levels[1:]:
                left = left[theirs[left] @ mine[row] + slack >= worst]
        found = products(vectors[left], query)
        for at in np.lexsort((ids[left], -found))[:k]:
            yield int(query_ids[row]), int(ids[left[at]]), int(found[at])


def nearest_vectors(
    table: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block_rows: int = 20_000
) -> DataFrame:
    """The ``k`` best vectors of every query: ``query_id, rank, vec_id, score``.

    ``table`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.
    Components become ``floor(scale * x)``, and the score is their exact integer inner product
    with every row of another id and the same number of components. Ties go to the smaller
    id; a query with fewer partners has fewer rows. A component or a score that does not fit a
    long is an error. Null vectors, and those with a null or non-finite component, take no
    part, nor do rows without an id; empty vectors score 0. Of rows of one length that share an
    id, the one with the least vector counts.

    Queries and vectors are cut into blocks of about ``block_rows`` rows, and each pair of
    blocks is one task's work. A block of a query's partners passes on ``k`` rows at most.
    """
    usable = table.where(F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.size("embedding").alias("size"),
        floored(F.col("embedding"), scale).alias("vector"),
    )
    counts = table.agg(F.count(F.when(is_query, 1)), F.count("*")).first()

    def searched(own: pa.Table, all_rows: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and all_rows.num_rows:
            (mine, mine_ids), (theirs, ids) = (
                (vectors[places], rows.column("vec_id").to_numpy()[places])
                for rows, vectors in ((own, matrix(own, "vector")), (all_rows, matrix(all_rows, "vector")))
                for places in [one_per_id(rows, vectors)]
            )
            for at in range(0, len(mine), 256):
                found += best_products(mine[at : at + 256], mine_ids[at : at + 256], theirs, ids, k)
        columns = zip(*found) if found else ([], [], [])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in columns))))

    schema = "query_id bigint, vec_id bigint, score bigint"
    pairs = against_all(usable.where(is_query), usable, searched, schema, counts, block_rows)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
