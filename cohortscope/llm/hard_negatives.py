"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Every vector carries a few one-bit codes. A code holds the signs of the rotated vector; its
stored *alignment* is the length of the vector's part along the code, and what is left is coded
again under another rotation. With ``x`` the unit vectors of the codes, ``a`` their alignments
and ``r`` the rest, the inner product with a query ``q`` is::

    a1 * <x1, q> + a2 * <x2, q> + ... + <r, q>,    |<r, q>| <= |r| * |q|

The first terms come from counting bits, the last is bounded by Cauchy and Schwarz. The interval
narrows with every code, and only rows whose interval can still matter are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.llm.integer_vectors import against_all, floored, is_finite, matrix, one_per_id, products
from cohortscope.llm.storage import stored

CODES = 5
PLANES = 7


@cache
def rotations(size: int) -> list[np.ndarray]:
    """One rotation for each code, the same on every machine."""
    random = np.random.default_rng(size)
    return [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(CODES)]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    filled = np.zeros((len(bits), max(1, -(-bits.shape[1] // 64)) * 64), bool)
    filled[:, : bits.shape[1]] = bits
    return np.packbits(filled, axis=1).view(np.uint64)


def encoded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (row, code, word), alignments (row, code) and lengths of what each code leaves."""
    rest, size = vectors.astype(np.float64), vectors.shape[1]
    codes, along, left = [], [], []
    for rotation in rotations(size):
        turned = rest @ rotation
        signs = np.where(turned > 0, 1.0, -1.0) / np.sqrt(max(1, size))
        alignment = (turned * signs).sum(axis=1)
        rest = rest - (alignment[:, None] * signs) @ rotation.T
        codes.append(packed(turned > 0))
        along.append(alignment)
        left.append(np.linalg.norm(rest, axis=1))
    return np.stack(codes, axis=1), np.column_stack(along), np.column_stack(left)


class CodedQuery:
    """A query that estimates its inner products from codes, with a sure margin of error."""

    def __init__(self, vector: np.ndarray):
        self.length = np.linalg.norm(vector.astype(np.float64))
        self.root = np.sqrt(max(1, len(vector)))
        self.levels = []
        for rotation in rotations(len(vector)):
            turned = vector @ rotation
            low = turned.min(initial=0.0)
            step = max((turned.max(initial=0.0) - low) / ((1 << PLANES) - 1), 1e-300)
            whole = np.rint((turned - low) / step).astype(np.int64)
            off = np.linalg.norm(turned - low - step * whole)
            planes = [packed((whole >> bit & 1).astype(bool)[None])[0] for bit in range(PLANES)]
            self.levels.append((low, step, planes, (low + step * whole).sum(), off))

    def along(self, code: int, words: np.ndarray) -> tuple[np.ndarray, float]:
        """Inner products with the unit vectors of a code, and how far off they may be."""
        low, step, planes, total, off = self.levels[code]
        inside = low * np.bitwise_count(words).sum(axis=1, dtype=np.int64)
        for bit, plane in enumerate(planes):
            inside += step * (1 << bit) * np.bitwise_count(words & plane).sum(axis=1, dtype=np.int64)
        return (2 * inside - total) / self.root, off


class CodedRows:
    """Vectors with their codes; ``survivors`` narrows a choice of rows by their intervals."""

    def __init__(self, vectors: np.ndarray, codes: np.ndarray, along: np.ndarray, left: np.ndarray):
        self.vectors, self.codes, self.along, self.left = vectors, codes, along, left

    def survivors(self, query: np.ndarray, rows: np.ndarray, may_matter) -> np.ndarray:
        """Those of ``rows`` that ``may_matter(low, high)`` keeps under every code's interval."""
        coded = CodedQuery(query)
        estimate, doubt = np.zeros(len(rows)), np.zeros(len(rows))
        for code in range(self.codes.shape[1]):
            product, off = coded.along(code, self.codes[rows, code])
            estimate = estimate + self.along[rows, code] * product
            doubt = doubt + np.abs(self.along[rows, code]) * off
            margin = self.left[rows, code] * coded.length + doubt
            margin = margin + 1e-9 * (np.abs(estimate) + margin + coded.length) + 1e-6  # for rounding
            stay = may_matter(estimate - margin, estimate + margin)
            rows, estimate, doubt = rows[stay], estimate[stay], doubt[stay]
        return rows


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def coded_vectors(table: DataFrame, scale: int) -> DataFrame:
    """Usable rows with their whole-number vectors and codes, stored once.

    ``table`` has ``vec_id, label, embedding``.
    """

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            size = np.asarray(batch.column("size"))
            for own in np.unique(size):
                part = rows.filter(pa.array(size == own))
                codes, along, left = encoded(matrix(part, "vector"))
                flat = codes.reshape(part.num_rows, -1).view(np.int64)
                for name, values in (("codes", flat), ("along", along), ("left", left)):
                    offsets = np.arange(part.num_rows + 1, dtype=np.int32) * values.shape[1]
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
                    part = part.append_column(name, lists)
                yield from part.combine_chunks().to_batches()

    rows = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")))
    rows = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.size("embedding").alias("size"),
        floored(F.col("embedding"), scale).alias("vector"),
    )
    schema = "vec_id bigint, label bigint, size int, vector array<bigint>"
    return stored(rows.mapInArrow(coded, f"{schema}, codes array<bigint>, along array<double>, left array<double>"), "coded")


def coded_rows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, CodedRows]:
    """Ids, labels and coded vectors of a block, one for each id."""
    vectors, labels = matrix(rows, "vector"), rows.column("label").to_numpy()
    places = one_per_id(rows, vectors, labels)
    codes = matrix(rows, "codes").view(np.uint64).reshape(rows.num_rows, CODES, -1)
    parts = (vectors, codes, matrix(rows, "along", np.float64), matrix(rows, "left", np.float64))
    return rows.column("vec_id").to_numpy()[places], labels[places], CodedRows(*(p[places] for p in parts))


def table_of(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})


def mine_hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    k: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    block_rows: int = 20_000,
) -> DataFrame:
    """Negatives of every anchor and positive that score close below the positive.

    ``table`` has ``vec_id, label, embedding``; ``is_anchor`` is a condition on ``vec_id``.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become ``floor(scale * x)``, and a score is the exact integer inner product with
    the anchor. An anchor's positives are its ``k`` best rows of the same label, itself left out.
    The negatives of a positive are the ``k`` best rows of other labels that score at most as
    much as the positive and at least ``least_percent`` of it; a positive that scores below zero
    has none. Ties go to the smaller id, and fewer rows come back where fewer fit.

    Rows without id or label, null vectors and those with a null or non-finite component take no
    part. Of rows of one length that share an id one counts, the one with the least label, then the least
    vector. Vectors meet only others with as many components. Other columns are ignored; an empty
    table gives an empty result. Both searches pair blocks of anchors with blocks of all rows;
    ``k`` rows for each anchor, or anchor and positive, leave a block.
    """
    rows = coded_vectors(table, scale)
    anchors = rows.where(is_anchor).select("vec_id", "label", "size", "vector")
    counts = rows.agg(F.count(F.when(is_anchor, 1)), F.count("*")).first()

    def find_positives(own: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and others.num_rows:
            vectors, labels = matrix(own, "vector"), own.column("label").to_numpy()
            own_ids = own.column("vec_id").to_numpy()
            ids, their_labels, theirs = coded_rows(others)
            for at in one_per_id(own, vectors, labels):
                same = np.flatnonzero((their_labels == labels[at]) & (ids != own_ids[at]))
                left = theirs.survivors(vectors[at], same, lambda low, high: high >= kth_largest(low, k))
                scores = products(theirs.vectors[left], vectors[at])
                found += [(own_ids[at], vectors.shape[1], ids[left[i]], scores[i]) for i in best_first(scores, ids[left], k)]
        return table_of(found, ("anchor_id", "size", "positive_id", "positive_score"))

    positives = against_all(
        anchors,
        rows,
        find_positives,
        "anchor_id bigint, size bigint, positive_id bigint, positive_score bigint",
        counts,
        block_rows,
    )
    best = Window.partitionBy("anchor_id", "size").orderBy(F.desc("positive_score"), "positive_id")
    positives = positives.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    goals = positives.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"), "size")
    goals = goals.agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("goals"))
    # Each anchor has k goals at most, so they travel with it.
    goal_columns = (F.col(f"goals.positive_{x}").alias(f"goal_{x}s") for x in ("id", "score"))
    aims = stored(anchors.join(goals, ["vec_id", "size"]).select(*anchors.columns, *goal_columns), "anchors")

    def find_negatives(own: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and others.num_rows:
            vectors, labels = matrix(own, "vector"), own.column("label").to_numpy()
            own_ids = own.column("vec_id").to_numpy()
            goal_ids, goal_scores = own.column("goal_ids").to_pylist(), own.column("goal_scores").to_pylist()
            ids, their_labels, theirs = coded_rows(others)
            for at in one_per_id(own, vectors, labels):
                ranges = [(-(-least_percent * score // 100), score) for score in goal_scores[at]]

                def may_matter(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    stay = np.zeros(len(low), bool)
                    for least, most in ranges:
                        sure = low[(low >= least) & (high <= most)]
                        stay |= (low <= most) & (high >= max(least, kth_largest(sure, k)))
                    return stay

                other = np.flatnonzero(their_labels != labels[at])
                left = theirs.survivors(vectors[at], other, may_matter)
                scores = products(theirs.vectors[left], vectors[at])
                for positive, (least, most) in zip(goal_ids[at], ranges):
                    fits = np.flatnonzero((scores >= least) & (scores <= most))
                    for i in fits[best_first(scores[fits], ids[left[fits]], k)]:
                        found.append((own_ids[at], positive, ids[left[i]], most, scores[i]))
        return table_of(found, ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"))

    negatives = against_all(
        aims,
        rows,
        find_negatives,
        "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint",
        counts,
        block_rows,
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = negatives.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
