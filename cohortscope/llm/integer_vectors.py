"""Vectors of whole numbers: from stored embeddings to exact inner products in blocks of rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 2.0**63


def is_finite(vector: Column) -> Column:
    """True for a vector that is not null and has no null or non-finite component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd


def floored(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component as a long; an error where it fits none."""
    too_large = F.raise_error(F.lit("a scaled component exceeds 64 bits")).cast("long")

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * F.lit(float(scale))
        return F.when((scaled >= LONGEST) | (scaled < -LONGEST), too_large).otherwise(F.floor(scaled))

    return F.transform(vector, whole)


def matrix(rows: pa.Table, column: str, kind: type = np.int64) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix."""
    lists = rows.column(column).combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return values.reshape(rows.num_rows, len(values) // max(1, rows.num_rows))


def products(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Exact inner products of each row with ``vector``.

    Sums that surely fit a double's 53 bits are taken as doubles, others as longs, and those
    that may not fit a long as Python's integers; an error is raised if one then doesn't.
    """
    if not rows.size or not vector.size:
        return np.zeros(len(rows), np.int64)
    most = len(vector) * max(int(rows.max()), -int(rows.min())) * max(int(vector.max()), -int(vector.min()))
    if most < 1 << 53:
        return (rows.astype(np.float64) @ vector.astype(np.float64)).astype(np.int64)
    if most < 1 << 63:
        return rows @ vector
    exact = [sum(x * y for x, y in zip(row, vector.tolist())) for row in rows.tolist()]
    if max(exact) >= 1 << 63 or min(exact) < -(1 << 63):
        raise OverflowError("an inner product exceeds 64 bits")
    return np.array(exact, np.int64)


def one_per_id(rows: pa.Table, vectors: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """Places of the rows that stand for their ``vec_id``, in ascending order of id.

    Of rows that share an id, the one with the least label, then the least vector, stands.
    """
    ids = rows.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    if len(ids) > 1 and (np.diff(ids[order]) == 0).any():
        labels = np.zeros(len(ids), np.int64) if labels is None else labels
        order = np.lexsort((*vectors.T[::-1], labels, ids))
    return order[np.append(True, np.diff(ids[order]) != 0)[: len(ids)]]


def against_all(
    queries: DataFrame,
    vectors: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    counts: tuple[int, int],
    block_rows: int,
) -> DataFrame:
    """Run ``search`` on every pair of a block of queries and a block of vectors.

    Both frames have ``vec_id`` and ``size``, the number of components; only rows of one size
    meet. ``counts`` are their numbers of rows. All rows of an id are in one block, and a block
    has about ``block_rows`` rows, so memory does not grow with the tables.
    """
    query_blocks, blocks = (max(1, -(-rows // block_rows)) for rows in counts)

    def dealt(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return frame.withColumns(
            {
                own: F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)),
                other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))),
            }
        )

    key = ["size", "query_block", "vector_block"]
    left = dealt(queries, "query_block", query_blocks, "vector_block", blocks)
    right = dealt(vectors, "vector_block", blocks, "query_block", query_blocks)
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, schema)
