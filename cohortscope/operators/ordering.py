"""Sorts, category orders and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_by(df: DataFrame, keys: Sequence[str], ascending: Sequence[bool] | bool = True) -> DataFrame:
    """Multi-key sort with mixed directions; NULLs last either way."""
    if isinstance(ascending, bool):
        ascending = [ascending] * len(keys)
    cols = [F.col(k).asc_nulls_last() if a else F.col(k).desc_nulls_last()
            for k, a in zip(keys, ascending)]
    return df.orderBy(*cols)


def category_rank(column: str, order: Sequence[str], default: int = 99) -> Column:
    """Position of a value in a given list; unlisted values get `default`."""
    r = None
    for i, v in enumerate(order):
        r = F.when(F.col(column) == v, F.lit(i)) if r is None else r.when(F.col(column) == v, F.lit(i))
    return F.lit(default) if r is None else r.otherwise(F.lit(default))


def sort_by_category(df: DataFrame, column: str, order: Sequence[str]) -> DataFrame:
    """Sorts by a given value list, unlisted values last."""
    return df.orderBy(category_rank(column, order), F.col(column))


def top_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """First n rows in an order (planned as a single TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)
