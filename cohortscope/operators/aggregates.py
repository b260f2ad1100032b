"""Grouped aggregates: sums, exact distinct counts, counts, means."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: Sequence[str], measure: str, alias: str | None = None,
           zero_if_empty: bool = True) -> DataFrame:
    """Grouped sum, or a grand total with no keys. A group whose values are
    all NULL sums to 0 unless zero_if_empty is False."""
    s = F.sum(measure)
    if zero_if_empty:
        s = F.coalesce(s, F.lit(0))
    return df.groupBy(*keys).agg(s.cast("bigint").alias(alias or measure))


def count_distinct_by(df: DataFrame, keys: Sequence[str], column: str,
                      alias: str = "n_distinct") -> DataFrame:
    """Exact distinct count per group, NULL ignored (never approximate)."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(alias))


def count_by(df: DataFrame, keys: Sequence[str], min_count: int | None = None,
             alias: str = "count") -> DataFrame:
    """Row counts per group (NULL is a group), with an optional HAVING."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))
    return out.where(F.col(alias) >= min_count) if min_count is not None else out


def mean_by(df: DataFrame, keys: Sequence[str], measure: str | Column,
            alias: str = "mean") -> DataFrame:
    """Unweighted mean that skips NULL values."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return df.groupBy(*keys).agg(F.avg(m).alias(alias))


def aggregate_by(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Several named aggregates in one pass."""
    return df.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()])


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """SELECT DISTINCT over the given columns (all if omitted)."""
    return (df.select(*cols) if cols else df).distinct()


def count_where_by(df: DataFrame, keys: Sequence[str], predicate: Column,
                   count_alias: str = "n_rows", match_alias: str = "n_match") -> DataFrame:
    """Rows per group and how many of them satisfy `predicate` (NULL counts as no)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_alias),
                                 F.count_if(F.coalesce(predicate, F.lit(False))).alias(match_alias))


# At a few hundred bytes a row, a task that groups so many rows stays within some hundred MB.
ROWS_PER_PARTITION = 500_000


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Deals the rows out by `cols` over partitions whose size does not grow with the table.

    For a grouping on `cols` (or more) with nearly as many groups as rows:
    groups are then held one partition at a time, never for a whole input
    file, and small partitions are not merged into large ones. The rows are
    counted first. There are at least as many partitions as the session
    shuffles into, and more for a table of many rows.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n, math.ceil(df.count() / ROWS_PER_PARTITION)), *cols)
