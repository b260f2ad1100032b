"""Reshaping: wide to long, long to wide, and stacking unlike tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_measures(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                     name_col: str = "measure", value_col: str = "value") -> DataFrame:
    """Wide measures to long rows in one scan (a single Expand node).

    NULL cells are kept; filter afterwards if they are not wanted.
    """
    return df.unpivot(list(ids), list(columns), name_col, value_col)


def pivot_measure(df: DataFrame, index: Sequence[str], column: str, value: str,
                  values: Sequence | None = None) -> DataFrame:
    """Long to wide, summing duplicates; an absent cell is NULL.

    Pass `values` to skip the extra job Spark runs to find the distinct
    pivot values.
    """
    g = df.groupBy(*index)
    p = g.pivot(column, list(values)) if values is not None else g.pivot(column)
    return p.agg(F.sum(value))


def stack_metrics(blocks: Sequence[tuple[DataFrame, Mapping[str, Column | str | None]]],
                  schema: Mapping[str, str]) -> DataFrame:
    """Projects unlike tables onto one long schema and appends them.

    Each block is (frame, {output column: expression, literal or None});
    columns a block does not name are typed NULLs. Empty frames add nothing.
    """
    out = None
    for frame, exprs in blocks:
        cols = []
        for name, dtype in schema.items():
            e = exprs.get(name)
            if e is None:
                cols.append(F.lit(None).cast(dtype).alias(name))
            elif isinstance(e, Column):
                cols.append(e.cast(dtype).alias(name))
            else:
                cols.append(F.lit(e).cast(dtype).alias(name))
        part = frame.select(*cols)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("stack_metrics needs at least one block")
    return out
