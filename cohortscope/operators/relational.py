"""Projections, filters and predicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import contains_ci


def project(df: DataFrame, columns: Sequence[str] | None = None,
            rename: Mapping[str, str] | None = None,
            derive: Mapping[str, Column] | None = None,
            drop: Sequence[str] = ()) -> DataFrame:
    """Selects, renames, derives and drops columns in one projection."""
    out = df.select(*columns) if columns is not None else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if derive:
        out = out.withColumns(dict(derive))
    return out.drop(*drop) if drop else out


def clean_columns(df: DataFrame) -> DataFrame:
    """Strips and upper-cases column names."""
    return df.toDF(*[c.strip().upper() for c in df.columns])


def filter_domain(df: DataFrame, allowed: Mapping[str, Sequence], exclude: bool = False) -> DataFrame:
    """Keeps rows whose columns lie in the given value lists (three-valued
    logic: NULL is never in a list). exclude=True keeps rows outside them."""
    cond = None
    for name, values in allowed.items():
        c = F.col(name).isin(*values)
        cond = c if cond is None else cond & c
    if cond is None:
        return df
    return df.where(~cond) if exclude else df.where(cond)


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows with a NULL in any of the given columns."""
    return df.dropna(subset=list(cols)) if cols else df


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Case-insensitive substring match; NULL does not match."""
    return df.where(contains_ci(column, text))


def standardize_year_column(df: DataFrame,
                            candidate_cols: Sequence[str] = ("YEAR", "YEAR_x", "YEAR_y"),
                            target: str = "YEAR") -> DataFrame:
    """Coalesces the first present year candidates into one integer column
    and drops the suffixed copies. Does nothing if none exists."""
    present = [c for c in candidate_cols if c in df.columns]
    if not present:
        return df
    merged = F.coalesce(*[F.col(c).cast("string").try_cast("double") for c in present])
    out = df.withColumn(target, F.when(~F.isnan(merged), merged).try_cast("int"))
    return out.drop(*[c for c in present if c != target])


def slice_report(df: DataFrame, year_from: int | None = None, year_to: int | None = None,
                 years: Sequence[int] | None = None, regions: Sequence[str] | None = None,
                 genders: Sequence[str] | None = None,
                 age_groups: Sequence[str] | None = None, year_col: str = "year") -> DataFrame:
    """Filters a report by optional year range and value lists.

    An absent parameter filters nothing; an empty list matches nothing;
    list matches are exact and case-sensitive.
    """
    cond = F.lit(True)
    y = F.col(year_col)
    if year_from is not None:
        cond = cond & (y >= year_from)
    if year_to is not None:
        cond = cond & (y <= year_to)
    for name, values in ((year_col, years), ("region", regions), ("gender", genders),
                         ("age_group", age_groups)):
        if values is not None:
            cond = cond & (F.col(name).isin(*values) if len(values) else F.lit(False))
    return df.where(F.coalesce(cond, F.lit(False)))
