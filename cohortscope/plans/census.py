"""Repair of the loaded census from its own sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import domains as D

PREFIXES = ("ensemble", "hommes", "femmes")
SUFFIXES = (*D.CENSUS_BAND_SUFFIXES, "total")


def _not_negative(value: Column) -> Column:
    return F.when(value >= 0, value)


def _from_genders(figures: Column) -> Column:
    """Fills what ensemble = hommes + femmes determines, for every band and the total."""
    everyone, men, women = (figures[p] for p in PREFIXES)

    def each(fill) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(len(SUFFIXES) - 1)), fill)

    return F.struct(
        each(lambda i: F.coalesce(everyone[i], _not_negative(men[i] + women[i]))).alias(PREFIXES[0]),
        each(lambda i: F.coalesce(men[i], _not_negative(everyone[i] - women[i]))).alias(PREFIXES[1]),
        each(lambda i: F.coalesce(women[i], _not_negative(everyone[i] - men[i]))).alias(PREFIXES[2]))


def _from_bands(figures: Column) -> Column:
    """Fills what total = sum of the bands determines, for everyone, men and women."""
    last = len(SUFFIXES) - 1

    def filled(row: Column) -> Column:
        one_missing = F.size(F.filter(row, lambda x: x.isNull())) == 1
        bands = F.aggregate(F.slice(row, 1, last), F.lit(0).cast("bigint"),
                            lambda total, x: total + F.coalesce(x, F.lit(0)))
        missing = F.when(one_missing, _not_negative(F.when(row[last].isNull(), bands).otherwise(row[last] - bands)))
        return F.transform(row, lambda x: F.coalesce(x, missing))

    return F.struct(*(filled(figures[p]).alias(p) for p in PREFIXES))


def repair_census(census: DataFrame) -> DataFrame:
    """Fills missing figures that the row's other figures determine, then keeps equal rows once.

    The two sums are applied in turn until neither fills anything. Each turn
    that changes a row fills at least one of its figures, so as many turns
    as there are figures always suffice. Figures that are present stay, and
    a figure that would be negative stays missing.
    """
    rows = F.struct(*(F.array(*(F.col(f"{p}_{s}").cast("bigint") for s in SUFFIXES)).alias(p) for p in PREFIXES))
    turns = F.sequence(F.lit(1), F.lit(len(PREFIXES) * len(SUFFIXES)))
    with_sums = F.aggregate(turns, rows, lambda figures, _: _from_bands(_from_genders(figures)))
    incomplete = F.greatest(*(F.col(f"{p}_{s}").isNull() for p in PREFIXES for s in SUFFIXES))
    repaired = census.withColumn("figures", F.when(incomplete, with_sums).otherwise(rows))
    places = {f"{p}_{s}": F.col("figures")[p][i] for p in PREFIXES for i, s in enumerate(SUFFIXES)}
    return repaired.select(*(places[c].alias(c) if c in places else F.col(c) for c in census.columns)).distinct()
