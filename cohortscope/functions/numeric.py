"""Ratios, exact rounding, gaps, labels and display formats as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col

_EXACT = "decimal(38,0)"


def fill_null(*cols: Column | str, default=None) -> Column:
    """First non-null value, then the default (for example 0 for a missing measure)."""
    parts = [col(c) for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def safe_ratio(num: Column | str, den: Column | str, positive_only: bool = False) -> Column:
    """num / den as a double; NULL when den is 0 or NULL (or, with
    positive_only, not above 0). Never raises under ANSI mode."""
    n, d = col(num).cast("double"), col(den).cast("double")
    if positive_only:
        return F.when(d > 0, n / d)
    return F.try_divide(n, F.nullif(d, F.lit(0.0)))


def _round_exact(n: Column, d: Column, digits: int) -> Column:
    """Rounds the exact fraction n / d half away from zero to `digits` places.

    n and d are integral decimal(38,0) columns. Uses
    sign(n) * ((2|n|·10^k + d) div 2d) / 10^k on exact integers, so no
    binary floating-point value is ever rounded. NULL when d is 0 or NULL.
    """
    sign_d = F.when(d < 0, F.lit(-1)).otherwise(F.lit(1)).cast(_EXACT)
    n = (n * sign_d).cast(_EXACT)
    d = (d * sign_d).cast(_EXACT)
    scaled = (F.abs(n) * F.lit(2 * 10 ** digits).cast(_EXACT) + d).cast(_EXACT)
    two_d = (d * F.lit(2).cast(_EXACT)).cast(_EXACT)
    quotient = ((scaled - F.pmod(scaled, two_d)) / two_d).cast(_EXACT)
    signed = F.when(n < 0, -quotient).otherwise(quotient)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10 ** digits)))


def rounded_ratio(num: Column | str, den: Column | str, digits: int, scale: int = 1) -> Column:
    """scale · num / den rounded half away from zero to `digits` places, from
    the exact fraction of two integer columns; NULL for a 0 or NULL denominator."""
    n = col(num).cast(_EXACT) * F.lit(scale).cast(_EXACT)
    return _round_exact(n.cast(_EXACT), col(den).cast(_EXACT), digits)


def rounded_gap(num_a: Column | str, den_a: Column | str,
                num_b: Column | str, den_b: Column | str,
                digits: int, scale: int = 100) -> Column:
    """scale · (a/b − c/d) over the common denominator b·d, rounded half away
    from zero; NULL if either denominator is 0 or NULL."""
    a, b = col(num_a).cast(_EXACT), col(den_a).cast(_EXACT)
    c, d = col(num_b).cast(_EXACT), col(den_b).cast(_EXACT)
    n = ((a * d).cast(_EXACT) - (c * b).cast(_EXACT)).cast(_EXACT) * F.lit(scale).cast(_EXACT)
    den = (b * d).cast(_EXACT)
    return F.when((b != 0) & (d != 0), _round_exact(n.cast(_EXACT), den, digits))


def gap_points(share_a: Column | str, share_b: Column | str, absolute: bool = False) -> Column:
    """100 · (a − b) in points; NULL if either share is NULL."""
    g = (col(share_a) - col(share_b)) * F.lit(100.0)
    return F.abs(g) if absolute else g


def representation_label(gap: Column | str) -> Column:
    """Positive -> over-represented, negative -> under-represented, zero or
    missing -> neutral."""
    g = col(gap)
    return (F.when(g > 0, F.lit("Sur-representee"))
            .when(g < 0, F.lit("Sous-representee"))
            .otherwise(F.lit("Neutre")))


def round_half_away(c: Column | str, digits: int) -> Column:
    """Rounds a double half away from zero through its decimal value and
    writes negative zero as 0."""
    r = F.round(col(c).cast("decimal(38,18)"), digits).cast("double")
    return r + F.lit(0.0)


def format_metric(c: Column | str, kind: str) -> Column:
    """Display text: 'count' -> '4,646'; 'percent' (a share) -> '66.7%';
    'points' -> '+1.25 pts'. Rounds half away from zero; NULL stays NULL."""
    c = col(c)
    if kind == "count":
        return F.format_number(c.cast("bigint"), 0)
    if kind == "percent":
        v = F.round(c.cast("decimal(38,18)") * 100, 1).cast("decimal(38,1)")
        return F.concat(v.cast("string"), F.lit("%"))
    if kind == "points":
        v = F.round(c.cast("decimal(38,18)"), 2).cast("decimal(38,2)")
        text = v.cast("string")
        signed = F.when(v >= 0, F.concat(F.lit("+"), text)).otherwise(text)
        return F.concat(signed, F.lit(" pts"))
    raise ValueError(f"unknown metric kind {kind!r}")


def chi_square_tail(value: Column | str, dof: Column | str, terms: int = 400) -> Column:
    """Probability that a chi-square variable with `dof` degrees of freedom is at least `value`.

    One minus the lower incomplete gamma function, by its series of positive
    terms, so the error stays near a double's precision. The series covers
    values up to about 500; beyond that the tail is 0 for up to 100 degrees.
    """
    x, half = col(value) / 2, col(dof) / 2
    # log Γ(half + 1), down to Γ(1) = 1 or Γ(1/2) = √π.
    steps = F.sequence(F.lit(1), F.ceil(half).cast("int"))
    whole = F.pmod(col(dof), F.lit(2)) == 0
    log_gamma = F.aggregate(steps, F.when(whole, 0.0).otherwise(math.log(math.pi) / 2),
                            lambda total, i: total + F.log(half - i + 1))
    first = F.exp(half * F.log(x) - x - log_gamma)
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(state: Column, n: Column) -> Column:
        term = state["term"] * x / (half + n)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    below = F.aggregate(F.sequence(F.lit(1), F.lit(terms)), start, add, lambda state: state["total"])
    return (F.when(x <= 0, F.lit(1.0)).when(x > 250, F.lit(0.0))
            .otherwise(F.greatest(F.lit(0.0), F.lit(1.0) - below)))
