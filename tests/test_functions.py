"""Scalar functions: harmonisation rules, exact rounding and display formats."""

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cohortscope.functions import (format_metric, harmonize_census_region, harmonize_gender,
                                   harmonize_region, normalize_age_group, rounded_gap,
                                   rounded_ratio, try_number)


def one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("raw,expected", [
    ("F", "F"), (" f ", "F"), ("femme", "F"), ("FEMME", "F"), ("H", "M"), ("Homme", "M"),
    (" m", "M"), ("", "Non renseigné"), (None, "Non renseigné"), ("X", "Non renseigné"),
    ("Autre", "Non renseigné"), ("Non renseigné", "Non renseigné")])
def test_harmonize_gender(spark, raw, expected):
    assert one(spark, raw, harmonize_gender) == expected


@pytest.mark.parametrize("raw,expected", [
    ("Guadeloupe", "DROM"), ("La Réunion", "DROM"), ("DOM", "DROM"), ("Mayotte", "Mayotte"),
    ("La Reunion", "La Reunion"), (" Bretagne ", "Bretagne"), ("Ile-de-France", "Île-de-France"),
    ("ile-de-france", "ile-de-france"), ("Centre-Val de Loire", "Centre-Val-de-Loire"),
    ("", None), ("   ", None), (None, None), ("Occitanie ", "Occitanie ")])
def test_harmonize_region(spark, raw, expected):
    assert one(spark, raw, harmonize_region) == expected


@pytest.mark.parametrize("raw,expected", [
    ("30 à 34 ans", "30-34 ans"), ("60-64 ans", "60 ans ou plus"), ("60 ans et plus", "60 ans ou plus"),
    ("25 à 29 ans", "25 à 29 ans"), (" 20-24 ans ", "20-24 ans"), (None, None)])
def test_normalize_age_group(spark, raw, expected):
    assert one(spark, raw, normalize_age_group) == expected


@pytest.mark.parametrize("raw,expected", [
    ("2023", 2023), ("2023.0", 2023), (" 2024", 2024), ("2O24", None), ("2022-09", None),
    ("n/a", None), ("", None), (None, None), ("2022.5", 2023)])
def test_try_number(spark, raw, expected):
    assert one(spark, raw, try_number) == expected


def test_census_region_padding_keeps_centre_apart(spark):
    df = spark.createDataFrame([("Centre-Val de Loire", 0), ("Centre-Val de Loire ", 0),
                                ("Mayotte", 1), ("Grand-Est", 0), ("", 0)], "n string, d int")
    got = [r[0] for r in df.select(harmonize_census_region("n", "d")).collect()]
    assert got == ["Centre-Val-de-Loire", "Centre-Val de Loire", "DROM", "Grand Est", None]


def exact(num, den, digits):
    """num/den rounded half away from zero, computed with Python fractions."""
    if den == 0:
        return None
    frac = Fraction(num, den)
    v = abs(frac) * 10 ** digits
    r = (v.numerator * 2 + v.denominator) // (2 * v.denominator)
    return (-1 if frac < 0 else 1) * r / 10 ** digits


def test_rounded_ratio_matches_exact_fractions(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(-10 ** 6, 10 ** 6), rnd.randint(0, 3000)) for _ in range(3000)]
    rows += [(201, 20000), (-201, 20000), (1, 8), (-1, 8), (0, 7), (5, 0), (None, 3), (3, None)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = df.select("n", "d", rounded_ratio("n", "d", 2, scale=100).alias("r")).collect()
    for r in got:
        if r.n is None or r.d is None or r.d == 0:
            assert r.r is None
        else:
            assert r.r == exact(100 * r.n, r.d, 2), (r.n, r.d, r.r)
    assert exact(100 * 201, 20000, 2) == 1.01


def test_rounded_gap_uses_one_common_denominator(spark):
    rnd = random.Random(9)
    rows = [tuple(rnd.randint(0, 500) for _ in range(4)) for _ in range(2000)]
    rows += [(1, 8, 0, 1), (0, 1, 1, 8), (1, 3, 1, 3)]
    df = spark.createDataFrame(rows, "a bigint, b bigint, c bigint, d bigint")
    got = df.select("a", "b", "c", "d", rounded_gap("a", "b", "c", "d", 2).alias("g")).collect()
    for r in got:
        if r.b == 0 or r.d == 0:
            assert r.g is None
        else:
            assert r.g == exact(100 * (r.a * r.d - r.c * r.b), r.b * r.d, 2)
    assert [x.g for x in got[-3:]] == [12.5, -12.5, 0.0]


def test_format_metric(spark):
    df = spark.createDataFrame([(4646, 0.66666, 1.25), (1234567, 0.5, -0.5), (None, None, None),
                                (0, 0.00049, 0.005)], "n bigint, s double, g double")
    got = df.select(format_metric("n", "count"), format_metric("s", "percent"),
                    format_metric("g", "points")).collect()
    assert tuple(got[0]) == ("4,646", "66.7%", "+1.25 pts")
    assert tuple(got[1]) == ("1,234,567", "50.0%", "-0.50 pts")
    assert tuple(got[2]) == (None, None, None)
    assert tuple(got[3]) == ("0", "0.0%", "+0.01 pts")
    assert Decimal("0.005").quantize(Decimal("0.01"), ROUND_HALF_UP) == Decimal("0.01")
