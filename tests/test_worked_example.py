"""The ten-row worked example: every quirk of the models on rows built here.

All rows are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from cohortscope.plans import models as M

RAW_SCHEMA = ("user_id string, path_category_name string, age_group string, gender string, "
              "region string, year_path_started string")
STUDENTS = [
    ("u1", "Data", "20-24 ans", "F", "Ile-de-France", "2022"),
    (" u1 ", "Data", "20-24 ans", "femme", "Île-de-France", "2022"),
    ("u2", "Data", "30 à 34 ans", "F", "Île-de-France", "2022"),
    ("u3", "Data", "20-24 ans", "H", "Île-de-France", "2022"),
    ("u4", "Data", "20-24 ans", None, "Île-de-France", "2022"),
    ("u5", "Data", "60-64 ans", "M", "Mayotte", "2022"),
    ("u6", "Web", "20-24 ans", "F", "Bretagne", "2022"),
    ("u7", "Data", "25 à 29 ans", "F", "Bretagne", "2022"),
    ("u8", "Data", "20-24 ans", "F", "Bretagne", "n/a"),
    (None, "Data", "20-24 ans", "F", "Bretagne", "2022"),
]


def census_row(dept, code, name, drom, hommes, femmes):
    ens = [h + f for h, f in zip(hommes, femmes)]
    return (2022, dept, dept, *ens, sum(ens), *hommes, sum(hommes), *femmes, sum(femmes), code, name,
            drom, "DROM" if drom else None)


CENSUS_SCHEMA = ", ".join(
    ["year int", "department_code string", "department_name string"]
    + [f"{p}_{s} bigint" for p in ("ensemble", "hommes", "femmes")
       for s in ("0_19", "20_39", "40_59", "60_74", "75_plus", "total")]
    + ["region_code string", "region_name string", "is_drom int", "drom_group string"])


@pytest.fixture(scope="module")
def example(spark):
    raw = spark.createDataFrame(STUDENTS, RAW_SCHEMA)
    census = spark.createDataFrame([
        census_row("75", "11", "Ile-de-France", 0, [10, 40, 30, 15, 5], [20, 60, 40, 20, 10]),
        census_row("976", "06", "Mayotte", 1, [1, 2, 3, 4, 5], [5, 6, 7, 8, 9]),
    ], CENSUS_SCHEMA)
    students = M.stg_etudiants(raw).persist()
    cells = M.census_cells(M.stg_insee_population(census)).persist()
    return raw, census, students, cells


def test_row_counts(example):
    raw, census, students, cells = example
    assert students.count() == 5
    assert M.stg_insee_population(census).count() == 30
    assert cells.count() == 24
    assert M.fct_profil_sociodem(students).count() == 5
    joined = M.int_etudiants_insee_joined(students, cells)
    counts = {r["match_status"]: r["count"] for r in joined.groupBy("match_status").count().collect()}
    assert counts == {"matched": 3, "etudiants_only": 2, "insee_only": 22}


def test_staging_outcomes(example):
    _, _, students, _ = example
    rows = {(r.user_id, r.age_group, r.gender, r.region) for r in students.collect()}
    assert rows == {("u1", "20-24 ans", "F", "Île-de-France"), ("u2", "30-34 ans", "F", "Île-de-France"),
                    ("u3", "20-24 ans", "M", "Île-de-France"),
                    ("u4", "20-24 ans", "Non renseigné", "Île-de-France"),
                    ("u5", "60 ans ou plus", "M", "Mayotte")}


def test_summary_mart(example):
    _, _, students, cells = example
    got = {(r.region, r.gender): r for r in M.fct_summary_analysis(students, cells).collect()}
    assert set(got) == {("DROM", "F"), ("DROM", "M"), ("Mayotte", "M"), ("Île-de-France", "F"),
                        ("Île-de-France", "M")}
    assert got[("DROM", "F")].join_scope == "insee_only"
    assert got[("DROM", "F")].population_insee == 35 and got[("DROM", "F")].part_etudiants is None
    assert got[("DROM", "F")].part_insee == pytest.approx(0.7)
    assert got[("Mayotte", "M")].join_scope == "etudiants_only"
    assert got[("Mayotte", "M")].part_insee is None and got[("Mayotte", "M")].ecart_points is None
    f = got[("Île-de-France", "F")]
    assert (f.nb_etudiants, f.population_insee) == (2, 150)
    assert f.ecart_points == pytest.approx(100 * (2 / 3 - 0.6))
    assert got[("Île-de-France", "M")].ecart_points == pytest.approx(100 * (1 / 3 - 0.4))


def test_flagship_export(example):
    _, _, students, cells = example
    got = {(r.region, r.age_group, r.gender): r for r in M.fct_export_unifie(students, cells).collect()}
    assert len(got) == 4
    may = got[("Mayotte", "60 ans ou plus", "M")]
    assert (may.nb_etudiants, may.nb_inscrits_tous_genres, may.population_insee) == (1, 1, None)
    assert (may.pct_femmes_etu, may.pct_femmes_insee, may.part_oc) == (0.0, None, 1.0)
    f = got[("Île-de-France", "20-24 ans", "F")]
    assert (f.nb_inscrits_tous_genres, f.population_insee, f.total_etu_region,
            f.total_insee_region) == (3, 60, 3, 160)
    assert (f.pct_femmes_etu, f.pct_femmes_insee, f.gap_femmes_pct) == (66.67, 75.0, -8.33)
    assert (f.part_oc, f.part_insee, f.ecart_representation) == (1.0, 0.375, 62.5)
    assert got[("Île-de-France", "20-24 ans", "M")].ecart_representation == 75.0
    late = got[("Île-de-France", "30-34 ans", "F")]
    assert (late.part_oc, late.part_insee, late.ecart_representation) == (0.333333, 0.375, -4.17)


def assert_rows(df, *expected):
    """The frame holds exactly these rows, in any order and with floats to six places."""
    def rounded(rows):
        return sorted((tuple(round(v, 6) + 0.0 if isinstance(v, float) else v for v in r) for r in rows), key=repr)

    assert rounded(df.collect()) == rounded(expected)


IDF = "Île-de-France"
GAP = 100 * (2 / 3 - 0.6)  # women of Île-de-France: 2 of 3 learners, 150 of 250 inhabitants


def test_full_join_rewrite_equals_full_outer_join(example):
    _, _, students, cells = example
    s = M.with_band(students)
    c = cells.select(F.col("year"), F.col("region").alias("insee_region"),
                     F.col("age_group_insee").alias("insee_age_group"),
                     F.col("gender").alias("insee_gender"), "population_insee", "nb_departments")
    full = s.join(c, (s.year_path_started == c.year) & (s.region == c.insee_region)
                  & (s.gender == c.insee_gender) & (s.age_group_insee == c.insee_age_group), "full")
    rewrite = M.int_etudiants_insee_joined(students, cells).drop("match_status")
    assert sorted(map(tuple, full.select(*rewrite.columns).collect()), key=str) == \
        sorted(map(tuple, rewrite.collect()), key=str)
