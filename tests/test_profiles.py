"""Learner profiles, label traces and weights by region and gender, on made-up rows and by their laws."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortscope import catalog as C
from cohortscope.plans import profiles as H
from cohortscope.plans import quality as Q

RAW = ("user_id string, path_category_name string, age_group string, gender string, region string, "
       "year_path_started string, source_file string, loaded_at timestamp_ntz")


def raw(spark, *rows):
    """Made-up enrolments from (user, age group, gender, region, start year, day of loading)."""
    return spark.createDataFrame(
        [(u, "Data", a, g, r, y, "x.csv", datetime(2024, 1, d)) for u, a, g, r, y, d in rows], RAW)


def test_history_is_extended_by_later_loads(spark, tmp_path):
    first = raw(spark, ("a", "20-24 ans", "F", "Corse", "2022", 1), ("b", "20-24 ans", "X", "Corse", "2022", 1))
    later = first.union(raw(
        spark, ("a", "20-24 ans", "F", "Corse", "2022", 9),  # a re-export changes nothing
        ("a", "25-29 ans", "F", "Corse", "2023", 3), ("a", "25-29 ans", "F", "Corse", "2024", 4),
        ("a", "20-24 ans", "F", "Corse", "2025", 5)))
    root = str(tmp_path / "loads")

    def history(rows):
        return sorted((r.user_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.age_group)
                      for r in H.learner_profile_history(rows, root).collect())

    assert history(first) == [("a", 1, None, "20-24 ans"), ("b", 1, None, "20-24 ans")]
    expected = [("a", 1, 3, "20-24 ans"), ("a", 3, 5, "25-29 ans"), ("a", 5, None, "20-24 ans"), ("b", 1, None, "20-24 ans")]
    assert history(later) == expected
    assert history(later) == expected
    assert len(list((tmp_path / "loads").iterdir())) == 2


def test_change_in_womens_share_adds_up(spark, sf01):
    rows = H.women_share_change_explained(C.kept_students(spark, sf01))
    sums = rows.groupBy("year").agg(F.sum(F.col("mix_points") + F.col("within_points")).alias("parts"), F.max("change_points").alias("change"))
    years = sums.collect()
    assert len(years) == 3
    for r in years:
        assert r.parts == pytest.approx(r.change, abs=1e-3)


def test_protected_profiles_hide_small_groups(spark, sf001):
    students = C.kept_students(spark, sf001)
    assert H.protected_profiles(students, k=7).where("nb_etudiants < 7").isEmpty()
    assert [r.level for r in H.protected_profiles(students, k=1).select("level").distinct().collect()] == [1]
    assert H.protected_profiles(students.limit(0)).isEmpty()


def test_label_trace(spark, sf001):
    got = {r.table_name: r for r in C.region_label_trace(spark, sf001, "CORSE").collect()}
    assert len(got) == 11
    assert (got["landing_lines"].status, got["landing_lines"].region_column, got["landing_lines"].labels) == ("no column", None, [])
    assert got["stg_insee_population"].region_column == "region_name_standardized"
    assert got["fct_export_unifie"].labels == ["Corse"] and got["fct_export_unifie"].status == "found"
    assert got["stg_etudiants"].n_rows == C.staged_students(spark, sf001).where("lower(region) LIKE '%corse%'").count()
    empty = Q.region_label_trace({"t": C.raw_geography(spark, sf001).limit(0)}, "x").first()
    assert (empty.status, empty.n_rows) == ("empty", 0)


def test_weights_meet_region_and_gender_together(spark, sf001):
    weights = C.raking_weights_by_region_gender(spark, sf001).toPandas()
    assert (weights["weight"] > 0).all() and len(weights)
    for _, year in weights.groupby("year"):
        total = year["nb_etudiants"].sum()
        assert year["weighted"].sum() == pytest.approx(total)
        bands = year.groupby("age_band")[["weighted", "population_insee"]].sum()
        target = total * bands["population_insee"] / year["population_insee"].sum()
        assert bands["weighted"].to_numpy() == pytest.approx(target.to_numpy())


def test_stray_values_are_counted_once(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), (None, None), ("c", 3)], "x string, y int")
    got = Q.stray_values(rows, [("x", ["a"]), ("y", [1, 2, 3])]).collect()
    assert sorted((r.place, r.value) for r in got) == [(0, "b"), (0, "c")]
