"""Raking, imputation, forecast and approximate counts, checked by their laws."""

import pytest
from pyspark.sql import functions as F

from cohortscope import catalog as C
from cohortscope.plans import analytics as A
from cohortscope.plans import models as M


@pytest.fixture(scope="module")
def staged(spark, sf01):
    return M.stg_etudiants(C.raw_students(spark, sf01)).persist()


def test_raking_laws(spark, sf01, staged):
    w = A.raking_weights(staged, C.cells(spark, sf01)).persist()
    assert w.where("weight <= 0").count() == 0
    per_year = w.groupBy("year").agg(F.sum("weighted").alias("w"), F.sum("nb_etudiants").alias("n"))
    for r in per_year.collect():
        assert r.w == pytest.approx(r.n, rel=1e-9)
    totals = w.groupBy("year").agg(F.sum("nb_etudiants").alias("N"), F.sum("population_insee").alias("P"))
    bg = (w.groupBy("year", "age_band", "gender")
          .agg(F.sum("weighted").alias("w"), F.sum("population_insee").alias("p"))
          .join(totals, "year"))
    for r in bg.collect():
        assert r.w == pytest.approx(r.N * r.p / r.P, rel=1e-6)


def test_rake_year_matches_margins_on_made_up_cells():
    import pandas as pd
    pdf = pd.DataFrame({"year": [2024] * 4, "region": ["a", "a", "b", "b"],
                        "age_band": ["20-39 ans", "40-59 ans"] * 2, "gender": ["F"] * 4,
                        "nb_etudiants": [10, 30, 20, 40], "population_insee": [100, 100, 300, 500]})
    out = A.rake_year(pdf)
    assert out["weighted"].sum() == pytest.approx(100)
    assert out.groupby("age_band")["weighted"].sum().to_dict() == pytest.approx(
        {"20-39 ans": 100 * 400 / 1000, "40-59 ans": 100 * 600 / 1000})


def test_imputation_beats_or_equals_the_baseline(staged):
    model = A.fit_gender_imputation(staged)
    assert model.heldout_logloss <= model.baseline_logloss + 1e-12
    imputed = A.gender_imputation(staged, model).persist()
    unknown = staged.where(F.col("gender") == "Non renseigné").count()
    assert imputed.count() == unknown
    assert imputed.where("p_female < 0 or p_female > 1 or p_female is null").count() == 0
    per_features = imputed.groupBy(*A.FEATURES).agg(F.countDistinct("p_female").alias("k"))
    assert per_features.where("k > 1").count() == 0
    share = A.women_share_with_imputed_gender(staged, imputed)
    total = F.col("n_f") + F.col("n_m") + F.col("n_unknown")
    bad = share.where((F.col("share_f_imputed") < F.col("n_f") / total - 1e-12)
                      | (F.col("share_f_imputed") > (F.col("n_f") + F.col("n_unknown")) / total + 1e-12))
    assert bad.count() == 0


def test_forecast_laws(spark):
    # Made-up learner series: a constant region, a one-year spike and an empty year.
    rows = ([("U-%d" % i, "Data", "20-24 ans", "F", "flat", y) for y in (2022, 2023, 2024, 2025)
             for i in range(10)]
            + [("U-%d" % i, "Data", "20-24 ans", "F", "spike", 2023) for i in range(7)]
            + [("U-%d" % i, "Data", "20-24 ans", "F", "gap", y) for y in (2022, 2025) for i in range(3)])
    staged = spark.createDataFrame(rows, "user_id string, path_category_name string, age_group string, "
                                         "gender string, region string, year_path_started int")
    got = {r.region: r for r in A.enrolment_forecast(staged).collect()}
    assert got["flat"].forecast_2026 == pytest.approx(10, rel=0.01)
    assert 0 <= got["spike"].forecast_2026 <= 7 and got["spike"].last_actual == 0
    assert got["gap"].last_actual == 3 and got["gap"].forecast_2026 >= 0
    assert A.forecast_backtest(staged).first().n_regions == 3


def test_approximate_counts_stay_within_bound(spark, sf01, staged):
    approx = C.approx_profile_counts(spark, sf01)
    exact = M.fct_profil_sociodem(staged)
    j = exact.join(approx, M.PROFILE_GRAIN, "full")
    assert j.where("nb_etudiants is null or nb_etudiants_approx is null").count() == 0
    assert j.where("abs(nb_etudiants_approx - nb_etudiants) > 0.08 * nb_etudiants").count() == 0
