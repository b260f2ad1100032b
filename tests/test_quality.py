"""Declared data tests: all pass on built models, and seeded faults are caught."""

from pyspark.sql import functions as F

from cohortscope import catalog as C
from cohortscope.plans import quality as Q


def test_all_46_tests_pass_on_built_models(spark, sf001):
    res = C.build_and_test(spark, sf001)
    assert res.count() == 46
    assert res.where("status <> 'pass'").count() == 0


def test_seeded_faults_are_caught(spark, sf001):
    staged = C.staged_students(spark, sf001)
    one = staged.limit(1)
    faulty = (staged.unionByName(one)
              .unionByName(one.withColumn("gender", F.lit("X")))
              .unionByName(one.withColumn("region", F.lit(None).cast("string"))))
    res = {(r.test, r.column_name): r.failures for r in
           Q.run_checks({"stg_etudiants": faulty}, [t for t in Q.staging_suite()
                                                   if t.model == "stg_etudiants"]).collect()}
    assert res[("unique", "grain")] == 1
    assert res[("accepted_values", "gender")] == 1
    assert res[("not_null", "region")] == 1
    assert res[("not_null", "user_id")] == 0


def test_failing_layer_stops_downstream_layers(spark, sf001):
    from cohortscope.plans import pipeline as P
    raw = C.raw_students(spark, sf001)
    census = C.raw_census(spark, sf001)
    strict = [Q.Test("stg_etudiants", "accepted_values", "year_path_started", (2022,))]
    results, tables, ok = P.build_and_test_layers(
        raw, census, (Q.staging_suite() + strict, Q.intermediate_suite(), Q.mart_suite()))
    assert not ok
    assert {r.model for r in results.collect()} == {"stg_etudiants", "stg_insee_population"}
    assert results.where("status = 'fail'").count() == 1
    assert "fct_export_unifie" not in tables


def test_quality_report_counts_duplicates(spark, sf001):
    raw = C.raw_students(spark, sf001)
    doubled = raw.unionByName(raw.limit(3))
    base = {r.column_name: r for r in Q.quality_report(raw).collect()}
    more = {r.column_name: r for r in Q.quality_report(doubled).collect()}
    assert more["user_id"].duplicate_rows == base["user_id"].duplicate_rows + 3
    assert more["user_id"].n_rows == base["user_id"].n_rows + 3


def test_region_alias_candidates_on_made_up_labels(spark):
    # Learner rows and labels made up for the test.
    raw = spark.createDataFrame(
        [("u1", "Data", "20-24 ans", "F", "ile-de-france", "2024"),
         ("u2", "Data", "20-24 ans", "F", "Occitanie ", "2024"),
         ("u3", "Data", "20-24 ans", "F", "Ile-de-France", "2024"),
         ("u4", "Data", "20-24 ans", "F", "Bretagne", "2024"),
         ("u5", "Data", "20-24 ans", "F", None, "2024")],
        "user_id string, path_category_name string, age_group string, gender string, "
        "region string, year_path_started string")
    canon = spark.createDataFrame([("Île-de-France",), ("Occitanie",), ("Bretagne",)], "label string")
    got = {(r.raw_value, r.canonical, r.n_rows) for r in Q.region_alias_candidates(raw, canon).collect()}
    assert got == {("ile-de-france", "Île-de-France", 1), ("Occitanie ", "Occitanie", 1)}


def test_quality_report_of_students_in_small_partitions(spark, tmp_path):
    """Repeats and NULLs are counted over all partitions, which are not merged into large ones."""
    rows = [("U-1", None), ("U-1", None), ("U-1", "F"), (None, None), (None, None), (None, None)]
    spark.createDataFrame(rows, "user_id string, gender string").write.parquet(f"{tmp_path}/etudiants.parquet")
    report = C.quality_report_students(spark, str(tmp_path))
    assert "REPARTITION_BY_NUM" in report._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.column_name, r.null_count, r.null_pct, r.n_rows, r.duplicate_rows) for r in report.collect()) == [
        ("gender", 5, 83.33, 6, 3), ("user_id", 3, 50.0, 6, 3)]
