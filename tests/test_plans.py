"""Physical plans: no Python in the models, one census scan, no shuffle of student rows in the join."""

from cohortscope import catalog as C
from cohortscope.operators.aggregates import spread
from cohortscope.plans import models as M
from cohortscope.plans import quality as Q
from cohortscope.sources.tables import cut_lineage


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_models_run_without_python(spark, sf001):
    for df in (C.export_mart(spark, sf001), C.summary_mart(spark, sf001),
               C.profile_mart(spark, sf001), C.staged_census(spark, sf001)):
        text = plan(df)
        assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_census_staging_scans_the_census_once(spark, sf001):
    text = plan(C.staged_census(spark, sf001))
    assert text.count("insee_population_enrichi") == 1
    assert "Expand" in text


def test_row_level_join_never_sort_merges(spark, sf001):
    df = M.int_etudiants_insee_joined(C.staged_students(spark, sf001), C.cells(spark, sf001))
    text = plan(df)
    assert "SortMergeJoin" not in text
    assert "BroadcastHashJoin" in text


def test_student_scan_reads_only_needed_columns(spark, sf001):
    text = plan(C.profile_mart(spark, sf001))
    assert "loaded_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_flagship_scans_the_students_once(spark, sf001):
    assert plan(C.export_mart(spark, sf001)).count("ReadSchema: struct<user_id") == 1


def test_repeated_ids_are_counted_without_copying_rows(spark, sf001):
    assert "Expand" not in plan(C.repeated_user_ids(spark, sf001))


def test_label_mapping_never_sorts_the_rows(spark, sf001):
    assert "SortAggregate" not in plan(C.raw_label_mapping(spark, sf001))


def test_quality_report_shuffles_rows_before_it_compares_them(spark, sf001):
    scan = plan(Q.quality_report(C.raw_students(spark, sf001))).rsplit("Exchange", 1)[1]
    assert "Aggregate" not in scan


def test_partitions_of_spread_rows_grow_in_number_not_in_size(spark):
    for rows, partitions in ((1_000, 8), (10_000_000, 20), (60_000_000, 120)):
        assert f", {partitions}), REPARTITION_BY_NUM" in plan(spread(spark.range(rows), "id"))


def test_stored_copies_are_read_by_column(spark):
    rows = cut_lineage(spark.range(3).selectExpr("id", "id % 2 AS odd"), "column_test")
    assert "ReadSchema: struct<odd:bigint>" in plan(rows.select("odd"))


def test_profiles_follow_from_the_counts_of_the_export(spark, sf001):
    students = C.kept_students(spark, sf001)
    got, wanted = M.profiles_from_counts(M.export_counts(students)), M.fct_profil_sociodem(students)
    assert got.columns == wanted.columns and sorted(map(str, got.collect())) == sorted(map(str, wanted.collect()))


def test_penetration_counts_learners_without_collecting_them(spark, sf001):
    text = plan(C.penetration_by_profile(spark, sf001))
    assert "ObjectHashAggregate" not in text and "SortAggregate" not in text
