"""General operators on small frames built here, checked against plain Python."""

import pytest
from pyspark.sql import functions as F

from cohortscope import operators as O


@pytest.fixture(scope="module")
def frames(spark):
    # Small keyed frames made up for the test, with NULL keys and repeated keys.
    left = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "c", 30), (2, "b", 5)],
                                 "k int, t string, v int")
    right = spark.createDataFrame([(2, "b", 7), (3, "d", 8), (None, "c", 9)], "k int, t string, w int")
    return left, right


def test_outer_merge_indicator_and_null_keys(frames):
    left, right = frames
    got = sorted(((r.k, r.t, r._merge) for r in
                  O.outer_merge(left, right, ["k", "t"], indicator="_merge").collect()), key=str)
    assert got == sorted([(1, "a", "left_only"), (2, "b", "both"), (2, "b", "both"),
                          (None, "c", "left_only"), (None, "c", "right_only"), (3, "d", "right_only")],
                         key=str)
    safe = O.outer_merge(left, right, ["k", "t"], indicator="_merge", null_safe=True)
    assert sorted(r._merge for r in safe.where(F.col("t") == "c").collect()) == ["both"]


def test_reconcile_fills_missing_measures(frames):
    left, right = frames
    got = {(r.k, r.t): (r.v, r.w, r.join_scope) for r in
           O.reconcile(left.where("k = 1 or k = 3"), right, ["k", "t"], ["v", "w"]).collect()}
    assert got[(1, "a")] == (10, 0, "etudiants_only")
    assert got[(3, "d")] == (0, 8, "insee_only")


def test_full_join_with_status_equals_brute_force(spark):
    rows = spark.createDataFrame([(i, i % 4) for i in range(40)] + [(99, None)], "id int, key int")
    cells = spark.createDataFrame([(0, "x"), (1, "y"), (7, "z")], "ckey int, label string")
    got = O.full_join_with_status(rows, cells, ["key"], ["ckey"]).collect()
    status = {}
    for r in got:
        status.setdefault(r.match_status, []).append(r)
    assert len(status["matched"]) == 20 and len(status["etudiants_only"]) == 21
    assert [r.ckey for r in status["insee_only"]] == [7]


def test_sorts_and_top_rows(spark):
    df = spark.createDataFrame([(3, "M"), (None, "F"), (1, "Non renseigne"), (2, "F")], "n int, g string")
    assert [r.n for r in O.sort_by(df, ["n"], False).collect()] == [3, 2, 1, None]
    assert [r.n for r in O.sort_by(df, ["n"], True).collect()] == [1, 2, 3, None]
    assert [r.g for r in O.sort_by_category(df, "g", ["F", "M"]).collect()][-1] == "Non renseigne"
    assert [r.n for r in O.top_rows(df, [F.col("n").desc_nulls_last()], 2).collect()] == [3, 2]


def test_pivot_and_stack(spark):
    df = spark.createDataFrame([(2024, "a", 1), (2024, "a", 2), (2024, "b", 5), (2025, "b", 1)],
                               "y int, c string, v int")
    p = {r.y: r for r in O.pivot_measure(df, ["y"], "c", "v", ["a", "b", "z"]).collect()}
    assert (p[2024].a, p[2024].b, p[2024].z, p[2025].a) == (3, 5, None, None)
    long = O.stack_metrics([(df.where("y = 2024"), {"metric": "m1", "value": F.col("v")}),
                            (df.limit(0), {"metric": "m2", "value": F.col("v")}),
                            (df.where("y = 2025"), {"metric": "m3", "value": F.col("v"), "dim": F.col("c")})],
                           {"metric": "string", "dim": "string", "value": "double"})
    assert sorted(tuple(r) for r in long.collect()) == [
        ("m1", None, 1.0), ("m1", None, 2.0), ("m1", None, 5.0), ("m3", "b", 1.0)]


def test_filters_and_year_standardisation(spark):
    df = spark.createDataFrame([(2022, "F", "a"), (2023, "M", None), (2024, None, "b")],
                               "year int, gender string, region string")
    assert O.filter_domain(df, {"gender": ["F", "M"]}).count() == 2
    assert O.filter_domain(df, {"gender": ["F"]}, exclude=True).count() == 1
    assert O.filter_not_null(df, ["gender", "region"]).count() == 1
    assert O.slice_report(df, year_from=2023, genders=[]).count() == 0
    assert O.slice_report(df, year_from=2023).count() == 2
    merged = spark.createDataFrame([(None, "2023.0"), ("2024", None)], "YEAR_x string, YEAR_y string")
    assert [r.YEAR for r in O.standardize_year_column(merged).collect()] == [2023, 2024]
