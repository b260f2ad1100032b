"""Entry-point jobs against the models they compose."""

from pyspark.sql import functions as F

from cohortscope import catalog as C
from cohortscope.plans import loads as L
from cohortscope.plans import models as M


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_build_all_models_counts(spark, sf001):
    got = {r.model: r.row_count for r in C.build_all_models(spark, sf001).collect()}
    raw, census = C.raw_students(spark, sf001), C.raw_census(spark, sf001)
    students, cells = M.stg_etudiants(raw), M.census_cells(M.stg_insee_population(census))
    assert got == {
        "stg_etudiants": students.count(),
        "stg_insee_population": M.stg_insee_population(census).count(),
        "int_etudiants_insee_joined": M.int_etudiants_insee_joined(students, cells).count(),
        "fct_profil_sociodem": M.fct_profil_sociodem(students).count(),
        "fct_insee_par_region_age": cells.count(),
        "fct_summary_analysis": M.fct_summary_analysis(students, cells).count(),
        "fct_export_unifie": M.fct_export_unifie(students, cells).count(),
    }


def test_refresh_equals_the_flagship_on_combined_inputs(spark, sf001):
    got = C.refresh_from_deliveries(spark, sf001)
    lines = C.landing(spark, sf001)
    census = L.load_census_strict(lines, target="refresh_check_census").rows
    exports, _ = L.parse_student_exports(lines)
    students = (C.raw_students(spark, sf001).select(*M.STUDENT_COLUMNS)
                .unionByName(exports.select(*M.STUDENT_COLUMNS)))
    want = M.fct_export_unifie(M.stg_etudiants(students), M.census_cells(M.stg_insee_population(census)))
    assert rows(got) == rows(want)
    assert got.where(F.col("gender").isin("F", "M")).count() == got.count()
