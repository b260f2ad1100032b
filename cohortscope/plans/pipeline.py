"""Build entry points: rebuild every model in dependency order, with tests.

Staging models are published as views over the raw tables. To avoid
re-reading the raw tables once per downstream model, the staged students
are cut from their lineage once (stored in the workspace) and the
intermediate table and the marts are built from that copy. Each table
is written whole to a fresh folder, so a rerun after an interrupted
build gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import cut_lineage, materialize
from . import models as M
from .quality import RESULT_SCHEMA, intermediate_suite, mart_suite, run_checks, staging_suite

@dataclass
class Build:
    """Published models of one build, by name."""
    tables: dict[str, DataFrame]

    def counts(self) -> DataFrame:
        spark = next(iter(self.tables.values())).sparkSession
        rows = [(name, df.count()) for name, df in self.tables.items()]
        return spark.createDataFrame(rows, "model string, row_count bigint")


def build_staging(raw_students: DataFrame, raw_census: DataFrame) -> dict[str, DataFrame]:
    return {"stg_etudiants": materialize(M.stg_etudiants(raw_students), "stg_etudiants", "view"),
            "stg_insee_population": materialize(M.stg_insee_population(raw_census),
                                                "stg_insee_population", "view")}


def build_intermediate(students: DataFrame, cells: DataFrame) -> dict[str, DataFrame]:
    return {"int_etudiants_insee_joined": M.publish_int_etudiants_insee_joined(students, cells)}


def build_marts(students: DataFrame, cells: DataFrame) -> dict[str, DataFrame]:
    """Publishes the four marts. The profile mart and the export share one count of the learners."""
    counts = cut_lineage(M.export_counts(students), "export_counts_snapshot")
    return {
        "fct_profil_sociodem": materialize(M.profiles_from_counts(counts), "fct_profil_sociodem"),
        "fct_insee_par_region_age": materialize(M.fct_insee_par_region_age(cells),
                                                "fct_insee_par_region_age"),
        "fct_summary_analysis": materialize(M.fct_summary_analysis(students, cells),
                                            "fct_summary_analysis"),
        "fct_export_unifie": materialize(M.export_from_counts(counts, cells), "fct_export_unifie"),
    }


def _inputs(staging: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    students = cut_lineage(staging["stg_etudiants"], "stg_etudiants_snapshot")
    cells = cut_lineage(M.census_cells(staging["stg_insee_population"]), "census_cells_snapshot")
    return students, cells


def build_all_models(raw_students: DataFrame, raw_census: DataFrame) -> Build:
    """Rebuilds the seven models in dependency order and returns them."""
    staging = build_staging(raw_students, raw_census)
    students, cells = _inputs(staging)
    tables = dict(staging)
    tables.update(build_intermediate(students, cells))
    tables.update(build_marts(students, cells))
    return Build(tables)


def _union(parts: list[DataFrame], spark: SparkSession) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_and_test_layers(raw_students: DataFrame, raw_census: DataFrame, suites=None
                          ) -> tuple[DataFrame, dict[str, DataFrame], bool]:
    """Builds each layer, tests it, and stops on the first failing layer.

    Returns (results of the tests that ran, persisted as the table
    `test_results`; the models built; whether every test passed). Tests of
    skipped layers are absent from the results. `suites` replaces the
    declared (staging, intermediate, mart) suites.
    """
    staging_tests, intermediate_tests, mart_tests = suites or (
        staging_suite(), intermediate_suite(), mart_suite())
    spark = raw_students.sparkSession
    results: list[DataFrame] = []
    tables: dict[str, DataFrame] = {}

    def tested(models: dict[str, DataFrame], suite) -> bool:
        tables.update(models)
        r = cut_lineage(run_checks(models, suite), "layer_test_results")
        results.append(r)
        return r.where(F.col("status") == "fail").isEmpty()

    ok = False
    # The views stay lazy; tests and later layers read one stored copy of their rows.
    views = build_staging(raw_students, raw_census)
    staging = {name: cut_lineage(view, f"{name}_snapshot") for name, view in views.items()}
    if tested(staging, staging_tests):
        students = staging["stg_etudiants"]
        cells = cut_lineage(M.census_cells(staging["stg_insee_population"]), "census_cells_snapshot")
        if tested(build_intermediate(students, cells), intermediate_tests):
            ok = tested(build_marts(students, cells), mart_tests)
    return materialize(_union(results, spark), "test_results"), tables, ok


def build_and_test(raw_students: DataFrame, raw_census: DataFrame) -> DataFrame:
    """Results of the layered build-and-test run (see build_and_test_layers)."""
    return build_and_test_layers(raw_students, raw_census)[0]


def test_staging_models(raw_students: DataFrame, raw_census: DataFrame) -> DataFrame:
    """The 19 staging tests over freshly staged models, the students stored once for all their tests."""
    return run_checks({"stg_etudiants": cut_lineage(M.stg_etudiants(raw_students), "stg_etudiants_snapshot"),
                       "stg_insee_population": M.stg_insee_population(raw_census)},
                      staging_suite())


def model_frames(raw_students: DataFrame, raw_census: DataFrame) -> dict[str, DataFrame]:
    """The seven models by name, unpublished.

    They share one stored copy of the staged students and of the census
    cells instead of each re-reading the raw tables.
    """
    students = cut_lineage(M.stg_etudiants(raw_students), "stg_etudiants_snapshot")
    census = M.stg_insee_population(raw_census)
    cells = cut_lineage(M.census_cells(census), "census_cells_snapshot")
    return {"stg_etudiants": students,
            "stg_insee_population": census,
            "int_etudiants_insee_joined": M.int_etudiants_insee_joined(students, cells),
            "fct_profil_sociodem": M.fct_profil_sociodem(students),
            "fct_insee_par_region_age": M.fct_insee_par_region_age(cells),
            "fct_summary_analysis": M.fct_summary_analysis(students, cells),
            "fct_export_unifie": M.fct_export_unifie(students, cells)}


def test_mart_models(raw_students: DataFrame, raw_census: DataFrame) -> DataFrame:
    """The 27 tests of the intermediate table and the four marts."""
    return run_checks(model_frames(raw_students, raw_census), intermediate_suite() + mart_suite())
