"""Named jobs over a folder of raw Parquet tables.

Every job takes a SparkSession and the folder holding the raw tables
(`etudiants`, `insee_population_enrichi`, `geo_ref_department_region`,
`landing_lines`, each as `<name>.parquet`) and returns a DataFrame.
Jobs that publish a model, a report file or a table do so as part of the
call, into the session's workspace (see `sources.tables.workspace`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import enrich_geography
from .operators import slice_report as _slice
from . import domains as D
from .plans import analytics as A
from .plans import learners as W
from .plans import loads as L
from .plans import models as M
from .plans import pipeline as P
from .plans import profiles as H
from .plans import quality as Q
from .plans import reports as R
from .plans.census import repair_census as _repaired
from .sources.csv_io import export_csv_if_not_empty, write_csv, write_parquet
from .sources.landing import inventory, missing_deliveries
from .sources.releases import publish_release, release_manifests, row_changes
from .sources.tables import cut_lineage, materialize, new_run_id, output_path, scan_table
from .streaming import students as S


def raw_students(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "etudiants")


def raw_census(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "insee_population_enrichi")


def raw_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "geo_ref_department_region")


def landing(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "landing_lines")


def staged_students(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.stg_etudiants(raw_students(spark, base_dir))


def kept_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student rows that staging keeps, repeats included.

    Distinct counts give the same over these as over the staged rows, and
    spare the shuffle that removes the repeats."""
    return M.kept_student_rows(raw_students(spark, base_dir)).select(*M.STUDENT_COLUMNS)


def staged_census(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.stg_insee_population(raw_census(spark, base_dir))


def cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.census_cells(staged_census(spark, base_dir))


# ------------------------------------------------------------------ models

def build_stg_etudiants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged students, published as the view `stg_etudiants`."""
    return materialize(staged_students(spark, base_dir), "stg_etudiants", "view")


def build_stg_insee_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census in long form, published as the view `stg_insee_population`."""
    return materialize(staged_census(spark, base_dir), "stg_insee_population", "view")


def build_census_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census cells per (year, region, band, gender)."""
    return cells(spark, base_dir)


def build_int_etudiants_insee_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-level student/census join, written as the table `int_etudiants_insee_joined`."""
    return M.publish_int_etudiants_insee_joined(staged_students(spark, base_dir), cells(spark, base_dir))


def profile_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.fct_profil_sociodem(kept_students(spark, base_dir))


def census_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.fct_insee_par_region_age(cells(spark, base_dir))


def summary_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.fct_summary_analysis(kept_students(spark, base_dir), cells(spark, base_dir))


def export_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.fct_export_unifie(kept_students(spark, base_dir), cells(spark, base_dir))


def build_fct_profil_sociodem(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile mart, written as the table `fct_profil_sociodem`."""
    return materialize(profile_mart(spark, base_dir), "fct_profil_sociodem").orderBy(*M.profile_order())


def build_fct_insee_par_region_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census mart, written as the table `fct_insee_par_region_age`."""
    return materialize(census_mart(spark, base_dir), "fct_insee_par_region_age").orderBy(*M.cell_order())


def build_fct_summary_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary mart, written as the table `fct_summary_analysis`."""
    return materialize(summary_mart(spark, base_dir), "fct_summary_analysis").orderBy(*M.summary_order())


def build_fct_export_unifie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship export mart, written as the table `fct_export_unifie`."""
    return materialize(export_mart(spark, base_dir), "fct_export_unifie").orderBy(*M.export_order())


# ----------------------------------------------------------------- reports



def publish_csv(df: DataFrame, file_name: str, bom: bool = True, french: bool = False,
                limit: int | None = None) -> str:
    """Writes a report as one CSV file under `<workspace>/reports/<run>/<file_name>`."""
    spark = df.sparkSession
    path = output_path(spark, "reports", new_run_id(), file_name)
    if french:
        write_csv(df, path, sep=";", bom=True, decimal_comma=True, limit=limit)
    else:
        write_csv(df, path, bom=bom, limit=limit)
    return path


def stored_rows(df: DataFrame, name: str, in_order: bool = True) -> DataFrame:
    """Computes `df` once, into the workspace, and returns the rows read back.

    Files, unlike a cache, are not reused when the same report is asked for
    again after its raw tables have changed. in_order keeps the frame's
    order through one file, which suits report tables."""
    spark = df.sparkSession
    path = output_path(spark, "reports", new_run_id(), f"{name}.parquet")
    write_parquet(df.coalesce(1) if in_order else df, path)
    return spark.read.schema(df.schema).parquet(path)


def _report(df: DataFrame, file_name: str) -> DataFrame:
    """Computes a small report once, writes its CSV file and returns its rows."""
    df = stored_rows(df, file_name.removesuffix(".csv"))
    publish_csv(df, file_name)
    return df


def comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.comparaison_genre(profile_mart(spark, base_dir), census_mart(spark, base_dir))


def comparaison_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender comparison by year and region, written as CSV and Parquet."""
    return _report(comparison(spark, base_dir), "comparaison_genre_etudiants_insee.csv")


def comparison_merge_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.comparison_merge_counts(comparison(spark, base_dir))


def trend_etu_year_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(R.trend_etu_year_total(profile_mart(spark, base_dir)), "pbi_trend_etu_year_total.csv")


def trend_etu_year_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.trend_etu_year_gender(profile_mart(spark, base_dir))


def trend_etu_year_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.trend_etu_year_region(profile_mart(spark, base_dir))


def trend_gender_year_pct(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(R.trend_gender_year_pct(profile_mart(spark, base_dir)),
                   "pbi_trend_gender_year_pct.csv")


def trend_etu_age_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(R.trend_etu_age_year(profile_mart(spark, base_dir)), "pbi_trend_etu_age_year.csv")


def trend_insee_year_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(R.trend_insee_year_gender(census_mart(spark, base_dir)),
                   "pbi_trend_insee_year_gender.csv")


def trend_summary_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.trend_summary_year(summary_mart(spark, base_dir))


def repartition_genre_oc(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(R.repartition_genre_oc(profile_mart(spark, base_dir)), "pbi_repartition_genre_oc.csv")


def repartition_genre_oc_all(spark: SparkSession, base_dir: str) -> DataFrame:
    df = stored_rows(R.repartition_genre_oc_all(profile_mart(spark, base_dir)), "repartition_genre_oc_all")
    publish_csv(df.select("gender", "nb_etudiants"), "pbi_repartition_genre_oc_all.csv")
    return df


def repartition_age_oc(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(R.repartition_age_oc(profile_mart(spark, base_dir)), "pbi_repartition_age_oc.csv")


def repartition_region_oc(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(R.repartition_region_oc(profile_mart(spark, base_dir)),
                   "pbi_repartition_region_oc.csv")


def gender_oc_global(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.gender_oc_global(profile_mart(spark, base_dir))


def women_oc_vs_insee(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(R.women_oc_vs_insee(profile_mart(spark, base_dir), census_mart(spark, base_dir)),
                   "pbi_women_oc_vs_insee.csv")


def gender_pop_active_cmp(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(R.gender_pop_active_cmp(profile_mart(spark, base_dir), census_mart(spark, base_dir)),
                   "pbi_gender_pop_active_cmp.csv")


def region_repr(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(R.region_repr(profile_mart(spark, base_dir), census_mart(spark, base_dir)),
                   "pbi_region_repr.csv")


def gap_f_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(R.gap_f_year(comparison(spark, base_dir)), "pbi_gap_f_year.csv")


def gap_abs_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(R.gap_abs_year(comparison(spark, base_dir)), "pbi_gap_abs_year.csv")


def heat_region_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(R.heat_region_gender(comparison(spark, base_dir)), "pbi_heat_region_gender.csv")


def penetration_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.penetration_rate(kept_students(spark, base_dir), cells(spark, base_dir))


def age_representation(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.age_representation(kept_students(spark, base_dir), cells(spark, base_dir))


def representation_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.representation_index(kept_students(spark, base_dir), cells(spark, base_dir))


def women_share_by_region_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.women_share_by_region_year(staged_students(spark, base_dir))


def region_growth_year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.region_growth_year_over_year(kept_students(spark, base_dir))


def repeated_user_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.repeated_user_ids(kept_students(spark, base_dir))


def approx_profile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.approx_profile_counts(kept_students(spark, base_dir))


def coverage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.coverage_summary(profile_mart(spark, base_dir), staged_students(spark, base_dir))


def kpi_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.kpi_labels(R.gender_pop_active_cmp(profile_mart(spark, base_dir),
                                                census_mart(spark, base_dir)))


def region_label_presence(spark: SparkSession, base_dir: str, text: str = "corse") -> DataFrame:
    marts = {"fct_profil_sociodem": profile_mart(spark, base_dir),
             "fct_insee_par_region_age": census_mart(spark, base_dir),
             "fct_summary_analysis": summary_mart(spark, base_dir)}
    return R.region_label_presence(marts, text)


def join_status_coverage(spark: SparkSession, base_dir: str, text: str = "corse") -> DataFrame:
    return R.join_status_coverage(summary_mart(spark, base_dir), text)


def preview_flagship(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten rows of the flagship export in its published order."""
    return R.preview(export_mart(spark, base_dir), M.export_order(), 10)


def slice_report(spark: SparkSession, base_dir: str, year_from: int | None = 2023,
                 year_to: int | None = 2024, years=None, regions=None, genders=("F",),
                 age_groups=None) -> DataFrame:
    """Filtered extract of the flagship export, written as one CSV file."""
    df = _slice(export_mart(spark, base_dir), year_from=year_from, year_to=year_to, years=years,
                regions=regions, genders=list(genders) if genders is not None else None,
                age_groups=age_groups).orderBy(*M.export_order())
    df = stored_rows(df, "slice_fct_export_unifie")
    publish_csv(df, "slice_fct_export_unifie.csv", bom=False)
    return df


def export_unified_csv(spark: SparkSession, base_dir: str, limit: int = 2_000_000) -> DataFrame:
    """Flagship mart as one UTF-8 CSV file with a header, at most `limit` rows,
    in the mart's sort order. Returns the exported rows."""
    mart = materialize(export_mart(spark, base_dir), "fct_export_unifie")
    rows = mart.orderBy(*M.export_order()).limit(limit)
    publish_csv(rows, "fct_export_unifie.csv", bom=False)
    return rows


# ------------------------------------------------------------------ quality

def quality_report_students(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.quality_report(raw_students(spark, base_dir))


def mart_duplicate_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.mart_duplicate_counts([
        ("fct_profil_sociodem", profile_mart(spark, base_dir),
         ["year_path_started", "region", "age_group", "gender"]),
        ("fct_insee_par_region_age", census_mart(spark, base_dir),
         ["year", "region", "age_group", "gender"]),
        ("fct_summary_analysis", summary_mart(spark, base_dir), ["year", "region", "gender"]),
    ])


def student_export_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each student export departs from all exports before it."""
    return Q.student_export_drift(raw_students(spark, base_dir))


def region_label_trace(spark: SparkSession, base_dir: str, text: str = "corse") -> DataFrame:
    """Region labels containing `text` in every raw table and every model."""
    models = P.model_frames(raw_students(spark, base_dir), raw_census(spark, base_dir))
    raw = {"etudiants": raw_students(spark, base_dir), "insee_population_enrichi": raw_census(spark, base_dir),
           "geo_ref_department_region": raw_geography(spark, base_dir), "landing_lines": landing(spark, base_dir)}
    return Q.region_label_trace(raw | models, text)


def rejected_student_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of raw rows staging drops, written as the table `rejected_student_rows`."""
    return materialize(Q.rejected_student_rows(raw_students(spark, base_dir)), "rejected_student_rows")


def raw_label_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.raw_label_mapping(raw_students(spark, base_dir))


def late_arrivals_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.late_arrivals_by_year(raw_students(spark, base_dir))


def census_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per overseas flag of the census table; the overseas listing is
    published as the view `census_overseas_departments`."""
    census = raw_census(spark, base_dir)
    Q.overseas_listing(census).createOrReplaceTempView("census_overseas_departments")
    return Q.load_audit(census)


def geo_duplicate_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department codes occurring more than once; rows missing a key are
    published as the view `geo_missing_keys`."""
    geo = raw_geography(spark, base_dir)
    Q.geo_missing_keys(geo).createOrReplaceTempView("geo_missing_keys")
    return Q.check_unique(geo, ["department_code"])


def enrich_census_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_geography(raw_census(spark, base_dir), raw_geography(spark, base_dir))



# ---------------------------------------------------------------- pipeline

def build_all_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuilds all seven models in dependency order; one row per model with its row count."""
    return P.build_all_models(raw_students(spark, base_dir), raw_census(spark, base_dir)).counts()


def build_and_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds and tests each layer, stopping downstream layers on a failure."""
    return P.build_and_test(raw_students(spark, base_dir), raw_census(spark, base_dir))


def test_staging_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.test_staging_models(raw_students(spark, base_dir), raw_census(spark, base_dir))


def test_mart_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.test_mart_models(raw_students(spark, base_dir), raw_census(spark, base_dir))


# -------------------------------------------------------------- deliveries

def state_root(spark: SparkSession, base_dir: str) -> str:
    """Workspace folder for restartable state derived from one input folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(base_dir)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    key = hashlib.sha1(files.makeQualified(path).toString().encode()).hexdigest()[:12]
    return output_path(spark, "state", key)


def load_geo_reference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient load of the delivered geography file; the audit is published
    as the view `geo_load_audit`."""
    res = L.load_geo_reference(landing(spark, base_dir))
    L.geo_audit(res.rows, res.n_rejected).createOrReplaceTempView("geo_load_audit")
    Q.check_unique(res.rows, ["department_code"]).createOrReplaceTempView("geo_duplicate_codes")
    Q.geo_missing_keys(res.rows).createOrReplaceTempView("geo_missing_keys")
    return res.rows


def load_census_strict(spark: SparkSession, base_dir: str,
                       file_name: str = L.CENSUS_FILE) -> DataFrame:
    """Strict load of one delivered census file. On a bad line nothing is
    written and no rows are returned; the outcome is published as the view
    `census_load_status`, and the audit as `census_load_audit`."""
    res = L.load_census_strict(landing(spark, base_dir), file_name)
    spark.createDataFrame([(res.file_name, res.ok, res.n_lines, res.n_rejected, res.message)],
                          "file_name string, ok boolean, n_lines bigint, n_bad_lines bigint, "
                          "message string").createOrReplaceTempView("census_load_status")
    if not res.ok:
        return spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in L.CENSUS_SCHEMA))
    Q.load_audit(res.rows).createOrReplaceTempView("census_load_audit")
    Q.overseas_listing(res.rows).createOrReplaceTempView("census_overseas_departments")
    return res.rows


def ingest_student_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restartable ingestion of the delivered student exports; quarantined
    lines are published as the view `quarantined_export_lines`."""
    stored, quarantine = L.ingest_student_exports(landing(spark, base_dir), state_root(spark, base_dir))
    quarantine.createOrReplaceTempView("quarantined_export_lines")
    return stored.select("file_name", "line_no", *M.STUDENT_COLUMNS, "encoding")


def inventory_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered files with size, encoding, BOM, line endings and header;
    missing required deliveries are published as the view `missing_deliveries`."""
    inv = inventory(landing(spark, base_dir))
    missing_deliveries(inv).createOrReplaceTempView("missing_deliveries")
    return inv


def merge_new_exports_into_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts the ingested export rows into the staged student table."""
    stored, _ = L.ingest_student_exports(landing(spark, base_dir), state_root(spark, base_dir))
    return L.merge_into_staging(staged_students(spark, base_dir), stored,
                                state_root(spark, base_dir) + "/stg_etudiants_merged")


def rebuilt_from_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads geography and census, ingests exports, rebuilds and tests every
    model; returns the flagship rows in their published order.

    Raises LoadError if the census delivery fails its strict load (nothing
    is rebuilt) or if a test fails (later layers are skipped).
    """
    lines = landing(spark, base_dir)
    # The strict load comes first: if it fails, the old geography stays too.
    census = L.load_census_strict(lines, L.CENSUS_FILE)
    if not census.ok:
        raise L.LoadError(f"{census.file_name}: {census.message}")
    geo = L.load_geo_reference(lines)
    L.geo_audit(geo.rows, geo.n_rejected).createOrReplaceTempView("geo_load_audit")
    stored, quarantine = L.ingest_student_exports(lines, state_root(spark, base_dir))
    quarantine.createOrReplaceTempView("quarantined_export_lines")
    students = raw_students(spark, base_dir).select(*M.STUDENT_COLUMNS).unionByName(
        stored.select(*M.STUDENT_COLUMNS))
    results, tables, ok = P.build_and_test_layers(students, census.rows)
    if not ok:
        raise L.LoadError("data tests failed; later layers and the export were skipped")
    return tables["fct_export_unifie"].orderBy(*M.export_order())


def refresh_from_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery day: rebuilds everything from the deliveries (see
    rebuilt_from_deliveries), exports the flagship CSV and returns its rows."""
    export = rebuilt_from_deliveries(spark, base_dir)
    publish_csv(export, "fct_export_unifie.csv", bom=False)
    return export


FLAGSHIP_RELEASE = "flagship_release"


def publish_flagship_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes the flagship export after a delivery as the next release of
    `flagship_release`; returns what changed, row by row.

    The comparison is with the export over the raw tables before the
    delivery, so publishing the same deliveries again reports the same.
    That export also becomes the first release if there is none. Raises
    LoadError, and publishes nothing, if the census or a data test fails.
    """
    new = rebuilt_from_deliveries(spark, base_dir)
    old = stored_rows(export_mart(spark, base_dir), "fct_export_unifie", in_order=False)
    if not release_manifests(spark, FLAGSHIP_RELEASE):
        publish_release(old.orderBy(*M.export_order()), FLAGSHIP_RELEASE, "fct_export_unifie.csv")
    publish_release(new, FLAGSHIP_RELEASE, "fct_export_unifie.csv")
    return row_changes(old, new, ["year", "region", "age_group", "gender"],
                       ["nb_etudiants", "population_insee", "gap_femmes_pct"])


def review_export_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered student export: malformed, dropped, known and new lines, and regions unheard of."""
    return L.review_export_delivery(landing(spark, base_dir), raw_students(spark, base_dir))


def repair_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """The census with missing figures filled from its sums and repeated rows
    dropped, written as the table `insee_population_repaired`."""
    return materialize(_repaired(raw_census(spark, base_dir)), "insee_population_repaired")


# ---------------------------------------------------------------- learners

def restated_figures_by_closing_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.restated_figures_by_closing_year(raw_students(spark, base_dir))


def recover_gender_from_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.recover_gender_from_history(raw_students(spark, base_dir))


def learner_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.learner_cohort_retention(kept_students(spark, base_dir))


def penetration_by_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.penetration_by_profile(kept_students(spark, base_dir), cells(spark, base_dir))


def representation_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.representation_significance(representation_index(spark, base_dir))


def learner_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every learner's profile over time, published as the table
    `learner_profile_history`; later loads extend it."""
    history = H.learner_profile_history(raw_students(spark, base_dir), state_root(spark, base_dir) + "/first_loads")
    return materialize(history, "learner_profile_history")


def women_share_change_explained(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.women_share_change_explained(kept_students(spark, base_dir))


def publish_protected_profiles(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Learner counts in groups of at least `k` learners, written as `protected_profiles.csv`."""
    rows = H.protected_profiles(kept_students(spark, base_dir), k).orderBy("level", "year", "region", "age_group", "gender")
    return _report(rows, "protected_profiles.csv")


# --------------------------------------------------- indicator tables, bundle

def _report_inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The three analysis marts and the gender comparison, each computed once.

    They are stored, and the report blocks read the stored rows.
    """
    etu = stored_rows(profile_mart(spark, base_dir), "fct_profil_sociodem", in_order=False)
    insee = stored_rows(census_mart(spark, base_dir), "fct_insee_par_region_age", in_order=False)
    summary = stored_rows(summary_mart(spark, base_dir), "fct_summary_analysis", in_order=False)
    comp = stored_rows(R.comparaison_genre(etu, insee), "comparaison_genre")
    return {"etu": etu, "insee": insee, "summary": summary, "comparison": comp}


def _indicators(t: dict[str, DataFrame]) -> DataFrame:
    etu, insee, comp = t["etu"], t["insee"], t["comparison"]
    return R.final_indicators(R.trend_etu_year_total(etu), R.repartition_genre_oc(etu),
                              R.women_oc_vs_insee(etu, insee), R.repartition_age_oc(etu),
                              R.repartition_region_oc(etu), R.heat_region_gender(comp),
                              R.gap_f_year(comp), R.gap_abs_year(comp))


def final_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight indicators in one long table, written as a plain CSV and a
    French-locale CSV (';', decimal comma, BOM)."""
    df = stored_rows(_indicators(_report_inputs(spark, base_dir)), "indicateurs_reproductibles_final")
    publish_csv(df, "indicateurs_reproductibles_final.csv", bom=False)
    publish_csv(df, "indicateurs_reproductibles_final_pbi.csv", french=True)
    return df


def pbi_dashboard_unifie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard table of twelve visual blocks, written as a French-locale CSV."""
    df = R.pbi_dashboard_unifie(profile_mart(spark, base_dir), census_mart(spark, base_dir))
    df = stored_rows(df, "pbi_dashboard_unifie")
    publish_csv(df, "pbi_dashboard_unifie.csv", french=True)
    return df


def notebook_export_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the cleaned marts, the gender comparison (CSV and Parquet) and
    fourteen report files in one run; returns the manifest of written files.
    A source with no rows writes no file."""
    t = _report_inputs(spark, base_dir)
    etu, insee, summary, comp = t["etu"], t["insee"], t["summary"], t["comparison"]
    reports = {
        "etudiants_clean.csv": etu,
        "insee_clean.csv": R.rename_regions(insee),
        "summary_clean.csv": summary,
        "comparaison_genre_etudiants_insee.csv": comp,
        "pbi_trend_etu_year_total.csv": R.trend_etu_year_total(etu),
        "pbi_trend_gender_year_pct.csv": R.trend_gender_year_pct(etu),
        "pbi_women_oc_vs_insee.csv": R.women_oc_vs_insee(etu, insee),
        "pbi_repartition_genre_oc.csv": R.repartition_genre_oc(etu),
        "pbi_repartition_age_oc.csv": R.repartition_age_oc(etu),
        "pbi_trend_etu_age_year.csv": R.trend_etu_age_year(etu),
        "pbi_repartition_region_oc.csv": R.repartition_region_oc(etu),
        "pbi_region_repr.csv": R.region_repr(etu, insee),
        "pbi_gender_pop_active_cmp.csv": R.gender_pop_active_cmp(etu, insee),
        "pbi_trend_insee_year_gender.csv": R.trend_insee_year_gender(insee),
        "pbi_repartition_genre_oc_all.csv": R.repartition_genre_oc_all(etu).select("gender",
                                                                                  "nb_etudiants"),
        "pbi_gap_f_year.csv": R.gap_f_year(comp),
        "pbi_gap_abs_year.csv": R.gap_abs_year(comp),
        "pbi_heat_region_gender.csv": R.heat_region_gender(comp),
    }
    folder = output_path(spark, "bundles", new_run_id())
    manifest = []
    for name, df in reports.items():
        n = export_csv_if_not_empty(df, f"{folder}/{name}")
        if n:
            manifest.append((name, n))
            if name == "comparaison_genre_etudiants_insee.csv":
                write_parquet(df, f"{folder}/comparaison_genre_etudiants_insee.parquet")
                manifest.append(("comparaison_genre_etudiants_insee.parquet", n))
    return spark.createDataFrame(manifest, "file_name string, row_count bigint")


# --------------------------------------------------------------- streaming

def raw_student_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw student table read as a stream.

    The path is written as a glob whose last letter is a one-character
    class, which matches exactly `etudiants.parquet` whether it is one file
    or a folder of files, and lets the file stream source accept it.
    """
    schema = raw_students(spark, base_dir).schema
    return S.student_stream(spark, f"{base_dir.rstrip('/')}/etudiants.parque[t]", schema)


def _stream_root(spark: SparkSession, base_dir: str, name: str) -> str:
    return f"{state_root(spark, base_dir)}/streams/{name}"


def stream_staging_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming staging: each staged grain value appended once."""
    root = _stream_root(spark, base_dir, "staging_append")
    return S.stream_staging_append(raw_student_stream(spark, base_dir), f"{root}/table",
                                   f"{root}/checkpoint")


def stream_profile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuously updated profile mart."""
    root = _stream_root(spark, base_dir, "profile_counts")
    return S.stream_profile_counts(raw_student_stream(spark, base_dir), f"{root}/table",
                                   f"{root}/checkpoint")


def stream_monthly_load_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows loaded per calendar month, and how many staging keeps."""
    root = _stream_root(spark, base_dir, "monthly_load_volume")
    return S.stream_monthly_load_volume(raw_student_stream(spark, base_dir), f"{root}/table",
                                        f"{root}/checkpoint")


def stream_fct_export_unifie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship export kept current while raw rows stream in."""
    root = _stream_root(spark, base_dir, "fct_export_unifie")
    return S.stream_fct_export_unifie(raw_student_stream(spark, base_dir), cells(spark, base_dir),
                                      root, f"{root}/checkpoint").orderBy(*M.export_order())


# -------------------------------------------------------------- statistics

def raking_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post-stratification weights matching census margins, per year."""
    return A.raking_weights(staged_students(spark, base_dir), cells(spark, base_dir))


def raking_weights_by_region_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post-stratification weights matching region and gender together, and age bands, per year."""
    return A.raking_weights_by_region_gender(kept_students(spark, base_dir), cells(spark, base_dir))


def _imputation(spark: SparkSession, base_dir: str):
    staged = cut_lineage(staged_students(spark, base_dir), "stg_etudiants_snapshot")
    model = A.fit_gender_imputation(staged)
    spark.createDataFrame([(model.heldout_logloss, model.baseline_logloss, model.reg_param)],
                          "heldout_logloss double, baseline_logloss double, reg_param double"
                          ).createOrReplaceTempView("gender_imputation_quality")
    return staged, A.gender_imputation(staged, model)


def gender_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted gender for staged rows of unknown gender; the held-out
    log-loss and the baseline's are published as `gender_imputation_quality`."""
    return _imputation(spark, base_dir)[1]


def women_share_with_imputed_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    staged, imputed = _imputation(spark, base_dir)
    return A.women_share_with_imputed_gender(staged, imputed)


def enrolment_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next year's learners per region; the backtest is published as
    `enrolment_forecast_backtest`."""
    staged = staged_students(spark, base_dir)
    A.forecast_backtest(staged).createOrReplaceTempView("enrolment_forecast_backtest")
    return A.enrolment_forecast(staged)


def census_total_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census figures that disagree with the sum of their parts."""
    return Q.census_total_consistency(raw_census(spark, base_dir))


def age_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year × age group matrix of learners (F/M) from the flagship export."""
    return R.age_pivot(export_mart(spark, base_dir))


# ------------------------------------------------------------- row checks

def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw student rows with a NULL in any of the six business columns."""
    return Q.check_not_null(raw_students(spark, base_dir), M.STUDENT_COLUMNS)


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw age-group labels outside the kept groups, with their row counts (NULL passes)."""
    return Q.check_accepted_values(raw_students(spark, base_dir), "age_group", D.STUDENT_AGE_GROUPS)


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw student rows repeated on the six business columns (copies and
    re-exports), with their row counts."""
    return Q.check_unique(raw_students(spark, base_dir), M.STUDENT_COLUMNS)


def check_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship export rows that break its validity rule (gender outside
    F/M, or a NULL year, region, age group, gender or count)."""
    return Q.check_rows(export_mart(spark, base_dir), Q.export_row_violation())


def clean_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The census mart cleaned as the report layer reads it back."""
    return R.clean_mart(census_mart(spark, base_dir), "insee")


def region_alias_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw region labels that staging passes through but that loosely equal a
    census region label: candidates for the region alias table."""
    canon = census_mart(spark, base_dir).select(F.col("region").alias("label"))
    return Q.region_alias_candidates(raw_students(spark, base_dir), canon)


def stream_rejected_student_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of rows staging drops, kept current as raw rows stream in."""
    root = _stream_root(spark, base_dir, "rejected_student_rows")
    return S.stream_rejected_student_rows(raw_student_stream(spark, base_dir), f"{root}/table",
                                          f"{root}/checkpoint")
