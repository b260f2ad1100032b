"""The pipeline models: staging, census cells, the row-level join and the marts.

Each model is a pure function from DataFrames to a DataFrame. Marts read
the staged students and the census cells directly rather than the
row-level join: the cells are unique on the join key, so the join holds
each student row once and each cell at least once, and the marts only
split the two sides apart again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import domains as D
from ..functions import (age_band, harmonize_census_region, harmonize_gender,
                         harmonize_region, normalize_age_group, relabel,
                         rounded_gap, rounded_ratio, safe_ratio, trim_text, try_number)
from ..operators.ordering import category_rank
from ..operators.reshape import unpivot_measures
from ..sources.tables import bounded_broadcast

STUDENT_COLUMNS = ["user_id", "path_category_name", "age_group", "gender", "region",
                   "year_path_started"]
PROFILE_GRAIN = ["year_path_started", "region", "age_group", "gender", "path_category_name"]

# Reasons a raw student row is dropped, in the order they are tested.
REJECT_REASONS = ("user_id", "path", "age_group", "region", "year")


# ---------------------------------------------------------------- students

def harmonize_students(raw: DataFrame) -> DataFrame:
    """Adds the harmonised six business columns (prefixed `h_`) to raw rows.

    Raw columns stay untouched so callers can keep or drop them.
    """
    return raw.withColumns({
        "h_user_id": trim_text("user_id"),
        "h_path_category_name": trim_text("path_category_name"),
        "h_age_group": normalize_age_group("age_group"),
        "h_gender": harmonize_gender("gender"),
        "h_region": harmonize_region("region"),
        "h_year_path_started": try_number("year_path_started").try_cast("int"),
    })


def student_reject_reason(years=D.YEARS, paths=D.KEPT_PATHS,
                          age_groups=D.STUDENT_AGE_GROUPS) -> Column:
    """First keep rule a harmonised row breaks, or NULL if staging keeps it."""
    year = F.col("h_year_path_started")
    return (F.when(F.col("h_user_id").isNull(), F.lit("user_id"))
            .when(~F.coalesce(F.col("h_path_category_name").isin(*paths), F.lit(False)),
                  F.lit("path"))
            .when(~F.coalesce(F.col("h_age_group").isin(*age_groups), F.lit(False)),
                  F.lit("age_group"))
            .when(F.col("h_region").isNull(), F.lit("region"))
            .when(~F.coalesce(year.isin(*years), F.lit(False)), F.lit("year")))


def kept_student_rows(raw: DataFrame) -> DataFrame:
    """Harmonised raw rows that staging keeps, before duplicate removal,
    with the harmonised values in the six business columns and the load
    columns (if any) carried along."""
    # Every keep rule implies its raw column is not NULL. Stating that
    # explicitly lets the filters reach the Parquet scan (row groups whose
    # statistics show only NULLs are skipped) before the harmonisation runs.
    present = raw.where(F.col("user_id").isNotNull() & F.col("path_category_name").isNotNull()
                        & F.col("age_group").isNotNull() & F.col("region").isNotNull()
                        & F.col("year_path_started").isNotNull())
    h = harmonize_students(present).where(student_reject_reason().isNull())
    extra = [c for c in raw.columns if c not in STUDENT_COLUMNS]
    return h.select(*[F.col(f"h_{c}").alias(c) for c in STUDENT_COLUMNS], *extra)


def stg_etudiants(raw: DataFrame) -> DataFrame:
    """Staged students: harmonised, in-domain rows, one per distinct six-column value."""
    return kept_student_rows(raw).select(*STUDENT_COLUMNS).distinct()


# ------------------------------------------------------------------ census

def census_measure_columns() -> list[tuple[str, str, str]]:
    """(column, gender code, raw band) for the 15 census measure columns."""
    return [(f"{prefix}_{suffix}", gender, band)
            for prefix, gender in D.CENSUS_GENDER_PREFIXES.items()
            for suffix, band in D.CENSUS_BAND_SUFFIXES.items()]


def stg_insee_population(raw: DataFrame, years=D.YEARS) -> DataFrame:
    """Census in long form: one row per department row, year, band and gender.

    A single scan with one Expand (unpivot); NULL cells, regions that stay
    NULL and years outside the study are dropped afterwards. Identical rows
    are legitimate and kept.
    """
    measures = census_measure_columns()
    long = unpivot_measures(
        raw.select("year", "region_code", "region_name", "is_drom", "drom_group",
                   *[m for m, _, _ in measures]),
        ids=["year", "region_code", "region_name", "is_drom", "drom_group"],
        columns=[m for m, _, _ in measures], name_col="measure", value_col="population")
    gender = relabel("measure", {m: g for m, g, _ in measures})
    band = relabel(relabel("measure", {m: b for m, _, b in measures}), D.CENSUS_BAND_RELABEL)
    # An integer year is used as is, so the year filter reaches the Parquet scan.
    integral = dict(raw.dtypes).get("year") in ("int", "bigint", "smallint", "tinyint")
    year = F.col("year").cast("int") if integral else try_number("year").try_cast("int")
    out = long.select(
        year.alias("year"),
        "region_code", "region_name",
        harmonize_census_region("region_name", "is_drom").alias("region_name_standardized"),
        band.alias("age_group_insee"),
        gender.alias("gender_insee"),
        F.col("population").cast("bigint").alias("population"),
        "is_drom", "drom_group")
    return out.where(F.col("population").isNotNull()
                     & F.col("region_name_standardized").isNotNull()
                     & F.col("year").isin(*years))


def census_cells(stg_census: DataFrame) -> DataFrame:
    """Population per (year, region, band, gender), with the number of
    distinct region codes (called nb_departments)."""
    return (stg_census
            .groupBy(F.col("year"), F.col("region_name_standardized").alias("region"),
                     "age_group_insee", F.col("gender_insee").alias("gender"))
            .agg(F.sum("population").cast("bigint").alias("population_insee"),
                 F.count_distinct("region_code").alias("nb_departments")))


# ------------------------------------------------------------ intermediate

def with_band(students: DataFrame) -> DataFrame:
    return students.withColumn("age_group_insee", age_band("age_group"))


def _joined_parts(students: DataFrame, cells: DataFrame):
    s = with_band(students)
    c = cells.select(F.col("year"), F.col("region").alias("insee_region"),
                     F.col("age_group_insee").alias("insee_age_group"),
                     F.col("gender").alias("insee_gender"),
                     "population_insee", "nb_departments")
    small = bounded_broadcast(c)
    cond = ((s["year_path_started"] == small["year"]) & (s["region"] == small["insee_region"])
            & (s["gender"] == small["insee_gender"])
            & (s["age_group_insee"] == small["insee_age_group"]))
    left = (s.join(small, cond, "left")
            .withColumn("match_status",
                        F.when(F.col("year").isNotNull(), F.lit("matched"))
                        .otherwise(F.lit("etudiants_only")))
            .select(*JOINED_COLUMNS))
    return left, c


JOINED_COLUMNS = [*STUDENT_COLUMNS, "age_group_insee", "year", "insee_region", "insee_age_group",
                  "insee_gender", "population_insee", "nb_departments", "match_status"]
CELL_JOIN_KEYS = ["year", "insee_region", "insee_age_group", "insee_gender"]


def unmatched_cells(student_side: DataFrame, c: DataFrame) -> DataFrame:
    """Census cells that no student row of `student_side` reached, as joined rows."""
    reached = (student_side.where(F.col("match_status") == "matched")
               .select(*CELL_JOIN_KEYS).distinct())
    unmatched = c.join(reached, CELL_JOIN_KEYS, "left_anti")
    return unmatched.select(
        *[F.lit(None).cast("string").alias(n) for n in STUDENT_COLUMNS[:5]],
        F.lit(None).cast("int").alias("year_path_started"),
        F.lit(None).cast("string").alias("age_group_insee"),
        "year", "insee_region", "insee_age_group", "insee_gender", "population_insee",
        "nb_departments", F.lit("insee_only").alias("match_status"))


def int_etudiants_insee_joined(students: DataFrame, cells: DataFrame) -> DataFrame:
    """Every staged student row with its census cell, plus unmatched cells.

    Written as a left join of the students to the broadcast cells, unioned
    with the cells no student reaches (a left anti join against the
    distinct matched cell keys). This equals the full outer join but never
    shuffles the student rows on the join key, whose few hundred values
    would otherwise pile onto a handful of sort-merge tasks.
    """
    left, c = _joined_parts(students, cells)
    return left.unionByName(unmatched_cells(left, c))


def publish_int_etudiants_insee_joined(students: DataFrame, cells: DataFrame,
                                       name: str = "int_etudiants_insee_joined") -> DataFrame:
    """Writes the row-level join as a table in two steps: the student side
    first, then the unmatched cells found from the written rows' key
    columns, so the student rows are staged and read only once."""
    from ..sources.tables import materialize_in_steps
    left, c = _joined_parts(students, cells)
    return materialize_in_steps(left, lambda written: unmatched_cells(written, c), name)


# ------------------------------------------------------------------- marts

def fct_profil_sociodem(students: DataFrame) -> DataFrame:
    """Distinct learners per (year, region, age group, gender, path), unknown gender included."""
    return (students.groupBy(*PROFILE_GRAIN)
            .agg(F.count_distinct("user_id").alias("nb_etudiants")))


def profiles_from_counts(counts: DataFrame) -> DataFrame:
    """The profile mart from the learner counts of the export (see export_counts)."""
    return counts.withColumnRenamed("year", "year_path_started").select(*PROFILE_GRAIN, "nb_etudiants")


def profile_order() -> list:
    """Published order of the profile mart."""
    return [F.col("year_path_started").desc(), "region", "age_group", "gender"]


def fct_insee_par_region_age(cells: DataFrame) -> DataFrame:
    """One row per census cell (F, M and the ALL subtotal) with a display label."""
    return cells.select(
        "year", "region", F.col("age_group_insee").alias("age_group"), "gender",
        F.when(F.col("gender") == "ALL", F.lit("Ensemble")).otherwise(F.col("gender"))
        .alias("gender_label"),
        "population_insee", "nb_departments")


def cell_order() -> list:
    """Published order of the census mart."""
    return [F.col("year").desc(), "region", "age_group", "gender"]


def fct_summary_analysis(students: DataFrame, cells: DataFrame) -> DataFrame:
    """Students versus census per (year, region, F/M): counts, each side's
    share within the year and region, and the gap in points.

    Students are counted distinct from the staged rows (not summed from
    the profile mart, where a learner in two age groups counts twice). The
    census side sums all four bands, 0-19 included. A side missing from the
    full outer join counts 0.
    """
    etu = (students.where(F.col("gender").isin(*D.BINARY_GENDERS))
           .groupBy(F.col("year_path_started").alias("year"), "region", "gender")
           .agg(F.count_distinct("user_id").alias("s_n"))
           .withColumn("s_present", F.lit(True)))
    pop = (cells.where(F.col("gender").isin(*D.BINARY_GENDERS))
           .groupBy("year", "region", "gender")
           .agg(F.sum("population_insee").cast("bigint").alias("c_p"))
           .withColumn("c_present", F.lit(True)))
    j = etu.join(pop, ["year", "region", "gender"], "full")
    w = Window.partitionBy("year", "region")
    out = j.select(
        "year", "region", "gender",
        F.when(F.col("s_present") & F.col("c_present"), F.lit("matched"))
        .when(F.col("s_present"), F.lit("etudiants_only"))
        .otherwise(F.lit("insee_only")).alias("join_scope"),
        F.coalesce("s_n", F.lit(0)).cast("bigint").alias("nb_etudiants"),
        F.coalesce("c_p", F.lit(0)).cast("bigint").alias("population_insee"))
    ns = F.sum("nb_etudiants").over(w)
    np_ = F.sum("population_insee").over(w)
    out = out.withColumns({
        "part_etudiants": safe_ratio("nb_etudiants", ns, positive_only=True),
        "part_insee": safe_ratio("population_insee", np_, positive_only=True),
    })
    return out.withColumn("ecart_points",
                          (F.col("part_etudiants") - F.col("part_insee")) * F.lit(100.0))


def summary_order() -> list:
    """Published order of the summary mart."""
    return [F.col("year").desc(), "region", "gender"]

EXPORT_COLUMNS = ["year", "region", "age_group", "age_group_insee", "gender",
                  "path_category_name", "nb_etudiants", "nb_inscrits_tous_genres",
                  "population_insee", "nb_departments", "total_etu_region",
                  "total_insee_region", "pct_femmes_etu", "pct_femmes_insee",
                  "gap_femmes_pct", "part_oc", "part_insee", "ecart_representation"]


EXPORT_GRAIN = ["year", "region", "age_group", "gender", "path_category_name"]
AGE_GRAIN = ["year", "region", "age_group"]


def export_counts(students: DataFrame) -> DataFrame:
    """Distinct learners per export row (year, region, age group, gender,
    path) and, beside them, per (year, region, age group) over all genders.

    A learner's genders and paths in an age group are places in a bit set.
    Both counts follow from how often each set occurs, so the students are
    read and shuffled once."""
    pairs = [(gender, path) for path in D.KEPT_PATHS for gender in D.STUDENT_GENDERS]
    place = category_rank("path_category_name", D.KEPT_PATHS) * len(D.STUDENT_GENDERS) + category_rank(
        "gender", D.STUDENT_GENDERS)
    rows = students.select(F.col("year_path_started").alias("year"), "region", "age_group", "user_id",
                           F.call_function("shiftleft", F.lit(1), place).alias("seen"))
    sets = (rows.groupBy(*AGE_GRAIN, "user_id").agg(F.bit_or("seen").alias("seen"))
            .groupBy(*AGE_GRAIN, "seen").agg(F.count("*").alias("learners")))
    shown = F.array(*[F.struct(F.lit(gender).alias("gender"), F.lit(path).alias("path_category_name"),
                               F.lit(1 << i).alias("place")) for i, (gender, path) in enumerate(pairs)])
    in_age_group = F.sum("learners").over(Window.partitionBy(*AGE_GRAIN))
    own = (sets.withColumn("nb_inscrits_tous_genres", in_age_group)
           .select(*AGE_GRAIN, "seen", "learners", "nb_inscrits_tous_genres", F.inline(shown))
           .where(F.col("seen").bitwiseAND(F.col("place")) != 0))
    return own.groupBy(*EXPORT_GRAIN).agg(F.sum("learners").alias("nb_etudiants"),
                                          F.max("nb_inscrits_tous_genres").alias("nb_inscrits_tous_genres"))


def fct_export_unifie(students: DataFrame, cells: DataFrame) -> DataFrame:
    """Flagship export: per (year, region, age group, F/M) with students.

    n: distinct learners of the row; a: distinct learners of its (year,
    region, age group), any gender; p: population of its census cell. Per
    (year, region): N = Σn, P = Σp (a band's population counts once per
    five-year row carrying it), Nf and Pf over F rows. Percentages are
    rounded to 2 places and shares to 6, half away from zero, from the
    exact fractions.
    """
    return export_from_counts(export_counts(students), cells)


def export_from_counts(counts: DataFrame, cells: DataFrame) -> DataFrame:
    """The flagship export from its learner counts (see export_counts) and the census cells.

    Everything after the counts runs on aggregated rows, so the export can
    be rebuilt from maintained counts without touching learner rows.
    """
    etu = with_band(counts).where(F.col("gender").isin(*D.BINARY_GENDERS))
    c = cells.where(F.col("gender").isin(*D.BINARY_GENDERS)).select(
        "year", "region", "age_group_insee", "gender", "population_insee", "nb_departments")
    j = etu.join(bounded_broadcast(c), ["year", "region", "age_group_insee", "gender"], "left")
    w = Window.partitionBy("year", "region")
    is_f = F.col("gender") == "F"
    j = j.withColumns({
        "total_etu_region": F.sum("nb_etudiants").over(w).cast("bigint"),
        "total_insee_region": F.sum("population_insee").over(w).cast("bigint"),
        "_nf": F.sum(F.when(is_f, F.col("nb_etudiants")).otherwise(F.lit(0))).over(w),
        "_pf": F.sum(F.when(is_f, F.col("population_insee")).otherwise(F.lit(0))).over(w),
    })
    n_tot, p_tot = F.col("total_etu_region"), F.col("total_insee_region")
    j = j.withColumns({
        "pct_femmes_etu": rounded_ratio("_nf", n_tot, 2, scale=100),
        "pct_femmes_insee": rounded_ratio("_pf", p_tot, 2, scale=100),
        "gap_femmes_pct": rounded_gap("_nf", n_tot, "_pf", p_tot, 2),
        "part_oc": rounded_ratio("nb_inscrits_tous_genres", n_tot, 6),
        "part_insee": rounded_ratio("population_insee", p_tot, 6),
        "ecart_representation": rounded_gap("nb_inscrits_tous_genres", n_tot,
                                            "population_insee", p_tot, 2),
    })
    return j.select(*EXPORT_COLUMNS).withColumn("nb_etudiants", F.col("nb_etudiants").cast("bigint")) \
        .withColumn("nb_inscrits_tous_genres", F.col("nb_inscrits_tous_genres").cast("bigint"))


def export_order() -> list:
    """Published order of the flagship export."""
    return [F.col("year").desc(), "region", "age_group", "gender"]
