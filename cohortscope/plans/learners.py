"""Figures that follow single learners: restatements, recovered genders, retention, penetration at every level.

Each learner is reduced to one small row first (first-seen years, a bit set of years or of
profiles), so that later steps work on counts. A placeholder id with a tenth of all rows is
reduced by Spark's partial aggregates before it is shuffled.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import domains as D
from ..functions import age_band, harmonize_gender, rounded_ratio, trim_text
from ..operators.aggregates import spread
from ..operators.ordering import category_rank
from ..sources.tables import bounded_broadcast
from .models import STUDENT_COLUMNS, kept_student_rows


def restated_figures_by_closing_year(raw: DataFrame) -> DataFrame:
    """Learners and women's share per year and region as they stood at the end of every calendar year.

    A learner counts from the year in which a kept row of theirs was first
    loaded. So one pass finds three first years per learner (any row, a
    woman's, a man's), and all closing years follow from their counts.
    """
    first, last = raw.agg(F.min(F.year("loaded_at")), F.max(F.year("loaded_at"))).first()
    loaded = F.year("loaded_at")
    learners = (kept_student_rows(raw)
                .groupBy(F.col("year_path_started").alias("year"), "region", "user_id")
                .agg(F.min(loaded).alias("seen"),
                     F.min(F.when(F.col("gender") == "F", loaded)).alias("as_woman"),
                     F.min(F.when(F.col("gender") == "M", loaded)).alias("as_man")))
    counts = learners.groupBy("year", "region", "seen", "as_woman", "as_man").agg(F.count("*").alias("n"))
    closings = F.sequence(F.greatest("seen", F.lit(first)), F.lit(last))
    standing = counts.withColumn("closing_year", F.explode(closings))

    def by_then(since: str):
        return F.sum(F.when(F.col(since) <= F.col("closing_year"), F.col("n")).otherwise(0))

    figures = standing.groupBy("closing_year", "year", "region").agg(
        F.sum("n").alias("nb_etudiants"), by_then("as_woman").alias("nb_femmes"), by_then("as_man").alias("nb_hommes"))
    share = rounded_ratio("nb_femmes", F.col("nb_femmes") + F.col("nb_hommes"), 2, scale=100)
    return figures.withColumn("pct_femmes", share)


def known_genders(raw: DataFrame) -> DataFrame:
    """Learners whose raw rows show F but never M, or M but never F: `user_id, known`.

    Rows that staging drops are evidence too. The blank id is nobody's.
    """
    evidence = raw.select(trim_text("user_id").alias("user_id"), harmonize_gender("gender").alias("gender"))
    evidence = evidence.where((F.col("user_id") != "") & F.col("gender").isin(*D.BINARY_GENDERS))
    shown = evidence.groupBy("user_id").agg(F.min("gender").alias("known"), F.max("gender").alias("other"))
    return shown.where("known = other").select("user_id", "known")


def recover_gender_from_history(raw: DataFrame) -> DataFrame:
    """Staged students with unknown genders filled from the same learner's other rows.

    `gender_source` says whether a row was declared with its gender, only
    arises by recovery, or is still unknown. Repeats are removed before
    the join, so a shared id brings its distinct profiles and not its rows.
    """
    staged = kept_student_rows(raw).select(*STUDENT_COLUMNS).distinct()
    unknown = F.col("gender") == D.UNKNOWN_GENDER
    filled = staged.where(unknown).join(known_genders(raw), "user_id", "left")
    filled = filled.withColumn("gender", F.coalesce("known", "gender")).withColumn("declared", F.lit(False))
    declared = staged.where(~unknown).withColumn("declared", F.lit(True))
    rows = declared.unionByName(filled.drop("known")).groupBy(*STUDENT_COLUMNS).agg(F.bool_or("declared").alias("declared"))
    source = F.when(unknown, "unknown").when(F.col("declared"), "declared").otherwise("recovered")
    return rows.select(*STUDENT_COLUMNS, source.alias("gender_source"))


def learner_cohort_retention(students: DataFrame, years=D.YEARS) -> DataFrame:
    """Of the learners who first started in a year, how many start again in each later year.

    Each learner becomes a bit set of active years. There are at most
    2 ** len(years) different sets, and the whole table follows from how
    often each occurs.
    """
    first, last = min(years), max(years)
    bit = F.call_function("shiftleft", F.lit(1), F.col("year_path_started") - first)
    active = F.bit_or(bit).alias("active")
    sets = students.groupBy("user_id").agg(active).groupBy("active").agg(F.count("*").alias("learners"))
    # A set's lowest bit is the learner's first year.
    lowest = F.log2(F.col("active").bitwiseAND(-F.col("active"))).cast("int")
    sets = sets.withColumn("first_year", lowest + first)
    rows = sets.withColumn("year", F.explode(F.sequence("first_year", F.lit(last))))
    started = F.getbit(F.col("active").cast("long"), F.col("year") - first) == 1
    table = rows.groupBy("first_year", "year").agg(
        F.sum("learners").alias("cohort_size"), F.sum(F.when(started, F.col("learners")).otherwise(0)).alias("nb_active"))
    return table.withColumn("retention_pct", rounded_ratio("nb_active", "cohort_size", 2, scale=100))


PROFILE = ("region", "age_band", "gender")
LEVELS = [level for n in range(len(PROFILE) + 1) for level in combinations(PROFILE, n)]


def profile_place(band: str, gender: str) -> int:
    """Place of an age band and gender in a learner's bit set."""
    return D.ADULT_AGE_BANDS.index(band) * len(D.STUDENT_GENDERS) + D.STUDENT_GENDERS.index(gender)


def profile_sets(students: DataFrame) -> DataFrame:
    """How many learners showed which age bands and genders: `year, region, seen, learners`.

    `seen` is a bit set (see profile_place); a NULL region stands for the
    whole country, where a learner of two regions counts once. Rows are spread
    by learner before they are reduced, so a task never holds all learners of its file.
    """
    place = category_rank("age_band", D.ADULT_AGE_BANDS) * len(D.STUDENT_GENDERS) + category_rank("gender", D.STUDENT_GENDERS)
    rows = students.select(F.col("year_path_started").alias("year"), "region", "user_id", "gender",
                           age_band("age_group").alias("age_band"))
    rows = rows.select("year", "region", "user_id", F.call_function("shiftleft", F.lit(1), place).alias("seen"))
    in_region = spread(rows, "year", "region", "user_id").groupBy("year", "region", "user_id").agg(
        F.bit_or("seen").alias("seen"))
    anywhere = in_region.groupBy("year", "user_id").agg(F.bit_or("seen").alias("seen")).withColumn(
        "region", F.lit(None).cast("string"))
    of_learners = F.count(F.lit(1)).alias("learners")
    return (in_region.groupBy("year", "region", "seen").agg(of_learners)
            .unionByName(anywhere.groupBy("year", "region", "seen").agg(of_learners)))


def penetration_by_profile(students: DataFrame, cells: DataFrame) -> DataFrame:
    """Distinct learners per 100 inhabitants per year, at every level of region, age band and gender.

    Learners are counted exactly at every level from how often each set of
    profiles occurs. NULL in a column stands for all its values; with all
    genders, unknown ones count too.
    """
    groups = []
    for band in (None, *D.ADULT_AGE_BANDS):
        for gender in (None, *D.BINARY_GENDERS):
            places = [profile_place(b, g) for b in D.ADULT_AGE_BANDS for g in D.STUDENT_GENDERS
                      if band in (None, b) and gender in (None, g)]
            groups.append(F.struct(F.lit(band).cast("string").alias("age_band"), F.lit(gender).cast("string").alias("gender"),
                                   F.lit(sum(1 << p for p in places)).alias("places")))
    counted = profile_sets(students).select("year", "region", "seen", "learners", F.inline(F.array(*groups)))
    counted = (counted.where(F.col("seen").bitwiseAND(F.col("places")) != 0)
               .groupBy("year", *PROFILE).agg(F.sum("learners").alias("nb_etudiants")))

    census = cells.where(F.col("gender").isin(*D.BINARY_GENDERS)).withColumnRenamed("age_group_insee", "age_band")
    people = census.groupingSets([[F.col("year"), *map(F.col, level)] for level in LEVELS], "year", *PROFILE).agg(
        F.sum("population_insee").alias("population_insee"))
    people = bounded_broadcast(people.withColumnsRenamed({c: f"census_{c}" for c in ("year", *PROFILE)}))
    same = [counted[c].eqNullSafe(people[f"census_{c}"]) for c in ("year", *PROFILE)]
    return counted.join(people, same, "left").select(
        "year", *PROFILE, "nb_etudiants", "population_insee",
        rounded_ratio("nb_etudiants", "population_insee", 2, scale=100).alias("penetration_pct"))
