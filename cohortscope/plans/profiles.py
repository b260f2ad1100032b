"""Learner profiles (region, age group, gender): their history, their change over the years, their protected publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import domains as D
from ..functions import age_band, round_half_away
from ..sources.tables import cut_lineage
from .loads import append_new_keys
from .models import STUDENT_COLUMNS, kept_student_rows

PROFILE = ["region", "age_group", "gender"]


def first_loads(raw: DataFrame) -> DataFrame:
    """Staged students, each with the time at which it was first loaded."""
    return kept_student_rows(raw).groupBy(*STUDENT_COLUMNS).agg(F.min("loaded_at").alias("first_loaded"))


def profile_versions(enrolments: DataFrame) -> DataFrame:
    """One row per learner and stretch of time with the same profile.

    Enrolments that were first loaded together count once, with the greatest
    profile. That is decided before the learners' rows are put in order, so a
    shared id is ordered by its load times and not by its rows.
    """
    profile = F.struct(*PROFILE)
    states = (enrolments.groupBy(*STUDENT_COLUMNS).agg(F.min("first_loaded").alias("valid_from"))
              .groupBy("user_id", "valid_from").agg(F.max(profile).alias("profile")))
    in_time = Window.partitionBy("user_id").orderBy("valid_from")
    starts = states.withColumn("before", F.lag("profile").over(in_time)).where("before IS NULL OR before <> profile")
    return starts.select("user_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "profile.*")


def learner_profile_history(raw: DataFrame, root: str) -> DataFrame:
    """History of every learner's profile over all loads so far.

    The first load time of each staged value is kept in the table at `root`.
    A later load adds the values that are new there; copies and re-exports
    add nothing, and an interrupted run is completed by the next one.
    """
    return profile_versions(append_new_keys(first_loads(raw), root, [*STUDENT_COLUMNS, "first_loaded"]))


def women_share_change_explained(students: DataFrame) -> DataFrame:
    """Each year's change in women's share, split between groups of other sizes and groups of another mix.

    Every (region, age group) figure serves twice: for its own year and as
    the year before of the next, so no year is joined to another.
    """
    women, men = (F.count_distinct(F.when(F.col("gender") == g, F.col("user_id"))) for g in D.BINARY_GENDERS)
    groups = (students.where(F.col("gender").isin(*D.BINARY_GENDERS))
              .groupBy(F.col("year_path_started").alias("year"), "region", "age_group")
              .agg(women.alias("f"), (women + men).alias("n")))
    of_year = Window.partitionBy("year")
    groups = groups.withColumns({"total_f": F.sum("f").over(of_year), "total_n": F.sum("n").over(of_year)})
    figure = F.struct("n", (F.col("f") / F.col("n")).alias("s"), (F.col("n") / F.col("total_n")).alias("w"))
    whole = F.col("total_f") / F.col("total_n")
    now = groups.select("year", "region", "age_group", figure.alias("now"), whole.alias("whole_now"))
    before = groups.select((F.col("year") + 1).alias("year"), "region", "age_group", figure.alias("was"), whole.alias("whole_was"))
    pairs = now.join(before, ["year", "region", "age_group"], "full")
    pairs = pairs.withColumns({c: F.max(c).over(of_year) for c in ("whole_now", "whole_was")})

    def share(own: str, other: str):
        return F.coalesce(f"{own}.s", f"{other}.s")

    def weight(side: str):
        return F.coalesce(f"{side}.w", F.lit(0.0))

    level = (share("was", "now") + share("now", "was")) / 2 - (F.col("whole_was") + F.col("whole_now")) / 2
    mix = 100 * (weight("now") - weight("was")) * level
    within = 100 * (share("now", "was") - share("was", "now")) * (weight("was") + weight("now")) / 2
    change = 100 * (F.col("whole_now") - F.col("whole_was"))
    return pairs.where("whole_now IS NOT NULL AND whole_was IS NOT NULL").select(
        "year", "region", "age_group",
        F.coalesce("was.n", F.lit(0)).alias("nb_prev"), F.coalesce("now.n", F.lit(0)).alias("nb"),
        round_half_away(mix, 6).alias("mix_points"), round_half_away(within, 6).alias("within_points"),
        round_half_away(change, 6).alias("change_points"))


def protected_profiles(students: DataFrame, k: int = 5) -> DataFrame:
    """Learner counts in groups of at least `k` learners, the rest in ever coarser groups.

    Level 1 shows year, region, age group and gender; level 2 the census
    band for the age group; level 3 no age; level 4 neither age nor region.
    NULL means 'not shown', and what is too small even then is withheld.
    Only groups below `k` pass on, so later levels are small whatever the
    size of the cohort.
    """
    rows = students.select(F.col("year_path_started").alias("year"), *PROFILE, "user_id").distinct()
    published = []
    levels = [["year", *PROFILE], ["year", *PROFILE], ["year", "region", "gender"], ["year", "gender"]]
    for level, keys in enumerate(levels, start=1):
        if level == 2:
            rows = rows.withColumn("age_group", age_band("age_group"))
        counts = rows.groupBy(*keys).agg(F.count_distinct("user_id").alias("nb_etudiants"))
        shown = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in PROFILE]
        published.append(counts.where(F.col("nb_etudiants") >= k).select(
            F.lit(level).alias("level"), "year", *shown, "nb_etudiants"))
        if level < len(levels):
            small = counts.where(F.col("nb_etudiants") < k).select(*keys)
            rows = cut_lineage(rows.join(small, keys, "left_semi"), "profiles_below_threshold")
    result = published[0]
    for part in published[1:]:
        result = result.unionByName(part)
    return result
