"""Data-quality checks, profiles and audits.

A check returns a DataFrame: either the violating rows, or one result
row per declared test. A model's whole test suite runs as one aggregate
over the model (plus one grouped pass per uniqueness test), so checking
costs about one scan per model however many tests are declared.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import domains as D
from ..functions import harmonize_gender, harmonize_region, normalize_age_group, rounded_ratio
from ..operators.aggregates import spread
from .models import STUDENT_COLUMNS, harmonize_students, student_reject_reason


# ------------------------------------------------------------ row checks

def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any required column."""
    cond = None
    for c in cols:
        e = F.col(c).isNull()
        cond = e if cond is None else cond | e
    return df.where(cond) if cond is not None else df.limit(0)


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Values outside the accepted list, with their row counts; NULL passes."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column).agg(
        F.count(F.lit(1)).alias("row_count"))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with row_count; NULL keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def check_rows(df: DataFrame, violation: Column) -> DataFrame:
    """Rows matching a violation predicate (NULL counts as no violation)."""
    return df.where(F.coalesce(violation, F.lit(False)))


# ------------------------------------------------------------ test suites

@dataclass(frozen=True)
class Test:
    """One declared data test of a model.

    kind: 'not_null', 'accepted_values', 'unique' (over `grain`) or
    'row_validity' (rows matching `violation`).
    """
    model: str
    kind: str
    column: str
    values: tuple = ()
    grain: tuple = ()
    violation: Column | None = field(default=None, compare=False)


def export_row_violation() -> Column:
    """The flagship export's row validity rule as a predicate."""
    null_any = None
    for c in ("year", "region", "age_group", "gender", "nb_etudiants"):
        e = F.col(c).isNull()
        null_any = e if null_any is None else null_any | e
    return ~F.coalesce(F.col("gender").isin(*D.BINARY_GENDERS), F.lit(False)) | null_any


def staging_suite() -> list[Test]:
    """The 19 declared tests of the two staging models."""
    t = [Test("stg_etudiants", "not_null", c) for c in STUDENT_COLUMNS]
    t += [Test("stg_etudiants", "accepted_values", "path_category_name", D.KEPT_PATHS),
          Test("stg_etudiants", "accepted_values", "age_group", D.STUDENT_AGE_GROUPS),
          Test("stg_etudiants", "accepted_values", "gender", D.STUDENT_GENDERS),
          Test("stg_etudiants", "accepted_values", "year_path_started", D.YEARS),
          Test("stg_etudiants", "unique", "grain", grain=tuple(STUDENT_COLUMNS))]
    t += [Test("stg_insee_population", "not_null", c) for c in
          ("year", "region_name_standardized", "age_group_insee", "gender_insee", "population")]
    t += [Test("stg_insee_population", "accepted_values", "year", D.YEARS),
          Test("stg_insee_population", "accepted_values", "age_group_insee", D.CENSUS_AGE_BANDS),
          Test("stg_insee_population", "accepted_values", "gender_insee", D.CENSUS_GENDERS)]
    return t


def intermediate_suite() -> list[Test]:
    """The 2 declared tests of the row-level join."""
    return [Test("int_etudiants_insee_joined", "not_null", "match_status"),
            Test("int_etudiants_insee_joined", "accepted_values", "match_status", D.MATCH_STATUSES)]


def mart_suite() -> list[Test]:
    """The 25 declared tests of the four marts."""
    t = [Test("fct_profil_sociodem", "not_null", c) for c in
         ("year_path_started", "region", "age_group", "gender", "nb_etudiants")]
    t += [Test("fct_insee_par_region_age", "not_null", c) for c in
          ("year", "region", "age_group", "gender", "population_insee")]
    t += [Test("fct_summary_analysis", "not_null", c) for c in
          ("year", "region", "gender", "join_scope", "nb_etudiants", "population_insee")]
    t += [Test("fct_summary_analysis", "accepted_values", "gender", D.BINARY_GENDERS),
          Test("fct_summary_analysis", "accepted_values", "join_scope", D.MATCH_STATUSES)]
    t += [Test("fct_export_unifie", "not_null", c) for c in
          ("year", "region", "age_group", "gender", "nb_etudiants")]
    t += [Test("fct_export_unifie", "accepted_values", "gender", D.BINARY_GENDERS),
          Test("fct_export_unifie", "row_validity", "row", violation=export_row_violation())]
    return t


RESULT_SCHEMA = "model string, test string, column_name string, failures bigint, status string"


def stray_values(df: DataFrame, accepted: Sequence[tuple[str, Sequence]]) -> DataFrame:
    """Distinct non-null values outside each column's accepted ones, as `place` in the list and `value`.

    Accepted rows are filtered out as they are read, so a clean table shuffles nothing."""
    stray = reduce(or_, [~F.col(c).isin(*values) for c, values in accepted])
    outside = [F.struct(F.lit(i).alias("place"), F.when(~F.col(c).isin(*values), F.col(c).cast("string")).alias("value"))
               for i, (c, values) in enumerate(accepted)]
    return df.where(stray).select(F.inline(F.filter(F.array(*outside), lambda s: s["value"].isNotNull()))).distinct()


def _result_rows(counted: DataFrame, tests: Sequence[Test]) -> DataFrame:
    """One row per test from a single row whose columns f0, f1, ... hold the failures."""
    rows = [F.struct(F.lit(t.model).alias("model"), F.lit(t.kind).alias("test"), F.lit(t.column).alias("column_name"),
                     F.col(f"f{i}").cast("bigint").alias("failures")) for i, t in enumerate(tests)]
    return counted.select(F.inline(F.array(*rows)))


def run_checks(models: dict[str, DataFrame], suite: Sequence[Test]) -> DataFrame:
    """Runs a declared suite and returns one row per test:
    (model, test, column_name, failures, status 'pass' or 'fail').

    not_null counts NULL rows, accepted_values counts distinct non-null
    values outside the list, unique counts grain values occurring more
    than once, row_validity counts violating rows.
    """
    parts = []
    for model in dict.fromkeys(t.model for t in suite):
        df = models[model]
        tests = [t for t in suite if t.model == model]
        aggs, meta = [], []
        for t in tests:
            if t.kind in ("unique", "accepted_values"):
                continue
            c = F.col(t.column) if t.kind != "row_validity" else None
            if t.kind == "not_null":
                e = F.count_if(c.isNull())
            elif t.kind == "row_validity":
                e = F.count_if(F.coalesce(t.violation, F.lit(False)))
            else:
                raise ValueError(f"unknown test kind {t.kind!r}")
            aggs.append(e.cast("bigint").alias(f"f{len(aggs)}"))
            meta.append(t)
        if aggs:
            parts.append(_result_rows(df.agg(*aggs), meta))
        listed = [t for t in tests if t.kind == "accepted_values"]
        if listed:
            strays = stray_values(df, [(t.column, t.values) for t in listed])
            counts = [F.count_if(F.col("place") == i).alias(f"f{i}") for i in range(len(listed))]
            parts.append(_result_rows(strays.agg(*counts), listed))
        for t in tests:
            if t.kind != "unique":
                continue
            dup = check_unique(spread(df, *t.grain), list(t.grain)).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
            parts.append(dup.select(F.lit(t.model).alias("model"), F.lit("unique").alias("test"),
                                    F.lit(t.column).alias("column_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


# --------------------------------------------------------------- profiles

def duplicate_count(df: DataFrame, keys: Sequence[str] | None = None) -> Column:
    """Aggregate: rows beyond the first per key (all columns if omitted), NULLs equal."""
    cols = list(keys) if keys else df.columns
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in cols]))


def quality_report(df: DataFrame) -> DataFrame:
    """Per column: ordinal, type name, NULL count and percentage (2 places,
    exact rounding); plus total rows and full-row duplicates on every row.

    Rows are spread by all their columns before equal ones are counted, so
    a task compares its share of the shuffle and not all rows of its file.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    distinct = df.select(*[c.alias(f"c{i}") for i, c in enumerate(cols)])
    names = distinct.columns
    distinct = spread(distinct, *names).groupBy(*names).agg(F.count(F.lit(1)).alias("__copies"))

    def copies(counted: Column) -> Column:
        return F.coalesce(F.sum(counted), F.lit(0))

    aggs = [copies(F.col("__copies")).alias("__n"), copies(F.col("__copies") - 1).alias("__dup")]
    aggs += [copies(F.when(F.col(c).isNull(), F.col("__copies"))).alias(f"__null{i}") for i, c in enumerate(names)]
    one = distinct.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                              F.lit(dtype).alias("data_type"),
                              F.col(f"__null{i}").cast("bigint").alias("null_count"))
                     for i, (name, dtype) in enumerate(df.dtypes)])
    out = one.select(F.inline(rows), F.col("__n").cast("bigint").alias("n_rows"),
                     F.col("__dup").cast("bigint").alias("duplicate_rows"))
    return out.select("column_name", "ordinal", "data_type", "null_count",
                      rounded_ratio("null_count", "n_rows", 2, scale=100).alias("null_pct"),
                      "n_rows", "duplicate_rows")


def mart_duplicate_counts(marts: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Per mart: rows, and rows repeating its declared grain (NULLs equal)."""
    out = None
    for name, df, grain in marts:
        part = df.agg(F.count(F.lit(1)).alias("n_rows"),
                      duplicate_count(df, grain).cast("bigint").alias("duplicate_rows"))
        part = part.select(F.lit(name).alias("mart"), F.lit(",".join(grain)).alias("grain"),
                           "n_rows", "duplicate_rows")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------- student quarantine

def rejected_student_rows(raw: DataFrame) -> DataFrame:
    """Every raw row staging drops, unchanged, with the first rule it breaks."""
    h = harmonize_students(raw).withColumn("reason", student_reject_reason())
    return h.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")


def raw_label_mapping(raw: DataFrame) -> DataFrame:
    """Per dimension and distinct raw label (NULL included): the canonical
    value staging gives it and the number of rows carrying it.

    Labels are counted first and only the distinct ones are harmonised, so a
    task holds its distinct labels and never its rows.
    """
    canonical = {"age_group": normalize_age_group, "gender": harmonize_gender, "region": harmonize_region}
    labels = raw.select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("raw_value")) for d in canonical])))
    counted = labels.groupBy("dimension", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
    value = F.coalesce(*[F.when(F.col("dimension") == d, of("raw_value")) for d, of in canonical.items()])
    return counted.select("dimension", "raw_value", value.alias("canonical"), "n_rows")


def late_arrivals_by_year(raw: DataFrame) -> DataFrame:
    """Per harmonised starting year: kept raw rows (before duplicate removal),
    those loaded in a later calendar year, and the latest load time."""
    h = harmonize_students(raw).where(student_reject_reason().isNull())
    y = F.col("h_year_path_started")
    return (h.groupBy(y.alias("year_path_started"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.year("loaded_at") > y).alias("n_late"),
                 F.max("loaded_at").alias("last_loaded_at")))


# ---------------------------------------------------------------- audits

def load_audit(df: DataFrame, flag: str = "is_drom") -> DataFrame:
    """Rows per value of a flag column, NULL as its own group."""
    return df.groupBy(flag).agg(F.count(F.lit(1)).alias("nb_rows"))


def overseas_listing(df: DataFrame, codes: Sequence[str] = D.OVERSEAS_DEPARTMENTS) -> DataFrame:
    """The overseas departments' identifying columns, ordered by code."""
    return (df.where(F.col("department_code").isin(*codes))
            .select("department_code", "department_name", "region_name", "is_drom", "drom_group")
            .orderBy("department_code"))


def geo_missing_keys(geo: DataFrame) -> DataFrame:
    return geo.where(F.col("department_code").isNull() | F.col("region_name").isNull())



def census_total_consistency(census: DataFrame) -> DataFrame:
    """Census rows whose reported figures disagree with their parts.

    Two checks per row: each `<prefix>_total` against the sum of its five
    bands, and each `ensemble_<suffix>` against `hommes_<suffix>` plus
    `femmes_<suffix>`. Cells with a NULL part are not compared. One output
    row per disagreement, with the reported and computed values.
    """
    bands = ("0_19", "20_39", "40_59", "60_74", "75_plus")
    checks = []
    for prefix in ("ensemble", "hommes", "femmes"):
        computed = None
        for b in bands:
            c = F.col(f"{prefix}_{b}")
            computed = c if computed is None else computed + c
        checks.append(("band_sum", f"{prefix}_total", F.col(f"{prefix}_total"), computed))
    for suffix in (*bands, "total"):
        checks.append(("gender_sum", f"ensemble_{suffix}", F.col(f"ensemble_{suffix}"),
                       F.col(f"hommes_{suffix}") + F.col(f"femmes_{suffix}")))
    rows = F.array(*[F.struct(F.lit(k).alias("check"), F.lit(m).alias("measure"),
                              r.cast("bigint").alias("reported"), c.cast("bigint").alias("computed"))
                     for k, m, r, c in checks])
    out = census.select("year", "department_code", "department_name", F.inline(rows))
    return (out.where(F.col("reported").isNotNull() & F.col("computed").isNotNull()
                      & (F.col("reported") != F.col("computed")))
            .withColumn("difference", F.col("reported") - F.col("computed")))


# Accented letters and the plain letters they fold to, for comparing labels loosely.
ACCENTED = "àâäáãåçéèêëíìîïñóòôöõúùûüýÿÀÂÄÁÃÅÇÉÈÊËÍÌÎÏÑÓÒÔÖÕÚÙÛÜÝ"
UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyyAAAAAACEEEEIIIINOOOOOUUUUY"


def loose_label(c: Column) -> Column:
    """A label folded for loose comparison: accents removed, lower case, and
    hyphens, apostrophes and every kind of whitespace dropped."""
    return F.regexp_replace(F.lower(F.translate(c, ACCENTED, UNACCENTED)), r"[\s\p{Z}'\-]+", "")


def region_alias_candidates(raw: DataFrame, canonical: DataFrame) -> DataFrame:
    """Raw region labels that staging keeps as they are, yet that equal a
    canonical label once case, accents, hyphens and whitespace are ignored.

    `canonical` holds the labels to compare with (one column `label`), for
    example the regions of the census mart. Only distinct labels are
    compared, so the work after the first aggregate is tiny.
    """
    h = harmonize_students(raw)
    labels = (h.where(F.col("h_region").isNotNull())
              .groupBy(F.col("region").alias("raw_value"), F.col("h_region").alias("staged_as"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    canon = canonical.select(F.col("label").alias("canonical")).distinct() \
        .withColumn("__key", loose_label(F.col("canonical")))
    cand = labels.withColumn("__key", loose_label(F.col("staged_as")))
    j = cand.join(canon, "__key", "inner")
    return (j.where(F.col("staged_as") != F.col("canonical"))
            .select("raw_value", "staged_as", "canonical", "n_rows"))


def region_label_trace(tables: dict[str, DataFrame], text: str) -> DataFrame:
    """Where region labels containing `text` (in any case) occur: one row per table.

    Only the table's region column is read, and labels are gathered once
    each, as stored.
    """
    wanted = ("region", "insee_region", "region_name_standardized", "region_name")
    found = None
    for name, df in tables.items():
        held = {c.lower(): c for c in df.columns}
        column = next((held[c] for c in wanted if c in held), None)
        label = F.col(column) if column else F.lit(None).cast("string")
        match = F.when(F.contains(F.lower(label), F.lower(F.lit(text))), label)
        row = df.agg(F.count("*").alias("rows"), F.array_sort(F.collect_set(match)).alias("labels"),
                     F.count(match).alias("n_rows"))
        status = F.when(F.col("rows") == 0, "empty").when(F.lit(column is None), "no column").when(
            F.col("n_rows") > 0, "found").otherwise("none")
        row = row.select(F.lit(name).alias("table_name"), F.lit(column).cast("string").alias("region_column"),
                         status.alias("status"), "labels", "n_rows")
        found = row if found is None else found.unionByName(row)
    return found


DRIFT_COLUMNS = ("path_category_name", "age_group", "gender", "region", "year_path_started")


def student_export_drift(raw: DataFrame) -> DataFrame:
    """How far each export's values depart from those of all exports before it, per column.

    Rows are first reduced to counts per export and value. Half the summed
    difference of two distributions needs only the values of the later one:
    all others add their earlier share, and the earlier shares add up to 1.
    """
    files = raw.groupBy("source_file").agg(F.min("loaded_at").alias("since"), F.count("*").alias("n_rows"))
    in_order = Window.orderBy("since", "source_file")  # one row per delivered file
    earlier = Window.unboundedPreceding, -1
    files = files.select("source_file", "n_rows", F.row_number().over(in_order).alias("place"),
                         F.sum("n_rows").over(in_order.rowsBetween(*earlier)).alias("rows_before"))
    counts = raw.groupBy("source_file", *DRIFT_COLUMNS).agg(F.count("*").alias("n"))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in DRIFT_COLUMNS])
    counts = (counts.select("source_file", "n", F.inline(values))
              .groupBy("source_file", "column_name", "value").agg(F.sum("n").alias("n")).join(files, "source_file"))
    same_value = Window.partitionBy("column_name", "value").orderBy("place").rowsBetween(*earlier)
    counts = counts.withColumn("n_before", F.sum("n").over(same_value))

    exact = "decimal(38,0)"
    own = (F.col("n").cast(exact) * F.col("rows_before")).cast(exact)
    was = (F.coalesce("n_before", F.lit(0)).cast(exact) * F.col("n_rows")).cast(exact)
    whole = (F.col("n_rows").cast(exact) * F.col("rows_before")).cast(exact)
    new = F.when(F.col("n_before").isNull(), F.col("value"))
    return (counts.groupBy("source_file", "column_name", "n_rows", whole.alias("whole"))
            .agg(F.array_sort(F.collect_set(new)).alias("new_values"), F.sum(F.abs(own - was) - was).cast(exact).alias("beyond"))
            .select("source_file", "column_name", "n_rows", "new_values",
                    rounded_ratio(F.col("whole") + F.col("beyond"), 2 * F.col("whole"), 6).alias("shift")))
