"""Loading delivered files: geography (lenient), census (strict), student exports.

Loads read the landing table of raw lines. The geography load skips
malformed lines; the census load validates every line and every column
before it touches the target, so one bad line aborts the whole load and
leaves the previous table in place. Student exports are ingested
restartably: accepted lines and quarantined lines are appended in
batches keyed by (file_name, line_no), and a rerun appends only keys not
stored yet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.landing import INTEGER_TEXT, UTF8, parsed_lines, typed_fields
from ..sources.tables import bounded_broadcast, cut_lineage, materialize, new_run_id
from . import models as M

GEO_FILE = "depot/geo_ref_department_region.csv"
CENSUS_FILE = "depot/insee_population_enrichi.csv"
EXPORTS_PREFIX = "exports/"

GEO_SCHEMA = [("department_code", "string"), ("department_name", "string"),
              ("region_code", "string"), ("region_name", "string"), ("is_drom", "int"),
              ("drom_group", "string")]

CENSUS_SCHEMA = ([("year", "int"), ("department_code", "string"), ("department_name", "string")]
                 + [(f"{p}_{s}", "bigint") for p in ("ensemble", "hommes", "femmes")
                    for s in ("0_19", "20_39", "40_59", "60_74", "75_plus", "total")]
                 + [("region_code", "string"), ("region_name", "string"), ("is_drom", "int"),
                    ("drom_group", "string")])

EXPORT_FIELDS = M.STUDENT_COLUMNS


class LoadError(RuntimeError):
    """A strict load found bad lines and left its target unchanged."""


@dataclass
class LoadResult:
    file_name: str
    ok: bool
    n_lines: int
    n_rejected: int
    rows: DataFrame | None
    message: str = ""


def _rows(p: DataFrame, schema) -> DataFrame:
    return p.select(*typed_fields(F.col("fields"), [n for n, _ in schema], [t for _, t in schema]))


def load_geo_reference(lines: DataFrame, file_name: str = GEO_FILE,
                       target: str = "geo_ref_department_region") -> LoadResult:
    """Keeps well-formed lines with exactly 6 fields whose fifth field is NULL or a
    one-digit integer, skips the others, and replaces the geography table."""
    p = parsed_lines(lines.where(F.col("file_name") == file_name), encoding=UTF8)
    is_drom = F.get(F.col("fields"), 4)
    keep = F.col("well_formed") & (F.col("n_fields") == len(GEO_SCHEMA)) & (is_drom.isNull() | is_drom.rlike(r"^[+-]?[0-9]$"))
    p = p.withColumn("__keep", keep).persist()
    counts = p.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("__keep")).alias("bad")).first()
    rows = materialize(_rows(p.where(F.col("__keep")), GEO_SCHEMA), target)
    p.unpersist()
    return LoadResult(file_name, True, counts["n"], counts["bad"], rows,
                      f"{counts['bad']} malformed lines skipped")


def geo_audit(rows: DataFrame, skipped: int) -> DataFrame:
    """Row count, codes occurring more than once and rows missing a key."""
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(skipped).cast("bigint").alias("n_skipped_lines"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("department_code"))).alias("n_duplicate_rows"),
        F.count_if(F.col("department_code").isNull() | F.col("region_name").isNull())
        .alias("n_missing_keys"))


def census_line_errors(p: DataFrame) -> F.Column:
    """Predicate: the line is malformed, has a field count other than 25, or a
    non-integer in year, a measure or is_drom."""
    bad = ~F.col("well_formed") | (F.col("n_fields") != len(CENSUS_SCHEMA))
    for i, (_, t) in enumerate(CENSUS_SCHEMA):
        if t in ("int", "bigint"):
            v = F.get(F.col("fields"), i)
            bad = bad | (v.isNotNull() & (~v.rlike(INTEGER_TEXT) | v.try_cast(t).isNull()))
    return bad


def load_census_strict(lines: DataFrame, file_name: str = CENSUS_FILE,
                       target: str = "insee_population_enrichi") -> LoadResult:
    """Maps 25 fields by position. Every line is validated first (one
    aggregate over all columns); if any is bad nothing is written."""
    p = parsed_lines(lines.where(F.col("file_name") == file_name), encoding=UTF8)
    p = p.withColumn("__bad", census_line_errors(p)).persist()
    counts = p.agg(F.count(F.lit(1)).alias("n"), F.count_if("__bad").alias("bad")).first()
    if counts["n"] == 0:
        p.unpersist()
        return LoadResult(file_name, False, 0, 0, None, "census delivery is missing or empty")
    if counts["bad"]:
        p.unpersist()
        return LoadResult(file_name, False, counts["n"], counts["bad"], None,
                          f"{counts['bad']} bad lines; load aborted, target unchanged")
    rows = materialize(_rows(p, CENSUS_SCHEMA), target)
    p.unpersist()
    return LoadResult(file_name, True, counts["n"], 0, rows, "loaded")


# ------------------------------------------------------------ student exports

def parse_student_exports(lines: DataFrame, prefix: str = EXPORTS_PREFIX) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) data lines of the student export files.

    Fields are taken as read (no trimming); an unquoted empty field or
    NULL token is NULL. Well-formed lines with exactly six fields are accepted.
    """
    p = parsed_lines(lines.where(F.col("file_name").startswith(prefix)), trim=False,
                     quoted_empty_is_null=False)
    ok = F.col("well_formed") & (F.col("n_fields") == len(EXPORT_FIELDS))
    accepted = p.where(ok).select(
        "file_name", "line_no",
        *typed_fields(F.col("fields"), EXPORT_FIELDS, ["string"] * len(EXPORT_FIELDS)),
        "encoding")
    rejected = p.where(~ok).select("file_name", "line_no", "n_fields", F.col("text").alias("line"),
                                   "encoding")
    return accepted, rejected


def _read_batches(spark, root: str) -> DataFrame | None:
    """Everything stored under `root`, or None before the first batch commits."""
    try:
        return spark.read.parquet(root).drop("batch")
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_new_keys(df: DataFrame, root: str, keys: list[str]) -> DataFrame:
    """Appends the rows of `df` whose keys are not stored under `root` yet,
    as one new batch folder, and returns everything stored.

    A batch becomes visible only when its write job commits, so a stop
    midway leaves no partial batch, and a rerun adds exactly the keys
    still missing.
    """
    spark = df.sparkSession
    stored = _read_batches(spark, root)
    new = df
    if stored is not None:
        # Probe the stored keys against the (small, size-checked) keys of the
        # new rows instead of shuffling the whole stored table on every run.
        # NULL is a key value like any other.
        incoming = bounded_broadcast(df.select(*[F.col(k).alias(f"new_{k}") for k in keys]).distinct())
        same = [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in keys]
        present = stored.select(*keys).join(incoming, same, "left_semi").distinct()
        present = present.toDF(*[f"old_{k}" for k in keys])
        new = df.join(present, [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in keys], "left_anti")
    new = new.persist()
    if not new.isEmpty():
        new.write.mode("errorifexists").parquet(f"{root}/batch={new_run_id()}")
    new.unpersist()
    out = _read_batches(spark, root)
    return out if out is not None else df.limit(0)


def ingest_student_exports(lines: DataFrame, state_root: str) -> tuple[DataFrame, DataFrame]:
    """Ingests the export files restartably; returns (accepted, quarantined)
    rows stored so far, each (file_name, line_no) once."""
    accepted, rejected = parse_student_exports(lines)
    stored = append_new_keys(accepted.withColumn("loaded_at", F.localtimestamp()),
                             f"{state_root}/raw_student_exports", ["file_name", "line_no"])
    quarantine = append_new_keys(rejected, f"{state_root}/quarantined_export_lines",
                                 ["file_name", "line_no"])
    return stored, quarantine


def merge_into_staging(existing_staged: DataFrame, new_raw: DataFrame, root: str) -> DataFrame:
    """Upserts the staged table and new raw student rows into the merged one.

    New rows are harmonised and filtered like staging. Of both sources, only
    six-column values that the target lacks are inserted, on every run, so
    rows that either source gained since the last merge are picked up and
    repeating or resuming the merge changes nothing."""
    new_staged = M.stg_etudiants(new_raw.select(*M.STUDENT_COLUMNS))
    both = existing_staged.select(*M.STUDENT_COLUMNS).union(new_staged.select(*M.STUDENT_COLUMNS))
    return append_new_keys(both.distinct(), root, M.STUDENT_COLUMNS).select(*M.STUDENT_COLUMNS)


def review_export_delivery(lines: DataFrame, raw_students: DataFrame) -> DataFrame:
    """What merging the delivered student exports would do, per file; nothing is merged.

    Every line after the header is malformed, dropped by staging, already
    known or new. The delivery is parsed once and stored. Its distinct
    values are then looked for among the staged rows: while they are few
    they are broadcast, so the student table is read but not shuffled.
    """
    files = lines.where(F.col("file_name").startswith(EXPORTS_PREFIX))
    accepted, _ = parse_student_exports(lines)
    parsed = M.harmonize_students(accepted).withColumn("reason", M.student_reject_reason())
    value = [f"h_{c}" for c in M.STUDENT_COLUMNS]
    parsed = cut_lineage(parsed.select("file_name", *value, "reason"), "reviewed_export_lines")
    kept = parsed.where(F.col("reason").isNull())

    staged = M.kept_student_rows(raw_students).select(*(F.col(c).alias(f"h_{c}") for c in M.STUDENT_COLUMNS))
    known = staged.join(bounded_broadcast(kept.select(*value).distinct()), value, "left_semi").distinct()
    marked = kept.join(known.withColumn("known", F.lit(True)), value, "left")
    new = F.col("known").isNull()
    per_file = marked.groupBy("file_name").agg(
        F.count_if(~new).alias("n_known"), F.count_if(new).alias("n_new"),
        F.count_distinct(F.when(new, F.struct(*value))).alias("n_new_values"))

    regions = kept.select("file_name", "h_region").distinct()
    heard_of = staged.join(bounded_broadcast(regions.select("h_region").distinct()), "h_region", "left_semi")
    unheard = regions.join(heard_of.select("h_region").distinct(), "h_region", "left_anti")
    unheard = unheard.groupBy("file_name").agg(F.array_sort(F.collect_set("h_region")).alias("new_regions"))

    sizes = files.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("n_lines"))
    read = parsed.groupBy("file_name").agg(F.count("*").alias("n_read"), F.count("reason").alias("n_dropped"))
    review = sizes.join(read, "file_name", "left").join(per_file, "file_name", "left").join(unheard, "file_name", "left")

    def number(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint")

    return review.select(
        "file_name", "n_lines", (F.col("n_lines") - number("n_read")).alias("n_malformed"),
        *(number(c).alias(c) for c in ("n_dropped", "n_known", "n_new", "n_new_values")),
        F.coalesce("new_regions", F.array().cast("array<string>")).alias("new_regions"))
