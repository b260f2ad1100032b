"""Structured Streaming jobs over raw student rows.

Raw rows arrive as Parquet files in any order and any batch sizes. Each
job harmonises and filters rows with the staging rules, keeps its state
in the checkpoint folder (so a restart resumes without repeating or
skipping input) and writes its result so that replaying a micro-batch
gives the same output:

* staging append: streaming de-duplication on the six staged columns,
  appended to a Parquet file sink (exactly-once through its commit log);
* profile counts and monthly load volume: stateful aggregations in
  update mode, upserted into a versioned table after each batch;
* flagship export: two streaming de-duplications feed learner counts per
  export row and per age group, kept in versioned count tables; the export
  is rebuilt from those counts after each batch.

No watermark is set: late rows must still count, so state is kept for
every key. The keys are the staged grain values, profile groups and
calendar months, the same size as the published results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..plans import models as M


def student_stream(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw student rows as a stream of Parquet files under `path` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def staged_stream(raw: DataFrame) -> DataFrame:
    """Harmonised rows that staging keeps, each six-column value once over the whole stream."""
    return M.kept_student_rows(raw).select(*M.STUDENT_COLUMNS).dropDuplicates(M.STUDENT_COLUMNS)


class VersionedTable:
    """A table replaced after each micro-batch: version N is written whole to
    its own folder (overwritten if batch N is replayed) and readers take the
    newest version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.written: list[int] = []
        self._folder = spark._jvm.org.apache.hadoop.fs.Path(root)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def _name(self, version: int) -> str:
        return f"version={version:012d}"

    def write(self, df: DataFrame, version: int) -> None:
        """Writes a version, then removes those of this run but the last two."""
        df.write.mode("overwrite").parquet(f"{self.root}/{self._name(version)}")
        self.written.append(version)
        while len(self.written) > 2:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder, self._name(self.written.pop(0)))
            self._files.delete(old, True)

    def versions(self) -> list[int]:
        """Stored versions, by the names of their folders."""
        if not self._files.exists(self._folder):
            return []
        names = [entry.getPath().getName() for entry in self._files.listStatus(self._folder)]
        return sorted(int(n.split("=")[1]) for n in names if n.startswith("version="))

    def latest(self, before: int | None = None) -> DataFrame | None:
        """Newest version, or the newest one older than `before` (a replayed
        batch must build on the version before its own, never read the
        folder it is about to overwrite)."""
        known = [v for v in self.versions() if before is None or v < before]
        return self.spark.read.parquet(f"{self.root}/{self._name(known[-1])}") if known else None


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    """Runs a stream over all input there is, with its state on disk and not in the heap.

    A stream that was started with another state store keeps that one.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    q.awaitTermination()


def _upsert(table: VersionedTable, keys: list[str]):
    """foreachBatch function replacing the rows of updated keys."""
    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        prev = table.latest(before=batch_id)
        new = batch if prev is None else prev.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        table.write(new, batch_id)
        batch.unpersist()
    return step


def stream_staging_append(raw: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Appends each staged grain value once to the Parquet table at `out_path`."""
    spark = raw.sparkSession
    _run(spark, staged_stream(raw).writeStream.format("parquet").option("path", out_path)
         .outputMode("append"), checkpoint)
    return spark.read.parquet(out_path)


def stream_profile_counts(raw: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Distinct learners per profile group, updated in place after each batch.

    Within one group the staged rows differ only by user_id, so counting
    de-duplicated staged rows per group counts distinct learners.
    """
    spark = raw.sparkSession
    counts = (staged_stream(raw).groupBy(*M.PROFILE_GRAIN)
              .agg(F.count(F.lit(1)).alias("nb_etudiants")))
    table = VersionedTable(spark, table_root)
    _run(spark, counts.writeStream.outputMode("update").foreachBatch(_upsert(table, M.PROFILE_GRAIN)),
         checkpoint)
    return table.latest()


def stream_monthly_load_volume(raw: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Raw rows loaded per calendar month, and those staging's rules keep."""
    spark = raw.sparkSession
    h = M.harmonize_students(raw)
    monthly = (h.groupBy(F.date_trunc("month", F.col("loaded_at")).cast("timestamp_ntz").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(M.student_reject_reason().isNull()).alias("n_kept")))
    table = VersionedTable(spark, table_root)
    _run(spark, monthly.writeStream.outputMode("update").foreachBatch(_upsert(table, ["month_start"])),
         checkpoint)
    return table.latest()


def _add_counts(prev: DataFrame | None, delta: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Adds a batch's count deltas to the stored counts (both aggregated, small)."""
    if prev is None:
        return delta
    j = prev.withColumnRenamed(measure, "__old").join(delta, keys, "full")
    return j.select(*keys, (F.coalesce("__old", F.lit(0)) + F.coalesce(measure, F.lit(0)))
                    .cast("bigint").alias(measure))


def stream_fct_export_unifie(raw: DataFrame, cells: DataFrame, state_root: str,
                             checkpoint: str) -> DataFrame:
    """Keeps the flagship export current as raw rows stream in.

    Two streaming de-duplications run on the kept rows: on the six staged
    columns (each new value is one more learner of its export row) and on
    (year, region, age group, learner) (one more learner of its age group,
    any gender). Each batch adds its new values to two count tables, and the
    export is rebuilt from those counts and the census cells, so the work
    per batch depends on the number of groups, not on the rows seen so far.
    """
    spark = raw.sparkSession
    n_table = VersionedTable(spark, f"{state_root}/row_counts")
    a_table = VersionedTable(spark, f"{state_root}/age_counts")
    export = VersionedTable(spark, f"{state_root}/export")
    cells = cells.persist()
    kept = M.kept_student_rows(raw).select(*M.STUDENT_COLUMNS) \
        .withColumnRenamed("year_path_started", "year")
    grain = ["year", "region", "age_group", "gender", "path_category_name", "user_id"]
    rows = kept.dropDuplicates(grain).select(F.lit("row").alias("kind"), *grain)
    pairs = (kept.select("year", "region", "age_group", "user_id")
             .dropDuplicates(["year", "region", "age_group", "user_id"])
             .select(F.lit("pair").alias("kind"), "year", "region", "age_group",
                     F.lit(None).cast("string").alias("gender"),
                     F.lit(None).cast("string").alias("path_category_name"), "user_id"))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        dn = (batch.where(F.col("kind") == "row").groupBy(*M.EXPORT_GRAIN)
              .agg(F.count(F.lit(1)).alias("nb_etudiants")))
        da = (batch.where(F.col("kind") == "pair").groupBy(*M.AGE_GRAIN)
              .agg(F.count(F.lit(1)).alias("nb_inscrits_tous_genres")))
        n_new = _add_counts(n_table.latest(before=batch_id), dn, M.EXPORT_GRAIN, "nb_etudiants")
        a_new = _add_counts(a_table.latest(before=batch_id), da, M.AGE_GRAIN,
                            "nb_inscrits_tous_genres")
        n_table.write(n_new, batch_id)
        a_table.write(a_new, batch_id)
        counts = n_table.latest().join(a_table.latest(), M.AGE_GRAIN, "left")
        export.write(M.export_from_counts(counts, cells), batch_id)
        batch.unpersist()

    _run(spark, rows.unionByName(pairs).writeStream.outputMode("append").foreachBatch(step), checkpoint)
    out = export.latest()
    if out is None:
        empty = spark.createDataFrame([], "year int, region string, age_group string, gender string, "
                                          "path_category_name string, nb_etudiants bigint, "
                                          "nb_inscrits_tous_genres bigint")
        out = M.export_from_counts(empty, cells)
    return out


def stream_rejected_student_rows(raw: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Appends every raw row that staging drops, with the first rule it
    breaks, to the quarantine table at `out_path` as rows stream in.

    The job keeps no state: each row is judged on its own, so the file
    sink's commit log alone makes the appends exactly-once across restarts.
    """
    from ..plans.quality import rejected_student_rows
    spark = raw.sparkSession
    _run(spark, rejected_student_rows(raw).writeStream.format("parquet").option("path", out_path)
         .outputMode("append"), checkpoint)
    return spark.read.parquet(out_path)
