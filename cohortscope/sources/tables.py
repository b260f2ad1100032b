"""Reading named tables and publishing models as views or tables.

Published tables live in a shared workspace folder: the session setting
``spark.cohortscope.workspace`` if given, else the cluster's
``spark.checkpoint.dir``, else the SQL warehouse folder of a local session.
A table is written to a folder of its own for each build and the catalog is
pointed at it only once the write has succeeded, so readers never see a
partly written table and a failed build leaves the previous one in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "spark.cohortscope.workspace"


def scan_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads the Parquet table `name` stored as `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def workspace(spark: SparkSession) -> str:
    """Shared folder for published tables, exports and stream state."""
    for key in (WORKSPACE_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {WORKSPACE_CONF} or spark.checkpoint.dir to a folder that all machines share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_id() -> str:
    """Unique, time-ordered id for one build or export."""
    return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([workspace(spark), *[p.strip("/") for p in parts]])


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Points the catalog table `name` at the Parquet files in `path` and returns them.

    The table is external: files of earlier builds stay. A managed table of
    the same name owns its files, so it is never replaced.
    """
    rows = spark.read.parquet(path)
    spark.catalog.dropTempView(name)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, source="parquet")
        return rows
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is a managed table; publish under another name")
    if spark.table(name).schema == rows.schema:
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE `{name}`")
        spark.catalog.createTable(name, path, source="parquet")
    return rows


def materialize(df: DataFrame, name: str, kind: str = "table") -> DataFrame:
    """Publishes `df` under `name`.

    kind='view' registers the lazy plan as a temporary view. kind='table'
    writes the rows to a new folder of the workspace, then points the catalog
    table at that folder and returns the re-read rows, which also cuts the
    lineage for the models built on top of it.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table":
        raise ValueError(f"unknown materialisation {kind!r}")
    path = output_path(spark, "tables", name, f"build={new_run_id()}")
    df.write.mode("errorifexists").parquet(path)
    return register_table(spark, name, path)


def materialize_in_steps(first: DataFrame, then, name: str) -> DataFrame:
    """Publishes a table written in two steps under one build folder.

    `first` is written, then `then(written first part)` is computed from the
    stored rows and appended to the same folder. The name points at them only
    after both writes have succeeded.
    """
    spark = first.sparkSession
    path = output_path(spark, "tables", name, f"build={new_run_id()}")
    first.write.mode("errorifexists").parquet(path)
    then(spark.read.parquet(path)).write.mode("append").parquet(path)
    return register_table(spark, name, path)


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Marks `df` for broadcast only after checking its row count.

    Used for sides derived from fixed-size reference tables (census cells,
    per-key aggregates of them). If the side turns out larger than
    `max_rows`, it is returned unmarked and Spark plans a shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """Stores `df` once and returns a frame that reads the stored copy.

    The copy is Parquet in the workspace, so that each reader takes only the
    columns it needs. It survives the loss of an executor.
    """
    path = output_path(df.sparkSession, "snapshots", name, new_run_id())
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
