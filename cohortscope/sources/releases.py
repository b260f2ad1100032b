"""Numbered releases of a table: all or nothing, with every earlier one still readable.

A release is a folder of its own with the rows as Parquet, the same rows as
one CSV file, and nothing that later releases touch. It exists once its
manifest does: a small JSON file with the next free number, renamed into
place last. The manifest with the highest number is the current release, so
a publisher that stops midway leaves the release before it current and whole.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .csv_io import storage, write_csv
from .tables import new_run_id, output_path, register_table


def release_manifests(spark: SparkSession, name: str) -> list[dict]:
    """Manifests of all releases of `name`, the current one first."""
    files, folder = storage(spark, output_path(spark, "releases", name, "manifests"))
    if not files.exists(folder):
        return []
    paths = [f.getPath() for f in files.listStatus(folder) if f.getPath().getName().endswith(".json")]
    texts = spark.read.text([p.toString() for p in paths], wholetext=True).collect() if paths else []
    return sorted((json.loads(row.value) for row in texts), key=lambda m: m["number"], reverse=True)


def read_release(spark: SparkSession, name: str, back: int = 0) -> DataFrame:
    """Rows of the current release of `name`, or of the one `back` releases before it."""
    manifests = release_manifests(spark, name)
    if back >= len(manifests):
        raise LookupError(f"{name} has {len(manifests)} releases")
    return spark.read.parquet(manifests[back]["rows"])


def publish_release(rows: DataFrame, name: str, csv_name: str) -> dict:
    """Publishes `rows`, in their order, as the next release of `name`; returns its manifest.

    The catalog tables `<name>` and `<name>_previous` then show the current
    release and the one before it. Two publishers at once cannot both take
    a number: the later one fails and its release stays invisible.
    """
    spark = rows.sparkSession
    before = release_manifests(spark, name)
    folder = output_path(spark, "releases", name, f"release={new_run_id()}")
    rows.write.mode("errorifexists").parquet(f"{folder}/rows.parquet")
    stored = spark.read.parquet(f"{folder}/rows.parquet")
    write_csv(rows, f"{folder}/{csv_name}")
    manifest = {"number": before[0]["number"] + 1 if before else 1, "rows": f"{folder}/rows.parquet",
                "csv": f"{folder}/{csv_name}", "row_count": stored.count(), "columns": stored.columns}

    files, draft = storage(spark, f"{folder}/manifest.json")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps(manifest).encode()))
    stream.close()
    _, place = storage(spark, output_path(spark, "releases", name, "manifests", f"{manifest['number']:08d}.json"))
    files.mkdirs(place.getParent())
    if files.exists(place) or not files.rename(draft, place):
        raise FileExistsError(f"release {manifest['number']} of {name} was published meanwhile")

    register_table(spark, name, manifest["rows"])
    if before:
        register_table(spark, f"{name}_previous", before[0]["rows"])
    return manifest


def row_changes(old: DataFrame, new: DataFrame, keys: list[str], shown: list[str]) -> DataFrame:
    """What became of every row between two versions of a table with unique, non-null `keys`.

    `change` is 'added', 'removed', 'changed' (any other column differs,
    NULL equals NULL) or 'unchanged'; the columns in `shown` come from both
    versions as `<column>_old` and `<column>_new`.
    """
    others = [c for c in new.columns if c not in keys]
    was = old.select(*keys, F.struct(*others).alias("was"))
    now = new.select(*keys, F.struct(*others).alias("now"))
    change = (F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed")
              .when(~F.col("was").eqNullSafe(F.col("now")), "changed").otherwise("unchanged"))
    values = [F.col(f"{side}.{c}").alias(f"{c}_{suffix}") for c in shown for side, suffix in (("was", "old"), ("now", "new"))]
    return was.join(now, keys, "full").select(*keys, change.alias("change"), *values)
