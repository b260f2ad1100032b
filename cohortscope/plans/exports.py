"""Reading the exported marts back from a folder of CSV files."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.csv_io import csv_files, read_csv_with_fallback

LOG = logging.getLogger(__name__)

# Exported marts, and whether the analysis can do without one.
EXPORTED_MARTS = {"fct_profil_sociodem": False, "fct_insee_par_region_age": False, "fct_summary_analysis": True}
MART_SCHEMA = [("year", "int"), ("region", "string"), ("age_group", "string"), ("gender", "string"),
               ("path_category_name", "string"), ("nb_etudiants", "bigint"), ("population_insee", "bigint")]
MART_ROW = ", ".join(f"{name} {kind}" for name, kind in [("file_name", "string"), ("encoding", "string"), *MART_SCHEMA])


def load_exported_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the exported marts in `folder`, with the file and encoding each came from.

    A column that a file lacks is NULL, and text comes back as it was
    written. Missing files are logged and listed in the view
    `missing_exports`. Without the profile or the census mart there are no
    rows at all; without the summary mart only its own are missing.
    """
    found = csv_files(spark, folder)
    missing = [name for name in EXPORTED_MARTS if name not in found]
    for name in missing:
        LOG.warning("%s.csv is missing in %s", name, folder)
    spark.createDataFrame([(f"{name}.csv", not EXPORTED_MARTS[name]) for name in missing],
                          "file_name string, required boolean").createOrReplaceTempView("missing_exports")
    parts = [spark.createDataFrame([], MART_ROW)]
    if all(EXPORTED_MARTS[name] for name in missing):
        parts += [_mart(spark, f"{name}.csv", found[name]) for name in EXPORTED_MARTS if name in found]
    return reduce(DataFrame.unionByName, parts)


def _mart(spark: SparkSession, file_name: str, path: str) -> DataFrame:
    # A NULL is an empty field without quotes. With a null value other than the
    # empty text, Spark tells it from a quoted empty text.
    rows, encoding = read_csv_with_fallback(spark, path, inferSchema=False, multiLine=True, quote='"', escape='"',
                                            nullValue="\x01")
    rows = rows.withColumnRenamed("year_path_started", "year")
    columns = [(F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name) for name, kind in MART_SCHEMA]
    return rows.select(F.lit(file_name).alias("file_name"), F.lit(encoding).alias("encoding"), *columns)
