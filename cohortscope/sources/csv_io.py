"""CSV and Parquet sinks for report tables, and readers of CSV files on storage."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

BOM = "﻿"


def plain_number(c: Column) -> Column:
    """A double as text in plain decimal notation (Spark would write 1.0E7)."""
    s = c.cast("string")
    dec = c.cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(dec, "0+$", ""), r"\.$", ".0")
    return F.when(F.isnan(c) | F.abs(c).isin(float("inf")), s) \
        .when(s.contains("E"), trimmed).otherwise(s)


def text_frame(df: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Casts every column to text the way the CSV files show it: fractional
    numbers in plain notation (optionally with a decimal comma), the rest
    as Spark casts them, NULL kept as NULL."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType, DecimalType)):
            t = plain_number(c.cast("double"))
            if decimal_comma:
                t = F.translate(t, ".", ",")
        elif f.dataType.typeName() == "array":
            t = F.to_json(c)
        else:
            t = c.cast("string")
        cols.append(t.alias(f.name))
    return df.select(*cols)


def storage(spark: SparkSession, path: str):
    """The Hadoop file system that holds `path`, and `path` as its own path type."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark._jsc.hadoopConfiguration()), there


def commit_single_file(spark: SparkSession, parts: str, path: str) -> None:
    """Renames the only part file in the folder `parts` to `path`.

    A rename is one step on HDFS and local disks, so `path` appears whole or not at all.
    """
    files, folder = storage(spark, parts)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = [f.getPath() for f in files.listStatus(folder) if f.getPath().getName().startswith("part-")]
    if len(found) != 1:
        raise ValueError(f"expected one part file, found {len(found)}")
    files.mkdirs(target.getParent())
    if files.exists(target) or not files.rename(found[0], target):
        raise FileExistsError(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", bom: bool = False,
              decimal_comma: bool = False, limit: int | None = None,
              single_file: bool = True, encoding: str = "UTF-8") -> None:
    """Writes a CSV with a header line, NULL as an empty field, text untrimmed,
    RFC 4180 quoting (a quote inside a field is doubled) and numbers in
    plain notation. A BOM, if asked, is written before the first header name.

    By default `path` becomes one file in the frame's order. It is written
    beside its place first and then renamed, so a stop midway leaves no
    file under `path`. One task writes it, which suits report tables; with
    single_file=False `path` is a folder that many tasks fill.
    """
    out = text_frame(df, decimal_comma=decimal_comma)
    if limit is not None:
        out = out.limit(limit)
    if bom:
        out = out.withColumnRenamed(out.columns[0], BOM + out.columns[0])
    folder, _, name = path.rpartition("/")
    parts = f"{folder}/_{name}-{uuid.uuid4().hex}" if single_file else path
    if single_file:
        files, target = storage(df.sparkSession, path)
        if files.exists(target):
            raise FileExistsError(path)
        out = out.coalesce(1)
    try:
        (out.write.mode("errorifexists")
         .option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
         .option("nullValue", "").option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("encoding", encoding)
         .csv(parts))
        if single_file:
            commit_single_file(df.sparkSession, parts, path)
    finally:
        if single_file:  # the folder of part files is this call's own
            files.delete(df.sparkSession._jvm.org.apache.hadoop.fs.Path(parts), True)


def export_csv_if_not_empty(df: DataFrame, path: str, sep: str = ",", bom: bool = True,
                            decimal_comma: bool = False) -> int:
    """Writes `df` unless it is empty; returns the number of rows written (0 if skipped)."""
    n = df.count()
    if n:
        write_csv(df, path, sep=sep, bom=bom, decimal_comma=decimal_comma)
    return n


def write_csv_french(df: DataFrame, path: str) -> None:
    """';' separator, decimal comma in fractional columns, UTF-8 with a BOM;
    integer columns such as years stay integer text."""
    write_csv(df, path, sep=";", bom=True, decimal_comma=True)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def read_csv_typed(spark, path: str, schema, null_tokens=("NULL",), sep: str = ","):
    """Reads a delimited file with a header, '"' quoting, trimmed fields and
    the given NULL tokens (tokens beyond the first are applied after reading)."""
    reader = (spark.read.schema(schema).option("header", True).option("sep", sep)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
              .option("nullValue", null_tokens[0] if null_tokens else None))
    df = reader.csv(path)
    extra = list(null_tokens[1:])
    if extra:
        df = df.select(*[F.when(F.col(f.name).cast("string").isin(*extra), None)
                         .otherwise(F.col(f.name)).alias(f.name) for f in schema.fields])
    return df


# ------------------------------------------------------- CSV files on storage

def _all_columns_read(df: DataFrame) -> DataFrame:
    """Touches every column, so the CSV parser validates all of them (it
    otherwise checks only the columns a query needs)."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns])


def load_csv_lenient(spark, path: str, schema, target: str, null_tokens=("", "NULL")) -> DataFrame:
    """Replaces a typed table from CSV files, skipping malformed rows.

    Rows with a wrong field count or a value that does not fit its type are
    dropped (DROPMALFORMED); every column is materialised so the check
    covers all of them. Returns the published table.
    """
    from .tables import materialize
    df = (spark.read.schema(schema).option("header", True).option("mode", "DROPMALFORMED")
          .option("quote", '"').option("escape", '"')
          .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
          .option("nullValue", "NULL").csv(path))
    extra = [t for t in null_tokens if t not in ("NULL",)]
    if extra:
        df = df.select(*[F.when(F.col(f.name).cast("string").isin(*extra), None)
                         .otherwise(F.col(f.name)).alias(f.name) for f in schema.fields])
    return materialize(_all_columns_read(df), target)


def load_csv_strict(spark, path: str, schema, target: str) -> DataFrame:
    """Replaces a typed table from CSV files mapped by position; one bad row
    aborts the load.

    The whole file is validated first with a write to the `noop` sink
    (FAILFAST over every column); only then is the target written, so a
    failed load leaves the previous table untouched.
    """
    from .tables import materialize
    df = (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
          .option("enforceSchema", True).option("quote", '"').option("escape", '"')
          .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
          .option("nullValue", "NULL").csv(path))
    df = _all_columns_read(df)
    df.write.format("noop").mode("overwrite").save()
    return materialize(df, target)


def file_encoding(spark, path: str) -> str:
    """'UTF-8' if every line of the file is valid UTF-8, else 'ISO-8859-1'.

    The text source hands the bytes of a line on as they are, so many tasks
    can check one file, and a replacement character that the file itself
    holds is no reason to doubt it.
    """
    lines = spark.read.text(path)
    valid = lines.agg(F.bool_and(F.is_valid_utf8("value"))).first()[0]
    return "ISO-8859-1" if valid is False else "UTF-8"


def read_csv_with_fallback(spark, path: str, sep: str = ",", schema=None, **options):
    """Reads a CSV file as UTF-8, or as Latin-1 if its bytes are not valid
    UTF-8; returns (frame, encoding used). `options` go to Spark's CSV reader."""
    encoding = file_encoding(spark, path)
    options = {"header": True, "inferSchema": schema is None} | options
    reader = spark.read.options(sep=sep, encoding=encoding, **options)
    return (reader.schema(schema) if schema is not None else reader).csv(path), encoding


def csv_files(spark, folder: str) -> dict[str, str]:
    """Paths of the `*.csv` files in a folder by name, without the suffix; none if it is missing.

    Only the listing is read, not the files.
    """
    try:
        listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
        paths = [row.path for row in listing.select("path").collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        paths = []
    return {path.rsplit("/", 1)[-1][:-len(".csv")]: path for path in sorted(paths)}


def load_datasets(spark, dirs, required, optional=(), schemas=None):
    """Finds named CSV files in the first directory holding them.

    Returns (frames by name, missing names). A missing optional file yields
    an empty frame with its schema (from `schemas`); one missing required
    file makes every frame empty, since the analysis cannot run without it.
    """
    from pyspark.sql.types import StructType
    schemas = schemas or {}
    found = {}
    for folder in reversed(dirs):
        found |= csv_files(spark, folder)
    names = (*required, *optional)
    missing = [n for n in names if n not in found]
    frames = {}
    for n in names:
        if n in found and not set(missing) & set(required):
            frames[n] = read_csv_with_fallback(spark, found[n], schema=schemas.get(n))[0]
        else:
            frames[n] = spark.createDataFrame([], schemas.get(n, StructType([])))
    return frames, missing
