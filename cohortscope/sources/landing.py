"""Delivered files stored as raw lines: encodings, CSV fields and file inventory.

The landing table holds one row per delivered line (`file_name`,
`line_no`, `raw` bytes without the newline). Everything here is a Spark
expression over those rows: the encoding of a file is decided by one
grouped aggregate, lines are decoded with `decode`, and fields are split
with a regular expression and unquoted with higher-order functions, so
parsing runs on the executors in parallel however large a file is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import bounded_broadcast

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
BOM_CHAR = "﻿"

# One CSV field after a comma (the line is matched with a comma put in
# front, so every match consumes its delimiter and empty fields are never
# skipped): a double-quoted field (a doubled quote stands for one quote),
# else anything up to the next comma. Possessive repeats keep the matcher from
# recursing once per character of a long field.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_TRIMMED = rf',( *{_QUOTED} *(?=,|\z)|[^,]*)'
_FIELD_RAW = rf',({_QUOTED}(?=,|\z)|[^,]*)'
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def file_encodings(lines: DataFrame) -> DataFrame:
    """Per file: 'UTF-8' if every line is valid UTF-8, else 'ISO-8859-1'.

    A grouped aggregate with map-side partial aggregation, so a very large
    file is checked by many tasks and only one boolean per task is shuffled.
    """
    return (lines.groupBy("file_name")
            .agg(F.bool_and(F.is_valid_utf8("raw")).alias("__utf8"))
            .select("file_name",
                    F.when(F.col("__utf8"), F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding")))


def decoded_lines(lines: DataFrame, encoding: str | None = None) -> DataFrame:
    """Adds `encoding` and `text`: the line decoded with its file's encoding
    (or with `encoding` when given), without a byte-order mark at the start
    of line 1 or one trailing carriage return. A line that is not valid in
    the given encoding has NULL text.

    The per-file encodings are one row per file and are broadcast back
    after a size check.
    """
    if encoding is None:
        j = lines.join(bounded_broadcast(file_encodings(lines)), "file_name", "left")
    else:
        j = lines.withColumn("encoding", F.lit(encoding))
    text = (F.when(F.col("encoding") == LATIN1, F.decode("raw", LATIN1))
            .when(F.is_valid_utf8("raw"), F.decode("raw", UTF8)))
    text = F.when((F.col("line_no") == 1) & text.startswith(BOM_CHAR),
                  F.substring(text, F.lit(2), F.length(text))).otherwise(text)
    text = F.regexp_replace(text, r"\r\z", "")
    return j.withColumn("text", text)


_WHOLLY_QUOTED = rf"^{_QUOTED}\z"


def _csv_tokens(text: Column, trim: bool) -> Column:
    """Fields of a line as delivered, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), text),
                                F.lit(_FIELD_TRIMMED if trim else _FIELD_RAW), 1)


def well_formed_csv(text: Column, trim: bool = True) -> Column:
    """False if the text is NULL or a field that opens with a quote does not
    end at its closing quote."""
    def broken(t: Column) -> Column:
        v = F.trim(t) if trim else t
        return v.startswith('"') & ~v.rlike(_WHOLLY_QUOTED)
    return F.coalesce(~F.exists(_csv_tokens(text, trim), broken), F.lit(False))


def split_csv(text: Column, trim: bool = True, quoted_empty_is_null: bool = True,
              null_token: str = "NULL") -> Column:
    """Splits a CSV line into an array of fields.

    A field may be enclosed in double quotes, inside which commas are
    literal and a doubled quote is one quote. With trim=True spaces around
    fields are removed. An unquoted empty field or the unquoted NULL token
    is NULL; a quoted empty field is NULL too when quoted_empty_is_null. Text
    after a closing quote stays part of the field, quotes included.
    """
    tokens = _csv_tokens(text, trim)

    def field(t: Column) -> Column:
        v = F.trim(t) if trim else t
        quoted = v.rlike(_WHOLLY_QUOTED)
        inner = F.replace(F.substring(v, F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))
        unquoted_null = (v == "") | (v == null_token)
        return (F.when(quoted & (inner == "") & F.lit(quoted_empty_is_null), F.lit(None))
                .when(quoted, inner)
                .when(unquoted_null, F.lit(None))
                .otherwise(v))
    return F.transform(tokens, field)


def parsed_lines(lines: DataFrame, trim: bool = True, quoted_empty_is_null: bool = True,
                 encoding: str | None = None) -> DataFrame:
    """Decoded data lines (header excluded) with `fields`, `n_fields` and
    `well_formed` (readable text and sound quoting)."""
    d = decoded_lines(lines, encoding).where(F.col("line_no") > 1)
    d = d.withColumn("fields", split_csv(F.col("text"), trim=trim,
                                         quoted_empty_is_null=quoted_empty_is_null))
    return d.withColumns({"n_fields": F.size("fields"),
                          "well_formed": well_formed_csv(F.col("text"), trim)})


def typed_fields(fields: Column, names: Sequence[str], types: Sequence[str]) -> list[Column]:
    """Columns from the fields array by position, integer types via a checked cast."""
    out = []
    for i, (n, t) in enumerate(zip(names, types)):
        v = F.get(fields, i)
        out.append((v.try_cast(t) if t != "string" else v).alias(n))
    return out


def file_kind(name: Column) -> Column:
    return (F.when(name.startswith("depot/geo"), F.lit("geography"))
            .when(name.startswith("depot/insee"), F.lit("census"))
            .when(name.startswith("exports/"), F.lit("students"))
            .otherwise(F.lit("other")))


def inventory(lines: DataFrame) -> DataFrame:
    """One row per delivered file: kind, line counts, encoding, BOM, CRLF and header."""
    bom = F.unhex(F.lit("EFBBBF"))
    cr = F.unhex(F.lit("0D"))
    first = F.min_by("raw", "line_no")
    g = (lines.groupBy("file_name")
         .agg(F.count(F.lit(1)).alias("n_lines"),
              F.bool_and(F.is_valid_utf8("raw")).alias("__utf8"),
              F.bool_and(F.substring("raw", -1, 1) == cr).alias("crlf"),
              first.alias("__first")))
    enc = F.when(F.col("__utf8"), F.lit(UTF8)).otherwise(F.lit(LATIN1))
    head = F.when(F.substring("__first", 1, 3) == bom,
                  F.substring(F.col("__first"), F.lit(4), F.octet_length("__first"))).otherwise(F.col("__first"))
    header = F.when(F.col("__utf8"), F.decode(head, UTF8)).otherwise(F.decode(head, LATIN1))
    header = F.regexp_replace(header, r"\r\z", "")
    return g.select("file_name", file_kind(F.col("file_name")).alias("kind"),
                    F.col("n_lines").cast("bigint").alias("n_lines"),
                    (F.col("n_lines") - 1).cast("bigint").alias("data_lines"),
                    enc.alias("encoding"),
                    (F.substring("__first", 1, 3) == bom).alias("has_bom"),
                    "crlf", header.alias("header"))


def missing_deliveries(inv: DataFrame, required: Sequence[str] = ("geography", "census")) -> DataFrame:
    """Required delivery kinds that have no file."""
    spark = inv.sparkSession
    need = spark.createDataFrame([(k,) for k in required], "kind string")
    return need.join(inv.select("kind").distinct(), "kind", "left_anti")
