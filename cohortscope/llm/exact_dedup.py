"""Exact de-duplication of documents whose texts agree once white space is removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    salts: int = 16,
    prefer: tuple[str, ...] = (),
) -> DataFrame:
    """Say for every document which equal document stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row. Of
    equal texts the longest original stays, ties going to the least values of the whole-number
    columns ``prefer``, null last, and then to the smallest id.

    Copies are merged in three steps, and each groups by the whole content beside its
    digest: within the input partition (Spark's partial aggregate), within one of ``salts``
    parts of a digest, and over the parts. A group of any size therefore reaches the last
    step as at most ``salts`` rows. Documents then find their group by SHA-256 and a second,
    independent hash of the content, so no text travels a third time.

    Null texts are empty texts and equal each other. A row without an id is counted, and is
    the one that stays only where no copy has an id. Rows that share both id and content
    stay or go together. Other columns are ignored; an empty table gives an empty result.
    """
    content = without_white_space(F.col(text_column))
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.length(text_column), F.lit(0)).alias("n_chars"),
        F.array(*(F.bitwise_not(F.col(c).cast("long")) for c in prefer)).cast("array<long>").alias("preference"),
        content.alias("content"),
        F.sha2(content, 256).alias("text_sha256"),
        F.xxhash64(content).alias("second_hash"),
    )
    # The largest (length, ~id) belongs to the longest text with the smallest id.
    ranked = F.struct("n_chars", "preference", F.bitwise_not("doc_id").alias("id_rank"))
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("text_sha256", "salt", "second_hash", "content")
        .agg(F.max(ranked).alias("best"), F.count("*").alias("copies"))
    )
    groups = (
        salted.groupBy("text_sha256", "second_hash", "content")
        .agg(F.max("best").alias("best"), F.sum("copies").alias("copies"))
        .where("copies > 1")
        .select(
            "text_sha256", "second_hash", "copies", F.bitwise_not("best.id_rank").alias("best_id")
        )
    )
    members = rows.select("doc_id", "text_sha256", "second_hash")
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return members.join(groups, ["text_sha256", "second_hash"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
