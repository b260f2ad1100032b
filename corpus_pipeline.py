"""Pipeline from raw documents to token ids for language-model training.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage before it
kept. All but the last return the columns of ``documents``; the first three add a number for
each row, by which copies are told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.bpe_words import encode_documents
from cohortscope.llm.exact_dedup import exact_duplicates
from cohortscope.llm.jobs import tokenizer_file
from cohortscope.llm.language_id import UNKNOWN, fit_languages, predict_languages
from cohortscope.llm.simhash_dedup import near_duplicates
from cohortscope.llm.source_mixing import mix_documents
from cohortscope.llm.storage import ensure_checkpoints, passing_folders, remove, shared_folder, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Column that the first stages add; a long of this name is taken for the number of each row.
ROW = "pipeline_row"
#: Probability from which a predicted language overrules the document's label.
SURE = 0.9


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with a stored number for each row, since ids can be missing or repeated."""
    if dict(docs.dtypes).get(ROW) == "bigint":
        return docs.select(*COLUMNS, ROW)
    return stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias(ROW)), "numbered")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language; set the language to the predicted one.

    A label stays where the prediction is unsure. Without any label to learn from, all texts
    with a letter stay as they are. Adds the number of each row.
    """
    docs = docs.select(*COLUMNS)
    model = fit_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    if model.languages:
        found = predict_languages(docs, model).where(F.col("lang_pred") != UNKNOWN)
        sure = F.col("lang").isNull() | (F.col("score") >= SURE)
        found = found.withColumn("lang", F.when(sure, F.col("lang_pred")).otherwise(F.col("lang")))
    else:
        found = docs.where(F.col("text").rlike(r"\p{L}"))
    return found.select(*COLUMNS, F.monotonically_increasing_id().alias(ROW))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the longest with the smallest id."""
    docs = keyed(docs)
    dropped = exact_duplicates(docs, id_column=ROW, prefer=("doc_id",)).where("NOT kept")
    return docs.join(dropped.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(*COLUMNS, ROW)


def distant_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows with that id, or without any, the first stays.
    """
    docs = keyed(docs)
    found = near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text"))
    members = found.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group"))
    members = stored(members.join(docs.select(ROW, "doc_id"), ROW), "near-copies")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)
    first = members.groupBy("group").agg(F.min(rank).alias("first")).select(f"first.{ROW}")
    dropped = members.select(ROW).join(first, ROW, "left_anti")
    return docs.join(dropped, ROW, "left_anti").select(*COLUMNS, ROW)


def target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their token shares."""
    ensure_checkpoints(spark)
    mixed = mix_documents(keyed(docs), carry=("text", "n_chars", ROW), draw_by=ROW)
    return mixed.where("sampled").select(*COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents that are left: ``doc_id, n_tokens, ids``."""
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distant_texts),
    ("mixing", target_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it.

    What a stage stored on its way, and the result before it, are removed once it is written.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES[:-1]:
        path = shared_folder(spark, name.replace(" ", "-"))
        with passing_folders(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if before:
            remove(spark, before)
        docs, before = spark.read.parquet(path), path
    return STAGES[-1][1](spark, docs, sf_dir)
