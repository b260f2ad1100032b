"""Corpus jobs over a folder of raw tables: each takes ``(spark, folder)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm import (
    bpe_words,
    centroid_clusters,
    exact_dedup,
    language_id,
    license_scan,
    quality_model,
    repeated_passages,
    secret_scan,
    simhash_dedup,
    source_mixing,
    token_files,
    vector_search,
)
from cohortscope.llm.storage import ensure_checkpoints
from cohortscope.sources.tables import scan_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the folder ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def packed_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files written for it."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    return token_files.tokenized_documents(scan_table(spark, base_dir, "documents"), tokenizer)


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling decision of every document under the target token mix."""
    ensure_checkpoints(spark)
    return source_mixing.mix_documents(scan_table(spark, base_dir, "documents"))


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe_words.encode_documents(scan_table(spark, base_dir, "documents"), ranks)
    return bpe_words.decode_documents(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def found_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials found in every document, with a digest of those that stand by themselves."""
    found = secret_scan.secrets_by_document(scan_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which of them stays."""
    return exact_dedup.exact_duplicates(scan_table(spark, base_dir, "documents"))


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a label."""
    docs = scan_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_languages(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    predicted = language_id.predict_languages(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best partners, by integer inner product, of every fiftieth embedding."""
    vectors = scan_table(spark, base_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % 50 == 0)


def license_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses that every document names, by set phrases and by similarity to notices."""
    return license_scan.license_mentions(scan_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash_dedup.near_duplicates(scan_table(spark, base_dir, "documents"))


def unrepeated_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 13-word runs of earlier ones."""
    kept = repeated_passages.without_repeats(scan_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components, with a digest of its centroid."""
    found = centroid_clusters.cluster_vectors(scan_table(spark, base_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the good ones among three quarters of the labels."""
    docs = scan_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    good = scan_table(spark, base_dir, "labels").where((F.col("quality") == 1) & ~held_out)
    model = quality_model.fit_quality(docs.where(~held_out), good)
    return quality_model.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
