"""Stages of the corpus pipeline on made-up rows with missing and repeated ids."""

import base64
import random

from pyspark.sql import functions as F

import corpus_pipeline as stages
from cohortscope.llm.jobs import tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def frame(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", None) for i, text, lang in rows], SCHEMA)


def tiktoken_text(ids):
    """Text of little-endian 32-bit ids, by the table of ranks."""
    table = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, tokenizer_file("byte_bpe_50k.tiktoken").splitlines())}
    return b"".join(table[int.from_bytes(ids[i : i + 4], "little")] for i in range(0, len(ids), 4)).decode()


def test_copies_go_by_row(spark):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(30)) for letter in "abc")
    rows = [(7, a, "en"), (3, a, "en"), (7, b, "en"), (None, b, "en"), (None, c, "en"), (None, c, "en"), (5, "x", "en"), (5, "x", "en")]
    for stage in (stages.distinct_texts, stages.distant_texts):
        got = stage(spark, frame(spark, rows), "").collect()
        assert sorted((str(r.doc_id), r.text) for r in got) == sorted([("3", a), ("7", b), ("None", c), ("5", "x")])


def test_unlabelled_texts_stay(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "été", None)]
    got = stages.known_language(spark, frame(spark, rows), "").collect()
    assert sorted(r.doc_id for r in got) == [1, 4]


def test_predicted_language_replaces_wrong_labels(spark):
    words = {"en": "the house and water with this other people of", "de": "das haus und wasser mit diesem anderen leute der"}
    rows = [(i, text, lang) for i in range(20) for lang, text in words.items()]
    got = stages.known_language(spark, frame(spark, [*rows, (99, words["de"], "en"), (98, words["en"], None)]), "").collect()
    assert {r.doc_id: r.lang for r in got if r.doc_id > 90} == {99: "de", 98: "en"}


def test_whole_run_on_odd_rows(spark, tmp_path):
    words = {"en": "the house and water with this other people of", "de": "das haus und wasser mit diesem anderen leute der"}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=40)), lang) for i in range(60) for lang in words]
    rows += [rows[0], rows[0], (None, rows[3][1] + " ", None), (7, None, None), (8, "", "en"), (9, "12 !", "en")]
    rows += [(500, " ".join(rng.choices(words["en"].split(), k=60_000)), "en"), (None, rows[5][1], "en")]
    frame(spark, rows).withColumn("row_number", F.lit("x")).write.parquet(f"{tmp_path}/documents.parquet")
    got = stages.run(spark, str(tmp_path)).collect()
    assert got and all(r.n_tokens for r in got)
    texts = {tiktoken_text(r.ids) for r in got}
    assert len(texts) == len(got) and texts <= {r[1] for r in rows}
    kept = stages.target_mix(spark, frame(spark, [(None, f"{i} words", "en") for i in range(400)]), "").count()
    assert 200 < kept < 360  # rows without an id are drawn one by one


def test_empty_table(spark, tmp_path):
    frame(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert stages.run(spark, str(tmp_path)).count() == 0
