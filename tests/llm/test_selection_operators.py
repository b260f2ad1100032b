"""Language, mixing, license, secret and vector operators on made-up rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cohortscope.llm import language_id, license_scan, secret_scan, source_mixing
from cohortscope.llm.jobs import tokenizer_file
from cohortscope.llm.storage import ensure_checkpoints


def test_languages(spark, no_docs):
    parts = {"en": "the house and water with this other people of", "de": "das haus und wasser mit diesem anderen leute der"}
    rows = [(i, " ".join(parts[g].split()[(i + k) % 9] for k in range(4)), g) for i in range(40) for g in parts]
    docs = spark.createDataFrame([*rows, (99, None, None), (98, "12 !", "en")], "doc_id bigint, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 20"), tokenizer_file("piece_bpe_32k.model"))
    got = language_id.predict_languages(docs, model)
    assert got.where("doc_id BETWEEN 20 AND 40 AND lang <> lang_pred").count() == 0
    assert {tuple(r) for r in got.where("doc_id > 90").select("lang_pred", "score").collect()} == {("und", 0.0)}
    unlearned = language_id.fit_languages(no_docs, tokenizer_file("piece_bpe_32k.model"))
    assert language_id.predict_languages(docs, unlearned).where("lang_pred <> 'und'").count() == 0


def test_forward_pass_sums_all_segmentations():
    import numpy as np

    pieces = {"a": 0, "b": 1, "ab": 2}
    lattice = language_id.Lattice(["ab", "aba"], pieces, 2)
    chances = language_id.with_guards(np.array([[0.5], [0.2], [0.3]]))
    assert np.exp(lattice.likelihoods(chances))[:, 0] == pytest.approx([0.4, 0.2])


def test_mixing_meets_targets(spark, no_docs):
    ensure_checkpoints(spark)
    rows = [(i, "word " * 10, "en" if i % 4 else "fr", "big" if i % 3 else None) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9999, None, None, None)], "doc_id bigint, text string, lang string, source string")
    mixed = source_mixing.mix_documents(docs, keep_share=0.4, shares={"lang": {"fr": 0.5}})
    expected = {r.lang: r.tokens for r in mixed.groupBy("lang").agg(F.sum(F.col("probability") * F.col("n_tokens")).alias("tokens")).collect()}
    assert expected["fr"] == pytest.approx(expected["en"], rel=0.01)
    taken = mixed.where("sampled AND lang = 'fr'").count()
    assert taken == pytest.approx(600, abs=60)
    assert mixed.count() == 3001 and mixed.where("doc_id = 9999 AND sampled").count() == 1
    assert source_mixing.mix_documents(no_docs).count() == 0


def test_mixing_shares_out_what_scarce_values_lack(spark, caplog):
    ensure_checkpoints(spark)
    texts = ["word " * 10, "icense " * 10, "a | b c d e f g h i"]
    rows = [(i, texts[1 if i % 50 == 0 else 2 if i % 70 == 0 else 0], "fr" if i % 9 == 0 else "en", f"s{min(i % 12, 6)}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    mixed = source_mixing.mix_documents(docs, shares={"lang": {"fr": 0.3}})
    kept = F.sum(F.col("probability") * F.col("n_tokens"))

    def shares(by):
        return {r[0]: (r.kept, r.held) for r in mixed.groupBy(by).agg(kept.alias("kept"), F.sum("n_tokens").alias("held")).collect()}

    for dimension in source_mixing.DIMENSIONS:
        got = shares(dimension)
        assert sum(k for k, _ in got.values()) == pytest.approx(0.7 * sum(h for _, h in got.values()), rel=0.001)
    assert all(k == pytest.approx(h, rel=0.001) for k, h in (shares("topic")[t] for t in ("legal", "tabular")))
    assert shares("lang")["fr"][0] == pytest.approx(shares("lang")["fr"][1], rel=0.01)
    sources = shares("source")
    level = {s: k / h**0.7 for s, (k, h) in sources.items() if k < 0.98 * h}
    assert level and max(level.values()) == pytest.approx(min(level.values()), rel=0.02)
    assert "lang 'fr' gets" in caplog.text and "topic 'legal' gets" in caplog.text


def test_licenses(spark, no_docs):
    texts = [
        "Foo.\nLicensed under the Apache License, Version 2.0.",
        "mit license mit-License",
        "Permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files to deal in the software without any restriction",
        "the license under which released",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in license_scan.license_mentions(docs).collect()}
    assert [(got[i].n_base, got[i].first_word, got[i].last_word) for i in range(5)] == [
        (1, 4, 4), (2, 0, 2), (0, None, None), (0, None, None), (0, None, None)]
    assert [got[i].labels for i in range(5)] == ["apache,apache-2.0", "mit", "mit", "", ""]
    assert license_scan.license_mentions(no_docs).count() == 0


def test_secrets(spark, no_docs):
    # All credentials here are made up for the test.
    access, key, hexed = "AKIA" + "Z2" * 8, "aB3/" * 10, "0f" * 16
    texts = [
        f"é😀 {access} then {key} end",
        f"{key} alone https://api.example.org/x",
        "token=secret:abcdefgh PassWord = 'hunter2hunter2'",
        f"https://api.example.org/o {'x' * 499} {hexed}",
        None,
        "token: short",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.base_spans, r.spans) for r in secret_scan.secrets_by_document(docs).collect()}
    assert got[0] == ("access:3:23", "access:3:23,key:29:69")
    assert got[1] == ("", "key:0:40,endpoint:47:72")
    assert got[2] == ("assign:22:48", "assign:22:48")
    assert got[3] == ("hex:526:558", "hex:526:558")
    assert got[4] == got[5] == ("", "")
    repeated = docs.withColumn("doc_id", F.when(F.col("doc_id") > 1, 7))
    rows = secret_scan.secrets_by_document(repeated).collect()
    assert sorted((r.base_spans, r.spans) for r in rows) == sorted(got.values())
    assert secret_scan.secrets_by_document(no_docs).count() == 0


def test_secret_forms(spark):
    # All credentials and addresses here are made up for the test.
    access, key = "AKIA" + "Z2" * 8, "aB3/" * 10
    signed = "https://example.org/v2/file?" + "&".join(f"part{i}=value{i}" for i in range(60))
    schemes = ["postgresql", "mongodb+srv", "rediss", "amqps", "mysql+pymysql", "postgres", "redis", "s3"]
    texts = {
        f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}\n": "access:18:38,key:61:101",
        f"{signed} {key}": f"endpoint:0:{len(signed)},key:{len(signed) + 1}:{len(signed) + 41}",
        **{f"{s}://user@db.example.org/x {key}": f"endpoint:0:{len(s) + 24},key:{len(s) + 25}:{len(s) + 65}" for s in schemes},
    }
    digest = "0f" * 20
    texts[f"see https://example.org/x?sha={digest} and {key}"] = "hex:30:70"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.spans for r in secret_scan.secrets_by_document(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_secrets_match_brute_force(spark):
    # All credentials and addresses here are made up for the test.
    rng = random.Random(3)
    parts = ["AKIA" + "Z2" * 8, "aB3/" * 10, "0f" * 20, "s3://bucket/x", "https://api.example.org/y", "token=abcdefgh1", "https://example.org/z"]
    texts = [" ".join(rng.choice(parts) if rng.random() < 0.3 else "é" * rng.randint(1, 60) for _ in range(rng.randint(1, 60))) for _ in range(60)]

    def expected(text, scope=100):
        found = []
        for order, (kind, pattern, group, least) in enumerate(secret_scan.KINDS):
            found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]

        def near(a, b):
            return b[3] in secret_scan.COMPLEMENTS[a[3]] and b[0] - a[2] <= scope and a[0] - b[2] <= scope

        kept = [a for a in found if a[3] in secret_scan.STRONG or any(near(a, b) for b in found)]
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(kept))

    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id bigint, text string")
    got = [r.spans for r in secret_scan.secrets_by_document(docs, scope=100).collect()]
    assert sorted(got) == sorted(map(expected, texts))
    assert sum("key" in t for t in got) > 5


def test_licenses_match_brute_force(spark):
    rng = random.Random(4)
    notices = license_scan.NOTICES

    def noisy(notice):
        words = [w for w in notice.split() if rng.random() > 0.06]
        for _ in range(rng.randint(0, 3)):
            words.insert(rng.randint(0, len(words)), rng.choice(["foo", "the", "license", "\n\n"]))
        return " ".join(words)

    def text():
        filler = " ".join(rng.choices(["foo", "bar", "under", "the", "released", "license"], k=rng.randint(0, 30)))
        return f"{filler} {noisy(rng.choice(list(notices)))} {filler}"

    def expected(text):
        labels, score = set(), 0.0
        for paragraph in re.split(r"\n\s*\n", text):
            words = license_scan.words_of(paragraph)
            for notice, label in notices.items():
                wanted, size = set(license_scan.words_of(notice)), license_scan.block_size(notice)
                for start in range(0, len(words), max(size // 4, 1)):
                    share = len(wanted.intersection(words[start : start + size])) / len(wanted)
                    if share >= 0.9:
                        labels.add(label)
                        score = max(score, share)
        return ",".join(sorted(labels)), round(score, 9)

    texts = [text() for _ in range(150)]
    docs = spark.createDataFrame([(i % 3 or None, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = license_scan.license_mentions(docs, phrases={}).collect()
    assert sorted((r.labels, round(r.score, 9)) for r in got) == sorted(map(expected, texts))
    assert sum(r.score > 0 for r in got) > 30


def test_licenses_ignore_scattered_words_and_shared_ids(spark):
    far = " word" * 50
    scattered = f"MIT{far} license{far} released{far} under{far} the"
    rows = [(1, scattered), (2, "plain"), (2, "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"), (None, "Released under the MIT License")]
    got = license_scan.license_mentions(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.labels) for r in got) == [(0, "mit"), (1, ""), (2, ""), (2, "bsd")]
