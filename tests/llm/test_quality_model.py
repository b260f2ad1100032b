"""The quality model on made-up prose and made-up junk."""

import random

import numpy as np
import pytest

from cohortscope.llm import quality_model

SCHEMA = "doc_id bigint, text string, label string"


def texts(rows, good_share):
    rng = random.Random(3)
    pool = ["".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(400)]
    for i in range(rows):
        words = rng.choices(pool, k=rng.randint(5, 80))
        good = rng.random() < good_share
        if good:
            text = " ".join(words).capitalize() + "."
        else:
            text = rng.choice([" | ".join(words), "!! ".join(words).upper(), " ".join([words[0]] * 30 + words[:5])])
        yield i, text, good


@pytest.mark.parametrize("good_share", [0.8, 0.4])
def test_learns_from_good_texts_alone(spark, good_share):
    rows = list(texts(1200, good_share))
    table = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], SCHEMA)
    seen = {i for i, _, _ in rows if i % 4}
    trusted = spark.createDataFrame([(i,) for i, _, good in rows if good and i in seen and i % 3], "doc_id bigint")
    model = quality_model.fit_quality(table.where("doc_id % 4 <> 0"), trusted)
    assert model.prior == pytest.approx(good_share, abs=0.12)
    got = {r.doc_id: r for r in quality_model.score_quality(table, model).collect()}
    held_out = [(got[i].predicted, good) for i, _, good in rows if i not in seen]
    assert np.mean([bool(p) == good for p, good in held_out]) > 0.97
    assert all(r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1 for r in got.values())


def test_risk_floor_keeps_the_model_finite():
    good, every = np.array([[3.0, 1.0]] * 4), np.array([[3.0, 1.0], [-3.0, 1.0]])
    weights = quality_model.least_risk(good, every, prior=0.9)
    assert np.isfinite(weights).all()


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (None, ""), (2, " \n"), (3, "word " * 200_000), (4, "é\0😀")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    nothing = table.select("doc_id").limit(0)
    unlearned = quality_model.fit_quality(table, nothing)
    assert [r.score for r in quality_model.score_quality(table, unlearned).collect()] == [0.5] * 6
    model = quality_model.fit_quality(table, table.select("doc_id"))
    assert quality_model.score_quality(table, model).count() == 6
    assert quality_model.fit_quality(table.limit(0), nothing).prior == 0.5
    assert quality_model.score_quality(table.limit(0), model).count() == 0
