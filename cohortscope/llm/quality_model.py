"""Text quality learned from trusted examples and unlabelled text.

Only good texts are labelled. All other text is a mix of good and bad, with an unknown share of
good ones, the *class prior*. The prior is estimated first. A linear model then minimises the
risk that can be written without bad examples::

    prior * E_good[loss(+)]  +  max(0, E_all[loss(-)] - prior * E_good[loss(-)])

The second part is the risk on bad texts, which cannot be negative; without the floor a model
that fits the good examples closely would make it so.

The model sees the shape of a text, not its words: which kinds of characters follow each other,
and how often words repeat.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.integer_vectors import matrix
from cohortscope.llm.words import text_slices

#: Kinds of bytes: lower case, upper case, digits, space, line break, sentence marks, quotes and
#: brackets, other marks, control characters, bytes of other scripts' characters.
KINDS = 10
MOST_REPEATS = 4
FEATURES = KINDS * KINDS + KINDS + MOST_REPEATS + 4


def byte_kinds() -> np.ndarray:
    kinds = np.full(256, 7, np.uint8)
    kinds[:32] = 8
    kinds[127] = 8
    kinds[128:] = 9
    for kind, characters in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:?!", b"'\"()[]-")):
        kinds[list(characters)] = kind
    return kinds


def text_features(text: str, kinds: np.ndarray) -> np.ndarray:
    """Shape of a text: shares of kinds and of pairs of kinds, repeated words, and length."""
    raw = text.encode("utf-8", "surrogatepass")
    found = np.zeros(FEATURES, np.float32)
    if not raw:
        return found
    own = kinds[np.frombuffer(raw, np.uint8)]
    pairs = np.bincount(own[:-1] * np.uint8(KINDS) + own[1:], minlength=KINDS * KINDS)
    found[: KINDS * KINDS] = np.sqrt(pairs / len(raw))
    found[KINDS * KINDS : KINDS * KINDS + KINDS] = np.bincount(own, minlength=KINDS) / len(raw)
    words = raw.split()
    at = KINDS * KINDS + KINDS
    if words:
        for distance in range(1, MOST_REPEATS + 1):  # a word that stands again so many words later
            same = sum(map(bytes.__eq__, words, words[distance:]))
            found[at + distance - 1] = same / len(words)
        counts = Counter(words)
        found[at + MOST_REPEATS] = len(counts) / len(words)
        found[at + MOST_REPEATS + 1] = max(counts.values()) / len(words)
        found[at + MOST_REPEATS + 2] = min(1.0, len(raw) / len(words) / 20)
    found[at + MOST_REPEATS + 3] = np.log1p(len(words)) / 10
    return found


def feature_rows(texts: Iterable[str | None]) -> np.ndarray:
    kinds = byte_kinds()
    rows = [text_features(t or "", kinds) for t in texts]
    return np.array(rows, np.float32).reshape(-1, FEATURES)


def features(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the ``features`` of every text, as an array."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            values = feature_rows(rows.column("text").to_pylist())
            offsets = np.arange(len(values) + 1, dtype=np.int32) * FEATURES
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), lists], [*keep, "features"])

    rows = docs.select(*keep, F.col("text").cast("string").alias("text"))
    kept = ", ".join(f"`{name}` {kind}" for name, kind in docs.select(*keep).dtypes)
    return rows.mapInArrow(read, f"{kept}, features array<float>")


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised features; ``prior`` is the estimated share of good texts."""

    prior: float
    weights: np.ndarray
    middle: np.ndarray
    spread: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a good text; the share of good texts where nothing was learned."""
        if not self.weights.any():
            return np.full(len(rows), self.prior)
        return sigmoid(with_one((rows - self.middle) / self.spread) @ self.weights)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def with_one(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([rows, np.ones(len(rows))])


def least_risk(good: np.ndarray, every: np.ndarray, prior: float, steps: int = 400, decay: float = 1e-2) -> np.ndarray:
    """Weights that minimise the non-negative risk under the logistic loss (Adam, full batches)."""
    weights = np.zeros(good.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        of_good, of_every = good @ weights, every @ weights
        p_good, p_every = sigmoid(of_good), sigmoid(of_every)
        as_bad = np.logaddexp(0, of_every).mean() - prior * np.logaddexp(0, of_good).mean()
        slope = every.T @ p_every / len(every) - prior * (good.T @ p_good) / len(good)
        if as_bad > 0:
            slope = slope - prior * (good.T @ (1 - p_good)) / len(good)
        else:  # lift the risk on bad texts back above zero
            slope = -slope
        slope[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights = weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def class_prior(good: np.ndarray, every: np.ndarray, doubt: float = 0.1) -> float:
    """Share of good texts among ``every``, from scores that rank good texts higher.

    Above a threshold, ``every`` holds at least ``share`` times as many scores as ``good`` does.
    The least such ratio over all thresholds bounds the share, and meets it where only good
    texts score that high. Thresholds with few scores carry a larger margin of chance.
    """
    cuts = np.unique(np.concatenate([good, every]))
    over_good = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    over_every = 1 - np.searchsorted(np.sort(every), cuts) / len(every)
    chance = np.sqrt(np.log(4 / doubt) / 2 / len(good)) + np.sqrt(np.log(4 / doubt) / 2 / len(every))
    usable = over_good > 0
    ratio = over_every[usable] / over_good[usable]
    best = np.argmin(ratio + chance / over_good[usable])
    return float(np.clip(ratio[best], 0.01, 0.99))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> QualityModel:
    """Learn quality from trusted good texts and unlabelled ones.

    ``docs`` has ``doc_id, text``; ``labels`` has the ``doc_id`` of trusted good texts. At most
    about ``sample_rows`` of either kind are used, picked by a hash of their ids and read whole.
    Only their features reach the driver.

    Without any good text to learn from, the prior is one half and all texts score that.
    """
    ids = labels.where("doc_id IS NOT NULL").select("doc_id").distinct()
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    good = features(docs.join(F.broadcast(chosen), "doc_id", "left_semi"), "doc_id")
    share = sample_rows / max(1, docs.count())
    every = features(docs.where(F.pmod(F.xxhash64("doc_id", F.lit("all")), F.lit(1_000_000)) < share * 1_000_000), "doc_id")
    good, every = (
        matrix(rows.orderBy("doc_id", "features").toArrow(), "features", np.float64) for rows in (good, every)
    )
    if not len(good) or not len(every):
        return QualityModel(0.5, np.zeros(FEATURES + 1), np.zeros(FEATURES), np.ones(FEATURES))
    middle, spread = every.mean(axis=0), every.std(axis=0) + 1e-3
    good, every = (with_one((rows - middle) / spread) for rows in (good, every))
    prior = 0.5
    if min(len(good), len(every)) > 1:
        ranking = least_risk(good[::2], every[::2], prior)
        prior = class_prior(good[1::2] @ ranking, every[1::2] @ ranking)
    return QualityModel(prior, least_risk(good, every, prior), middle, spread)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """Quality of every text: ``doc_id, score, predicted``.

    ``predicted`` is 1 from ``threshold`` on. Null texts are empty texts and are scored too, and
    one row comes back for each input row, repeated ones included.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            found = model.scores(feature_rows(rows.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    scored = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(read, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
