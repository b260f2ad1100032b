"""Language identification by unigram pieces, summed over every segmentation of a word.

Each language has a probability for every piece of a fixed public vocabulary. The
probability of a word is the sum over all ways to cut it into pieces, found by a forward
pass over its characters; that of a text is the product over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cohortscope.llm.words import WordNumbers, text_slices

LETTERS = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
LONGEST_PART = 24
UNKNOWN = "und"


def vocabulary(piece_model: bytes) -> list[str]:
    """Lower-case letter pieces of a ``sentencepiece`` model given by its content."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p == p.lower() and p.lstrip(WORD_START).isalpha()})


def letter_parts(word: str) -> list[str]:
    """Runs of letters in a word, marked at their start and cut at ``LONGEST_PART``."""
    runs = (WORD_START + run for run in LETTERS.findall(word.lower()) if any(map(str.isalpha, run)))
    return [run[i : i + LONGEST_PART] for run in runs for i in range(0, len(run), LONGEST_PART)]


class Lattice:
    """Every piece at every place of a list of parts, grouped by the parts' length."""

    def __init__(self, parts: list[str], pieces: dict[str, int], longest: int):
        self.count, self.groups = len(parts), []
        no_piece, odd_letter = len(pieces) + 1, len(pieces)
        lengths = np.array([len(p) for p in parts], np.int64)
        for n in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == n)
            same = [parts[i] for i in rows.tolist()]
            spans = {}
            for end in range(1, n + 1):
                for start in range(max(0, end - longest), end):
                    other = odd_letter if end - start == 1 else no_piece
                    found = np.fromiter((pieces.get(p[start:end], other) for p in same), np.int32, len(same))
                    if np.any(found != no_piece):
                        spans[start, end] = found
            self.groups.append((n, rows, spans))

    def forward(self, n: int, spans: dict, chances: np.ndarray, size: int) -> np.ndarray:
        """Probability of each part's first characters, summed over segmentations."""
        ahead = np.zeros((n + 1, size, chances.shape[1]))
        ahead[0] = 1
        for (start, end), found in sorted(spans.items(), key=lambda s: s[0][1]):
            ahead[end] += ahead[start] * chances[found]
        return ahead

    def likelihoods(self, chances: np.ndarray) -> np.ndarray:
        """Log-probability of every part in every language."""
        out = np.zeros((self.count, chances.shape[1]))
        for n, rows, spans in self.groups:
            out[rows] = np.log(self.forward(n, spans, chances, len(rows))[n])
        return out

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece over all segmentations of the weighted parts."""
        used = np.zeros(len(chances))
        for n, rows, spans in self.groups:
            ahead = self.forward(n, spans, chances, len(rows))[:, :, 0]
            behind = np.zeros((n + 1, len(rows)))
            behind[n] = weights[rows] / ahead[n]
            for (start, end), found in sorted(spans.items(), key=lambda s: -s[0][0]):
                flow = chances[found, 0] * behind[end]
                used += np.bincount(found, ahead[start] * flow, len(chances))
                behind[start] += flow
        return used


def with_guards(chances: np.ndarray) -> np.ndarray:
    """Add the rows of a letter outside the vocabulary and of no piece."""
    return np.vstack([chances, np.full((1, chances.shape[1]), 1e-7), np.zeros((1, chances.shape[1]))])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, vocabulary, and the chance of each piece in each language."""

    languages: tuple[str, ...]
    pieces: tuple[str, ...]
    chances: np.ndarray


def fit_languages(
    docs: DataFrame, piece_model: bytes, docs_per_language: int = 1500, rounds: int = 4
) -> LanguageModel:
    """Learn the piece probabilities of each non-null ``lang`` from ``text``.

    About ``docs_per_language`` documents of a language are used, chosen by a hash of the
    id; that bounds what is gathered to fit a language. Expectation-maximisation starts from
    equal probabilities. No labelled text gives a model without languages.
    """
    pieces = vocabulary(piece_model)
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    for language, count in counts.items():
        chosen = chosen | ((F.col("lang") == language) & (draw < F.lit(docs_per_language / count)))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found.update((language, part) for part in letter_parts(text))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([k[0] for k in found], pa.string()),
                    pa.array([k[1] for k in found], pa.string()),
                    pa.array(list(found.values()), pa.int64()),
                ],
                ["lang", "part", "uses"],
            )

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        lattice = Lattice(rows["part"].tolist(), {p: i for i, p in enumerate(pieces)}, max(map(len, pieces)))
        uses = rows["uses"].to_numpy(float)
        chances = np.full((len(pieces), 1), 1 / len(pieces))
        for _ in range(rounds):
            expected = lattice.expected(with_guards(chances), uses)[: len(pieces)] + 0.01
            chances = (expected / expected.sum())[:, None]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "piece": range(len(pieces)), "chance": chances[:, 0]})

    sample = labelled.where(chosen).select("lang", "text").mapInArrow(counted, "lang string, part string, uses bigint")
    sample = sample.groupBy("lang", "part").agg(F.sum("uses").alias("uses"))
    table = sample.groupBy("lang").applyInPandas(fitted, "lang string, piece int, chance double").toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    chances = np.zeros((len(pieces), len(languages)))
    for i, language in enumerate(languages):
        own = table[table["lang"] == language]
        chances[own["piece"], i] = own["chance"]
    return LanguageModel(languages, tuple(pieces), chances)


def predict_languages(docs: DataFrame, model: LanguageModel, most_words: int = 600_000) -> DataFrame:
    """Predict the language of every text: adds ``lang_pred`` and ``score`` to ``docs``.

    ``score`` is the probability of the predicted language among the known ones. A text
    that is null or has no letter is ``und`` with score 0, and so is every text if the model
    has no language. Columns that already bear the two names are replaced. Each worker
    scores a distinct word once, until it knows ``most_words``.
    """
    docs = docs.drop("lang_pred", "score")
    languages = np.array([*model.languages, UNKNOWN], dtype=object)

    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {p: i for i, p in enumerate(model.pieces)}
        longest, chances = max(map(len, pieces), default=1), with_guards(model.chances)
        words, table = WordNumbers(), np.zeros((0, len(model.languages) + 1))
        for rows in text_slices(batches, "text", 2 << 20):
            if len(words) > most_words:
                words, table = WordNumbers(), table[:0]
            first = len(words)
            found = [words.of((t or "").split()) for t in rows.column("text").to_pylist()]
            parts = [letter_parts(w) for w in words.since(first)]
            sizes = np.array([len(p) for p in parts], np.int64)
            scored = Lattice([p for ps in parts for p in ps], pieces, longest).likelihoods(chances)
            owner = np.repeat(np.arange(len(parts)), sizes)
            new = [np.bincount(owner, column, len(parts)) for column in scored.T]
            table = np.vstack([table, np.column_stack([*new, sizes])])
            sums = np.array([table[n].sum(axis=0) for n in found]).reshape(len(found), -1)
            known = (sums[:, -1] > 0) & (len(model.languages) > 0)
            likely = np.where(known[:, None], sums[:, :-1], 0)
            best = likely.argmax(axis=1) if len(model.languages) else np.zeros(len(found), np.int64)
            score = 1 / np.exp(likely - likely.max(axis=1, keepdims=True, initial=-np.inf)).sum(axis=1) if len(model.languages) else np.zeros(len(found))
            yield pa.RecordBatch.from_arrays(
                [
                    *rows.columns,
                    pa.array(languages[np.where(known, best, len(languages) - 1)], pa.string()),
                    pa.array(np.where(known, score, 0.0), pa.float64()),
                ],
                [*rows.schema.names, "lang_pred", "score"],
            )

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(predicted, StructType([*docs.schema.fields, *added]))
