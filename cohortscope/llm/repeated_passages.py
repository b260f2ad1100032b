"""Removal of passages that an earlier document holds too, by partitioned suffixes.

The suffixes of all texts are split into groups that fit into memory, and the suffixes of one
group that agree for ``window`` words hang below one deep node of its part of the suffix tree:
they are the places of a repeated passage.

A suffix belongs to the branch of its *mark*: the run of ``GRAM`` words with the least hash among
its first ``window`` words. Equal windows have equal marks, and neighbouring suffixes mostly
share one, so they travel as one stretch of text instead of one copy each. Where a mark is
frequent, the branch grows: its suffixes are parted by all their first ``window`` words, so that
no common phrase fills one task. A mark that occurs in no other text settles its suffixes at
once: they are unique and are not sent. Documents with the same text are set aside first; one of
them stands for all.

A branch is read in the order of the documents, so the first suffix below a deep node is the
earliest. Only the nodes of one branch are in memory, not its suffixes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.llm.storage import stored
from cohortscope.llm.words import text_slices

GRAM = 5
#: A mark is frequent from this number of slices of text on; the most frequent ones are sent to all tasks.
FREQUENT_SLICES = 128
MOST_FREQUENT = 100_000
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words:
    """The words of a text, parted by ASCII white space, as places in one byte string."""

    def __init__(self, text: str | None):
        self.joined = b" ".join((text or "").encode("utf-8", "surrogatepass").split())
        gaps = np.flatnonzero(np.frombuffer(self.joined, np.uint8) == 32)
        some = 1 if self.joined else 0
        self.starts = np.concatenate([np.zeros(some, np.int64), gaps + 1])
        self.ends = np.concatenate([gaps, np.full(some, len(self.joined), np.int64)])

    def __len__(self) -> int:
        return len(self.starts)

    def run(self, first: int, count: int) -> bytes:
        return self.joined[self.starts[first] : self.ends[first + count - 1]]

    def gram_hashes(self, size: int, block: int = 1 << 16) -> np.ndarray:
        """64-bit hash of every run of ``size`` words, from running sums over the bytes."""
        out = []
        for first in range(0, len(self) - size + 1, block):
            last = min(first + block, len(self) - size + 1)
            base = self.starts[first]
            data = np.frombuffer(self.joined, np.uint8)[base : self.ends[last + size - 2]]
            powers, inverses = _powers(len(data))
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
            starts, ends = self.starts[first:last] - base, self.ends[first + size - 1 : last + size - 1] - base
            mixed = (sums[ends] - sums[starts]) * inverses[starts]
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            out.append(mixed ^ (mixed >> np.uint64(29)))
        return np.concatenate(out) if out else np.zeros(0, np.uint64)

    def window_marks(self, window: int) -> np.ndarray:
        """For each window of words, the least hash of the runs of ``GRAM`` words in it."""
        if len(self) < window:
            return np.zeros(0, np.uint64)
        size = min(GRAM, window)
        hashes = self.gram_hashes(size)
        least = hashes[: len(self) - window + 1].copy()
        for shift in range(1, window - size + 1):
            np.minimum(least, hashes[shift : shift + len(least)], out=least)
        return least


_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(count: int) -> list[np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64, kept between calls."""
    if len(_tables[0]) < count:
        for i, factor in enumerate((_FACTOR, pow(_FACTOR, -1, 1 << 64))):
            steps = np.full(2 * count, factor, np.uint64)
            steps[0] = 1
            _tables[i] = np.cumprod(steps)
    return _tables


def shared_marks(docs: DataFrame, window: int) -> DataFrame:
    """Window marks that more than one text holds: ``text_hash, mark, slices``, for each of them.

    ``slices`` counts the slices of text with that mark; it is given for one text of each slice.
    """

    def marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            own = [np.unique(Words(t).window_marks(window)) for t in rows.column("text").to_pylist()]
            hashes = np.repeat(rows.column("text_hash").to_numpy(), [len(m) for m in own])
            marks = np.concatenate(own).view(np.int64)
            order = np.lexsort((hashes, marks))
            marks, hashes = marks[order], hashes[order]
            again = np.append(False, marks[1:] == marks[:-1])
            new = ~(again & np.append(False, hashes[1:] == hashes[:-1]))
            marks, hashes, again = marks[new], hashes[new], again[new]
            known = again | np.append(again[1:], False)
            # Of a mark that several texts here share, one row looks for texts elsewhere.
            key = np.where(again, hashes ^ marks, marks)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(marks), pa.array(hashes), pa.array(known)],
                ["key", "mark", "text_hash", "known"],
            )

    rows = docs.select("text", "text_hash").mapInArrow(
        marked, "key bigint, mark bigint, text_hash bigint, known boolean"
    )
    same = Window.partitionBy("key")
    others = F.min("text_hash").over(same) != F.max("text_hash").over(same)
    slices = F.when(F.col("key") == F.col("mark"), F.count("*").over(same))
    rows = rows.withColumn("shared", F.col("known") | others).withColumn("slices", slices)
    return rows.where("shared").select("text_hash", "mark", "slices")


def frequent_marks(shared: DataFrame) -> np.ndarray:
    """The marks found in the most slices of text, ``MOST_FREQUENT`` at most, in ascending order."""
    marks = shared.select(F.explode("frequent").alias("one")).select("one.*").distinct()
    most = marks.orderBy(F.desc("slices"), "mark").limit(MOST_FREQUENT).collect()
    return np.sort(np.array([r["mark"] for r in most], np.int64).view(np.uint64))


def _table(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Drop every word in a run of ``window`` words that also stands in an earlier document.

    Returns ``doc_id, n_words, n_removed, kept_text``, one row for each input row. A run
    counts as earlier if it stands anywhere in a document with a smaller id; runs are judged
    on the input, not on what is left of it. Kept words are joined by one space. Texts
    shorter than a run stay whole, a null text has no words. Rows that share an id are never
    earlier than each other; rows without an id come after all others. Other columns are
    ignored.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("order_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    # Ids can repeat with other texts, so a text is found by its id and hash together.
    key = ["order_id", "text_hash"]
    hashed = texts.select(*key, "text", F.md5("text").alias("digest"))
    copies = hashed.select("order_id", "text_hash", "digest")
    firsts = copies.groupBy("text_hash", "digest").agg(F.min("order_id").alias("first_id"))
    often = F.when(F.col("slices") >= FREQUENT_SLICES, F.struct("mark", "slices"))
    shared = shared_marks(hashed, window).groupBy("text_hash")
    shared = stored(shared.agg(F.collect_set("mark").alias("marks"), F.collect_set(often).alias("frequent")), "marks")
    frequent = frequent_marks(shared)
    marks = shared.join(firsts, "text_hash").select(F.col("first_id").alias("order_id"), "text_hash", "marks")

    place_columns = {"order_id": pa.int64(), "text_hash": pa.int64(), "place": pa.int32(), "count": pa.int32()}

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            first: dict[bytes, int] = {}
            found = []
            ids, hashes = (rows.column(c).to_pylist() for c in key)
            for i in sorted(range(len(ids)), key=ids.__getitem__):
                words = Words(rows.column("text")[i].as_py())
                own = words.window_marks(window)
                at = np.flatnonzero(np.isin(own, rows.column("marks")[i].values.to_numpy().view(np.uint64)))
                # A repeat of an earlier document here is settled; only the first asks elsewhere.
                settled = np.array([first.setdefault(words.run(a, window), ids[i]) < ids[i] for a in at.tolist()], bool)
                branches = own[at]
                grown = (np.searchsorted(frequent, branches, "right") > np.searchsorted(frequent, branches)) & ~settled
                if grown.any():
                    branches[grown] = words.gram_hashes(window)[at[grown]]
                new = (np.diff(at) > 1) | np.diff(branches).astype(bool) | (settled[1:] != settled[:-1])
                for part in np.split(np.arange(len(at)), np.flatnonzero(new) + 1) if len(at) else []:
                    place, count = int(at[part[0]]), len(part)
                    text = None if settled[part[0]] else words.run(place, count + window - 1)
                    branch = ids[i] if text is None else int(branches[part[0]].view(np.int64))
                    found.append((branch, ids[i], hashes[i], place, count, text))
            yield _table(found, {"branch": pa.int64(), **place_columns, "stretch": pa.binary()})

    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nodes = None, {}
        for rows in batches:
            found = []
            for branch, order_id, text_hash, place, count, stretch in zip(*(c.to_pylist() for c in rows.columns)):
                if stretch is None:
                    found.append((order_id, text_hash, place, count))
                    continue
                if branch != current:
                    current, nodes = branch, {}
                words = Words(stretch.decode("utf-8", "surrogatepass"))
                # Documents come by id, so the one that opens a node is its earliest.
                again = [i for i in range(count) if nodes.setdefault(words.run(i, window), order_id) < order_id]
                if len(again) == count:
                    found.append((order_id, text_hash, place, count))
                else:
                    found += [(order_id, text_hash, place + i, 1) for i in again]
            yield _table(found, place_columns)

    repeats = (
        texts.join(marks, key)
        .mapInArrow(suffixes, "branch bigint, order_id bigint, text_hash bigint, place int, count int, stretch binary")
        .repartition("branch")
        .sortWithinPartitions("branch", "order_id")
        .mapInArrow(repeated, "order_id bigint, text_hash bigint, place int, count int")
        .groupBy(*key)
        .agg(F.collect_list(F.struct("place", "count")).alias("places"))
    )
    later_copies = copies.join(firsts, ["text_hash", "digest"]).where("first_id < order_id")
    removals = (
        repeats.select(*key, "places", F.lit(False).alias("copy"))
        .union(later_copies.select(*key, F.array().cast("array<struct<place:int,count:int>>"), F.lit(True)))
        .groupBy(*key)
        .agg(F.flatten(F.collect_list("places")).alias("places"), F.max("copy").alias("copy"))
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            counts, removed, kept_texts = [], [], []
            for text, places, copy in zip(*(rows.column(c) for c in ("text", "places", "copy"))):
                words = Words(text.as_py())
                edges = np.zeros(len(words) + 1, np.int64)
                if copy.as_py() and len(words) >= window:
                    edges[0] = 1
                elif places.is_valid:
                    at, runs = (field.to_numpy() for field in places.values.flatten())
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + runs + window - 1, -1)
                kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                whole = len(kept) == len(words)
                kept_texts.append(words.joined if whole else b" ".join(words.run(i, 1) for i in kept.tolist()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(counts), pa.array(removed), pa.array(kept_texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return texts.join(removals, key, "left").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"
    )
