"""Near-duplicate documents by SimHash fingerprints, linked by meeting in the middle.

Two fingerprints that differ in at most ``2 * r`` bits have a value in common that lies within
``r`` bits of each. So every fingerprint emits all values within half the radius, and
fingerprints that meet at a value are compared.

Sending each of those values (2,081 for a radius of 4) through the shuffle would move far more
than the texts hold. The values are therefore routed by a *sketch*: the parities of ``groups``
groups of bits. A fingerprint travels once to each sketch that its values can have, and the
task that receives it lists the values that have this sketch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.components import connected_components
from cohortscope.llm.storage import stored
from cohortscope.llm.words import text_slices

BITS = 64


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``words`` words, lower-cased in A-Z and space-joined."""
    from xxhash import xxh64_intdigest

    joined = b" ".join(text.encode("utf-8", "surrogatepass").lower().split())
    if not joined:
        return np.zeros(0, np.uint64)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)]
    last = ends[words - 1 :] or ends[-1:]
    return np.fromiter((xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts, last)), np.uint64, len(last))


def simhash(hashes: np.ndarray) -> int:
    """Fingerprint whose bits are those set in over half of the hashes; 0 for none."""
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """Fingerprint of every text: ``doc_id, print`` (a signed 64-bit integer).

    A text with fewer words is one shingle; a null text or one without words has print 0.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            prints = [simhash(shingle_hashes(t or "", words)) for t in rows.column("text").to_pylist()]
            signed = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(signed)], ["doc_id", "print"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(hashed, "doc_id bigint, print bigint")


def flips(radius: int, groups: int) -> dict[int, np.ndarray]:
    """All changes of up to ``radius`` bits, by what they change in the sketch."""
    found: dict[int, list[int]] = {}
    for size in range(radius + 1):
        for bits in combinations(range(BITS), size):
            change = sketch = 0
            for bit in bits:
                change ^= 1 << bit
                sketch ^= 1 << bit % groups
            found.setdefault(sketch, []).append(change)
    return {sketch: np.array(changes, np.uint64) for sketch, changes in found.items()}


def sketches(prints: np.ndarray, groups: int) -> np.ndarray:
    """Parity of each group of bits; bit ``i`` is in group ``i % groups``."""
    out = np.zeros(len(prints), np.uint64)
    for start in range(0, BITS, groups):
        out ^= (prints >> np.uint64(start)) & np.uint64((1 << groups) - 1)
    return out


def near_links(prints: DataFrame, distance: int = 4, crowd: int = 2000) -> DataFrame:
    """Links ``a, b`` that join all prints within ``distance`` bits, directly or by others.

    ``prints`` has one column of distinct fingerprints. All that meet at a value are linked
    to the least of them, so a crowd of near copies costs one link for each meeting and not
    one for each pair; two prints within the distance always meet. The number of sketch
    groups follows the number of prints, to keep about ``crowd`` of them to a sketch.
    ``distance`` must be even.
    """
    if distance % 2:
        raise ValueError("distance must be even: half of it is the radius around each print")
    total = prints.count()
    groups = min(32, max(10, int(np.ceil(np.log2(max(1, total) * 128 / crowd)))))
    changes = flips(distance // 2, groups)
    steps = np.array(sorted(changes), np.uint64)

    def routed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(values), 4096):
                part = values[at : at + 4096]
                to = (sketches(part, groups)[:, None] ^ steps).ravel().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to), pa.array(np.repeat(part, len(steps)).view(np.int64))], ["sketch", "print"]
                )

    def met(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sketch, part in _whole_sketches(batches):
            change = sketches(part, groups) ^ sketch
            order = np.argsort(change, kind="stable")
            part, change = part[order], change[order]
            bounds = [0, *(np.flatnonzero(np.diff(change)) + 1).tolist(), len(part)]
            runs = [(part[s:e], changes[int(change[s])]) for s, e in zip(bounds, bounds[1:])]
            value = np.concatenate([(own[:, None] ^ flipped).ravel() for own, flipped in runs])
            owner = np.concatenate([np.repeat(own, len(flipped)) for own, flipped in runs])
            order = np.lexsort((owner, value))
            value, owner = value[order], owner[order]
            first = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
            least = np.repeat(owner[first], np.diff(np.append(first, len(value))))
            differ = np.bitwise_count(least ^ owner)
            linked = (differ > 0) & (differ <= distance)
            pairs = np.unique(np.column_stack([least[linked], owner[linked]]), axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, i].copy().view(np.int64)) for i in (0, 1)], ["a", "b"]
            )

    received = prints.mapInArrow(routed, "sketch bigint, print bigint").repartition("sketch")
    return received.sortWithinPartitions("sketch").mapInArrow(met, "a bigint, b bigint").distinct()


def _whole_sketches(
    batches: Iterable[pa.RecordBatch], least: int = 100_000
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sketches and prints in runs of some rows that hold every row of a sketch together."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    rows = 0
    for batch in batches:
        sketch, part = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
        held.append((sketch, part))
        rows += len(sketch)
        if rows >= least and sketch[0] != sketch[-1]:
            sketch, part = (np.concatenate(x) for x in zip(*held))
            cut = int(np.searchsorted(sketch, sketch[-1]))
            yield sketch[:cut], part[:cut]
            held, rows = [(sketch[cut:], part[cut:])], len(sketch) - cut
    if rows:
        yield tuple(np.concatenate(x) for x in zip(*held))


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked: ``doc_id, fingerprint, component_id``.

    Fingerprints of ``words``-word shingles link at ``distance`` or fewer differing bits, and
    links chain. ``component_id`` is the smallest id of the group. One row comes back for
    each input row. Texts without words share fingerprint zero and link like any other. Rows
    without an id are grouped too, but never name a group that has an id.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    roots = connected_components(near_links(prints.select("print").distinct(), distance))
    least = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    grouped = least.join(roots.withColumnRenamed("node", "print"), "print", "left")
    grouped = stored(grouped.select("print", F.coalesce("root", "print").alias("root"), "least"), "print-groups")
    names = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
