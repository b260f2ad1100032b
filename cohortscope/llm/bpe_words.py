"""Byte-level BPE encoding through a global table of distinct words, and decoding.

Words are what the tokenizer's pattern cuts a text into, in any script. Encoding runs in three
steps. Every batch of documents lists its distinct words and writes its texts as places in
that list. The words are shuffled, so that each distinct word meets
its repetitions and is encoded once. Their ids return to the batches, which put the texts
together again. What travels is one entry for each word and batch, and a few bytes for each
place, never the text; a word in every document costs one entry for each batch.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.words import TokenTable, WordNumbers, pretokens, take_runs, text_slices

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MOST_BATCH_BYTES = 8 << 20
BUCKET_BYTES = 64 << 20


def token_bytes(rank_file: bytes) -> list[bytes]:
    """Bytes of every token id, from the content of a rank file (base64 token and id a line)."""
    pairs = (line.split() for line in rank_file.splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def _batches_of_words(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[tuple]:
    """For each batch: its key, rows, distinct words, their first place by bucket, and texts.

    Words are ordered by bucket, and texts are arrays of places in that order.
    """
    partition = TaskContext.get().partitionId()
    for number, rows in enumerate(text_slices(batches, "text", MOST_BATCH_BYTES)):
        words, texts = pretokens([t or "" for t in rows.column("text").to_pylist()], PATTERN)
        listed = np.array(words, dtype=object)
        bucket = pd.util.hash_array(listed, categorize=False) % buckets
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32)
        bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
        texts = [place[t] for t in texts]
        del words
        yield (partition << 32) + number, rows, listed[order], bounds, texts
        pa.default_memory_pool().release_unused()


def encode_documents(docs: DataFrame, rank_file: bytes, buckets: int | None = None) -> DataFrame:
    """Encode every text: ``doc_id, n_tokens, ids`` (little-endian unsigned 32-bit integers).

    ``rank_file`` is the content of a tiktoken rank file. A null text is empty and has no
    ids. One row comes back for each input row, also for repeated ids; other columns are
    ignored. All distinct words are encoded in
    ``buckets`` parts, and a task holds the words of one part at a time. By default there are
    64 parts, and more where the texts hold over 64 times ``BUCKET_BYTES``.
    """
    if buckets is None:
        held = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
        buckets = max(64, -(-held // BUCKET_BYTES))
    # Both readers of the documents must cut the same batches, whatever order the rows come in.
    ordered = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).sortWithinPartitions("doc_id", "text")

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, words, bounds, _ in _batches_of_words(batches, buckets):
            used = np.flatnonzero(np.diff(bounds))
            yield pa.RecordBatch.from_pydict(
                {
                    "batch": pa.array(np.full(len(used), batch), pa.int64()),
                    "bucket": pa.array(used, pa.int32()),
                    "words": pa.array([_packed_words(words[bounds[b] : bounds[b + 1]]) for b in used], pa.binary()),
                }
            )

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, _, _, texts in _batches_of_words(batches, buckets):
            yield pa.RecordBatch.from_pydict(
                {
                    "batch": pa.array([batch], pa.int64()),
                    "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "sizes": pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                    "places": pa.array([_planes(np.concatenate(texts))], pa.binary()),
                }
            )

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        tokens = token_bytes(rank_file)
        ranks = {t: i for i, t in enumerate(tokens) if t}
        library = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        opens = np.array([t.startswith(b" ") for t in tokens])

        def encode(texts: list[str]) -> Iterator[list[int]]:
            return map(library.encode_ordinary, texts)

        bucket = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket:
                    bucket, numbers, table = row["bucket"], WordNumbers(), TokenTable(encode, opens)
                first = len(numbers)
                found = numbers.of(json.loads(zstandard.decompress(row["words"])))
                table.learn(numbers.since(first))
                ids, sizes = table.take(found)
                yield pa.RecordBatch.from_pydict(
                    {
                        "batch": pa.array([row["batch"]], pa.int64()),
                        "bucket": pa.array([row["bucket"]], pa.int32()),
                        "word_sizes": pa.array([_planes(sizes)], pa.binary()),
                        "word_ids": pa.array([_planes(ids)], pa.binary()),
                    }
                )

    def assembled(texts: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("bucket")
        sizes = np.concatenate([_values(x).astype(np.int64) for x in words.column("word_sizes").to_pylist()])
        ids = np.concatenate([_values(x) for x in words.column("word_ids").to_pylist()])
        starts = np.cumsum(sizes) - sizes
        doc_ids, counts, out = [], [], []
        for row in texts.to_pylist():
            ends = np.cumsum(row["sizes"])
            places = _values(row["places"])
            doc_ids += row["doc_ids"]
            for end, size in zip(ends, row["sizes"]):
                text = places[end - size : end]
                found = take_runs(ids, starts[text], sizes[text])
                counts.append(len(found))
                out.append(found.astype("<u4").tobytes())
        return pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "n_tokens": pa.array(counts, pa.int64()),
                "ids": pa.array(out, pa.binary()),
            }
        )

    words = ordered.mapInArrow(listed, "batch bigint, bucket int, words binary")
    texts = ordered.mapInArrow(
        placed, "batch bigint, doc_ids array<bigint>, sizes array<bigint>, places binary"
    )
    ids = words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        encoded, "batch bigint, bucket int, word_sizes binary, word_ids binary"
    )
    return (
        texts.groupBy("batch")
        .cogroup(ids.groupBy("batch"))
        .applyInArrow(assembled, "doc_id bigint, n_tokens bigint, ids binary")
    )


def _packed_words(words: np.ndarray) -> bytes:
    return zstandard.compress(json.dumps(words.tolist()).encode(), 1)


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed as four runs of their bytes."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _values(planes: bytes) -> np.ndarray:
    """Numbers written by :func:`_planes`."""
    return np.frombuffer(zstandard.decompress(planes), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded``, the bytes of ``ids``, by looking every id up in the token-byte table.

    The table is as large as the vocabulary and goes to every task. An id that it lacks
    raises an error.
    """
    tokens = token_bytes(rank_file)
    sizes = np.array([len(t) for t in tokens], np.int64)
    starts, table = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), np.uint8)

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices([batch], "ids", 2 << 20):
                ids = (np.frombuffer(x, "<u4") for x in rows.column("ids").to_pylist())
                texts = [take_runs(table, starts[i], sizes[i]).tobytes() for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(texts, pa.binary())], [*rows.schema.names, "decoded"]
                )
            pa.default_memory_pool().release_unused()

    return encoded.mapInArrow(decoded, f"{encoded.schema.simpleString()[7:-1]}, decoded binary")
