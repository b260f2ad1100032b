"""Files of token ids, bit-packed at the width that the vocabulary needs.

A folder of token files is a Parquet table whose rows are *segments*: runs of whole
documents in ascending id order. A segment holds its ids as one bit string, cut into blocks
of ``BLOCK`` ids. A block starts at a whole byte, at an offset given in ``block_offsets``, so
any range of ids is read by unpacking the blocks that it touches.

| column | meaning |
|---|---|
| shard, segment | place of the segment: shards follow each other, segments within them too |
| doc_ids, doc_ends | documents of the segment, and where each ends, in ids from its start |
| n_ids, width | number of ids, and bits of each |
| block_offsets | byte at which each block starts |
| packed | the bits, most significant first |
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.llm.storage import shared_folder
from cohortscope.llm.words import PieceTokens, text_slices

BLOCK = 1024
SEGMENTS = (
    "shard int, segment int, doc_ids array<bigint>, doc_ends array<bigint>, n_ids bigint, "
    "width int, block_offsets array<bigint>, packed binary"
)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each, most significant bit first."""
    if width in (8, 16, 32):
        return ids.astype(f">u{width // 8}").tobytes()
    places = np.arange(width - 1, -1, -1, dtype=np.uint32)
    return b"".join(
        np.packbits(((ids[i : i + BLOCK, None] >> places) & 1).astype(np.uint8)).tobytes()
        for i in range(0, len(ids), BLOCK)
    )


def unpack(packed: bytes, width: int, count: int) -> np.ndarray:
    """Ids packed by :func:`pack`."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f">u{width // 8}", count).astype(np.uint32)
    bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * width).reshape(count, width)
    return bits @ (1 << np.arange(width - 1, -1, -1, dtype=np.uint32))


@lru_cache(maxsize=1)
def piece_tokens(tokenizer_json: str) -> tuple[PieceTokens, int]:
    """Encoder of texts and the size of its vocabulary, kept for the later tasks of a worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    opens = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, number in tokenizer.get_vocab().items():
        opens[number] = token.startswith("\u0120")  # how byte-level vocabularies write a space

    def encode(texts: list[str]) -> Iterator[list[int]]:
        return (e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    return PieceTokens(encode, opens), len(opens)


def write_token_files(
    docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 2, segment_bytes: int = 4 << 20
) -> None:
    """Encode every text and write the ids as token files to ``path``.

    ``tokenizer_json`` is the content of a tokenizer file of the ``tokenizers`` library.
    Each document ends with ``end_id``. A null text is empty: its only id is the end id.
    Documents lie in ascending order of ``doc_id``, null first and rows with one id in the
    order of their texts. Other columns are ignored. A segment covers about
    ``segment_bytes`` of text, or one longer document.
    """

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, vocabulary = piece_tokens(tokenizer_json)
        width = max(1, max(vocabulary - 1, end_id).bit_length())
        shard = TaskContext.get().partitionId()
        for number, rows in enumerate(text_slices(batches, "text", segment_bytes)):
            ids, sizes = tokens([t or "" for t in rows.column("text").to_pylist()])
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            ends = np.cumsum(sizes + 1)
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "segment": pa.array([number], pa.int32()),
                    "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "doc_ends": pa.array([ends], pa.list_(pa.int64())),
                    "n_ids": pa.array([len(ids)], pa.int64()),
                    "width": pa.array([width], pa.int32()),
                    "block_offsets": pa.array(
                        [np.arange(0, len(ids), BLOCK) * width // 8], pa.list_(pa.int64())
                    ),
                    "packed": pa.array([pack(ids, width)], pa.binary()),
                }
            )

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encoded, SEGMENTS).write.parquet(path)


def segment_starts(files: DataFrame) -> DataFrame:
    """Token files with ``start``: the number of ids before each segment.

    Sums run within a shard first; only one row for each shard is ordered in one place.
    """
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    places = files.select(
        "shard", "segment", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("segment_start")
    ).join(shards, "shard")
    places = places.select("shard", "segment", (F.col("shard_start") + F.col("segment_start")).alias("start"))
    return files.join(places, ["shard", "segment"])


def documents_in_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id, start, n_tokens, ids_crc32`` for every document.

    ``start`` counts the ids of all documents before it; the checksum covers the document's
    ids as little-endian unsigned 32-bit integers.
    """

    def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["width"], row["n_ids"]).astype("<u4")
                ends = row["doc_ends"]
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array([row["start"] + s for s in starts], pa.int64()),
                        "n_tokens": pa.array([e - s for s, e in zip(starts, ends)], pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(ids[s:e]) for s, e in zip(starts, ends)], pa.int64()),
                    }
                )

    files = segment_starts(spark.read.schema(SEGMENTS).parquet(path))
    return files.select("start", "width", "n_ids", "doc_ids", "doc_ends", "packed").mapInArrow(
        unpacked, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def ids_between(spark: SparkSession, path: str, first: int, stop: int) -> DataFrame:
    """Ids at the places from ``first`` up to ``stop`` of a folder of token files.

    Returns ``start, ids``, a row for each segment touched; only the blocks that hold the
    range are unpacked.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                low, high = max(0, first - row["start"]), min(row["n_ids"], stop - row["start"])
                block = low // BLOCK
                count = min(row["n_ids"], -(-high // BLOCK) * BLOCK) - block * BLOCK
                ids = unpack(row["packed"][row["block_offsets"][block] :], row["width"], count)
                part = ids[low - block * BLOCK : high - block * BLOCK].tolist()
                yield pa.RecordBatch.from_pydict(
                    {"start": pa.array([row["start"] + low]), "ids": pa.array([part], pa.list_(pa.int64()))}
                )

    files = segment_starts(spark.read.schema(SEGMENTS).parquet(path))
    touched = files.where((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > first))
    return touched.select("start", "width", "n_ids", "block_offsets", "packed").mapInArrow(
        cut, "start bigint, ids array<bigint>"
    )


def tokenized_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 2) -> DataFrame:
    """Write token files to the shared folder and return what they hold for each document."""
    spark = docs.sparkSession
    path = shared_folder(spark, "token-files")
    write_token_files(docs, tokenizer_json, path, end_id)
    return documents_in_files(spark, path)
