"""Scan of documents for license notices: set phrases, and a set-similarity join.

The join finds every block of text that holds at least ``threshold`` of the distinct words of a
notice. Words are ordered from rare to common over all documents. A block that reaches the
threshold must share one of the notice's first ``size - needed + 1`` words, so only blocks with
such a word are compared; length and position rule out most of those.

A paragraph has one block of half as many words again as the notice from its start, the next a
quarter of that further, and so on. Words that lie far apart are thus never taken together, and a
notice with up to an eighth of added words always lies in one block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.words import text_slices

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual license notices and the label of each.
NOTICES = {
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License as published by the Free Software Foundation": "gpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files, to deal in the Software without restriction": "mit",
    "Released under the MIT License": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "Licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
}

_KEPT = re.compile(rb"[0-9a-z\x80-\xff]")
_WORD_BYTES = bytes(b if _KEPT.match(bytes([b])) else 32 for b in bytes(range(256)).lower())


def words_of(text: str) -> list[bytes]:
    """Words of a text in UTF-8: lower-case letters a-z, digits and all beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def notice_words(docs: DataFrame, notices: Mapping[str, str]) -> dict[bytes, int]:
    """Number of documents that hold each word of the notices, over all documents."""
    wanted = frozenset(w for notice in notices for w in words_of(notice))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for rows in text_slices(batches, "text"):
            for text in rows.column("text").to_pylist():
                found.update(wanted.intersection(words_of(text or "")))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(list(found), pa.binary()), "docs": pa.array(list(found.values()), pa.int64())}
        )

    counts = docs.select(F.col("text").cast("string")).mapInArrow(counted, "word binary, docs bigint")
    totals = {bytes(r["word"]): r["docs"] for r in counts.groupBy("word").agg(F.sum("docs").alias("docs")).collect()}
    return {w: totals.get(w, 0) for w in wanted}


def block_size(notice: str) -> int:
    """Words of a text block that is compared with a notice."""
    return -(-3 * len(words_of(notice)) // 2)


def block_starts(places: Iterable[int], size: int) -> set[int]:
    """Starts of all blocks of ``size`` words that hold one of the ``places``."""
    step = max(size // 4, 1)
    return {at * step for p in places for at in range(max(-(-(p - size + 1) // step), 0), p // step + 1)}


def license_mentions(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    threshold: float = 0.9,
) -> DataFrame:
    """Find the licenses that every document names.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``,
    one row for each input row. Phrases count wherever their words stand in a row;
    ``first_word`` and ``last_word`` are the least and greatest place where one starts, from
    0, and null without any. ``labels`` adds those of the notices found by similarity.
    ``score`` is 1 beside a phrase, else the greatest share of a notice's words in one
    block that reached ``threshold``, else 0. A null text is empty. Every row is judged by
    itself, whatever its id; other columns are ignored.
    """
    frequency = notice_words(docs, notices)
    rank = {w: i for i, w in enumerate(sorted(frequency, key=lambda w: (frequency[w], w)))}
    lookup_rows, searched = [], []
    for number, (notice, label) in enumerate(notices.items()):
        ordered = sorted({rank[w] for w in words_of(notice)})
        needed = int(np.ceil(threshold * len(ordered) - 1e-9))
        prefix = ordered[: len(ordered) - needed + 1]
        searched.append((number, frozenset(prefix), block_size(notice), needed))
        lookup_rows += [(number, word, at, label, ordered, needed) for at, word in enumerate(prefix)]
    first_words = frozenset(row[1] for row in lookup_rows)
    rare = frozenset(w for w, r in rank.items() if r in first_words)
    spaced = {b" %b " % b" ".join(words_of(p)): label for p, label in phrases.items()}

    def blocks_of(text: str) -> list[dict]:
        found = []
        for paragraph in re.split(r"\n[^\S\n]*\n", text):
            words = [rank.get(w, -1) for w in words_of(paragraph)]
            places = [(i, w) for i, w in enumerate(words) if w in first_words]
            for number, prefix, size, needed in searched if places else ():
                sets = {
                    frozenset(words[start : start + size]) - {-1}
                    for start in block_starts((i for i, w in places if w in prefix), size)
                }
                found += [{"notice": number, "words": sorted(held)} for held in sets if len(held) >= needed]
        return found

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            out = []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                words = words_of(text or "")
                joined = b" %b " % b" ".join(words)
                places, labels = [], set()
                for phrase, label in spaced.items():
                    at, before, place = joined.find(phrase), 0, 0
                    while at >= 0:
                        place += joined.count(b" ", before, at)
                        places.append(place)
                        labels.add(label)
                        before, at = at, joined.find(phrase, at + 1)
                out.append(
                    {
                        "doc_id": doc_id,
                        "n_words": len(words),
                        "n_base": len(places),
                        "first_word": min(places, default=None),
                        "last_word": max(places, default=None),
                        "base": sorted(labels),
                        "blocks": [] if rare.isdisjoint(words) else blocks_of(text),
                    }
                )
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "n_words": pa.int64(),
            "n_base": pa.int64(),
            "first_word": pa.int64(),
            "last_word": pa.int64(),
            "base": pa.list_(pa.string()),
            "blocks": pa.list_(pa.struct({"notice": pa.int32(), "words": pa.list_(pa.int32())})),
        }
    )
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).mapInArrow(
        read,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base array<string>, blocks array<struct<notice:int,words:array<int>>>",
    )
    lookup = docs.sparkSession.createDataFrame(
        lookup_rows, "notice int, word int, notice_at int, label string, notice_words array<int>, needed int"
    )
    document = ["row", "doc_id", "n_words", "n_base", "first_word", "last_word", "base"]
    blocks = rows.withColumn("row", F.monotonically_increasing_id()).select(*document, F.explode_outer("blocks").alias("block"))
    candidates = blocks.select(*document, "block.*").select("*", F.posexplode_outer("words").alias("block_at", "word"))
    # The notices are a fixed list, so their table is small whatever the documents hold.
    compared = candidates.join(F.broadcast(lookup), ["notice", "word"], "left")
    left = F.least(F.size("notice_words") - F.col("notice_at"), F.size("words") - F.col("block_at"))
    shared = F.when(F.col("notice_at") + left >= F.col("needed"), F.size(F.array_intersect("words", "notice_words")))
    reached = F.col("shared") >= F.col("needed")
    found = compared.withColumn("shared", shared).groupBy(*document).agg(
        F.collect_set(F.when(reached, F.col("label"))).alias("found"),
        F.max(F.when(reached, F.col("shared") / F.size("notice_words"))).alias("best"),
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", "found")), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
