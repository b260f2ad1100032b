"""Text operators against brute-force versions and exact round trips."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from cohortscope.llm import bpe_words, exact_dedup, repeated_passages, simhash_dedup, token_files
from cohortscope.llm import words as words_of_texts
from cohortscope.llm.jobs import tokenizer_file

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def test_exact_duplicates(docs, no_docs, corpus):
    groups = {}
    for i, text, *_ in corpus:
        groups.setdefault("".join(words(text)), []).append((-len(text or ""), i))
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    for content, members in groups.items():
        for _, i in members:
            row = got[i]
            assert (row.keep_id, row.group_size, row.kept) == (min(members)[1], len(members), min(members)[1] == i)
            assert row.text_sha256 == hashlib.sha256(content.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("frequent_from", [1, repeated_passages.FREQUENT_SLICES])
def test_repeated_passages(docs, no_docs, corpus, monkeypatch, frequent_from):
    monkeypatch.setattr(repeated_passages, "FREQUENT_SLICES", frequent_from)
    seen, expected = {}, {}
    for i, text, *_ in corpus:
        own = words(text)
        runs = [tuple(own[a : a + 13]) for a in range(len(own) - 12)]
        gone = {a + k for a, run in enumerate(runs) if seen.get(run, i) < i for k in range(13)}
        for run in runs:
            seen.setdefault(run, i)
        expected[i] = (len(own), len(gone), " ".join(w for a, w in enumerate(own) if a not in gone))
    got = repeated_passages.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected
    assert sum(r.n_removed for r in got) > 60
    assert repeated_passages.without_repeats(no_docs).count() == 0


def test_repeated_passages_under_repeated_ids(spark):
    first, second = (" ".join(f"{letter}{i}" for i in range(20)) for letter in "ab")
    rows = [(1, first), (1, f"x {second}"), (2, f"{second} y"), (2, f"z {first}"), (2, "short"), (None, first), (None, second)]
    got = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    kept = [(1, first), (1, f"x {second}"), (2, "y"), (2, "z"), (2, "short"), (None, ""), (None, "")]
    assert sorted((str(r.doc_id), r.kept_text) for r in got) == sorted((str(i), t) for i, t in kept)


def test_near_duplicates(docs, no_docs, corpus):
    prints = {i: simhash_dedup.simhash(simhash_dedup.shingle_hashes(t or "", 4)) for i, t, *_ in corpus}
    roots = dict.fromkeys(prints)
    for i in prints:
        if roots[i] is None:
            reached = [i]
            for a in reached:
                roots[a] = i
                reached += [b for b in prints if b not in reached and (prints[a] ^ prints[b]).bit_count() <= 4]
    got = simhash_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", roots[i]) for i, p in prints.items()}
    assert simhash_dedup.near_duplicates(no_docs).count() == 0


def test_near_links_join_all_close_prints(spark):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 1 << 62, 40)]
    for value in list(prints):
        for flips in (1, 3, 4, 5):
            prints.append(value ^ sum(1 << int(b) for b in rng.choice(63, flips, replace=False)))
    frame = spark.createDataFrame([(p,) for p in set(prints)], "print bigint")
    links = {frozenset(r) for r in simhash_dedup.near_links(frame).collect()}
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    close = {frozenset((a, b)) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= 4}
    neighbours = {p: {q for link in links if p in link for q in link} for p in prints}
    for a, b in map(tuple, close):
        reached = {a}
        while len(reached) < len(more := reached.union(*(neighbours[p] for p in reached))):
            reached = more
        assert b in reached


def test_bpe_round_trip(docs, no_docs, corpus):
    import tiktoken

    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    tokens = {t: i for i, t in enumerate(bpe_words.token_bytes(ranks)) if t}
    library = tiktoken.Encoding("test", pat_str=bpe_words.PATTERN, mergeable_ranks=tokens, special_tokens={})
    rows = bpe_words.decode_documents(bpe_words.encode_documents(docs, ranks), ranks).collect()
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded).decode()) for r in rows}
    assert got == {i: (library.encode_ordinary(t or ""), t or "") for i, t, *_ in corpus}
    assert bpe_words.encode_documents(no_docs, ranks).count() == 0


def test_only_pretokens_are_listed():
    import tiktoken

    ranks = {t: i for i, t in enumerate(bpe_words.token_bytes(tokenizer_file("byte_bpe_50k.tiktoken"))) if t}
    library = tiktoken.Encoding("test", pat_str=bpe_words.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [
        "def f(x):\n    if x:\n\n        return  x   \n",
        "他说，今天天气很好。我们去公园吧！" * 50,
        "a\x1c b\u3000 c\xa0\xa0d\x85 \0 it's 'll''s  \U0001f600x1",
        "new\u0558's!x  letter",
        " \n ",
        "",
    ]
    listed, places = words_of_texts.pretokens(texts, bpe_words.PATTERN)
    assert max(map(len, listed)) < 20
    for text, own in zip(texts, places):
        assert "".join(listed[i] for i in own) == text
        assert [x for i in own for x in library.encode_ordinary(listed[i])] == library.encode_ordinary(text)


def test_token_files(spark, docs, no_docs, corpus, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for _, t, *_ in corpus]
    path = str(tmp_path / "files")
    token_files.write_token_files(docs, tokenizer.to_str(), path, segment_bytes=2000)
    got = token_files.documents_in_files(spark, path).orderBy("doc_id").collect()
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    crcs = [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids]
    assert [tuple(r) for r in got] == list(zip(range(len(ids)), starts, map(len, ids), crcs))
    flat = [x for i in ids for x in i]
    parts = token_files.ids_between(spark, path, 100, 5000).orderBy("start").collect()
    assert [x for p in parts for x in p.ids] == flat[100:5000]
    assert token_files.tokenized_documents(no_docs, tokenizer.to_str()).count() == 0


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31, 32])
def test_packing(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 2500, dtype=np.uint32)
    assert np.array_equal(token_files.unpack(token_files.pack(ids, width), width, len(ids)), ids)
