"""Numbering of the words of many texts, so that work is done once per distinct word."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute


class WordNumbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number

    def of(self, words: Sequence) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def since(self, first: int) -> list:
        """Words numbered from ``first`` on."""
        return list(islice(reversed(self), len(self) - first))[::-1]


class PieceNumbers(WordNumbers):
    """Numbers the pieces of texts, cut before every space.

    Byte-level tokenizers split a text before a space that other characters follow, so the
    tokens of a text are those of its pieces in a row. The exception is a run of white space
    that goes on at both sides of a space. A text that holds one, or a zero character, is a
    piece of its own.
    """

    def __init__(self):
        super().__init__()
        self.ends_open = self.goes_on = np.zeros(0, bool)

    def of_texts(self, texts: list[str]) -> list[np.ndarray]:
        first = len(self)
        found = [self.of([t] if "\0" in t else t.replace(" ", "\0 ").split("\0")) for t in texts]
        new = self.since(first)
        self.ends_open = np.append(self.ends_open, [w[-1:].isspace() for w in new]).astype(bool)
        self.goes_on = np.append(
            self.goes_on, [w[:1] == " " and (len(w) == 1 or w[1].isspace()) for w in new]
        ).astype(bool)
        for i, numbers in enumerate(found):
            if np.any(self.ends_open[numbers[:-1]] & self.goes_on[numbers[1:]]):
                found[i] = self.of([texts[i]])
        added = len(self) - len(self.ends_open)  # whole texts stand alone: nothing follows them
        self.ends_open = np.append(self.ends_open, np.zeros(added, bool))
        self.goes_on = np.append(self.goes_on, np.zeros(added, bool))
        return found


#: What a tokenizer's pattern calls white space; Python's own class holds more.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STRETCH = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")


@cache
def recent_letters() -> frozenset[str]:
    """Letters and digits so new that libraries may differ on their class."""
    import regex

    every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn")


def pretokens(texts: list[str], pattern: str) -> tuple[list[str], list[np.ndarray]]:
    """Distinct pre-tokens of texts under a tokenizer's pattern, and each text as places in them.

    Texts are cut before white space first, where every pre-token ends, so that the pattern
    runs once over each distinct stretch. A stretch with a letter of :func:`recent_letters`
    stays whole, since it is encoded alike in any case.
    """
    import regex

    split, none_recent = regex.compile(pattern).findall, recent_letters().isdisjoint
    stretches, words = WordNumbers(), WordNumbers()
    found = [stretches.of(STRETCH.findall(t)) for t in texts]
    runs = [split(s) if s.isascii() or none_recent(s) else [s] for s in stretches]
    sizes = np.fromiter(map(len, runs), np.int64, len(runs))
    places = words.of(list(chain.from_iterable(runs)))
    starts = np.cumsum(sizes) - sizes
    return list(words), [take_runs(places, starts[f], sizes[f]) for f in found]


class TokenTable:
    """Token ids of numbered words: ``take`` gives those of any sequence of numbers.

    ``encode`` maps a list of texts to their ids. ``opens`` says for each id whether its
    bytes start with a space; ordinary pieces are then encoded in one call and cut there.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], opens: np.ndarray):
        self.encode, self.opens = encode, opens
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Add the words that follow those known so far."""
        plain = [w[:1] == " " and len(w) > 1 and not w[1].isspace() and not w[-1].isspace() and "\0" not in w and w.count(" ") == 1 for w in words]
        joined = np.asarray(next(iter(self.encode(["".join(w for w, p in zip(words, plain) if p)]))), np.uint32)
        cuts = np.flatnonzero(self.opens[joined]) if len(joined) else np.zeros(0, np.int64)
        if len(cuts) != sum(plain):
            plain, cuts, joined = [False] * len(words), cuts[:0], joined[:0]
        sizes = np.zeros(len(words), np.int64)
        plain = np.array(plain, bool)
        sizes[plain] = np.diff(np.append(cuts, len(joined)))
        others = [np.asarray(x, np.uint32) for x in self.encode([w for w, p in zip(words, plain) if not p])]
        sizes[~plain] = [len(x) for x in others]
        ids = np.zeros(int(sizes.sum()), np.uint32)
        from_plain = np.repeat(plain, sizes)
        ids[from_plain] = joined
        ids[~from_plain] = np.concatenate([joined[:0], *others])
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the numbered words in a row, and how many each word has."""
        sizes = np.diff(self.starts)[numbers]
        return take_runs(self.ids, self.starts[numbers], sizes), sizes


class PieceTokens:
    """Token ids of texts, each distinct piece encoded once.

    The table of known pieces is emptied once it holds ``most_pieces``.
    """

    def __init__(self, encode, opens: np.ndarray, most_pieces: int = 1_000_000):
        self.new_table = lambda: TokenTable(encode, opens)
        self.most_pieces, self.numbers, self.table = most_pieces, PieceNumbers(), self.new_table()

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text."""
        if len(self.numbers) > self.most_pieces:
            self.numbers, self.table = PieceNumbers(), self.new_table()
        first = len(self.numbers)
        found = self.numbers.of_texts(texts)
        self.table.learn(self.numbers.since(first))
        ids, sizes = self.table.take(np.concatenate([np.zeros(0, np.int64), *found]))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(ends[np.cumsum([0, *map(len, found)])])


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``most_bytes`` at most.

    A longer text makes a slice of its own. Memory that earlier slices took is given back, since
    workers outlive their tasks.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        texts = batch.column(column)
        sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0))
        first, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > most_bytes:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += size
        if first < batch.num_rows:
            yield batch.slice(first)


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[start : start + size]``."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]
