"""Find test-set passages in a training corpus, and cut them out.

Both sides are reduced to words: A-Z lower-cased, ASCII characters other than
letters and digits separating words. Every run of ``n`` words of a test item is
a window; an item of fewer words is one window. The windows are broadcast as a
hash set and each text is scanned once, whole. A hash hit is compared word by
word before it counts.

The test set is read into the driver and broadcast in parts of at most
``PART_BYTES`` of text, so neither the driver nor a worker holds more than one
part's table at a time; texts are scanned against every part.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.llm.workers import add_columns

PART_BYTES = 64 << 20
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# The same rule for UTF-8 bytes: separators become spaces.
_BYTES = bytes(c if WORD.match(chr(c)) or c > 127 else 32 for c in bytes(range(256)).lower())
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: str) -> list[bytes]:
    """The normalised words of a text, in UTF-8."""
    return text.encode("utf-8").translate(_BYTES).split()


class Windows:
    """The distinct word windows of test items, by length, with the items that hold each."""

    def __init__(self, items: list[tuple[object, str]], n: int):
        self.ids: dict[bytes, int] = {}
        self.items = [str(item) for item, _ in items]
        found: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for k, (_, text) in enumerate(items):
            codes = [self.ids.setdefault(w, len(self.ids)) for w in words(text or "")]
            size = min(n, len(codes))
            for i in range(len(codes) - size + 1 if size else 0):
                found.setdefault(size, {}).setdefault(tuple(codes[i:i + size]), set()).add(k)
        self.tables = {}
        for size, windows in found.items():
            codes = np.array(list(windows), np.int64).reshape(len(windows), size)
            keys = self._hash(codes.reshape(-1), np.arange(len(codes)) * size, size)
            order = np.argsort(keys, kind="stable")
            holders = [sorted(h) for h in windows.values()]
            self.tables[size] = keys[order], codes[order], [holders[i] for i in order]

    @staticmethod
    def _hash(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        out = np.zeros(len(starts), np.uint64)
        for j in range(size):
            out = (out + codes[starts + j].astype(np.uint64) + np.uint64(1)) * _MIX
            out ^= out >> np.uint64(29)
        return out

    def scan(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Starts of the windows that occur in ``codes``, their length and their rows in its table."""
        known = np.concatenate([[0], np.cumsum(codes >= 0)])
        for size, (keys, rows, _) in self.tables.items():
            starts = np.flatnonzero(known[size:] - known[:-size] == size)
            hashes = self._hash(codes, starts, size)
            at = np.searchsorted(keys, hashes)
            # Equal hashes of different windows lie side by side.
            while len(starts):
                same = (at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] == hashes)
                starts, at, hashes = starts[same], at[same], hashes[same]
                if not len(starts):
                    break
                equal = (codes[starts[:, None] + np.arange(size)] == rows[at]).all(axis=1)
                yield starts[equal], size, at[equal]
                starts, at, hashes = starts[~equal], at[~equal] + 1, hashes[~equal]


def _parts(benchmark: DataFrame, item: str, text: str) -> list:
    """The test items in broadcasts of about ``PART_BYTES`` of text."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = -(-size // PART_BYTES) or 1
    rows = benchmark.select(item, text).dropna().distinct()
    part = F.pmod(F.xxhash64(item, text), F.lit(n))
    return [
        benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in rows.filter(part == k).collect()])
        for k in range(n)
    ]


def _search(some: list[str], tables: Iterable[Windows]) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[list[str]]]:
    """For each text: its number of words, the covered runs of words, and the items found."""
    found = [words(t) for t in some]
    lengths = np.array([len(w) for w in found], np.int64)
    # One unknown word stands after each text, so that no window crosses into the next.
    starts = np.cumsum(lengths + 1) - lengths - 1
    owner = np.repeat(np.arange(len(found)), lengths + 1)
    cover = np.zeros(len(owner) + 1, np.int64)
    items: list[set[str]] = [set() for _ in found]
    for part in tables:
        codes = np.full(len(owner), -1, np.int64)
        for start, text in zip(starts.tolist(), found):
            codes[start:start + len(text)] = list(map(part.ids.get, text, repeat(-1)))
        for at, length, rows in part.scan(codes):
            np.add.at(cover, at, 1)
            np.add.at(cover, at + length, -1)
            holders = part.tables[length][2]
            for document, row in np.unique(np.stack([owner[at], rows], 1), axis=0).tolist():
                items[document].update(part.items[k] for k in holders[row])
    hit = np.concatenate([[False], np.cumsum(cover[:-1]) > 0, [False]])
    hits: list[list[tuple[int, int]]] = [[] for _ in found]
    for start, end in np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2).tolist():
        first = int(starts[owner[start]])
        hits[owner[start]].append((start - first, end - first))
    return lengths, hits, [sorted(i) for i in items]


def _searcher(parts: list, n: int):
    """The search of one task; a single part's table is built once, several are built in turn for each batch."""
    tables = [Windows(parts[0].value, n)] if len(parts) == 1 else None
    return lambda some: _search(some, tables or (Windows(p.value, n) for p in parts))


def find_leaks(documents: DataFrame, benchmark: DataFrame, n: int = 10, text: str = "text", item: str = "item_id",
               item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add to each document the test passages that it holds.

    Returns every row with its columns (or those in ``keep``) and ``n_words``;
    ``hits``, the covered words as merged ``[start, end)`` runs; and ``items``,
    the distinct ids, as sorted strings, of test items with a window in the
    text. Columns of these names are replaced. A null text has no words, null or
    empty test items have no windows, and an empty test set hits nothing.
    """
    parts = _parts(benchmark, item, item_text)

    def scan():
        search = _searcher(parts, n)

        def columns(some):
            lengths, hits, items = search(some)
            return {"n_words": lengths, "items": items,
                    "hits": [[{"start": a, "end": b} for a, b in runs] for runs in hits]}

        return columns

    return add_columns(documents, text, "n_words bigint, hits array<struct<start:int,end:int>>, items array<string>", scan, keep)


def remove_leaks(documents: DataFrame, benchmark: DataFrame, n: int = 10, text: str = "text", item: str = "item_id",
                 item_text: str = "text") -> DataFrame:
    """The documents with every test passage cut out of their texts; nulls become empty texts."""
    parts = _parts(benchmark, item, item_text)

    def scan():
        search = _searcher(parts, n)
        return lambda some: {text: [cut_words(t, runs) if runs else t for t, runs in zip(some, search(some)[1])]}

    return add_columns(documents, text, f"`{text}` string", scan).select(documents.columns)


def cut_words(text: str, hits: list[tuple[int, int]]) -> str:
    """The text without the characters from the first to the last word of each ``[start, end)`` run."""
    spans = [m.span() for m in WORD.finditer(text.translate(LOWER))]
    out, last = [], 0
    for start, end in hits:
        out.append(text[last:spans[start][0]])
        last = spans[end - 1][1]
    return "".join([*out, text[last:]])
