"""Find credentials in text: known patterns, and strings in formats learned from them.

The patterns label the credentials of the corpus by kind. For each kind an
automaton is learned from a bounded sample of them, and every other string that
could be a credential is scored by how likely the formats make it. It is one if
it is as likely as known credentials and less likely as ordinary text.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_left
from collections import Counter
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.llm.automata import Automaton
from staffbook.llm.batches import slices, table, texts
from staffbook.llm.workers import add_columns, map_arrow

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
# Access keys and hex strings lie within such a run, and so does any unquoted credential but for dots at its ends.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{10,}[A-Za-z0-9+/_=-]")
ORDINARY = re.compile(r"[A-Za-z0-9+/_=-]{3,11}")
SAMPLE = 1000
# After so many examples of a format, the doubt about it has fallen to a third.
FEW = 20
WORD = "word"
# Bits for each character by which frequencies learned from a sample may be off.
SLACK = 0.1

Span = tuple[int, int, int]


def known_secrets(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Pattern matches as (start, kind, end), and the candidate runs of the text."""
    spans: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    runs = [m.span() for m in CANDIDATE.finditer(text)]
    for start, end in runs:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text, start, end)]
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text, start, end)]
    return sorted(spans), runs


class Words:
    """How likely a string is as ordinary text: each character after the one before it, and each change of case.

    A dot parts words, as in the names of files and hosts. One digit is as likely as another.
    """

    ALIKE = str.maketrans("123456789.", "000000000 ")

    def __init__(self, examples: list[str]):
        # Numbers are ordinary text, even if the sample has none.
        self.pairs: Counter[str] = Counter({" 0": 100, "00": 1000})
        self.changes: Counter[bool] = Counter()
        for text in examples:
            self.pairs.update(self._pairs(text))
            self.changes.update(self._changes(text))
        self.firsts: Counter[str] = Counter()
        for pair, n in self.pairs.items():
            self.firsts[pair[0]] += n

    @staticmethod
    def _pairs(text: str) -> list[str]:
        lower = " " + text.lower().translate(Words.ALIKE)
        return [lower[i:i + 2] for i in range(len(text)) if lower[i + 1] != " "]

    @staticmethod
    def _changes(text: str) -> list[bool]:
        upper = [c.isupper() for c in text]
        return [a != b for a, b in zip(upper, upper[1:])]

    def likelihood(self, text: str) -> float:
        """Mean log2 probability of a character; what was never seen counts as seen half a time."""
        total = sum(math.log2((self.pairs[p] + 0.5) / (self.firsts[p[0]] + 32)) for p in self._pairs(text))
        total -= math.log2(10) * sum(c.isdigit() for c in text)
        for change in self._changes(text):
            total += math.log2((self.changes[change] + 0.5) / (self.changes.total() + 1))
        return total / len(text) if text else 0.0


class Formats:
    """An automaton for each kind, the likelihood and the lengths that it asks for, and ordinary words.

    Few examples say little about a format. A string must be as likely as half of
    them if there are hardly any, and as all but a hundredth of them if there are
    many; its length may differ from theirs by more, the more there are.
    """

    def __init__(self, examples: dict[str, list[str]], words: list[str]):
        self.words = Words(words)
        self.models = []
        for _, some in sorted(examples.items()):
            model = Automaton(some)
            doubt = math.exp(-len(some) / FEW)
            least = float(np.quantile([model.likelihood(t) for t in some], 0.01 + 0.49 * doubt)) - SLACK * (1 - doubt)
            self.models.append((model, least - 1e-9, sorted({len(t) for t in some}), len(some) ** 2 // 100))

    @staticmethod
    def _length_known(length: int, lengths: list[int], apart: int) -> bool:
        at = bisect_left(lengths, length - apart)
        return at < len(lengths) and lengths[at] <= length + apart

    def accepts(self, text: str) -> bool:
        """Whether a string is as likely as the credentials of some kind, and less likely as ordinary text.

        Rules of punctuation are none.
        """
        if not any(c.isalnum() for c in text):
            return False
        best = max((x for model, least, lengths, apart in self.models
                    if self._length_known(len(text), lengths, apart) and (x := model.likelihood(text)) >= least),
                   default=-math.inf)
        return best > -math.inf and best > self.words.likelihood(text)


def find(text: str, formats: Formats) -> list[Span]:
    """All spans of a text: pattern matches, and likely candidates that none of them covers whole."""
    spans, runs = known_secrets(text)
    likely = [(a, 3, b) for a, b in runs if not any(s <= a and b <= e for s, _, e in spans) and formats.accepts(text[a:b])]
    return sorted(spans + likely)


def learn_formats(documents: DataFrame, text: str = "text", longest: int = 256) -> Formats:
    """Learn the formats of at most ``SAMPLE`` distinct credentials of each kind, drawn by hash from the corpus.

    As many words that are too short for a credential show what ordinary text looks like.
    Credentials of more than ``longest`` characters are not learned from, since the
    automata are built in memory; pattern matches and candidates may have any length.
    """
    schema = pa.schema([("kind", pa.string()), ("value", pa.string())])

    def label(batches):
        for batch in slices(batches, "text"):
            found, words = set(), set()
            for t in texts(batch, "text"):
                for start, kind, end in known_secrets(t)[0]:
                    value = ASSIGN.match(t, start, end)[2] if kind == 0 else t[start:end]
                    found.add((KINDS[kind], value))
                words.update(t.split())
            # The first of all words by hash are among the first of each batch.
            some = nsmallest(SAMPLE, ((zlib.crc32(w.encode()), w) for w in words if ORDINARY.fullmatch(w)))
            found.update((WORD, w) for _, w in some)
            if found:
                yield table(dict(zip(("kind", "value"), map(list, zip(*sorted(found))))), schema)

    values = map_arrow(documents.select(F.col(text).alias("text")), label, "kind string, value string").distinct()
    values = values.filter(F.length("value") <= longest).persist()
    drawn = {
        kind: [r["value"] for r in values.filter(F.col("kind") == kind)
               .orderBy(F.crc32("value"), "value").limit(SAMPLE).collect()]
        for kind in (*KINDS[:3], WORD)
    }
    values.unpersist()
    words = drawn.pop(WORD)
    return Formats({kind: some for kind, some in drawn.items() if some}, words)


def find_secrets(documents: DataFrame, formats: Formats, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every row, with its columns (or those in ``keep``) and ``secrets``: spans in code points, ends exclusive, by start.

    A column of that name is replaced. Null and empty texts have no spans.
    """
    sent = documents.sparkSession.sparkContext.broadcast(formats)

    def scan():
        return lambda some: {"secrets": [
            [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find(t, sent.value)] for t in some]}

    return add_columns(documents, text, "secrets array<struct<kind:string,start:int,end:int>>", scan, keep)


def redact_text(text: str, spans: list[Span], mark: str = "[removed]") -> str:
    """The text with ``mark`` in place of each run of overlapping spans."""
    out, last = [], 0
    for start, _, end in spans:
        if start >= last:
            out += [text[last:start], mark]
        last = max(last, end)
    return "".join([*out, text[last:]])


def redact(documents: DataFrame, formats: Formats, text: str = "text") -> DataFrame:
    """The documents with every secret replaced by a mark; nulls become empty texts."""
    sent = documents.sparkSession.sparkContext.broadcast(formats)

    def scan():
        return lambda some: {text: [redact_text(t, find(t, sent.value)) for t in some]}

    return add_columns(documents, text, f"`{text}` string", scan).select(documents.columns)
