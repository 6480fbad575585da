"""Fast exact encoding with a word-level cache in front of a tokenizer.

Byte-level and word-level BPE tokenizers never join characters across a space
that is followed by another character. Texts are therefore cut before such
spaces, each distinct piece is encoded once by the tokenizer, and the ids are
put together with array operations. A piece of plain letters and closing
punctuation goes straight to the tokenizer's merge model, where a probe at the
start has shown that this gives the same ids. Texts that contain one of the
tokenizer's added tokens are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staffbook.llm.batches import ranges

# Words and ids that a worker keeps between batches, with the dictionary's own share of an entry.
CACHED_BYTES, ENTRY_BYTES = 64 << 20, 100
# Texts encoded at a time.
BATCH_BYTES = 2 << 20
# A space before white space or at the end of a text, where a cut needs care.
UNEVEN_SPACE = (
    r" ([\x00-\x20\x7f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)"
)
BEFORE_WORD = re.compile(r"(?= \S)")
# Letters, then punctuation without apostrophes, which may begin a contraction.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿА-Яа-я]+)([!-&(-/:-@\[-`{-~]*)\Z")
PROBE = [" The", "word,", " Straße...", " déjà!!", "A$$$", " XYZ", " мир?", "x", " don", " ÀÉ|"]


class _Characters(dict):
    """How the tokenizer writes single characters before it merges them."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        text = chr(code)
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        if self.tokenizer.pre_tokenizer is not None:
            text = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        self[code] = text
        return text


class Encoder:
    """Encode texts to token ids, exactly as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocab_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = "|".join(re.escape(t) for t in added)
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0
        self.characters = _Characters(self.tokenizer)
        self.model = self.tokenizer.model
        self.plain = [self._plain(p) for p in PROBE] == [self._slow([p])[0] for p in PROBE]

    def _slow(self, pieces: list[str]) -> list[bytes]:
        return [array("I", code.ids).tobytes() for code in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]

    def _keep(self, word: str, ids: bytes) -> bytes:
        if self.held > CACHED_BYTES // 2:
            # Words not used since the last time are forgotten.
            self.words, self.older, self.held = {}, self.words, 0
        self.words[word] = ids
        self.held += getsizeof(word) + getsizeof(ids) + ENTRY_BYTES
        return ids

    def _known(self, word: str) -> bytes | None:
        ids = self.words.get(word)
        if ids is None:
            ids = self.older.get(word)
            if ids is not None:
                self._keep(word, ids)
        return ids

    def forget(self) -> None:
        """Free the cached words."""
        self.words, self.older, self.held = {}, {}, 0

    def _merged(self, word: str) -> bytes:
        ids = self._known(word)
        if ids is None:
            ids = self._keep(word, array("I", [t.id for t in self.model.tokenize(word.translate(self.characters))]).tobytes())
        return ids

    def _plain(self, piece: str) -> bytes | None:
        found = PLAIN.match(piece)
        if found is None:
            return None
        word, end = found.groups()
        return self._merged(word) + self._merged(end) if end else self._merged(word)

    def _pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the pieces and the number of ids of each."""
        found = [self._plain(p) for p in pieces] if self.plain else [None] * len(pieces)
        rest = [i for i, ids in enumerate(found) if ids is None]
        other = {pieces[i]: self._known(pieces[i]) for i in rest}
        new = [piece for piece, ids in other.items() if ids is None]
        for piece, ids in zip(new, self._slow(new)):
            other[piece] = self._keep(piece, ids)
        for i in rest:
            found[i] = other[pieces[i]]
        return np.frombuffer(b"".join(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found)) // 4

    def _whole(self, text: str) -> np.ndarray:
        if self.added and re.search(self.added, text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._pieces(BEFORE_WORD.split(text))[0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids begin (one entry more than texts)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        uneven = pc.match_substring_regex(texts, UNEVEN_SPACE)
        if self.added:
            uneven = pc.or_(uneven, pc.match_substring_regex(texts, self.added))
        odd = np.flatnonzero(uneven.to_numpy(zero_copy_only=False))
        if len(odd):
            texts_even = pc.if_else(uneven, "", texts)
        else:
            texts_even = texts
        split = pc.split_pattern(texts_even, " ")
        offsets = split.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        words = split.flatten().dictionary_encode()
        index = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        distinct = words.dictionary.to_pylist()
        # A text's first word has no space before it.
        first = offsets[:-1]
        starts = [distinct[i] for i in index[first]]
        index[first] = len(distinct) + np.arange(len(first))
        flat, lengths = self._pieces([" " + w for w in distinct] + starts)
        begins = np.cumsum(lengths) - lengths
        per_word = lengths[index]
        ids = flat[ranges(begins[index], per_word)]
        ends = np.concatenate([[0], np.cumsum(per_word)])[offsets]
        if not len(odd):
            return ids, ends
        parts = [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]
        for i in odd:
            parts[i] = self._whole(texts[int(i)].as_py())
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


_loaded = lru_cache(maxsize=2)(Encoder)


@contextmanager
def encoder(path: str) -> Iterator[Encoder]:
    """The encoder of a tokenizer file, loaded once in each worker; its cached words are freed after use."""
    encode = _loaded(path)
    try:
        yield encode
    finally:
        encode.forget()
