"""Toxicity by logistic regression over hashed words, word pairs and skip-pairs.

The model learns online with FTRL-proximal: each weight has its own learning
rate, and L1 regularisation keeps most weights at exactly zero, so that only the
others are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from staffbook.llm.decontaminate import words

BITS = 22
_STEP = np.uint64(0x9E3779B97F4A7C15)


def features(some: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of texts and the text that each belongs to: words, neighbours, and words one apart."""
    found = [words(t) for t in some]
    lengths = np.array([len(w) for w in found], np.int64)
    owner = np.repeat(np.arange(len(found)), lengths)
    coded = pa.array([w for some in found for w in some], pa.large_binary()).dictionary_encode()
    distinct = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    hashes = distinct[coded.indices.to_numpy(zero_copy_only=False)] if len(distinct) else np.empty(0, np.uint64)
    out, owners = [hashes * _STEP], [owner]
    for gap in (1, 2):
        near = owner[gap:] == owner[:-gap] if len(owner) > gap else np.empty(0, bool)
        pairs = (hashes[:-gap] ^ np.uint64(gap)) * _STEP + hashes[gap:] if len(near) else np.empty(0, np.uint64)
        out.append((pairs * _STEP)[near])
        owners.append(owner[gap:][near] if len(near) else np.empty(0, np.int64))
    return (np.concatenate(out) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """The non-zero weights by feature, and the bias."""

    places: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from texts to the probability that they are toxic."""
        table = np.zeros(1 << BITS, np.float32)
        table[self.places] = self.weights

        def score(some: list[str]) -> np.ndarray:
            feature, owner = features(some)
            used = np.flatnonzero(table[feature])
            # A feature counts once in a text.
            once = np.unique(owner[used] << BITS | feature[used])
            total = np.bincount(once >> BITS, table[once & ((1 << BITS) - 1)], len(some)) + self.bias
            return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

        return score


def fit_toxicity(sample: list[tuple[str, int]], alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0,
                 l2: float = 0.0, passes: int = 2) -> ToxicityModel:
    """Learn from labelled texts, one at a time, in a fixed shuffled order for each pass.

    An empty sample scores every text one half.
    """
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias_z = bias_n = bias = 0.0
    order = np.random.default_rng(7)
    for _ in range(passes):
        rows = order.permutation(len(sample))
        for start in range(0, len(rows), 256):
            some = [sample[i] for i in rows[start:start + 256]]
            feature, owner = features([t for t, _ in some])
            once = np.unique(owner << BITS | feature)
            cuts = np.searchsorted(once >> BITS, np.arange(len(some) + 1))
            once &= (1 << BITS) - 1
            for (_, y), a, b in zip(some, cuts[:-1], cuts[1:]):
                at = once[a:b]
                zi, ni = z[at], n[at]
                root = np.sqrt(ni)
                w = -np.sign(zi) * np.maximum(np.abs(zi) - l1, 0) / ((beta + root) / alpha + l2)
                bias = -bias_z / ((beta + bias_n**0.5) / alpha)
                g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - y
                z[at] = zi + g - (np.sqrt(ni + g * g) - root) / alpha * w
                n[at] = ni + g * g
                bias_z += g - ((bias_n + g * g) ** 0.5 - bias_n**0.5) / alpha * bias
                bias_n += g * g
    places = np.flatnonzero(np.abs(z) > l1)
    w = -np.sign(z[places]) * (np.abs(z[places]) - l1) / ((beta + np.sqrt(n[places])) / alpha + l2)
    return ToxicityModel(places, w.astype(np.float32), float(bias))
