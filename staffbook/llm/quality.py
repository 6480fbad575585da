"""Text quality by compression: which dictionary describes a text better?

Two zstandard dictionaries are built from good and from bad labelled texts. A
text is compressed with each, and with none; the difference of the two sizes,
divided by their sum, and the size for each byte without a dictionary are
calibrated to a probability by logistic regression on texts that no dictionary
was built from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from staffbook.llm.workers import add_columns

DICTIONARY_BYTES = 64 << 10
PART_BYTES = 2048
LEVEL = 3


@dataclass
class QualityModel:
    """Dictionaries and calibration; a few hundred kilobytes."""

    good: bytes
    bad: bytes
    weights: np.ndarray
    rate: float

    @property
    def fitted(self) -> bool:
        """Whether texts are told apart; otherwise all get the same score."""
        return len(self.weights) > 0

    def scorer(self):
        """A function from texts to the probability that they are good."""
        if not self.fitted:
            return lambda some: np.full(len(some), self.rate)
        packers = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False)
                   for d in (self.good, self.bad)]
        packers.append(zstandard.ZstdCompressor(level=LEVEL, write_content_size=False))
        return lambda some: _probability(_features(some, packers), self.weights)


def _features(some: list[str], packers: list) -> np.ndarray:
    raw = [t.encode("utf-8") for t in some]
    good, bad, plain = (np.array([len(p.compress(t)) for t in raw], float) for p in packers)
    size = np.array([len(t) for t in raw], float) + 1
    difference = (bad - good) / (bad + good)
    ratio = np.log(plain / size)
    return np.stack([np.ones(len(raw)), difference * 10, ratio, difference * 10 * ratio, ratio**2, np.log(size) / 10], 1)


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Ridge-penalised logistic weights by Newton steps, halved until the loss falls."""

    def loss(w):
        return np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ w)).sum() + ridge * (w @ w) / 2

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = _probability(x, w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, x.T @ (p - y) + ridge * w)
        now = loss(w)
        while loss(w - step) > now and np.abs(step).max() > 1e-9:
            step /= 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _parts(text: bytes, number: int) -> list[bytes]:
    """At most ``number`` parts of ``PART_BYTES``, spread evenly from the beginning of a text to its end."""
    number = min(number, -(-len(text) // PART_BYTES))
    last = max(len(text) - PART_BYTES, 0)
    return [text[i:i + PART_BYTES] for i in (last * k // max(number - 1, 1) for k in range(number))]


def _dictionary(parts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[-DICTIONARY_BYTES:]


def fit_quality(sample: list[tuple[str, int]], parts: int = 4) -> QualityModel:
    """Build the dictionaries from every other row of each class in a sample, and calibrate on the rest.

    Each text gives a dictionary at most ``parts`` parts of 2 KB (two or more),
    spread over its whole length, so that long texts do not crowd out the rest.
    Too few parts to train on are the dictionary themselves. Calibration takes
    whole texts. A single text of a class serves for both.

    Without texts of both classes the model is not ``fitted``: it gives every text
    the share of good rows, or one half if the sample is empty.
    """
    rate = float(np.mean([y for _, y in sample])) if sample else 0.5
    classes = [[t for t, y in sample if y == want and t] for want in (1, 0)]
    if not all(classes):
        return QualityModel(b"", b"", np.empty(0), rate)
    dictionaries = [_dictionary([part for t in some[::2] for part in _parts(t.encode("utf-8"), parts)]) for some in classes]
    held = [(t, y) for some, y in zip(classes, (1, 0)) for t in some[1::2] or some] + [("", y) for t, y in sample[1::2] if not t]
    model = QualityModel(*dictionaries, np.zeros(6), rate)
    packers = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False)
               for d in dictionaries] + [zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)]
    x, y = _features([t for t, _ in held], packers), np.array([y for _, y in held], float)
    model.weights = _logistic(x, y)
    return model


def score_texts(documents: DataFrame, model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every row, with its columns (or those in ``keep``) and the model's ``score``; a null text counts as empty.

    ``model`` is any fitted model with a ``scorer()``; it is broadcast, so it
    must be small. A column named ``score`` is replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def scan():
        scorer = sent.value.scorer()
        return lambda some: {"score": scorer(some)}

    return add_columns(documents, text, "score double", scan, keep)
