"""Scores the quality of whole texts with a small convolutional network over bytes.

The network reads a text as overlapping chunks of eight bytes. Learned filters
respond to each chunk, the largest response of each filter over the whole text
is kept, and a logistic unit combines them into one probability. Beside its
value, a byte carries a mark if the four bytes from it on stood shortly before
as well, which lets filters see repetition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegate.llm.samples import balanced_sample

CHUNK = 8
STEP = 2
FILTERS = 8
#: How far back a repetition is looked for.
LAGS = range(3, 33)
#: Labelled rows to learn from, and passes over them.
TRAINING_ROWS = 3000
PASSES = 14
#: Bytes that are scored at a time.
BLOCK = 1 << 16


class ByteNetwork:
    """Filters as one table per place in a chunk: symbol -> response of each filter."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.tables = random.normal(0, 0.1, (CHUNK, 512, FILTERS)).astype(np.float32)
        self.weights = np.where(np.arange(FILTERS) % 4 == 3, 0.5, -0.5)
        self.bias = 1.0

    def pool(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter and the chunk that gave it."""
        best, where = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for at in range(0, len(symbols) - CHUNK + 1, BLOCK):
            block = symbols[at : at + BLOCK + CHUNK - STEP]
            count = (len(block) - CHUNK) // STEP + 1
            total = self.tables[0].take(block[0 : count * STEP : STEP], axis=0)
            for k in range(1, CHUNK):
                total += self.tables[k].take(block[k : k + count * STEP : STEP], axis=0)
            top = total.argmax(axis=0)
            response = total[top, np.arange(FILTERS)]
            higher = response > best
            best[higher], where[higher] = response[higher], at + top[higher] * STEP
        return best, where

    def score(self, text: str | None) -> float:
        """Probability that the text is of good quality; null counts as empty."""
        return self._combine(np.maximum(self.pool(symbols(text))[0], 0))

    def _combine(self, pooled: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30))))

    def fit(self, texts: list[str], labels: list[int], passes: int = PASSES, seed: int = 7) -> ByteNetwork:
        """Adaptive gradient descent, one text at a time; only the winning chunks learn."""
        read = [symbols(t) for t in texts]
        random = np.random.default_rng(seed)
        seen_tables = np.full(self.tables.shape, 1e-2, np.float32)
        seen_weights, seen_bias = np.full(FILTERS, 1e-2), 1e-2
        every = np.arange(FILTERS)
        for k in range(passes):
            rate = 0.1 * (1 - k / passes)
            for i in random.permutation(len(read)):
                pooled, where = self.pool(read[i])
                active = np.maximum(pooled, 0)
                error = self._combine(active) - labels[i]
                to_filters = error * self.weights * (pooled > 0)
                step = error * active
                seen_weights += step**2
                seen_bias += error**2
                self.weights -= rate * step / np.sqrt(seen_weights)
                self.bias -= rate * error / np.sqrt(seen_bias)
                for place in range(CHUNK):
                    cell = place, read[i][where + place], every
                    seen_tables[cell] += to_filters**2
                    self.tables[cell] -= rate * to_filters / np.sqrt(seen_tables[cell])
        return self


def symbols(text: str | None) -> np.ndarray:
    """The text's bytes, 256 higher where four bytes repeat what stood shortly before; zeros fill up one chunk."""
    line = (text or "").encode("utf-8", "surrogatepass")
    values = np.frombuffer(line.ljust(CHUNK, b"\0") + b"\0" * STEP, np.uint8)
    fours = values[:-3].astype(np.uint32)
    for k in range(1, 4):
        fours |= values[k : len(values) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    repeats = np.zeros(len(values), bool)
    for lag in LAGS:
        if lag < len(fours):
            repeats[lag : len(fours)] |= fours[lag:] == fours[:-lag]
    return values + repeats.astype(np.int64) * 256


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork:
    """Fit the network on about ``rows`` texts of ``docs`` that ``labels`` (doc_id, label 0 or 1) marks.

    Without labelled rows, or with one label only, the network stays as it began
    and its scores say nothing.
    """
    sample = balanced_sample(docs, labels, rows)
    network = ByteNetwork()
    if len({r.label for r in sample}) > 1:
        network.fit([r.text for r in sample], [r.label for r in sample])
    return network


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """Probability (0 to 1) that each whole text is of good quality; null and empty texts get one too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([network.score(t.as_py()) for t in texts], pa.float64())

    return score(text.cast("string"))
