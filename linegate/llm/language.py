"""Predicts the language of whole texts with error-correcting output codes.

Every language has a codeword of +1 and -1. For each bit of the code a binary
classifier over hashed n-grams of letters predicts the bit with a confidence.
Decoding takes the language whose codeword has the smallest loss, so a few wrong
bits are outvoted, and flags texts whose two best codewords are close.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegate.llm.samples import balanced_sample

BUCKETS = 1 << 12
TRAINING_ROWS = 3000
STEPS = 150
UNDETERMINED = "und"
#: A text is ambiguous if its best language is less likely than this.
CLEAR = 0.8
#: Up to so many languages, the code has a bit for every way to split them in two.
EXHAUSTIVE = 5
BLOCK = 1 << 20

_letter = regex.compile(r"\p{L}").search
_SPACED = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """A row of +1 and -1 for each language, any two rows far apart."""
    if languages <= EXHAUSTIVE:
        splits = range(1, 1 << max(languages - 1, 0))
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(languages)]).reshape(languages, -1)
    bits, random = 8 * int(np.ceil(np.log2(languages))), np.random.default_rng(seed)
    drawn = [random.choice([-1, 1], (languages, bits)) for _ in range(50)]
    return max(drawn, key=lambda code: min((a != b).sum() for a, b in combinations(code[:200], 2)))


def ngram_shares(text: str) -> np.ndarray:
    """Share of each bucket among the text's three-byte pieces, lower case, with runs of other signs as spaces."""
    line = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass").translate(_SPACED) + b" ", np.uint8)
    counts = np.zeros(BUCKETS)
    for at in range(0, len(line) - 2, BLOCK):
        part = line[at : at + BLOCK + 2].astype(np.uint32)
        pieces = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
        pieces = pieces[pieces != 0x202020]
        counts += np.bincount(pieces * np.uint32(0x9E3779B1) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether another language is close."""
        if not text or not self.languages or not _letter(text):
            return UNDETERMINED, 0.0, True
        margins = ngram_shares(text) @ self.weights[:-1] + self.weights[-1]
        losses = np.logaddexp(0, -self.code * margins).sum(axis=1)
        likely = np.exp(losses.min() - losses)
        best = int(losses.argmin())
        share = float(likely[best] / likely.sum())
        return self.languages[best], share, share < CLEAR


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on about ``rows`` texts of ``docs`` whose language ``labels`` (doc_id, label) gives.

    Without labelled rows every prediction is ``und``.
    """
    sample = [r for r in balanced_sample(docs, labels, rows) if _letter(r.text)]
    languages = sorted({r.label for r in sample})
    if not languages:
        return LanguageModel([], np.empty((0, 0)), np.empty((BUCKETS + 1, 0)))
    code = codewords(len(languages))
    weights = np.zeros((BUCKETS + 1, code.shape[1]), np.float32)
    shares = np.ones((len(sample), BUCKETS + 1), np.float32)
    for row, r in zip(shares, sample, strict=True):
        row[:-1] = ngram_shares(r.text)
    number = {name: i for i, name in enumerate(languages)}
    bits = code[[number[r.label] for r in sample]].astype(np.float32)
    speed = np.zeros_like(weights)
    for _ in range(STEPS):
        margins = np.clip(bits * (shares @ weights), -30, 30)
        slope = -(shares.T @ (bits / (1 + np.exp(margins)))) / len(sample)
        speed = 0.9 * speed - 4 * (slope + 1e-5 * weights)
        weights += speed
    return LanguageModel(languages, code, weights)


def language(model: LanguageModel, text: Column) -> Column:
    """A struct column (lang_pred, score, ambiguous) for whole texts; ``und`` where a text is null or has no letter."""

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        columns = zip(*found, strict=True) if found else ((), (), ())
        kinds = (pa.string(), pa.float64(), pa.bool_())
        arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
        return pa.StructArray.from_arrays(arrays, ["lang_pred", "score", "ambiguous"])

    return predict(text.cast("string"))
