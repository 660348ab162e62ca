"""Byte-pair encoding of texts and decoding of token ids.

Reads a tokenizer file in the JSON format of the ``tokenizers`` library: NFC,
white space folded, lower case, a split pattern, bytes written as printable
characters, merges with an end-of-word suffix. Vocabularies are only read,
never trained.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linegate.llm.characters import WordFinder, lower

VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a process remembers; when so many have gathered, it starts afresh.
REMEMBERED = 200_000
#: Longer words are merged pair by pair over the whole word instead of one place at a time.
SHORT = 400

_NEVER = 1 << 30


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def tokens(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """A struct column (ids, decoded) for a string column of whole texts; null counts as empty.

    ``ids`` holds the token ids packed as little-endian unsigned 32-bit integers,
    without added special tokens; ``decoded`` is the text that the ids decode to,
    special tokens included. ``vocabulary`` is the path of the tokenizer file on the
    driver, by default the one in the folder that TOKENIZER_DIR names.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("ids binary, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        coder = load(spec.value)
        ids = [coder.encode(t.as_py() or "") for t in texts]
        packed = pa.array([np.array(x, "<u4").tobytes() for x in ids], pa.binary())
        return pa.StructArray.from_arrays([packed, pa.array(map(coder.decode, ids), pa.string())], ["ids", "decoded"])

    return both(text)


@lru_cache(maxsize=2)
def load(spec: str) -> BytePairs:
    return BytePairs(json.loads(spec))


class BytePairs:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: name for name, i in chain(vocabulary.items(), special.items())}
        self.special = special
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split
        self.find_words = WordFinder(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = printable_bytes()
        self.inner = [vocabulary[c] for c in letters]
        self.last = [vocabulary[c + suffix] for c in letters]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        self.merged = [m for _, _, m in merges]
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        pieces = self.split_special(text)
        ids = self._encode_plain(pieces[0])
        for name, piece in zip(pieces[1::2], pieces[2::2], strict=True):
            ids += [self.special[name], *self._encode_plain(piece)]
        return ids

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.names.__getitem__, ids))

    def _encode_plain(self, text: str) -> list[int]:
        text = lower(unicodedata.normalize("NFC", text))
        known, found = self.known, []
        for word in self.find_words(text):
            ids = known.get(word)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = known[word] = tuple(self.encode_word(word))
            found.append(ids)
        return list(chain.from_iterable(found))

    def encode_word(self, word: str) -> list[int]:
        """Merge the word's bytes, lowest rank first and leftmost among equals."""
        letters = word.encode("utf-8", "replace")
        parts = [self.inner[b] for b in letters]
        parts[-1] = self.last[letters[-1]]
        if len(parts) > SHORT:
            return self._merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(pair, _NEVER) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == _NEVER:
                break
            at = ranks.index(lowest)
            parts[at] = self.merged[lowest]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), _NEVER)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), _NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """Merge every place of the lowest pair in one walk; a merge never makes a pair of lower rank."""
        while True:
            pairs = set(zip(parts, parts[1:]))
            lowest = min((self.ranks.get(p, _NEVER) for p in pairs), default=_NEVER)
            if lowest == _NEVER:
                return parts
            merged, out, at = self.merged[lowest], [], 0
            while at < len(parts):
                if at + 1 < len(parts) and self.ranks.get((parts[at], parts[at + 1])) == lowest:
                    out.append(merged)
                    at += 2
                else:
                    out.append(parts[at])
                    at += 1
            parts = out


def printable_bytes() -> list[str]:
    """The character that stands for each byte: itself if it prints, else the next from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in prints else next(spare)) for b in range(256)]
