"""Counts the tokens that a byte-level BPE tokenizer makes of a text, without making them.

Reads a tokenizer file in the JSON format of the ``tokenizers`` library. A word starts
as one symbol per byte, in a linked list. A heap holds its adjacent pairs that can
merge; the pair of lowest rank, leftmost among equals, is popped and merged until
none is left. Each merge takes one symbol away, so the count is the number of bytes
less the number of merges, and no token id is ever looked up.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linegate.llm.bpe import printable_bytes
from linegate.llm.characters import WordFinder

VOCABULARY = "byte_bpe_50k.json"
#: How the tokenizer's byte-level step parts a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose counts a process remembers, and the longest of them; when so many have gathered, it starts afresh.
REMEMBERED, REMEMBERED_LENGTH = 200_000, 100

_PLACE = 32


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_count(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """A long column: the tokens of a string column of whole texts.

    Null and empty texts have none. No token is added to a text; the name of a special
    token inside a text counts as that one token. ``vocabulary`` is the path of the
    tokenizer file on the driver, by default the one in the folder that TOKENIZER_DIR names.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = load(spec.value)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)


@lru_cache(maxsize=2)
def load(spec: str) -> TokenCounter:
    return TokenCounter(json.loads(spec))


class _Counts(dict):
    """Token counts of words, worked out when first asked for."""

    def __init__(self, count):
        self.count = count

    def __missing__(self, word: str) -> int:
        found = self.count(word.encode("utf-8"))
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found


class TokenCounter:
    """Counts tokens by the merges of one tokenizer file."""

    def __init__(self, spec: dict):
        steps = spec["pre_tokenizer"]
        if steps["type"] != "ByteLevel" or steps["add_prefix_space"] or not steps["use_regex"] or spec["normalizer"]:
            raise ValueError("only plain byte-level tokenizers are supported")
        symbols = {letter: byte for byte, letter in enumerate(printable_bytes())}
        self.merges = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            merged = symbols.setdefault(a + b, len(symbols))
            self.merges[symbols[a], symbols[b]] = rank, merged
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.split_special = regex.compile("|".join(special)).split if special else lambda text: [text]
        self.find_words = WordFinder(WORDS)
        self.known = _Counts(self.count_word)

    def count(self, text: str) -> int:
        parts = self.split_special(text)
        return len(parts) - 1 + sum(sum(map(self.known.__getitem__, self.find_words(part))) for part in parts)

    def count_word(self, word: bytes) -> int:
        """Symbols left of a word once all its merges are done."""
        merges, symbols, size = self.merges, list(word), len(word)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # An entry holds a pair's rank and, in its low bits, the place of the pair's left symbol.
        heap = [merges[pair][0] << _PLACE | at for at, pair in enumerate(zip(word, word[1:])) if pair in merges]
        heapify(heap)
        left = size
        while heap:
            entry = heappop(heap)
            at = entry & (1 << _PLACE) - 1
            gone = after[at]
            if gone >= size:
                continue
            rank, merged = merges.get((symbols[at], symbols[gone]), (-1, None))
            if rank != entry >> _PLACE:
                continue  # One of the two has merged with another since.
            symbols[at], symbols[gone] = merged, None
            left -= 1
            following = after[at] = after[gone]
            if following < size:
                before[following] = at
                if (merged, symbols[following]) in merges:
                    heappush(heap, merges[merged, symbols[following]][0] << _PLACE | at)
            previous = before[at]
            if previous >= 0 and (symbols[previous], merged) in merges:
                heappush(heap, merges[symbols[previous], merged][0] << _PLACE | previous)
        return left
