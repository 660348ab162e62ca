"""Finds passages of benchmark items in documents, tolerating changed words.

Spaced seeds find where to look: a fixed mask takes seven words out of a span of
up to eleven and ignores the others. The three masks together match any 13 words
of which up to two were replaced. Where the seed of a document equals one of an
item, the two are laid side by side and compared word by word. Scripts that put
no spaces between words are compared character by character, over as many
characters as the same number of words has.

The benchmark is the stated query set. It is sent to the executors in blocks of
bounded size, and the documents are read once per block and never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that each seed compares, counted from its start.
MASKS = ((0, 1, 5, 6, 7, 8, 9), (0, 1, 2, 4, 5, 9, 10), (0, 1, 2, 3, 4, 6, 7))
#: An overlap is so many consecutive words of which this share is equal.
OVERLAP = 13
EQUAL = 0.8
#: Shorter items must be found whole and unchanged; below so many words they must fill a line or the document as well, as
#: a copy within a sentence cannot be told from chance.
SHORTEST = 8
#: Characters of scripts without spaces between words, by how many of them make a word: Chinese and Japanese; Thai, Lao,
#: Burmese and Khmer.
UNSPACED = {
    2: "\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
       "\uff66-\uff9f\U00020000-\U0003ffff",
    4: "\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u1000-\u1049\u1780-\u17d3",
}
#: Bytes of benchmark text in a block.
BLOCK_BYTES = 16_000_000
#: Words of documents that are looked up at a time.
HELD_WORDS = 100_000

_FILTER_BITS = 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: ASCII signs other than letters and digits part words.
_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: So do spaces and punctuation of other scripts.
_SIGNS = re.compile(
    "[\u00a0\u00a1\u00ab\u00b7\u00bb\u00bf\u2000-\u200b\u2010-\u2029\u202f-\u205f\u3000-\u3003\u3008-\u3020\u3030\u30fb"
    "\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+"
)
_CHARACTER = re.compile(f"[{''.join(UNSPACED.values())}]")


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for every document and benchmark item that share a passage.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns doc_id,
    item_id, n_equal (equal words where the two lie side by side), first_word and
    end_word (that part of the document, in words). Words are taken in
    lower case and parted by white space and punctuation; each character of a script
    without spaces counts as one there. Items of fewer than 13 words match where
    they stand whole and unchanged, those of fewer than 8 only where they fill a whole
    line or document. Null and empty texts match nothing. For these
    lengths two Chinese or Japanese characters make a word, or four Thai ones.
    """
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.union, [_overlaps_with(texts, items.where(block == n)) for n in range(blocks)])


def _overlaps_with(texts: DataFrame, items: DataFrame) -> DataFrame:
    index = texts.sparkSession.sparkContext.broadcast(SeedIndex([(r.item_id, r.text) for r in items.collect()]))
    id_type = items.schema["item_id"].dataType.simpleString()
    names = ["doc_id", "item_id", "n_equal", "first_word", "end_word"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            found = [(ids[n], *match) for n, match in index.value.matches(t.as_py() for t in batch.column("text"))]
            if found:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in found])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(find, f"doc_id {kind}, item_id {id_type}, n_equal long, first_word long, end_word long")


class SeedIndex:
    """The seeds of some items, sorted, with a small filter before them."""

    def __init__(self, items: list[tuple[object, str]]):
        hashed = [(item_id, word_hashes(text), *overlap_needed(text)) for item_id, text in items]
        self.items = [item for item in hashed if item[2]]
        self.short = defaultdict(list)
        for item_id, words, span, _ in hashed:
            if len(words) and not span:
                self.short[words.tobytes()].append(item_id)
        found = [
            (seeds, np.full(len(seeds), n), np.arange(len(seeds)))
            for n, (_, words, _, _) in enumerate(self.items)
            for seeds in seed_hashes(words)
        ]
        empty = (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
        seeds, owners, places = (np.concatenate(c) for c in zip(empty, *found, strict=True))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners, self.places = seeds[order], owners[order], places[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, texts: Iterable[str | None]) -> Iterator[tuple[int, tuple[object, int, int, int]]]:
        """For each text's number and each item with an overlap: item_id, equal words, first and end word of the part
        that lies beside the item."""
        held, first, size = [], 0, 0
        for number, text in enumerate(texts):
            if self.short:
                yield from ((number, match) for match in self._lines_that_are_items(text or ""))
            held.append(word_hashes(text))
            size += len(held[-1])
            if size >= HELD_WORDS:
                yield from self._matches_among(held, first)
                held, first, size = [], first + len(held), 0
        if held:
            yield from self._matches_among(held, first)

    def _lines_that_are_items(self, text: str) -> list[tuple[object, int, int, int]]:
        """Short items that fill the whole text or a line of it, each where it stands first."""
        found, at = {}, 0
        for line in (text, *text.split("\n")):
            words = word_hashes(line)
            for item_id in self.short.get(words.tobytes(), ()):
                found.setdefault(item_id, (item_id, len(words), at, at + len(words)))
            at += len(words) if line is not text else 0
        return list(found.values())

    def _matches_among(self, texts: list[np.ndarray], first: int) -> Iterator[tuple[int, tuple[object, int, int, int]]]:
        """Look up the seeds of several texts at once; a seed that runs into the next text finds nothing on comparison."""
        starts = np.cumsum([0, *map(len, texts)])
        alignments = defaultdict(set)
        for seeds in seed_hashes(np.concatenate(texts)) if self.items else ():
            places = np.flatnonzero(self.filter.take(seeds >> np.uint64(64 - _FILTER_BITS)))
            low = np.searchsorted(self.seeds, seeds[places], "left")
            high = np.searchsorted(self.seeds, seeds[places], "right")
            hit = high > low
            for place, a, b in zip(places[hit].tolist(), low[hit].tolist(), high[hit].tolist(), strict=True):
                n = int(np.searchsorted(starts, place, "right")) - 1
                shifts = place - starts[n] - self.places[a:b]
                alignments[n].update(zip(self.owners[a:b].tolist(), shifts.tolist(), strict=True))
        for n, found in sorted(alignments.items()):
            for match in self._compare(texts[n], found):
                yield first + n, match

    def _compare(self, words: np.ndarray, alignments: set[tuple[int, int]]) -> list[tuple[object, int, int, int]]:
        """Keep the items that overlap where they are laid beside the text, each at its best place."""
        best: dict[int, tuple[int, int, int]] = {}
        for owner, shift in alignments:
            _, own, span, equal = self.items[owner]
            first, end = max(0, shift), min(len(words), shift + len(own))
            if end - first < span:
                continue
            sums = np.cumsum(np.concatenate(([0], words[first:end] == own[first - shift : end - shift])))
            if (sums[span:] - sums[:-span]).max() >= equal:
                best[owner] = max(best.get(owner, (0, 0, 0)), (int(sums[-1]), first, end))
        return [(self.items[owner][0], *match) for owner, match in sorted(best.items())]


def split_words(text: str | None) -> list[bytes]:
    text = (text or "").lower()
    if not text.isascii():
        text = _CHARACTER.sub(r" \g<0> ", _SIGNS.sub(" ", text))
    return text.encode("utf-8", "surrogatepass").translate(_SPACED).split()


def overlap_needed(text: str | None) -> tuple[int, float]:
    """How many consecutive words of an item must lie beside a document, and how many of them be equal.

    Both are 0 for items that are too short.
    """
    count = len(split_words(text))
    size = count - sum(len(re.findall(f"[{signs}]", text or "")) * (1 - 1 / n) for n, signs in UNSPACED.items())
    if size < OVERLAP:
        return (count, count) if size >= SHORTEST else (0, 0)
    span = math.ceil(OVERLAP * count / size)
    return span, EQUAL * span


def word_hashes(text: str | None) -> np.ndarray:
    words = split_words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def seed_hashes(words: np.ndarray) -> list[np.ndarray]:
    """For each mask the hash of its words at every place where it fits."""
    found = []
    for number, mask in enumerate(MASKS):
        count = max(0, len(words) - mask[-1])
        total = np.full(count, number + 1, np.uint64)
        for k in mask:
            total *= _FACTOR
            total += words[k : k + count]
        total ^= total >> np.uint64(32)
        found.append(total * _FACTOR)
    return found
