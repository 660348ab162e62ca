"""Removes passages that an earlier document has already.

A window is 13 consecutive words. It is removed where the same words also start
in a document with a smaller id. Two passes over the texts find these windows:

1. Each task counts its windows in a sketch, and the sketches are merged. A
   window is counted through its anchor, the piece of seven words in it whose
   hash is smallest. Equal windows have equal anchors, so an anchor's count is
   never below the window's, and a hash table that mixes counts only raises
   them: the sketch may call a window repeated wrongly, never single wrongly.
   Anchors are about a quarter of the windows, which keeps the sketch small.
2. Only windows that the sketch calls repeated are sent through a shuffle, which
   groups them exactly and finds the first document of each. A task settles
   first what it can: of a window that several of its documents have, only the
   first document's copy still needs comparing, so a passage that many documents
   share puts at most a few rows per task into its group. The starts of settled
   windows travel as one row per document.

Windows are compared by 96 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WINDOW = 13
PIECE = 7
#: Hash tables of the sketch, and their cells for each expected anchor.
TABLES = 2
CELLS_PER_ANCHOR = 4
#: Most cells of a table: the merged sketch, one bit a cell, stays within 64 MB.
#: A larger corpus lets more single windows through to the exact comparison.
MAX_CELLS = 1 << 28
SLICE = 1 << 16
#: Hashes that a task holds before it passes them on.
HELD = 1_500_000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut the words of every window that also starts in a document with a smaller doc_id.

    ``docs`` needs doc_id (long) and text (string). Returns one row per row of
    it, all columns kept, with two more that replace any of the same name:
    ``kept_text`` (the kept words joined by one space) and ``removal``
    (n_words, n_removed). Windows are judged on the input. Null and empty texts
    have no words. Rows that repeat a doc_id must repeat its text. Documents without
    a doc_id have no place in the order: they keep all their words, and no other document loses any to them.
    """
    starts = repeated_windows(docs, window)

    @F.arrow_udf("kept_text string, n_words long, n_removed long")
    def cut(texts: pa.Array, starts: pa.Array, packed: pa.Array) -> pa.Array:
        rows = [
            _cut(t.as_py(), _unpacked(s.as_py(), p.as_py()), window) for t, s, p in zip(texts, starts, packed, strict=True)
        ]
        kept, words, removed = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
            ["kept_text", "n_words", "n_removed"],
        )

    starts = starts.withColumnsRenamed({"doc_id": "_of_doc", "starts": "_starts", "packed": "_packed"})
    joined = docs.join(starts, docs.doc_id == starts["_of_doc"], "left")
    return (
        joined.withColumn("_cut", cut(F.col("text").cast("string"), "_starts", "_packed"))
        .withColumn("kept_text", F.col("_cut.kept_text"))
        .withColumn("removal", F.struct("_cut.n_words", "_cut.n_removed"))
        .drop("_of_doc", "_starts", "_packed", "_cut")
    )


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Rows (doc_id, starts, packed): the word positions at which a window starts that an earlier document has.

    Positions are listed in ``starts`` or stand in ``packed`` as little-endian 32-bit integers.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_anchors(texts, window))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _candidates(batches, window, sketch.value)

    found = texts.mapInArrow(candidates, "key long, more int, doc_id long, start int, packed binary")
    settled = F.col("packed").isNotNull()
    same = Window.partitionBy("key", "more", settled)
    return (
        found.withColumn("first_id", F.min("doc_id").over(same))
        .where(settled | (F.col("doc_id") > F.col("first_id")))
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("packed").alias("packed"))
    )


def repeated_anchors(texts: DataFrame, window: int = WINDOW) -> np.ndarray:
    """The merged sketch: for each table a bitmap of the cells that counted two or more documents."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About six bytes to a word, and an anchor to every (window - PIECE + 2) / 2 words.
    anchors = size / 6 * 2 / (window - PIECE + 2)
    slices = int(min(MAX_CELLS, max(SLICE, CELLS_PER_ANCHOR * anchors)) // SLICE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _partition_sketches(batches, window, slices)

    parts = texts.select("text").mapInArrow(count, "slice int, once binary, again binary")
    merged = (
        parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge_sketches, "slice int, bits binary")
    )
    sketch = np.zeros((TABLES * slices, SLICE // 8), np.uint8)
    for row in merged.toLocalIterator():
        sketch[row.slice] = np.frombuffer(row.bits, np.uint8)
    return sketch.reshape(TABLES, -1)


def _word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _runs(words: np.ndarray, length: int, factor: np.uint64) -> np.ndarray:
    """A hash of every run of so many consecutive words."""
    count = len(words) - length + 1
    total = words[:count].copy()
    for k in range(1, length):
        total *= factor
        total += words[k : k + count]
    total ^= total >> np.uint64(32)
    total *= factor
    total ^= total >> np.uint64(29)
    return total


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For every window the smallest hash among its pieces."""
    pieces, span, width = _runs(words, PIECE, _FACTORS[0]), window - PIECE + 1, 1
    while width < span:
        step = min(width, span - width)
        pieces, width = np.minimum(pieces[:-step], pieces[step:]), width + step
    return pieces


def _cells(anchors: np.ndarray, table: int, cells: int) -> np.ndarray:
    return ((anchors * _FACTORS[table] >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)


def _partition_sketches(batches: Iterator[pa.RecordBatch], window: int, slices: int) -> Iterator[pa.RecordBatch]:
    """Sketches of this task's documents: per slice, the cells counted once and those counted again."""
    held, size = [], 0
    for batch in batches:
        for text in batch.column(0):
            words = _word_hashes(text.as_py())
            if len(words) >= window:
                held.append(np.unique(_anchors(words, window)))
                size += len(held[-1])
            if size >= HELD:
                yield from _sketch(np.concatenate(held), slices)
                held, size = [], 0
    if held:
        yield from _sketch(np.concatenate(held), slices)


def _sketch(anchors: np.ndarray, slices: int) -> Iterator[pa.RecordBatch]:
    for table in range(TABLES):
        cells = np.sort(_cells(anchors, table, slices * SLICE))
        new = np.concatenate(([True], cells[1:] != cells[:-1]))
        once, again = cells[new], cells[~new]
        bounds = np.arange(slices + 1, dtype=np.uint64) * np.uint64(SLICE)
        columns = [
            [part[a:b].astype("<u2").tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            for part in (once, again)
            for at in [np.searchsorted(part, bounds)]
        ]
        numbers = np.arange(slices, dtype=np.int32) + table * slices
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers), *(pa.array(c, pa.binary()) for c in columns)], ["slice", "once", "again"]
        )


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketches of each slice; rows come sorted by slice."""
    number, seen, repeated = None, np.zeros(SLICE, bool), np.zeros(SLICE, bool)

    def merged() -> pa.RecordBatch:
        bits = np.packbits(repeated, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([bits])], ["slice", "bits"])

    for batch in batches:
        for slice_number, once, again in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if slice_number != number:
                if number is not None:
                    yield merged()
                number, seen, repeated = slice_number, np.zeros(SLICE, bool), np.zeros(SLICE, bool)
            cells = np.frombuffer(once, "<u2")
            repeated[cells[seen[cells]]] = True
            seen[cells] = True
            repeated[np.frombuffer(again, "<u2")] = True
    if number is not None:
        yield merged()


def _candidates(batches: Iterator[pa.RecordBatch], window: int, sketch: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows that the sketch calls repeated, settled as far as this task's documents allow."""
    held, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            words = _word_hashes(text.as_py())
            if len(words) < window:
                continue
            anchors = _anchors(words, window)
            maybe = np.ones(len(anchors), bool)
            for table, bits in enumerate(sketch):
                cells = _cells(anchors, table, len(bits) * 8)
                maybe &= (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            starts = np.flatnonzero(maybe)
            if len(starts):
                keys, more = (_runs(words, window, factor)[starts] for factor in _FACTORS)
                held.append((keys, more >> np.uint64(32), np.full(len(starts), doc_id), starts))
                size += len(starts)
            if size >= HELD:
                yield _settle(held)
                held, size = [], 0
    if held:
        yield _settle(held)


def _settle(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Set apart the windows that an earlier document of this task has; those need no comparison with others.

    They travel packed, a row per document, under a key of their own, so that they crowd nobody's group.
    """
    keys, more, doc_ids, starts = (np.concatenate(parts) for parts in zip(*held, strict=True))
    order = np.lexsort((doc_ids, more, keys))
    keys, more, doc_ids, starts = keys[order], more[order], doc_ids[order], starts[order].astype("<i4")
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (more[1:] != more[:-1])))
    first = doc_ids[np.flatnonzero(new)][np.cumsum(new) - 1]
    settled = doc_ids > first
    by_doc = np.flatnonzero(settled)[np.argsort(doc_ids[settled], kind="stable")]
    docs, edges = np.unique(doc_ids[by_doc], return_index=True)
    packed = [part.tobytes() for part in np.split(starts[by_doc], edges[1:])] if len(docs) else []
    open_rows, none = ~settled, np.zeros(len(docs), np.int32)
    n = int(open_rows.sum())
    single = np.arange(n + len(docs)) < n
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate((keys[open_rows].view(np.int64), docs))),
            pa.array(np.concatenate((more[open_rows].astype(np.uint32).view(np.int32), none))),
            pa.array(np.concatenate((doc_ids[open_rows], docs))),
            pa.array(np.concatenate((starts[open_rows], none)), mask=~single),
            pa.array([None] * n + packed, pa.binary()),
        ],
        ["key", "more", "doc_id", "start", "packed"],
    )


def _unpacked(starts: list[int] | None, packed: list[bytes] | None) -> np.ndarray:
    """All positions of ``repeated_windows``' two columns."""
    return np.concatenate((np.array(starts or [], np.int32), np.frombuffer(b"".join(packed or []), "<i4")))


def _cut(text: str | None, starts: np.ndarray, window: int) -> tuple[str, int, int]:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if len(starts):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + window, -1)
        covered = np.cumsum(edges[:-1]) > 0
        kept = [w for w, gone in zip(words, covered.tolist(), strict=True) if not gone]
    else:
        kept = words
    return b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)
