"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most three bits agree in at least
five of their eight bytes, position by position. An inverted index over
positional bytes therefore finds every such pair: the index key is a triple of
positional bytes from one half of the fingerprint, and five shared bytes always
hold such a triple. (Single bytes would put 1/256 of all fingerprints under each
key.) Pairs that meet under a key are kept if they share the guaranteed five
bytes, then verified by their differing bits.

Copies are folded first, so the index holds each fingerprint once. A key held by
very many fingerprints is split by two more positional bytes, which five shared
bytes guarantee as well. Within a key only a spanning forest of the links is
returned, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegate.llm.components import connected_components
from linegate.llm.storage import durable

MAX_BITS = 3
SHARED_BYTES = 8 - MAX_BITS
#: Any five of eight positions hold three from the first half or three from the second.
TRIPLES = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]
#: A key with more fingerprints is split further.
SPLIT_ABOVE = 20_000
#: Shingles whose bits are counted at a time.
BLOCK = 1 << 15

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash over word shingles: a bit is set if over half of the shingles' XXH64 values have it.

    A text with fewer words is one shingle; one without words gives zero.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not parts:
        return 0
    line = b" ".join(parts)
    size = min(words, len(parts))
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(parts) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK], ends[at : at + BLOCK], strict=True)
        hashes = np.array([digest(line[i:j], 42) for i, j in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """Rows (doc_id, bits): the fingerprint of each whole text as a signed long."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return docs.select("doc_id", of_texts(F.col("text").cast("string")).alias("bits"))


def near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """Group documents whose fingerprints link at three or fewer differing bits.

    Returns one row per row of ``docs`` (doc_id long, text string; other columns
    are ignored): doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id reachable over links, itself included. Null and empty texts
    have fingerprint zero and link like any other. Repeated rows stay repeated.
    """
    marked = durable(fingerprints(docs, words))
    groups = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    classes = connected_components(links(groups))
    named = (
        groups.join(classes, groups.first_id == classes.node, "left")
        .select("bits", F.coalesce("component", "first_id").alias("component_id"))
    )
    return marked.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def links(groups: DataFrame) -> DataFrame:
    """Links (a, b) that connect the ids of all fingerprints within reach of each other.

    ``groups`` has distinct fingerprints ``bits`` with an id ``first_id`` each.
    """
    keys = F.array(*[_key(n, places) for n, places in enumerate(TRIPLES)])
    postings = groups.select("bits", "first_id", F.explode(keys).alias("key")).select("bits", "first_id", "key.*")
    crowded = postings.groupBy("places", "value").count().where(F.col("count") > SPLIT_ABOVE).drop("count")
    crowded = crowded.withColumn("is_crowded", F.lit(True))
    further = F.when(F.col("is_crowded"), _further_keys()).otherwise(
        F.array(F.struct(F.lit(-1).alias("more"), F.lit(0).cast("long").alias("more_value")))
    )
    keyed = postings.join(crowded, ["places", "value"], "left").select(
        "bits", "first_id", "places", "value", F.explode(further).alias("further")
    ).select("bits", "first_id", "places", "value", "further.*")
    key = ["places", "value", "more", "more_value"]
    return keyed.repartition(*key).sortWithinPartitions(*key).mapInArrow(_links_by_key, "a long, b long")


def _mask(places: tuple[int, ...]) -> int:
    mask = sum(0xFF << (8 * p) for p in places)
    return mask - (1 << 64) if mask >> 63 else mask


def _key(number: int, places: tuple[int, ...]):
    value = F.col("bits").bitwiseAND(F.lit(_mask(places)))
    return F.struct(F.lit(number).alias("places"), value.alias("value"))


def _further_keys():
    """For each triple, its pairs of other positions with their bytes."""
    by_triple = F.lit(None)
    for number, places in enumerate(TRIPLES):
        pairs = combinations([p for p in range(8) if p not in places], 2)
        keys = F.array(*[
            F.struct(F.lit(n).alias("more"), F.col("bits").bitwiseAND(F.lit(_mask(pair))).alias("more_value"))
            for n, pair in enumerate(pairs)
        ])
        by_triple = F.when(F.col("places") == number, keys).otherwise(by_triple)
    return by_triple


def _links_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with equal keys; a run may continue in the next batch."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        starts = _run_starts(table)
        rest = table.slice(starts[-1])
        yield _links_of_runs(table.slice(0, starts[-1]), starts)
    if rest is not None:
        yield _links_of_runs(rest, np.array([0, rest.num_rows]))


def _run_starts(table: pa.Table) -> np.ndarray:
    changed = np.zeros(table.num_rows, bool)
    changed[:1] = True
    for name in ("places", "value", "more", "more_value"):
        column = table.column(name).to_numpy()
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def _links_of_runs(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    bits = table.column("bits").to_numpy().view(np.uint64)
    ids = table.column("first_id").to_numpy()
    found = [np.empty((0, 2), np.int64)]
    for k in np.flatnonzero(np.diff(bounds) > 1):
        run = slice(bounds[k], bounds[k + 1])
        found.append(spanning_links(bits[run], ids[run]))
    pairs = np.concatenate(found)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def spanning_links(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A spanning forest, as pairs of ids, of the fingerprints that differ in few enough bits."""
    pairs, waiting = [], np.arange(len(bits))
    frontier: list[int] = []
    while len(waiting):
        if not frontier:
            frontier, waiting = [waiting[0]], waiting[1:]
            continue
        at = frontier.pop()
        differing = bits[waiting] ^ bits[at]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = shared >= SHARED_BYTES
        near[near] = np.bitwise_count(differing[near]) <= MAX_BITS
        reached = waiting[near]
        if len(reached):
            pairs.append(np.column_stack((np.full(len(reached), ids[at]), ids[reached])))
            frontier.extend(reached.tolist())
            waiting = waiting[~near]
    return np.concatenate(pairs) if pairs else np.empty((0, 2), np.int64)
