"""Compresses vectors to a few bytes: one codebook entry for each of their parts.

Components become integers and each vector is cut into equal parts. Every part position
has its own codebook, fitted by Lloyd's algorithm: parts go to their nearest entry, then
each entry moves to the mean of its parts. All arithmetic is on integers, so the result
does not depend on how the table is split.

Vectors stay in blocks, each within one partition. A block keeps a cover tree for each part
position: balls nested in balls, radii halving from level to level. Its points are in
tree order, so that a ball is a range of them and running sums give the total of any
ball. To assign a block, the tree is walked from the top. Where the triangle inequality leaves
one entry that can be nearest to anything in a ball, the whole ball goes to that entry;
only balls in doubt are opened, and only points of doubtful leaves are compared one by one.
The trees are built once and serve all rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegate.llm.storage import durable

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Steps to a unit when components become integers, and the largest component whose squares still fit in a long.
STEPS, LARGEST = 4096, 65_000
#: Vectors of a block, and points that a ball may hold unopened.
BLOCK, LEAF = 4096, 24
#: Room for rounding when distances are compared.
_SLACK = 1e-9

#: A ball: the range of its points, of its inner balls, and its radius. Its centre is its first point.
_BALL = np.dtype([("start", "<i4"), ("end", "<i4"), ("first", "<i4"), ("last", "<i4"), ("radius", "<f8")])


class Compressed(NamedTuple):
    """``rows`` has vec_id, label, code and error; ``codebooks`` has axes part, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Compressed:
    """Fit codebooks to vectors and give every vector its code.

    ``vectors`` has vec_id (long), embedding (array of numbers) and label (any type); other columns are ignored.
    A code has two hex digits for each part, the index of its entry; ``error`` is the squared distance
    between the vector and what the code stands for. Codebooks start as the vectors of the smallest
    distinct vec_ids; an entry that no part is nearest to stays as it is.

    Vectors that are null or hold null or non-finite components are left out. Repeated rows count
    each. Vectors of another length than most keep their row, with a null code and error. An empty table
    gives an empty result and codebooks without entries. Components beyond ``LARGEST`` are refused with an error.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(
        numbers,
        lambda x: F.when(F.abs(x) <= LARGEST, F.floor(x * STEPS)).otherwise(
            F.raise_error(F.lit(f"a vector component lies beyond {LARGEST}")).cast("long")
        ),
    )
    kept = vectors.where(numbers.isNotNull() & finite).select("vec_id", "label", whole.alias("vector"))
    widths = kept.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths["width"] if widths else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    usual = F.size("vector") == width if width else F.lit(False)

    codebooks = _first_entries(kept.where(usual), entries, parts)
    label = kept.schema["label"].dataType.simpleString()
    blocks = durable(
        kept.where(usual).mapInArrow(
            lambda batches: _blocks(batches, parts),
            f"vec_id array<long>, label array<{label}>, points binary, places binary, balls array<binary>",
        )
    )
    for _ in range(rounds if codebooks.size else 0):
        codebooks = _moved(codebooks, blocks)
    coded = blocks.mapInArrow(
        lambda batches: _codes(batches, codebooks), f"vec_id long, label {label}, code string, error long"
    )
    others = kept.where(~usual).select(
        "vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error")
    )
    return Compressed(coded.union(others), codebooks)


def _first_entries(kept: DataFrame, entries: int, parts: int) -> np.ndarray:
    ids = [r.vec_id for r in kept.select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    known = [i for i in ids if i is not None]
    rows = kept.where(F.col("vec_id").isin(known) | (F.col("vec_id").isNull() & F.lit(len(known) < len(ids))))
    first = rows.groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    vectors = np.array([r.vector for r in first], np.int64)
    return vectors.reshape(len(first), parts, -1).swapaxes(0, 1) if first else np.empty((parts, 0, 0), np.int64)


def _moved(codebooks: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """One round: each entry at the mean of its parts, rounded down; entries without parts stay."""
    totals = blocks.select("points", "places", "balls").mapInArrow(
        lambda batches: _totals(batches, codebooks), "place int, total long, n long"
    )
    found = totals.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = codebooks.copy()
    for place, total, n in found.collect():
        moved.flat[place] = int(total) // n
    return moved


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """One row for every ``BLOCK`` vectors of a partition, with a tree for each part position."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        while size >= BLOCK:
            table = pa.Table.from_batches(held)
            yield _block(table.slice(0, BLOCK), parts)
            held, size = table.slice(BLOCK).to_batches(), size - BLOCK
    if size:
        yield _block(pa.Table.from_batches(held), parts)


def _block(table: pa.Table, parts: int) -> pa.RecordBatch:
    table = table.combine_chunks()
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    by_part = vectors.reshape(len(table), parts, -1).swapaxes(0, 1)
    trees = [cover_tree(points) for points in by_part]
    points = np.stack([points[order] for points, (order, _) in zip(by_part, trees, strict=True)])
    ends = pa.array([0, len(table)], pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            *(pa.ListArray.from_arrays(ends, table[name].combine_chunks()) for name in ("vec_id", "label")),
            pa.array([points.astype("<i4").tobytes()]),
            pa.array([np.stack([order for order, _ in trees]).astype("<i4").tobytes()]),
            pa.array([[balls.tobytes() for _, balls in trees]]),
        ],
        ["vec_id", "label", "points", "places", "balls"],
    )


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the points so that every ball of a cover tree is a range of them; return that order and the balls."""
    order = np.arange(len(points))
    starts, ends, levels, inner, radii = [0], [len(points)], [np.inf], [], []
    exact = points.astype(np.float64)
    for at, start in enumerate(starts):  # The lists grow as balls are opened.
        members = order[start : ends[at]]
        distance = np.sqrt(((exact[members] - exact[members[0]]) ** 2).sum(axis=1))
        radii.append(distance.max())
        first = len(starts)
        if len(members) > LEAF and radii[at] > 0:
            level = min(levels[at], radii[at]) / 2
            balls = list(_cover(exact[members], level))
            order[start : ends[at]] = members[np.concatenate(balls)]
            edges = start + np.cumsum([0, *map(len, balls)])
            starts += edges[:-1].tolist()
            ends += edges[1:].tolist()
            levels += [level] * len(balls)
        inner.append((first, len(starts)))
    tree = np.empty(len(starts), _BALL)
    tree["start"], tree["end"], tree["radius"] = starts, ends, radii
    tree["first"], tree["last"] = np.array(inner).T
    return order, tree


def _cover(points: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Balls around points further apart than the radius: the first point left takes all others left within it."""
    left = np.arange(len(points))
    while len(left):
        near = ((points[left] - points[left[0]]) ** 2).sum(axis=1) <= radius**2
        yield left[near]
        left = left[~near]


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)


def assign(points: np.ndarray, balls: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest entries of a block's points, the lower index among equals.

    Returns the balls assigned as a whole with their entries, then the single points with theirs.
    """
    whole, whole_entry, single = [balls[:0]], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    doubtful = balls[:1]
    while len(doubtful):
        distance = np.sqrt(_squares(points[doubtful["start"]], entries))
        # An entry further off than this is nearest to no point of the ball.
        furthest = (distance.min(axis=1) + 2 * doubtful["radius"]) * (1 + _SLACK) + _SLACK
        clear = (distance <= furthest[:, None]).sum(axis=1) == 1
        whole.append(doubtful[clear])
        whole_entry.append(distance[clear].argmin(axis=1))
        doubtful = doubtful[~clear]
        leaf = doubtful["first"] == doubtful["last"]
        single.append(_ranges(doubtful["start"][leaf], doubtful["end"][leaf]))
        doubtful = balls[_ranges(doubtful["first"][~leaf], doubtful["last"][~leaf])]
    single = np.concatenate(single)
    return np.concatenate(whole), np.concatenate(whole_entry), single, _squares(points[single], entries).argmin(axis=1)


def _trees(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple]:
    """For each row, the points (by part, in tree order) and the balls of each part."""
    for points, balls in zip(batch.column("points"), batch.column("balls"), strict=True):
        points = np.frombuffer(points.as_py(), "<i4").reshape(len(codebooks), -1, codebooks.shape[2]).astype(np.int64)
        yield points, [np.frombuffer(b, _BALL) for b in balls.as_py()]


def _totals(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums and numbers of the parts that go to each entry, over all blocks of a task."""
    totals, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
    for batch in batches:
        for points, trees in _trees(batch, codebooks):
            for part, balls in enumerate(trees):
                whole, entry, single, single_entry = assign(points[part], balls, codebooks[part])
                running = np.concatenate((np.zeros((1, points.shape[2]), np.int64), np.cumsum(points[part], axis=0)))
                np.add.at(totals[part], entry, running[whole["end"]] - running[whole["start"]])
                np.add.at(counts[part], entry, whole["end"] - whole["start"])
                np.add.at(totals[part], single_entry, points[part][single])
                counts[part] += np.bincount(single_entry, minlength=codebooks.shape[1])
    n = np.broadcast_to(counts[:, :, None], totals.shape).ravel()
    places = np.flatnonzero(n)
    yield pa.RecordBatch.from_arrays(
        [pa.array(places.astype(np.int32)), pa.array(totals.ravel()[places]), pa.array(n[places])], ["place", "total", "n"]
    )


def _codes(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Code and error of every vector."""
    digits = np.array([f"{n:02x}" for n in range(256)])
    for batch in batches:
        for row, (points, trees) in enumerate(_trees(batch, codebooks)):
            places = np.frombuffer(batch.column("places")[row].as_py(), "<i4").reshape(points.shape[:2])
            codes, error = np.empty(points.shape[:2], np.int64), np.zeros(points.shape[1], np.int64)
            for part, balls in enumerate(trees):
                whole, entry, single, single_entry = assign(points[part], balls, codebooks[part])
                nearest = np.empty(points.shape[1], np.int64)
                nearest[_ranges(whole["start"], whole["end"])] = np.repeat(entry, whole["end"] - whole["start"])
                nearest[single] = single_entry
                codes[part, places[part]] = nearest
                error[places[part]] += ((points[part] - codebooks[part][nearest]) ** 2).sum(axis=1)
            text = digits[codes[0]]
            for part in codes[1:]:
                text = np.char.add(text, digits[part])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name)[row].values for name in ("vec_id", "label")), pa.array(text), pa.array(error)],
                ["vec_id", "label", "code", "error"],
            )
