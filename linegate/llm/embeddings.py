"""Near-duplicate embeddings: exactly the pairs whose cosine reaches a threshold.

Vectors are scaled to length one, where a cosine is a distance. A cover tree
nests them: the vectors under a node lie within its radius, and radii halve from
level to level. Two trees are walked together. A pair of nodes whose balls are further
apart than the threshold distance is dropped with all that lies below; of the
pairs that are left at the bottom, the vectors themselves are compared.

The top level is shared. Its nodes come from a bounded sample; each vector goes to
the nearest one, and a node's vectors are split into blocks that fit a task. A
vector visits the blocks of every top node whose ball it may reach, and each pair
of blocks meets once. Where vectors have no cluster structure, as random ones in
many dimensions, no ball excludes another and the visits grow with the square of
the table; the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegate.llm.components import connected_components
from linegate.llm.storage import durable

COSINE = 0.95
#: Vectors of a block, and the most top nodes with the size of the sample that they come from.
BLOCK = 8192
TOP_NODES = 256
SAMPLE = 2000
#: Nodes with so few vectors, or so small a radius, are compared vector by vector, so many rows at a time.
LEAF, LEAF_RADIUS, ROWS = 64, 0.05, 512
#: Radius of a block's first level; the shared top nodes stand for the wider ones. A wide ball with few vectors
#: excludes little.
WIDEST = 0.5
#: Cells of the table in which some vectors are matched with the blocks that they visit.
VISITS = 1 << 22
_SLACK = 1e-7
#: Bound on the error of a distance in single precision.
_ROUGH = 5e-3


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Group vectors that link at a cosine of at least ``cosine``, in double precision.

    ``vectors`` has vec_id (long) and embedding (array of numbers); other columns
    are ignored. Returns one row per row: vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id reachable, itself included) and kept
    (vec_id = component_id). Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, and vectors of different lengths
    never link. Rows that repeat a vec_id count as rows of their own.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = F.exists(numbers, lambda x: x != 0) & F.forall(
        numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    rows = vectors.select("vec_id", F.when(usable, numbers).alias("vector"))
    # Copies are compared once.
    groups = rows.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    groups = durable(groups.withColumn("group_id", F.monotonically_increasing_id()))
    found = durable(_links(groups, cosine))
    counts = found.groupBy(F.col("a").alias("group_id")).agg(F.sum("n").alias("n"))
    classes = connected_components(found.where("b is not null").select("a", "b"))
    member = groups.join(classes, groups.group_id == classes.node, "left").withColumn(
        "component", F.coalesce("component", "group_id")
    )
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(smallest, "component").join(counts, "group_id", "left").select(
        "vector", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.join(named, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def _links(groups: DataFrame, cosine: float) -> DataFrame:
    """Rows (a, b, n): b is null and n the rows that a links with by one pair of blocks, or a and b are linked."""
    reach = float(np.sqrt(2 - 2 * cosine)) + _SLACK
    parts = []
    for size, count in groups.groupBy(F.size("vector")).count().collect():
        own = groups.where(F.size("vector") == size)
        parts.append(_links_of_size(own, count, cosine, reach))
    if not parts:
        return groups.sparkSession.createDataFrame([], "a long, b long, n long")
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def _links_of_size(groups: DataFrame, count: int, cosine: float, reach: float) -> DataFrame:
    chance = F.xxhash64("vector").bitwiseAND(0x7FFFFFFF) / float(1 << 31)
    sample = groups.where(chance <= SAMPLE / count).select("vector").limit(2 * SAMPLE).collect() or groups.select("vector").take(1)
    top = _spread(_unit(np.array([r.vector for r in sample])), max(1, min(TOP_NODES, count // BLOCK)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = _distances(_vectors(batch), top)
            node = distance.argmin(axis=1)
            columns = [batch.column("group_id"), pa.array(node), pa.array(distance.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["group_id", "node", "distance"])

    assigned = groups.select("group_id", "vector").mapInArrow(assign, "group_id long, node long, distance double")
    nodes = assigned.groupBy("node").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).orderBy("node").collect()
    number, radius = np.zeros(len(top), np.int64), np.full(len(top), -np.inf)
    for r in nodes:
        number[r.node], radius[r.node] = -(-r.n // BLOCK), r.radius
    first = np.concatenate(([0], np.cumsum(number)))
    owner = np.repeat(np.arange(len(top)), number)
    blocks = np.arange(len(owner))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector to its own block, and to those that it visits."""
        few = max(1, VISITS // len(blocks))
        for batch in (b.slice(at, few) for b in batches for at in range(0, len(b), few)):
            distance = _distances(_vectors(batch), top)
            ids, node = batch.column("group_id").to_numpy(), distance.argmin(axis=1)
            home = first[node] + ids % number[node]
            meets = (home[:, None] < blocks) == ((home[:, None] + blocks) % 2 == 1)
            near = (distance <= radius + reach)[:, owner]
            row, block = np.nonzero(meets & near | (home[:, None] == blocks))
            for at in range(0, len(row), 8 * ROWS):
                part = slice(at, at + 8 * ROWS)
                sent = batch.take(pa.array(row[part]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block[part]), pa.array(home[row[part]] != block[part]), *sent.columns],
                    ["block", "visits", *sent.schema.names],
                )

    sent = groups.select("group_id", "copies", "vector").mapInArrow(
        send, "block long, visits boolean, group_id long, copies long, vector array<double>"
    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _meet(batches, cosine, reach)

    return sent.repartition("block").sortWithinPartitions("block", "visits").mapInArrow(meet, "a long, b long, n long")


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return _unit(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Scale to length one; by the largest component first, so that no square over- or underflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def _spread(vectors: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the furthest from those taken."""
    taken, nearest = [0], _distances(vectors, vectors[:1])[:, 0]
    while len(taken) < count and nearest.max() > 0:
        taken.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(vectors, vectors[taken[-1:]])[:, 0])
    return vectors[taken]


@dataclass
class Points:
    vectors: np.ndarray
    ids: np.ndarray
    copies: np.ndarray


@dataclass
class Node:
    """The points under a node, its centre first, and the largest distance to it."""

    members: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(vectors: np.ndarray, members: np.ndarray | None = None, radius: float = WIDEST) -> Node:
    """Nest points in balls whose radii halve from level to level; centres of a level lie further apart than its radius."""
    members = np.arange(len(vectors)) if members is None else members
    distance = _distances(vectors[members], vectors[members[:1]])[:, 0]
    node = Node(members, float(distance.max()), [])
    if len(members) <= LEAF or node.radius <= LEAF_RADIUS:
        return node
    while radius >= node.radius:
        radius /= 2
    node.children = [cover_tree(vectors, members[ball], radius) for ball in _balls(vectors[members], radius)]
    return node


def _balls(vectors: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Take the first point left as a centre, with all others left within the radius, until none is left."""
    left = np.ones(len(vectors), bool)
    for at in range(0, len(vectors), ROWS):
        near = vectors[at : at + ROWS] @ vectors.T >= 1 - radius**2 / 2
        for k in range(len(near)):
            if left[at + k]:
                near[k, at + k] = True
                ball = np.flatnonzero(near[k] & left)
                left[ball] = False
                yield ball


def _near_nodes(vectors: np.ndarray, a: list[Node], others: np.ndarray, b: list[Node], reach: float) -> Iterator[tuple]:
    """Pairs of nodes whose balls come within reach of each other.

    Single precision decides which to drop, with room for its error.
    """
    centres, radii = others[[n.members[0] for n in b]].astype(np.float32), np.array([n.radius for n in b])
    reach += _ROUGH
    for at in range(0, len(a), ROWS):
        part = a[at : at + ROWS]
        own = np.array([n.radius for n in part])
        cosines = vectors[[n.members[0] for n in part]].astype(np.float32) @ centres.T
        # The largest radii leave few pairs, of which each is then judged by its own.
        widest = min(2.0, reach + own.max() + radii.max())
        i, j = np.nonzero(cosines >= np.float32(1 - widest**2 / 2))
        close = np.sqrt(np.maximum(2 - 2 * cosines[i, j], 0)) <= reach + own[i] + radii[j]
        yield from ((part[m], b[n]) for m, n in zip(i[close].tolist(), j[close].tolist(), strict=True))


def _meet(batches: Iterator[pa.RecordBatch], cosine: float, reach: float) -> Iterator[pa.RecordBatch]:
    """Compare each block with itself and with its visitors; a block's own rows come before them."""
    block, own, tree = None, [], None

    def compared(points: Points, other: Points, a: Node, b: Node) -> pa.RecordBatch:
        found = dual_traversal(points, other, a, b, cosine, reach)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64(), mask=m) for c, m in found], ["a", "b", "n"])

    def settle() -> Iterator[pa.RecordBatch]:
        """Build the tree once all of a block's own rows are there."""
        nonlocal own, tree
        if tree is None and own:
            own = Points(*(np.concatenate(c) for c in zip(*own, strict=True)))
            tree = cover_tree(own.vectors)
            yield compared(own, own, tree, tree)

    for batch in batches:
        numbers, visits = batch.column("block").to_numpy(), batch.column("visits").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((numbers[1:] != numbers[:-1]) | (visits[1:] != visits[:-1])) + 1
        for at, end in zip([0, *cuts], [*cuts, len(numbers)], strict=True):
            part = batch.slice(at, end - at)
            points = _vectors(part), part.column("group_id").to_numpy(), part.column("copies").to_numpy()
            if numbers[at] != block:
                yield from settle()
                block, own, tree = numbers[at], [], None
            if not visits[at]:
                own.append(points)
                continue
            yield from settle()
            # A tree over few visitors at a time costs little beside the comparison.
            for k in range(0, len(part), ROWS):
                visitors = Points(*(c[k : k + ROWS] for c in points))
                yield compared(own, visitors, tree, cover_tree(visitors.vectors))
    yield from settle()


def dual_traversal(points: Points, other: Points, a: Node, b: Node, cosine: float, reach: float) -> list[tuple]:
    """Count every point's links and return them with links enough to connect the same points.

    Returns the columns a, b and n with their null masks.
    """
    same = points is other
    n_a, n_b = np.zeros(len(points.ids), np.int64), np.zeros(len(other.ids), np.int64)
    links = [np.empty((0, 2), np.int64)]
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        if a.children or b.children:
            waiting += _near_nodes(points.vectors, a.children or [a], other.vectors, b.children or [b], reach)
            continue
        for at in range(0, len(a.members), ROWS):
            rows = a.members[at : at + ROWS]
            linked = points.vectors[rows] @ other.vectors[b.members].T >= cosine
            if same:
                linked &= rows[:, None] != b.members
            if linked.any():
                n_a[rows] += linked @ other.copies[b.members]
                if not same:
                    n_b[b.members] += linked.T @ points.copies[rows]
                pairs = _forest(linked)
                links.append(np.column_stack((points.ids[rows[pairs[:, 0]]], other.ids[b.members[pairs[:, 1]]])))
    links = np.concatenate(links)
    ids, n = np.concatenate((points.ids, other.ids)), np.concatenate((n_a, n_b))
    ids, n = ids[n > 0], n[n > 0]
    no_link = np.arange(len(ids) + len(links)) < len(ids)
    never = np.zeros(len(no_link), bool)
    zeros = np.zeros(len(links), np.int64)
    return [
        (np.concatenate((ids, links[:, 0])), never),
        (np.concatenate((ids, links[:, 1])), no_link),
        (np.concatenate((n, zeros)), never),
    ]


def _forest(linked: np.ndarray) -> np.ndarray:
    """Pairs (row, column) that connect what the matrix connects, fewer than rows and columns together."""
    pairs, rows, columns = [], np.ones(linked.shape[0], bool), np.ones(linked.shape[1], bool)
    for start in np.flatnonzero(linked.any(axis=1)):
        waiting = [(True, start)] if rows[start] else []
        rows[start] = False
        while waiting:
            is_row, at = waiting.pop()
            found = np.flatnonzero(linked[at] & columns if is_row else linked[:, at] & rows)
            (columns if is_row else rows)[found] = False
            pairs += [(at, x) if is_row else (x, at) for x in found.tolist()]
            waiting += [(not is_row, x) for x in found.tolist()]
    return np.array(pairs, np.int64).reshape(-1, 2)
