"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegate.llm.storage import durable


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) per node of ``links`` (a long, b long); component is the smallest node reachable.

    Alternates two star operations until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    The number of links never grows, and the number of rounds grows with the
    logarithm of the graph's size. Self-links, repeated links and links with a
    null end are ignored; without links the result is empty.
    """
    edges = durable(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("a is not null and b is not null and a <> b")
        .distinct()
    )
    state = _state(edges)
    while state[0]:
        edges = durable(_small_star(_large_star(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return members.union(roots)


def _state(edges: DataFrame) -> tuple:
    """What tells one set of links from another: their number and the sums of two hashes."""
    mixed = F.xxhash64("high", "low")
    return tuple(
        edges.agg(
            F.count("*"),
            F.sum(mixed.bitwiseAND(0xFFFFFFFF)),
            F.sum(F.shiftrightunsigned(mixed, 32)),
        ).first()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest among the node and its neighbours."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select(F.col("low"), F.col("high"))
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("smallest"))
    return (
        both.where("other > node")
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.least("node", "smallest").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    rest = edges.join(smallest, "high").where("low > smallest").select(F.col("low").alias("high"), "smallest")
    return rest.union(smallest).toDF("high", "low").distinct()
