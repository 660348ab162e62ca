"""Deals documents into shards of nearly equal size in bytes.

Documents are laid out in order of a hash of their text, so that equal texts lie
side by side, and the line is cut into shards. No task sorts the whole line:
splitters taken from a sample, in which a document's chance grows with its size,
cut it into ranges of about equal bytes. A range that is still overfull, as when
one text has very many copies, is subdivided by document id. Running sums within
the ranges and over them place every document.

Single documents that are large beside a shard are dealt out first; the others
fill the shards up. There are at most ``BULKY`` such documents per shard.
"""

from __future__ import annotations

from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linegate.llm.storage import durable

SHARDS = 40
#: Bytes that a record takes beside its text.
OVERHEAD = 16
RANGES = 1024
SAMPLE = 64 * RANGES
#: Rows of a range from which on it is subdivided.
OVERFULL = 2_000_000
#: A document is bulky if so many of its size fill a shard.
BULKY = 50


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id long, text string; other columns are ignored).

    Returns doc_id, size (bytes of the text plus 16), text_crc32, shard (from 0)
    and slot (from 0 without gaps in each shard). Shards differ in bytes by a
    small part of a shard, unless a single document exceeds one. Null texts have
    no bytes and the checksum of an empty text; repeated rows are placed each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = durable(
        docs.select(
            "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    bulky = F.col("size") * (shards * BULKY) >= total
    turn = F.row_number().over(Window.orderBy(F.desc("size"), "doc_id")) - 1
    large = rows.where(bulky).withColumn("turn", turn)
    # At most shards * BULKY sizes, since together they exceed no more than the total.
    dealt, loads = _deal_out([r.size for r in large.select("size").orderBy("turn").collect()], shards)
    space = _space(total, [load for load, _ in loads])
    ends = [sum(space[: s + 1]) for s in range(shards - 1)]
    placed = durable(_line_up(rows.where(~bulky)).withColumn("shard", _count_up_to(ends, F.col("middle"))))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    taken = F.get(F.lit([count for _, count in loads]), F.col("shard"))
    small = placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("place") - F.col("first") + taken)
    columns = ["doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")]
    if not dealt:
        return small.select(columns)
    shard, slot = (F.get(F.lit([d[k] for d in dealt]), F.col("turn")) for k in (0, 1))
    return large.withColumns({"shard": shard, "slot": slot}).select(columns).union(small.select(columns))


def _deal_out(sizes: list[int], shards: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Give each of the sizes, largest first, to the emptiest shard.

    Returns shard and slot of each, and bytes and rows of each shard.
    """
    loads = [(0, 0)] * shards
    waiting, dealt = [(0, s) for s in range(shards)], []
    for size in sizes:
        load, shard = heappop(waiting)
        dealt.append((shard, loads[shard][1]))
        loads[shard] = load + size, loads[shard][1] + 1
        heappush(waiting, (load + size, shard))
    return dealt, loads


def _space(total: int, loads: list[int]) -> list[float]:
    """Bytes to fill up in each shard so that all that are not overfull reach the same level."""
    open_shards = sorted(loads)
    rest = total - sum(loads)
    while open_shards and (level := (rest + sum(open_shards)) / len(open_shards)) < open_shards[-1]:
        open_shards.pop()
    return [max(0.0, level - load) for load in loads]


def _line_up(rows: DataFrame) -> DataFrame:
    """Add each row's place in the line and the byte at its middle."""
    bytes_ = rows.agg(F.sum("size")).first()[0] or 1
    chance = F.xxhash64("text_crc32", "doc_id").bitwiseAND(0x7FFFFFFF) / float(1 << 31)
    sample = rows.where(chance < SAMPLE * F.col("size") / bytes_)
    cuts = [n / RANGES for n in range(1, RANGES)]
    splitters = sample.agg(F.percentile_approx("text_crc32", cuts, 10 * RANGES)).first()[0] or []
    ranged = rows.withColumn("range", _count_up_to(sorted(set(splitters)), F.col("text_crc32")))
    parts = ranged.groupBy("range").agg(F.ceil(F.count("*") / OVERFULL).alias("parts"))
    divided = ranged.join(F.broadcast(parts), "range").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        divided.groupBy("range", "part")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
        .select(
            "range", "part",
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        )
    )
    within = Window.partitionBy("range", "part").orderBy("text_crc32", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return divided.select(
        "*", F.count("*").over(within).alias("nth"), F.sum("size").over(within).alias("up_to")
    ).join(F.broadcast(offsets), ["range", "part"]).select(
        "doc_id", "size", "text_crc32",
        (F.col("rows_before") + F.col("nth") - 1).alias("place"),
        (F.col("bytes_before") + F.col("up_to") - F.col("size") / 2).alias("middle"),
    )


def _count_up_to(bounds: list, value: Column) -> Column:
    """How many of the sorted bounds are not above the value, by halving steps."""
    if not bounds:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]

    def advance(state: Column, step: Column) -> Column:
        beyond = F.get(F.lit(bounds), state["at"] + step - 1) <= state["value"]
        return F.struct(F.when(beyond, state["at"] + step).otherwise(state["at"]).alias("at"), state["value"].alias("value"))

    # The value travels in the state: Spark overlooks columns that only a lambda mentions when it infers join filters.
    start = F.struct(F.lit(0).alias("at"), value.alias("value"))
    return F.aggregate(F.lit(steps), start, advance, lambda state: state["at"])
