"""Groups spelling variants: words one edit apart, each led to its most frequent neighbour.

Neighbours are found by a walk over a trie that is a table of edges. States (word, position,
node, edits) start half way down each word and are joined with the edges level by level:
a state follows its own letters, and may once take another letter in place of its own or
one more letter. States that use up their word at a node where a word ends are neighbours.
One edit leaves the first or the last half of a word whole. So there is a
second trie of the words read backwards, both walks edit in the second half only, and the
crowded top of a trie, with all words under one node, is never built.

Nodes with a single way on are folded into one edge with several letters. The number of levels
is thus the number of forks on a word's way, however long the word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from pyspark.sql.window import Window

from linegate.llm.storage import durable

#: Shortest words, in code points, and fewest occurrences that take part.
SHORTEST, FEWEST = 5, 3
#: A word is a variant of a neighbour that is at least so many times as frequent.
TIMES = 2
#: One of so many runs, by checksum, loses a letter.
MISSPELT = 97
#: Distinct words that a task holds before it passes their counts on.
HELD = 500_000
#: Trie nodes that pass to the shuffle at a time.
STEPS = 50_000

#: Keeps the nodes of the two tries apart.
_TRIE = {False: b">", True: b"<"}
_LETTERS = re.compile("[a-zÀ-ÿ]+").findall
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the documents with its neighbours and the form that it is a variant of.

    ``docs`` needs doc_id and text; see ``word_counts`` for what counts as a word. Returns one row per word:
    word, form (its most frequent neighbour, the smallest in code-point order among equals, if that is at
    least twice as frequent, else null), root (the last form that forms lead to, or the word itself),
    n (occurrences), n_near (neighbours) and form_n (occurrences of the form).
    """
    words = durable(word_counts(docs).withColumn("word_id", F.monotonically_increasing_id()))
    pairs = neighbours(words.select("word_id", "word"))
    near = words.select(F.col("word_id").alias("b"), F.struct((-F.col("n")).alias("less"), "word").alias("near"))
    best = pairs.join(near, "b").groupBy("a").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    frequent = -F.col("near.less") >= TIMES * F.col("n")
    formed = durable(
        words.join(best, words.word_id == best.a, "left").select(
            "word",
            F.when(frequent, F.col("near.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("near.less")).alias("form_n"),
        )
    )
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def word_counts(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """Rows (word, n): runs of Latin letters with A-Z lowered, and how often they occur.

    A run of which the checksum of ``<doc_id>:<run>`` is divisible by ``MISSPELT`` loses the letter at that checksum modulo its
    length. Null and empty texts have no words; a null doc_id counts as an empty one. Repeated rows count each.
    """
    parts = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_count_runs, "word string, n long")
    return (
        parts.groupBy("word").agg(F.sum("n").alias("n")).where((F.col("n") >= fewest) & (F.char_length("word") >= shortest))
    )


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            runs = _LETTERS((text.as_py() or "").encode().translate(_LOWER).decode())
            held.update(runs)
            start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
            misspelt = {run for run in set(runs) if not crc32(run.encode(), start) % MISSPELT}
            for run, n in Counter(filter(misspelt.__contains__, runs)).items():
                at = crc32(run.encode(), start) % len(run)
                held[run] -= n
                held[run[:at] + run[at + 1 :]] += n
            if len(held) >= HELD:
                yield counted()
                held.clear()
    yield counted()


def neighbours(words: DataFrame) -> DataFrame:
    """Rows (a, b): all ordered pairs of word ids whose words are one inserted, deleted or replaced letter apart.

    ``words`` has word_id (long) and word, each distinct; it is read several times.
    """
    both = words.select("word_id", F.lit(False).alias("backward"), F.col("word").alias("letters")).union(
        words.select("word_id", F.lit(True), F.reverse("word"))
    )
    edges = durable(_edges(both))
    half = F.floor((F.char_length("letters") - 1) / 2).cast("int")
    states = both.select(
        "word_id", "letters", half.alias("position"), _node(F.col("letters"), half, F.col("backward")).alias("node"),
        F.lit(0).alias("edits"),
    )
    found = None
    while True:
        states = durable(_next_level(states, edges))
        ended = states.where("edits = 1 and position = char_length(letters) and ends is not null")
        ended = ended.select(F.col("word_id").alias("a"), F.col("ends").alias("b"))
        found = ended if found is None else found.union(ended)
        states = states.where("edits = 0 or position < char_length(letters)").drop("ends")
        if states.isEmpty():
            break
    # Each pair is found from one side only, though maybe in both tries.
    return found.union(found.select("b", "a")).distinct()


def _next_level(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Move every state along all edges that its word, with at most one edit, allows."""
    at, size = F.col("position"), F.char_length("label")
    own = F.substring("letters", at + 1, size)
    first, own_first, rest = F.substring("label", 1, 1), F.substring("letters", at + 1, 1), F.expr("substring(label, 2)")
    may_edit = (F.col("edits") == 0) & (at >= F.floor(F.char_length("letters") / 2)) & (first != own_first)
    # The smaller letter looks for the larger, and the shorter word for the longer.
    replaced = may_edit & (own_first != "") & (first > own_first) & (F.substring("letters", at + 2, size - 1) == rest)
    inserted = may_edit & (F.substring("letters", at + 1, size - 1) == rest)
    none = F.lit(None).cast("struct<position:int,edits:int>")

    def move(letters: Column, edits: Column) -> Column:
        return F.struct((at + letters).cast("int").alias("position"), edits.cast("int").alias("edits"))

    moves = F.array(
        F.when(own == F.col("label"), move(size, F.col("edits"))).otherwise(none),
        F.when(replaced, move(size, F.lit(1))).otherwise(none),
        F.when(inserted, move(size - 1, F.lit(1))).otherwise(none),
    )
    open_or_own = (F.col("edits") == 0) | (first == own_first)
    moved = states.join(edges, (states.node == edges.up) & open_or_own).select(
        "word_id", "letters", F.col("child").alias("node"), "ends", "onward", F.explode(moves).alias("move")
    )
    # A state whose edit is spent goes on only where its next letter does.
    following = F.expr("substring(letters, move.position + 1, 1)")
    alive = (
        F.when(F.col("move.edits") == 0, True)
        .when(following == "", F.col("ends").isNotNull())
        .otherwise(F.col("onward").bitwiseAND(_bit(F.ascii(following))) != 0)
    )
    return moved.where(F.col("move").isNotNull() & alive).select("word_id", "letters", "move.position", "node", "move.edits", "ends")


@F.arrow_udf(BinaryType())
def _node(letters: pa.Array, depth: pa.Array, backward: pa.Array) -> pa.Array:
    """The node that the first letters lead to, named by their hash."""
    rows = zip(letters.to_pylist(), depth.to_pylist(), backward.to_pylist(), strict=True)
    return pa.array([xxhash.xxh3_128_digest(_TRIE[b] + w[:d].encode()) for w, d, b in rows], pa.binary())


def _edges(words: DataFrame) -> DataFrame:
    """The tries' edges (up, label, child, ends, onward).

    ``ends`` is the id of the word that ends at the child, if one does, and ``onward`` the set of letters that follow there.

    A node is kept if words enter, fork or end there. All others lie on a chain of which every node has the same words passing
    through, so the smallest of their ids names the chain, and a window over its few nodes finds where it starts.
    """
    steps = words.select("word_id", "backward", "letters").mapInArrow(
        _steps, "node binary, backward boolean, depth int, following int, word_id long, enters boolean"
    )
    nodes = steps.groupBy("node", "backward").agg(
        F.min("depth").alias("depth"),
        F.min(F.when(~F.col("enters"), F.col("word_id"))).alias("through"),
        F.max(F.when(F.col("following") == 0, F.col("word_id"))).alias("ends"),
        F.bit_or(F.when(F.col("following") > 0, _bit(F.col("following")))).alias("onward"),
        (F.max("enters") | (F.min("following") != F.max("following")) | (F.min("following") == 0)).alias("kept"),
    )
    chain = Window.partitionBy("through", "backward").orderBy("depth")
    before = F.lag(F.struct("depth", "kept")).over(chain)
    starts = before.isNull() | (before["depth"] != F.col("depth") - 1) | before["kept"]
    folded = (
        nodes.where("through is not null")
        .withColumn("start", F.when(starts, F.col("depth") - 1))
        .withColumn("start", F.last("start", ignorenulls=True).over(chain))
        .where("kept")
        .select(F.col("through").alias("word_id"), "backward", "start", "depth", F.col("node").alias("child"), "ends", "onward")
    )
    return words.join(folded, ["word_id", "backward"]).select(
        _node(F.col("letters"), F.col("start"), F.col("backward")).alias("up"),
        F.substring(F.col("letters"), F.col("start") + 1, F.col("depth") - F.col("start")).alias("label"),
        "child",
        "ends",
        "onward",
    )


def _bit(letter: Column) -> Column:
    """A letter's place in the set of letters that lead on from a node; some letters share one."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), letter % 64)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word the nodes of its second half, each with the letter that follows (0: the word ends)."""
    names = ["node", "backward", "depth", "following", "word_id", "enters"]
    types = [pa.binary(), pa.bool_(), pa.int32(), pa.int32(), pa.int64(), pa.bool_()]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    for batch in batches:
        rows = []
        for word_id, backward, letters in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            half = (len(letters) - 1) // 2
            path = xxhash.xxh3_128(_TRIE[backward] + letters[:half].encode())
            for depth, letter in enumerate(letters[half:], half):
                rows.append((path.digest(), backward, depth, ord(letter), word_id, depth == half))
                path.update(letter.encode())
            rows.append((path.digest(), backward, len(letters), 0, word_id, False))
            if len(rows) >= STEPS:
                yield packed(rows)
                rows = []
        if rows:
            yield packed(rows)


def _roots(links: DataFrame) -> DataFrame:
    """Follow links (word, root) to their ends; each round doubles the distance covered."""
    while True:
        onward = links.select(F.col("word").alias("via"), F.col("root").alias("further"))
        links = durable(
            links.join(onward, links.root == onward.via, "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
            )
        )
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")
