import zlib

import pytest

from linegate.llm import shards

DOCS = "doc_id long, text string, size string, shard string"


def check(rows, found, count):
    """Everything but the exact shard follows from the rows."""
    expected = sorted((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == expected
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(0 <= s < count and sorted(x) == list(range(len(x))) for s, x in slots.items())
    loads = [sum(r.size for r in found if r.shard == s) for s in range(count)]
    return max(loads) - min(loads), max((r.size for r in found), default=0)


@pytest.mark.parametrize("overfull", [20, shards.OVERFULL])
def test_shards_are_even_though_a_third_are_copies(spark, monkeypatch, overfull):
    monkeypatch.setattr(shards, "OVERFULL", overfull)
    rows = [(i, "copy " * 9 if i % 3 == 0 else f"text {i} " * (i % 40)) for i in range(900)]
    rows += [(1000, None), (1001, ""), (1002, "ä" * 3000), (1003, "b" * 2500), (5, "text 5 " * 5)]
    df = spark.createDataFrame([(*r, "clash", None) for r in rows], DOCS)
    difference, _ = check(rows, shards.shard_documents(df, 7).collect(), 7)
    assert difference < 0.05 * sum(len(t or "") + 16 for _, t in rows) / 7


def test_one_document_exceeds_a_shard(spark):
    rows = [(0, "x" * 5000), *((i, "y" * 40) for i in range(1, 60))]
    df = spark.createDataFrame([(*r, None, None) for r in rows], DOCS)
    found = shards.shard_documents(df, 4).collect()
    check(rows, found, 4)
    assert len([r for r in found if r.shard == next(r.shard for r in found if r.doc_id == 0)]) == 1


def test_few_or_no_rows(spark):
    assert shards.shard_documents(spark.createDataFrame([], DOCS)).collect() == []
    rows = [(1, None), (1, None), (2, "a")]
    difference, largest = check(rows, shards.shard_documents(spark.createDataFrame([(*r, None, None) for r in rows], DOCS)).collect(), 40)
    assert difference <= largest
