import numpy as np
import pytest
import xxhash

from linegate.llm import simhash

IDS = "doc_id long, text string, component_id string"


def plain_fingerprint(text, words=3):
    parts = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "Ä b c d", "a a a a a a", "x\x0by z w v"])
def test_fingerprint_counts_bits_of_shingles(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_long_text_is_counted_whole():
    text = " ".join(str(i % 977) for i in range(simhash.BLOCK + 500))
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def components_by_comparing_all(prints):
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if bin(a ^ b).count("1") <= 3 and component[j] < component[i]:
                    component[i], changed = component[j], True
    return component


def test_groups_equal_a_comparison_of_all_pairs(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(k, " ".join([*words[:k % 7], f"n{k}", *words[k % 7 :]]), "clash") for k in range(1, 60)]
    rows += [(100, None, None), (101, "", None), (103, words[0], None), (102, words[0].upper(), None)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, IDS)).collect()
    expected = components_by_comparing_all({r[0]: plain_fingerprint(r[1]) for r in rows})
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.fingerprint for r in found} == {r[0]: f"{plain_fingerprint(r[1]):016x}" for r in rows}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], IDS)).collect() == []


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SPLIT_ABOVE", 3)
    random = np.random.default_rng(1)
    base = int(random.integers(1 << 62))
    prints = {i: base ^ int(sum(1 << int(b) for b in random.choice(63, i % 5, replace=False))) for i in range(80)}
    prints = {i: p for i, p in prints.items() if p not in [q for j, q in prints.items() if j < i]}
    links = simhash.links(spark.createDataFrame(list(prints.items()), "first_id long, bits long")).collect()
    assert all(bin(prints[r.a] ^ prints[r.b]).count("1") <= 3 for r in links)
    component = {i: i for i in prints}
    for _ in prints:
        for r in links:
            component[r.a] = component[r.b] = min(component[r.a], component[r.b])
    assert component == components_by_comparing_all(prints)
