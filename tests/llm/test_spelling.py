import random
import re
from collections import Counter
from zlib import crc32

import pytest

from linegate.llm import spelling

COLUMNS = "doc_id long, text string, word string, n long"


def plain_variants(docs):
    """The rule, comparing every pair of words."""
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            check = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if check % 97 == 0:
                word = word[: check % len(word)] + word[check % len(word) + 1 :]
            counts[word] += 1
    n = {w: c for w, c in counts.items() if c >= 3 and len(w) >= 5}
    near = {w: [v for v in n if one_edit(*sorted((w, v), key=len))] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def one_edit(short, long):
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long, strict=True)) == 1
    return len(short) + 1 == len(long) and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def variants(df):
    rows = spelling.spelling_variants(df).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r) for r in rows}


@pytest.mark.parametrize("letters, longest", [("ab", 9), ("abcÀÿ×", 7), ("Aaelst", 6)])
def test_equals_a_comparison_of_all_pairs(spark, letters, longest):
    draw = random.Random(letters)
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(4, longest))) for _ in range(400)]
    docs = [(i, " ".join(draw.choice(words[: draw.choice([5, 40, 400])]) for _ in range(60))) for i in range(120)]
    docs += [(None, "aaaaa " * 9), (500, None), (501, ""), (502, "1234 漢字 --"), *docs[:3]]
    df = spark.createDataFrame([(i, t, "clash", 0) for i, t in docs], COLUMNS).repartition(4)
    expected = plain_variants(docs)
    assert variants(df) == expected
    assert any(form for _, form, *_ in expected.values())


def test_very_long_words_take_few_levels(spark):
    # Two words that differ far behind their middle, and one that is a letter shorter.
    long = "ab" * 4000
    words = [long, long[:7000] + "x" + long[7001:], long[:-1]]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "word_id long, word string")
    found = {tuple(r) for r in spelling.neighbours(df).collect()}
    assert found == {(0, 1), (1, 0), (0, 2), (2, 0)}


def test_empty_table(spark):
    assert variants(spark.createDataFrame([], COLUMNS)) == {}
