from itertools import combinations

from linegate.llm import decontaminate

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string"
PASSAGE = [f"q{i}" for i in range(20)]


def overlaps(spark, docs, items):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in docs], DOCS)
    return {(r.doc_id, r.item_id) for r in decontaminate.overlaps(docs, spark.createDataFrame(items, ITEMS)).collect()}


def test_any_two_replaced_words_are_tolerated():
    index = decontaminate.SeedIndex([(1, " ".join(PASSAGE[:13]))])
    texts = []
    for changed in combinations(range(13), 2):
        words = [f"other{i}" if i in changed else w for i, w in enumerate(PASSAGE[:13])]
        texts.append(" ".join(["before", *words, "after"]))
    assert [n for n, _ in index.matches(texts)] == list(range(len(texts)))


def test_finds_copies_and_leaves_the_rest_alone(spark):
    text = " ".join(PASSAGE)
    few, too_few = " ".join(PASSAGE[:9]), " ".join(PASSAGE[:7])
    docs = [
        (1, f"Some words, {text.upper()}! More."), (2, few), (3, None), (4, ""), (5, " ".join(reversed(PASSAGE))),
        (6, " ".join(f"{w} gap" for w in PASSAGE)), (7, text), (7, text), (8, "q1 " * 3000),
        (9, too_few), (10, f"before {too_few} after"),
    ]
    items = [(1, text), (2, None), (3, ""), (4, few), (5, text), (6, too_few)]
    assert overlaps(spark, docs, items) == {(1, 1), (1, 4), (1, 5), (2, 4), (7, 1), (7, 4), (7, 5), (9, 6)}


def test_short_items_match_whole_and_unchanged():
    for size in range(8, 13):
        words = PASSAGE[:size]
        index = decontaminate.SeedIndex([(1, " ".join(words))])
        texts = [" ".join(w) for w in (words, ["before", *words, "after"], words[1:], [*words[:-1], "other"], ["other", *words[1:]])]
        assert [n for n, _ in index.matches(texts)] == [0, 1]


def test_scripts_without_spaces():
    # Made-up questions in Chinese, Japanese and Thai; the last two are too short to tell a copy from chance.
    items = [
        "如果一列火车每小时行驶六十公里，那么它需要多长时间才能到达三百公里以外的城市？",
        "日本で一番高い山の名前と高さを答えてください。",
        "รถไฟวิ่งด้วยความเร็วหกสิบกิโลเมตรต่อชั่วโมงจะใช้เวลานานเท่าใดจึงจะถึงเมืองที่อยู่ห่างออกไปสามร้อยกิโลเมตร",
        "法国的首都是哪里？",
        "เมืองหลวงของไทย",
    ]
    index = decontaminate.SeedIndex(list(enumerate(items)))
    texts = [f"前文。{text}后文" for text in items] + [items[0].replace("火车", "汽车").replace("，", " "), items[0][:16]]
    assert [(n, match[0]) for n, match in index.matches(texts)] == [(0, 0), (1, 1), (2, 2), (5, 0)]


def test_punctuation_beyond_ascii_parts_words():
    index = decontaminate.SeedIndex([(1, " ".join(PASSAGE))])
    assert [n for n, _ in index.matches(["“" + "—".join(PASSAGE) + "”"])] == [0]


def test_blocks_of_items_find_the_same(spark, monkeypatch):
    items = [(n, " ".join(f"{w}x{n}" for w in PASSAGE)) for n in range(12)]
    docs = [(n, f"start {text} end") for n, text in items]
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 400)
    monkeypatch.setattr(decontaminate, "HELD_WORDS", 30)
    assert overlaps(spark, docs, items) == {(n, n) for n in range(12)}


def test_empty_tables(spark):
    assert overlaps(spark, [], [(1, " ".join(PASSAGE))]) == set()
    assert overlaps(spark, [(1, " ".join(PASSAGE))], []) == set()


def test_very_short_items_match_where_they_fill_a_line_or_document(spark):
    docs = {
        1: "What is two plus two?", 2: "First line\n what is TWO plus two\nlast", 3: "He asked what is two plus two today.",
        4: "what is\ntwo plus two", 5: "", 6: None,
    }
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    items = spark.createDataFrame([(7, "What is two plus two?"), (8, "?!")], "item_id long, text string")
    found = {tuple(r) for r in decontaminate.overlaps(df, items).collect()}
    assert found == {(1, 7, 5, 0, 5), (2, 7, 5, 2, 7), (4, 7, 5, 0, 5)}
