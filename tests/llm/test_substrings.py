import random

from linegate.llm import substrings

COLUMNS = "doc_id long, text string, kept_text string, starts long"


def plain_removal(docs, window=13):
    """The rule, word by word, over documents in order of id."""
    first, result = {}, {}
    for doc_id, text in sorted(docs.items()):
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i : i + window]), doc_id) < doc_id:
                gone[i : i + window] = [True] * window
        result[doc_id] = (" ".join(w for w, g in zip(words, gone, strict=True) if not g), len(words), sum(gone))
    return result


def removal(df):
    return {r.doc_id: (r.kept_text, *r.removal) for r in substrings.without_repeats(df).collect()}


def made_up_docs():
    draw = random.Random(5)
    passage = [f"p{i}" for i in range(30)]
    docs = {}
    for doc_id in range(60):
        words = [draw.choice("abcdefgh") + str(draw.randrange(40)) for _ in range(draw.randrange(80))]
        if doc_id % 3 == 0:
            at, length = draw.randrange(len(words) + 1), draw.randrange(5, 30)
            words[at:at] = passage[:length]
        docs[doc_id] = " ".join(words)
    docs |= {60: None, 61: "", 62: "same " * 40, 63: "same " * 40, 64: docs[7], 65: "same\n" * 12}
    return docs


def test_equals_the_rule_word_by_word(spark):
    docs = made_up_docs()
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs.items()], COLUMNS).repartition(5)
    assert removal(df) == plain_removal(docs)


def test_small_buffers_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(substrings, "HELD", 20)
    docs = made_up_docs()
    texts = [(i, t) for i, t in docs.items()]
    sketch = substrings.repeated_anchors(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sketch.any()
    import pyarrow as pa

    batch = pa.RecordBatch.from_pylist([{"doc_id": i, "text": t} for i, t in texts])
    parts = list(substrings._candidates(iter([batch]), 13, sketch))
    assert len(parts) > 1 and all(p.num_rows for p in parts)


def test_empty_table_and_repeated_rows(spark):
    assert removal(spark.createDataFrame([], COLUMNS)) == {}
    text = " ".join(map(str, range(20)))
    df = spark.createDataFrame([(1, text, None, 0), (1, text, None, 0)], COLUMNS)
    assert [r.kept_text for r in substrings.without_repeats(df).collect()] == [text, text]


def test_documents_without_an_id_keep_all_and_cut_nothing(spark):
    text = " ".join(map(str, range(20)))
    df = spark.createDataFrame([(None, text, None, 0), (None, text, None, 0), (5, text, None, 0)], COLUMNS)
    assert [r.removal.n_removed for r in substrings.without_repeats(df).collect()] == [0, 0, 0]


def test_very_long_texts(spark):
    long = " ".join(map(str, range(150_000)))
    df = spark.createDataFrame([(1, long, None, 0), (2, f"new {long} end", None, 0)], COLUMNS)
    assert removal(df) == {1: (long, 150_000, 0), 2: ("new end", 150_002, 150_000)}
