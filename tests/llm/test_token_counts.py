import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linegate.llm import token_counts

TEXTS = [
    None, "", "  \n", "Hello, World! It's 2024", "<|endoftext|>hi <|endoftext|><|endoftext|>", "ΟΔΟΣ Σ İstanbul",
    "é é ½ ² 漢字 🙂", "a" * 3000 + " " + "!?" * 500, "tab\tand no-break space", " lead  and trail ", "ab" * 50_000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(token_counts.default_vocabulary())


def test_column_equals_the_tokenizers_library(spark, library):
    rows = [(i, t, "clash") for i, t in enumerate([*TEXTS, *TEXTS[:4]])]
    df = spark.createDataFrame(rows, "n int, text string, n_tokens string")
    found = df.select("n", token_counts.token_count(spark, F.col("text"))).collect()
    assert [n for _, n in sorted(found)] == [len(library.encode(t or "", add_special_tokens=False).ids) for _, t, _ in rows]
    assert df.where("false").select(token_counts.token_count(spark, F.col("text"))).collect() == []


def test_documents_and_random_texts_equal_the_library(spark, library, tables):
    texts = [r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").collect()]
    draw = random.Random(3)
    pieces = ["a", "the ", " ", "  ", "\n", "<|endoftext|>", "é", "漢", "'s", "1", "!!", " ", "ing", "E", "😀", "\U000323b1"]
    texts += ["".join(draw.choices(pieces, k=draw.randrange(30))) for _ in range(3000)]
    with open(token_counts.default_vocabulary(), encoding="utf-8") as file:
        counter = token_counts.load(file.read())
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [counter.count(t) for t in texts] == expected


def test_forgetting_words_changes_nothing(monkeypatch):
    with open(token_counts.default_vocabulary(), encoding="utf-8") as file:
        counter = token_counts.load(file.read())
    text = "some words and other words and some more"
    expected = counter.count(text)
    monkeypatch.setattr(token_counts, "REMEMBERED", 2)
    counter.known.clear()
    assert counter.count(text) == expected
    assert len(counter.known) <= 2
