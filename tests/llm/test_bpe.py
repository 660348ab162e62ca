import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linegate.llm import bpe

TEXTS = [
    None, "", "  \n", "Hello, World! It's 2024", "<|endoftext|>hi<|startoftext|>", "ΟΔΟΣ Σ İstanbul",
    "é é ½ ² 漢字 🙂", "a" * 3000 + " " + "!?" * 500, "tab\tand no-break space", "</w> Ġ",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(bpe.default_vocabulary())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_column_equals_the_tokenizers_library(spark, library):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "n int, text string")
    found = df.select("n", bpe.tokens(spark, F.col("text")).alias("t")).collect()
    assert len(found) == len(TEXTS)
    for n, tokens in found:
        ids = library.encode(TEXTS[n] or "", add_special_tokens=False).ids
        assert np.frombuffer(tokens.ids, "<u4").tolist() == ids
        assert tokens.decoded == library.decode(ids, skip_special_tokens=False)


def test_documents_equal_the_library(spark, library, tables):
    texts = [r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").collect()]
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        coder = bpe.load(file.read())
    for text in texts:
        assert coder.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_every_character_is_split_and_lowered_as_by_the_library(library):
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        coder = bpe.load(file.read())
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}b 1{c}2 " for c in letters[at : at + 64]) for at in range(0, len(letters), 64)]
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [coder.encode(t) for t in texts] == [e.ids for e in expected]
