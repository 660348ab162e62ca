"""Held-out accuracy, and texts that hold nothing to judge."""

import pytest
from pyspark.sql import functions as F

from linegate.llm import jobs, language, quality

ODD = [None, "", "\n", "12 34", "!?", "x", "word " * 50_000]


def test_quality_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    judged = jobs.quality_scores(spark, tables).where("held_out").join(labels, "doc_id").collect()
    good = [r.predicted for r in judged if r.quality == 1]
    poor = [r.predicted for r in judged if r.quality == 0]
    assert sum(good) / len(good) > 0.98
    assert sum(poor) / len(poor) < 0.12


def test_language_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    languages = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    judged = jobs.predicted_languages(spark, tables).where("held_out").join(languages, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in judged) / len(judged) > 0.99


def test_odd_texts_get_a_defined_result(spark):
    df = spark.createDataFrame([(t,) for t in ODD], "text string")
    network = quality.ByteNetwork()
    assert all(0 <= r[0] <= 1 for r in df.select(quality.quality_score(network, F.col("text"))).collect())
    model = language.LanguageModel(["de", "en"], language.codewords(2), 0 * language.ngram_shares("x")[:, None].repeat(2, 0)[:4097])
    found = [model.predict(t) for t in ODD]
    assert [f[0] for f in found[:5]] == ["und"] * 5
    assert all(f[0] in ("de", "en") and f[2] for f in found[5:])


def test_training_without_labels(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None)], "doc_id long, label string")
    assert language.train(docs, none).predict("text")[0] == "und"
    assert 0 <= quality.train(docs, none).score("text") <= 1


@pytest.mark.parametrize("languages", [1, 2, 4, 9, 40])
def test_codewords_differ(languages):
    rows = {tuple(r) for r in language.codewords(languages).tolist()}
    assert len(rows) == languages
