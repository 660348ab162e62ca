"""Turns a table of raw documents into token ids for training a language model.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and
returns the documents it keeps with the same columns; the last returns tokens.
``run`` applies them to ``documents.parquet`` of a folder.

Documents may have further columns of any name, which stay as they are. Null and empty texts
are judged like any other text and hold no passage. Rows that repeat a doc_id are one document
to every stage, so they stay or go together. Documents without a doc_id take part in no comparison with
others: only the quality classifier can drop them. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegate.llm import bpe, decontaminate, quality, simhash, storage, substrings
from linegate.llm.jobs import GOOD


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled ones."""
    storage.pass_few_texts_at_a_time(spark)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality.quality_score(quality.train(docs, labels), docs.text) >= GOOD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    storage.pass_few_texts_at_a_time(spark)
    return _without(docs, simhash.near_duplicates(docs).where("doc_id <> component_id"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among those of ``dropped``."""
    ids = dropped.select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(ids, docs.doc_id == ids.dropped_id, "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes.

    Documents without such a passage keep their text as it is, white space included.
    """
    storage.pass_few_texts_at_a_time(spark)
    # The rows travel as one column, so that none of theirs clashes with the operator's.
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    cut = F.col("removal.n_removed") > 0
    left = substrings.without_repeats(rows).where(~cut | (F.col("kept_text") != ""))
    changed = {
        "text": F.when(cut, F.col("kept_text")).otherwise(F.col("text")),
        "n_chars": F.when(cut, F.length("kept_text")).otherwise(F.col("document.n_chars")).cast("long"),
    }
    return left.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    storage.pass_few_texts_at_a_time(spark)
    found = decontaminate.overlaps(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _without(docs, found)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, and the text they decode to."""
    storage.pass_few_texts_at_a_time(spark)
    coded = docs.select("doc_id", "lang", "source", bpe.tokens(spark, docs.text).alias("tokens"))
    n_tokens = (F.octet_length("tokens.ids") / 4).cast("long")
    return coded.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"), "tokens.ids", "tokens.decoded")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each stage's result is kept before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = storage.durable(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
