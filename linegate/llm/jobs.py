"""Ready-to-run jobs of ``(spark, tables_dir)`` over a folder of Parquet tables.

``tables_dir`` holds ``documents.parquet``, ``labels.parquet``, ``benchmark.parquet``
and so on. Every job reads its whole table and returns its whole result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegate.llm import (
    bpe,
    chat,
    decontaminate,
    embeddings,
    language,
    licences,
    quality,
    shards,
    simhash,
    spelling,
    substrings,
    token_counts,
    vector_codes,
)
from linegate.llm.storage import durable, read_texts

#: A document is taken as good from this score on.
GOOD = 0.7
#: Most tokens that fit a training sequence.
TOKEN_LIMIT = 1024
#: A label that more than one in so many vectors share is totalled apart; there are never more such labels than this.
COMMON_LABELS = 1000


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, shards of nearly equal bytes."""
    placed = shards.shard_documents(_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding, whatever its label."""
    return embeddings.near_duplicates(_table(spark, tables_dir, "embeddings"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text that they decode to."""
    docs = _table(spark, tables_dir, "documents")
    coded = docs.select("doc_id", bpe.tokens(spark, F.col("text")).alias("tokens"))
    return coded.select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _remainder(4) == 2
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    network = quality.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(network, docs.text).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of those that state one."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _remainder(3) == 1
    model = language.train(docs, docs.where(~held_out).select("doc_id", F.col("lang").alias("label")))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(model, docs.text).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.ambiguous")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row for each such pair."""
    return decontaminate.overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licences.scan(_table(spark, tables_dir, "documents"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read turns and loss text back from the result, as counts and digests."""
    formatted = chat.format_conversations(conversations)

    def text_of(turn):
        return chat.unescape(F.substring("formatted", turn["text_start"] + 1, turn["text_end"] - turn["text_start"]))

    def role_of(turn):
        """What stands between a turn's start mark and the line end before its text."""
        start, end = turn["start"] + len(chat.START), turn["text_start"] - 1
        return chat.unescape(F.substring("formatted", start + 1, end - start))

    read = formatted.select(
        "conv_id",
        "formatted",
        F.transform("turns", lambda t: F.struct(role_of(t).alias("role"), text_of(t).alias("text"), t["loss"])).alias("turns"),
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages that earlier documents have are cut."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return substrings.without_repeats(docs).select(
        "doc_id", "removal.n_words", "removal.n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with the more frequent word that each is a variant of."""
    return spelling.spelling_variants(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one training sequence."""
    docs = _table(spark, tables_dir, "documents")
    text = F.coalesce(docs.text, F.lit(""))
    counted = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.token_count(spark, text).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short code of every embedding with its error, and the error of all embeddings of the same label."""
    found = vector_codes.compress(_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    rows = durable(found.rows)
    totals = rows.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    common = totals.where(F.col("n") * COMMON_LABELS > rows.count())
    totals, common = totals.withColumnRenamed("label", "of_label"), common.withColumnRenamed("label", "of_label")
    same_label = F.col("label").eqNullSafe(F.col("of_label"))
    # Rows of a common label meet its total without a shuffle, so no task gets them all.
    hot = rows.join(F.broadcast(common), same_label)
    rest = rows.join(F.broadcast(common), same_label, "left_anti").join(totals, same_label)
    return hot.union(rest).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_texts(spark, f"{tables_dir}/{name}.parquet")


def _remainder(parts: int):
    """A fixed part number of each document, for holding some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts
