"""Bounded samples of labelled texts, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

#: Longer texts are left out of a sample, so that its size in bytes is bounded too.
LONGEST = 20_000


def balanced_sample(docs: DataFrame, labels: DataFrame, rows: int) -> list[Row]:
    """About ``rows`` rows (text, label), as many of each label as there are.

    ``docs`` has doc_id and text, ``labels`` doc_id and label. Which rows are
    taken depends on their doc_id alone, so a repeated run takes the same. Rows
    with a null text or label are never taken.
    """
    labels = labels.select("doc_id", "label").where("label is not null")
    counts = labels.groupBy("label").count().orderBy("label").collect()
    if not counts:
        return []
    place = F.xxhash64("doc_id", F.lit("sample")).bitwiseAND(0x7FFFFFFF) / float(1 << 31)
    wanted = F.lit(False)
    for label, count in counts:
        wanted = wanted | ((F.col("label") == label) & (place < rows / len(counts) / count))
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= LONGEST)
    chosen = texts.join(F.broadcast(labels.where(wanted)), "doc_id")
    return chosen.orderBy("doc_id", "text").select("text", "label").collect()
