"""A bounded, repeatable sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.llm.text import words


def id_remainder(folds: int) -> Column:
    """The CRC-32 of ``doc_id`` written as text, modulo ``folds``: a fold that never changes."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents.

    The rows with the smallest hashed ids are taken, so a rerun takes the same ones. Only
    their ids and labels are broadcast. Labels other than 0 and 1 are left out. Of copies and
    near copies one is kept, told by the smallest hash of their five-word runs; else the
    words of one much-copied text would look telling.
    """
    chosen = (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(rows))
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    w = F.col("words")
    runs = F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + j) for j in range(1, 5)]))
    return (text.withColumn("words", words(F.col("text"))).select("text", "label", F.array_min(runs).alias("sketch"))
            .dropDuplicates(["sketch"]).select("text", "label"))
