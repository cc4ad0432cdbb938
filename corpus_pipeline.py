"""From raw documents to token ids: toxic texts, copies, near copies and benchmark leaks go first.

Each stage takes the session, the documents its predecessor kept and the tables' folder. All but
the last return the documents they keep, with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.bpe import encode
from eddyline.llm.contamination import contamination
from eddyline.llm.exact_dedup import copies
from eddyline.llm.jobs import ACCEPT, contaminated, vocabulary_path
from eddyline.llm.near_dedup import near_copies
from eddyline.llm.toxicity import toxicity_scores
from eddyline.tables import read_table
from eddyline.workspace import stored


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``document``, with a number of its own; ids may be missing or repeated.

    The numbers are written with the rows, so a task that runs again finds the same ones.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document")), "numbered")


def _texts(rows: DataFrame) -> DataFrame:
    """The texts alone, with the row numbers as their ids."""
    return rows.select(F.col("row").alias("doc_id"), "document.text")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents less those whose row number is in ``rejected``."""
    return rows.join(stored(rejected.toDF("row"), "rejected"), "row", "left_anti").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model accepts; it learns from the labelled ones."""
    rows = _numbered(docs)
    scores = toxicity_scores(_texts(rows), docs, read_table(spark, sf_dir, "labels"))
    return _without(rows, scores.filter(F.col("score") >= ACCEPT).select("doc_id"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts, the one with the largest ``doc_id``."""
    rows = _numbered(docs)
    found = copies(rows.select(F.struct("document.doc_id", "row").alias("doc_id"), "document.text"))
    return _without(rows, found.filter(~F.col("kept")).select("doc_id.row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near copies."""
    rows = _numbered(docs)
    return _without(rows, near_copies(_texts(rows)).filter("doc_id <> class_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of which less than a twentieth repeats benchmark text."""
    rows = _numbered(docs)
    return _without(rows, contamination(_texts(rows), read_table(spark, sf_dir, "benchmark")).filter(contaminated()).select("doc_id"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode(docs, vocabulary_path()).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
