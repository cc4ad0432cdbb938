"""Jobs that apply the corpus operators to whole tables. Each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.bpe import decode, encode
from eddyline.llm.contamination import contamination
from eddyline.llm.exact_dedup import copies
from eddyline.llm.labelled import id_remainder
from eddyline.llm.language_model import score_texts
from eddyline.llm.licences import licence_scan
from eddyline.llm.near_dedup import near_copies
from eddyline.llm.personal_data import KINDS, personal_data
from eddyline.llm.quality import quality_scores
from eddyline.llm.sharding import shard_documents
from eddyline.llm.toxicity import toxicity_scores
from eddyline.llm.whitening import whitened
from eddyline.tables import read_table

SHARDS = 16
ACCEPT = 0.3  # scores from here on count as label 1


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards by document id, and where each row would go if there were one more."""
    return (shard_documents(read_table(spark, folder, "documents"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies."""
    return near_copies(read_table(spark, folder, "documents"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and the copy that stays."""
    return copies(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items; a twentieth of its words is too much."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def contaminated():
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states, and where."""
    return licence_scan(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every text under a model of six sevenths of the corpus."""
    held_out = id_remainder(7) == 2
    scores = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text, learned from three quarters of the labels."""
    held_out, docs = id_remainder(4) == 2, read_table(spark, folder, "documents")
    scores = toxicity_scores(docs, docs, read_table(spark, folder, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
                         "evidence")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every text, and digests of its token ids and of what they decode to."""
    path = vocabulary_path()
    return decode(encode(read_table(spark, folder, "documents"), path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text, learned from four fifths of the labels."""
    held_out, docs = id_remainder(5) == 0, read_table(spark, folder, "documents")
    scores = quality_scores(docs, docs, read_table(spark, folder, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the sixteen principal components, scaled to variance one."""
    return whitened(read_table(spark, folder, "embeddings"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data in known formats, a digest of their places, and the places of all personal data."""
    found = personal_data(read_table(spark, folder, "documents"))
    by_format = F.filter("spans", lambda s: s["by_format"])
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(by_format, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(places(by_format), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
