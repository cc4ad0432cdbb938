"""Benchmark decontamination by winnowing.

Every window of 13 words is represented by the smallest hash of the word runs inside it.
Two equal windows have equal minima, so joining the minima of documents and benchmark
items finds every document that shares a window. The hits are then extended to whole
windows and compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.llm.text import words
from eddyline.workspace import stored

# Arrays are unnested with explode_outer throughout: for a plain explode the optimizer adds a
# filter that computes the whole array a second time, once per element.

WINDOW = 13
GRAM = 7  # words in a hashed run; a window holds WINDOW - GRAM + 1 runs


def _grams(w: Column) -> Column:
    """Hash of the run of words that starts at each position (shorter runs near the end).

    ``w`` holds the words' own hashes, which are cheaper to combine than the words.
    """
    return F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + j) for j in range(1, GRAM)]))


def _with_minima(df: DataFrame, *keep: str) -> DataFrame:
    """Add ``m``, the window minima of the words in ``w``."""
    return (df.select(*keep, F.size("w").alias("n"), F.transform("w", lambda x: F.xxhash64(x)).alias("h"))
            .select(*keep, "n", _grams(F.col("h")).alias("g"))
            .select(*keep, F.slice(_minima(F.col("g")), F.lit(1), _windows_of(F.col("n"), WINDOW)).alias("m")))


def _minima(grams: Column) -> Column:
    """Smallest run hash of the window that starts at each position (meaningless past the last window)."""
    return F.transform(grams, lambda x, i: F.least(x, *[F.get(grams, i + j) for j in range(1, WINDOW - GRAM + 1)]))


def _windows_of(n: Column, length: int) -> Column:
    """How many windows of ``length`` words a text of ``n`` words has."""
    return F.greatest(n - (length - 1), F.lit(0))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Measure how much of each document repeats benchmark text.

    Words are lower-cased (A-Z) runs of letters, digits and non-ASCII characters. Any 13
    consecutive words of an item are a window; an item of 1 to 12 words is one window. A
    document word inside any occurrence of a window is hit.

    Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_hit`` and ``items`` (the sorted ids, as strings, of items with an occurring
    window). Null or empty texts have no words and no hits. Rows are told apart by id and text, so
    missing and repeated ids do no harm. Items without words or without an id match nothing.
    """
    key = F.struct("doc_id", F.xxhash64("text"))
    items = benchmark.filter("item_id is not null").select(F.col("item_id").cast("string"), words(F.col("text")).alias("w"))
    text = docs.select(key.alias("doc_id"), "text")
    hits = _long_hits(text, items.filter(F.size("w") >= WINDOW))
    short = items.filter(F.size("w").between(1, WINDOW - 1))
    if not short.isEmpty():
        hits = hits.unionByName(_short_hits(text, short))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1)))
    found = (hits.groupBy("doc_id")
             .agg(F.collect_set(F.struct("at", "length")).alias("spans"), F.collect_set("item_id").alias("items"))
             .select(F.col("doc_id").alias("key"), F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                     F.sort_array("items").alias("items")))
    counted = docs.select("doc_id", key.alias("key"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(stored(found, "contaminated"), "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _long_hits(text: DataFrame, items: DataFrame) -> DataFrame:
    """Occurrences (``doc_id``, ``item_id``, ``at``, ``length``) of windows of full length."""
    item_windows = stored(
        _with_minima(items, "item_id", "w").select("item_id", "w", F.posexplode_outer("m").alias("at", "fingerprint"))
        .select("item_id", "fingerprint", F.slice("w", F.col("at") + 1, F.lit(WINDOW)).alias("window"))
        .distinct(), "benchmark-windows")
    wanted = item_windows.select("fingerprint").distinct()

    prints = (_with_minima(text.select("doc_id", words(F.col("text")).alias("w")), "doc_id")
              .select("doc_id", F.explode_outer(F.array_distinct("m")).alias("fingerprint")))
    hits = stored(prints.join(wanted, "fingerprint").groupBy("doc_id").agg(F.collect_set("fingerprint").alias("hits")),
                  "fingerprint-hits")

    # extend: only windows whose own minimum was hit can equal an item's window
    near = text.join(hits, "doc_id").select("doc_id", "hits", words(F.col("text")).alias("w"))
    near = (_with_minima(near, "doc_id", "hits", "w")
            .select("doc_id", F.explode_outer(F.filter(
                F.transform("m", lambda x, i: F.when(F.array_contains("hits", x), F.struct(
                    x.alias("fingerprint"), i.alias("at"), F.slice("w", i + 1, F.lit(WINDOW)).alias("window")))),
                lambda s: s.isNotNull())).alias("s"))
            .select("doc_id", "s.*"))
    return near.join(item_windows, ["fingerprint", "window"]).select("doc_id", "item_id", "at", F.lit(WINDOW).alias("length"))


def _short_hits(text: DataFrame, items: DataFrame) -> DataFrame:
    """Occurrences of items shorter than a window, found by the longest word of each item."""
    longest = F.array_max(F.transform("w", lambda x: F.struct(F.char_length(x).alias("n"), x.alias("word"))))["word"]
    items = stored(items.select("item_id", "w", longest.alias("word"), (F.array_position("w", longest) - 1).cast("int").alias("back")),
                   "short-items")
    held = text.select("doc_id", F.explode_outer(F.array_distinct(words(F.col("text")))).alias("word"))
    docs = held.join(items.select("word").distinct(), "word").groupBy("doc_id").agg(F.collect_set("word").alias("anchors"))
    around = (text.join(stored(docs, "anchored"), "doc_id").select("doc_id", "anchors", words(F.col("text")).alias("w"))
              .select("doc_id", F.explode_outer(F.filter(
                  F.transform("w", lambda x, i: F.when(F.array_contains("anchors", x), F.struct(
                      x.alias("word"), i.alias("i"),
                      F.slice("w", F.greatest(i - (WINDOW - 2), F.lit(0)) + 1, F.lit(2 * WINDOW)).alias("context"),
                      F.greatest(i - (WINDOW - 2), F.lit(0)).alias("context_at")))),
                  lambda s: s.isNotNull())).alias("s"))
              .select("doc_id", "s.*"))
    at = F.col("i") - F.col("back")
    same = (at >= 0) & (F.slice("context", F.greatest(at - F.col("context_at"), F.lit(0)) + 1, F.size("w")) == F.col("w"))
    return around.join(items, "word").filter(same).select("doc_id", "item_id", at.alias("at"), F.size("w").alias("length"))
