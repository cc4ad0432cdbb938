"""Spelling variants of the words of a corpus, found in a bit-sliced index of their letters.

The index holds, for each position and letter, a bitset of the words with that letter there. A word
is looked up letter by letter: one bitset tracks the words that agree so far, others those with one
letter replaced or one letter inserted. A single operation moves 64 words, and many look-ups run at
once. A word with a letter less finds its longer neighbour, so no third set is needed.

Two words one letter apart share their first or their last letters, so only words of such a
bucket are compared. Large buckets are cut into blocks that meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.llm.text import ascii_lower
from eddyline.workspace import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 6, 5
RATIO = 5  # a form is at least so many times as frequent as its variant
EDGE = 3  # letters at the start or end that neighbours share; at most half the shortest word
BLOCK = 8192  # words of a bucket that are compared at once
LOOKUPS = 256


def word_occurrences(docs: DataFrame) -> DataFrame:
    """Every run of letters in the whole texts, with A-Z in lower case, next to its ``doc_id``."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))


def _index(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of ``words`` (rows, padded with 0) and the bitsets by position and letter."""
    codes = np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length)
    letters, code = np.unique(codes, return_inverse=True)
    code = code.reshape(codes.shape)
    bits = np.zeros((length, len(letters), -(-len(words) // 64) * 8), np.uint8)
    rows = np.arange(len(words))
    for at in range(length):
        np.bitwise_or.at(bits[at], (code[:, at], rows // 8), (1 << (rows % 8)).astype(np.uint8))
    return code, bits.view(np.uint64)


def _set_bits(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and bit number of all set bits."""
    row, word = np.nonzero(found)
    at, bit = np.nonzero(np.unpackbits(found[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[at], word[at] * 64 + bit


def one_apart(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of ``words`` that are one replaced, inserted or deleted letter apart.

    Pairs of equal length come in both orders, others with the shorter word first. Equal words are
    no pair.
    """
    sizes = np.array([len(w) for w in words])
    for length in np.unique(sizes):
        queries = np.flatnonzero(sizes == length)
        known = np.concatenate([queries, np.flatnonzero(sizes == length + 1)])
        code, bits = _index([words[i] for i in known], length + 1)
        everything = np.full(bits.shape[2], ~np.uint64(0))
        place = np.arange(bits.shape[2] * 64)
        same_length = np.packbits(place < len(queries), bitorder="little").view(np.uint64)
        longer = np.packbits((place >= len(queries)) & (place < len(known)), bitorder="little").view(np.uint64)
        for start in range(0, len(queries), LOOKUPS):
            asked = code[start: min(start + LOOKUPS, len(queries)), :length]
            equal = np.repeat(everything[None], len(asked), axis=0)
            replaced, inserted = np.zeros_like(equal), np.zeros_like(equal)
            for at in range(length):
                here, next_one = bits[at][asked[:, at]], bits[at + 1][asked[:, at]]
                replaced = (replaced & here) | (equal & ~here)
                inserted = (inserted | equal) & next_one
                equal &= here
            row, hit = _set_bits((replaced & same_length) | ((inserted | equal) & longer))
            yield queries[start + row], known[hit]


def _pairs(table: pa.Table) -> pa.Table:
    """Neighbours within one part; a pair counts where its bucket and its pair of blocks are at home."""
    words = table.column("word").to_pylist()
    key, block, first, second, edge = (table.column(c).to_numpy() for c in ("key", "block", "low", "high", "prefix"))
    n, heads = table.column("n").to_numpy(), np.array([w[:EDGE] for w in words])
    out = []
    for a, b in one_apart(words):
        home = (key[a] == key[b]) & (first[a] == first[b]) & (second[a] == second[b])
        home &= (block[a] != block[b]) | (first[a] == second[a])  # pairs within a block count where it meets itself
        home &= edge[a] | (heads[a] != heads[b])  # words that share both ends count by their start
        a, b = a[home], b[home]
        shorter = np.array([len(words[i]) for i in a], int) < np.array([len(words[i]) for i in b], int)
        out.append((np.concatenate([a, b[shorter]]), np.concatenate([b, a[shorter]])))
    a, b = (np.concatenate(x).astype(int) if out else np.zeros(0, int) for x in (zip(*out) if out else ((), ())))
    word = np.array(words, object)
    return pa.table({"word": pa.array(word[a], pa.string()), "near": pa.array(word[b], pa.string()), "near_n": n[b]})


def neighbours(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """All ordered pairs of distinct words one letter apart: ``word``, ``near`` and the count ``near_n`` of the latter."""
    edges = F.array(F.struct(F.lit(True).alias("prefix"), F.substring("word", 1, EDGE).alias("edge")),
                    F.struct(F.lit(False).alias("prefix"), F.substring("word", -EDGE, EDGE).alias("edge")))
    members = words.select("word", "n", F.explode(edges).alias("e")).select("word", "n", "e.prefix", "e.edge")
    large = (members.groupBy("prefix", "edge").count().filter(F.col("count") > block)
             .select("prefix", "edge", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    cut = (members.join(large, ["prefix", "edge"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
           .withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")))
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    rows = (cut.select("word", "n", "prefix", F.xxhash64("prefix", "edge").alias("key"), "block", F.explode(meetings).alias("m"))
            .select("word", "n", "prefix", "key", "block", "m.low", "m.high"))
    parts = max(1, -(-2 * words.count() // block))
    return rows.groupBy(F.pmod(F.xxhash64("key", "low", "high"), F.lit(parts)).alias("part")).applyInArrow(
        _pairs, "word string, near string, near_n long")


def _roots(links: DataFrame, most: int) -> DataFrame:
    """The end of each word's chain of forms. Counts grow by ``RATIO`` a link, so chains are short."""
    roots, reach = links.select("word", F.col("form").alias("root")), 1
    while MIN_COUNT * RATIO ** reach <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        reach *= 2
    return roots


def spelling_variants(occurrences: DataFrame, block: int = BLOCK) -> DataFrame:
    """The distinct words of ``occurrences`` (column ``word``) with the more frequent word each one is a variant of.

    Words have at least six letters and five occurrences. Words one inserted, deleted or replaced
    letter apart are near. The ``form`` of a word is its most frequent near word (ties: the first in
    code-point order), if that is at least five times as frequent; else null. ``root`` ends the
    chain of forms and is the word itself where it has none. ``n``, ``n_near`` and ``form_n`` count
    the word's occurrences, its near words and the form's occurrences.

    Null words are ignored; an empty table gives an empty result.
    """
    words = stored(occurrences.filter(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                   .filter(F.col("n") >= MIN_COUNT), "words")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = stored(neighbours(words, block).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")), "near-words")
    joined = words.join(near, "word", "left").withColumn("found", F.col("best.near_n") >= RATIO * F.col("n"))
    formed = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                  F.when(F.col("found"), F.col("best.near")).alias("form"),
                                  F.when(F.col("found"), F.col("best.near_n")).alias("form_n")), "forms")
    most = formed.agg(F.max("form_n")).collect()[0][0] or 0
    roots = _roots(formed.filter(F.col("form").isNotNull()), most)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
