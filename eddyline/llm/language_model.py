"""Scoring texts with a weighted backoff automaton.

A state stands for the last word read. It has an arc for every word that followed it at least
twice in the corpus, and a failure arc, with a weight, to the state that knows single words only. One pass
over a text carries the state along and adds up log-probabilities.

Words and word pairs are counted over the whole corpus, and the tables of both grow with it; nothing
of them is held in one place. Texts are scored in blocks of bounded size. Each block asks for
the counts of its own words and pairs and compiles the part of the automaton that it can reach.

Most pairs of a block are rare, so there are nearly as many as words in the corpus. Blocks therefore send
sorted hashes, a few bytes for each pair, and get back numbers in the same order, without the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.llm.text import SPACED_WORDS, hashed_words, mix

LEAST = 2  # times a word must have followed another for an arc
DISCOUNT = 0.5  # what each arc leaves to the failure arc; sums of it are sent doubled, as whole numbers
BLOCK_BYTES = 16 << 20
END = np.uint64(1)  # the token that ends every text; the next one starts in its state
_ASKED = "block int, part int, keys binary, numbers binary"
_ANSWERED = "block int, part int, numbers binary"


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased, space-separated words of each text, each text with END last."""
    words, bounds = hashed_words(texts, SPACED_WORDS)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2048):
            w, c = np.unique(tokens(batch.slice(at, 2048).column(0).cast(pa.binary()).to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(w.view(np.int64)), pa.array(c)], ["word", "c"])


def _before(words: np.ndarray) -> np.ndarray:
    """The word before each, END for the first."""
    return np.concatenate([[END], words[:-1]])


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with all their first bytes together, then all second ones and so on, which compresses well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


@dataclass
class Block:
    """The tokens of a block of texts."""

    tokens: np.ndarray
    bounds: np.ndarray  # where each text begins and ends
    training: np.ndarray  # 1 for each token of a training text, else 0

    @staticmethod
    def of(texts: pa.Table) -> Block:
        read, size = [], [np.zeros(1, np.int64)]
        for batch in texts.select(["text"]).to_batches(max_chunksize=2048):
            words, bounds = tokens(batch.column(0).cast(pa.binary()).to_pylist())
            read.append(words)
            size.append(np.diff(bounds))
        bounds = np.cumsum(np.concatenate(size))
        training = np.repeat(texts.column("training").to_numpy().astype(np.float64), np.diff(bounds))
        return Block(np.concatenate(read) if read else np.zeros(0, np.uint64), bounds, training)

    def pairs(self) -> tuple[np.ndarray, ...]:
        """Hashes of the distinct pairs, their two words, how often training texts hold them, and which pair ends at each token."""
        before = _before(self.tokens)
        pairs, first, place = np.unique(mix(before) + self.tokens, return_index=True, return_inverse=True)
        count = np.bincount(place, self.training, len(pairs)).astype(np.int64)
        return pairs, before[first], self.tokens[first], count, place


def _asked(block: int, parts: int, keys: np.ndarray, *numbers: np.ndarray) -> pa.Table:
    """A block's sorted keys and their numbers, cut into the parts in which the whole corpus is summed up."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    start = np.flatnonzero(np.diff(part, prepend=-1))
    cuts = list(zip(start, [*start[1:], len(keys)]))
    return pa.table({"block": pa.array(np.full(len(start), block, np.int32)), "part": pa.array(part[start]),
                     "keys": pa.array([_packed(keys[i:j]) for i, j in cuts], pa.binary()),
                     "numbers": pa.array([_packed(np.stack([n[i:j] for n in numbers])) for i, j in cuts], pa.binary())})


def _summed(asked: DataFrame, answer: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Add up the numbers of each key over all blocks and answer each block in the order of its keys.

    ``answer`` gets the sums and which keys are met for the first time, and returns what is sent.
    """
    def run(table: pa.Table) -> pa.Table:
        keys = [_unpacked(k, np.uint64) for k in table.column("keys").to_pylist()]
        ends = np.cumsum([len(k) for k in keys])
        numbers = np.concatenate([_unpacked(n).reshape(-1, len(k)) for n, k in zip(table.column("numbers").to_pylist(), keys)], axis=1)
        distinct, at, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        first = np.zeros(len(place), np.int64)
        first[at] = 1
        sums = np.stack([np.bincount(place, n, len(distinct)).astype(np.int64)[place] for n in numbers])
        answers = np.split(answer(sums, first), ends[:-1], axis=1)
        return table.select(["block", "part"]).append_column("numbers", pa.array(map(_packed, answers), pa.binary()))

    return asked.groupBy("part").applyInArrow(run, _ANSWERED)


def _answers(replies: pa.Table, rows: int) -> np.ndarray:
    """What a block was answered, in the order of its keys."""
    parts = replies.sort_by("part").column("numbers").to_pylist()
    return np.concatenate([np.zeros((rows, 0), np.int64), *(_unpacked(p).reshape(rows, -1) for p in parts)], axis=1)


@dataclass
class Automaton:
    """States and arcs in order of their hashes, each with its log-probability; the last place stands for all others."""

    words: np.ndarray
    alone: np.ndarray  # log-probability of each word in the state that knows single words only
    failure: np.ndarray  # weight of each word's failure arc
    arcs: np.ndarray
    weights: np.ndarray

    @staticmethod
    def find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Places of ``keys`` in ``table``, its length where they are missing."""
        at = np.searchsorted(table, keys)
        return np.where(np.append(table, 0)[at] == keys, at, len(table)) if len(table) else np.zeros(len(keys), np.int64)

    def read(self, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        """What each word adds after the one before it. As a state is the last word read, all steps are looked up at once."""
        arc = self.find(self.arcs, mix(before) + words)
        failed = self.failure[self.find(self.words, before)] + self.alone[self.find(self.words, words)]
        return np.where(arc < len(self.arcs), self.weights[arc], failed)


def compile_automaton(words: np.ndarray, counts: np.ndarray, followed: np.ndarray, alone: np.ndarray,
                      a: np.ndarray, b: np.ndarray, n: np.ndarray) -> Automaton:
    """Build arcs and failure weights from counts.

    ``words`` are sorted, and ``alone`` has one more place, for unseen words. ``followed`` is the sum of the
    discounted counts of all arcs that leave a word's state, those that this block doesn't need included.
    """
    left = np.append(1 - followed / np.maximum(counts, 1), 1.0)
    keys = mix(a) + b
    order = np.argsort(keys)
    at_a, at_b = Automaton.find(words, a), Automaton.find(words, b)
    p = (n - DISCOUNT) / np.append(counts, 1)[at_a] + left[at_a] * 10 ** alone[at_b]
    return Automaton(words, alone, np.log10(left), keys[order], np.append(np.log10(p)[order], 0.0))


def score_texts(docs: DataFrame, training: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every whole text with a model of the rows where ``training`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one single-word model) and ``score``, both log10 probabilities. Words are
    what spaces, tabs and line ends separate, with A-Z lower-cased; each text has one more token, its
    end. A null or empty text has only that. Repeated rows are counted and scored each.

    A word never seen is one outcome, with the probability that absolute discounting leaves for it.
    """
    counts = docs.filter(training).select("text").mapInArrow(_word_counts, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))
    size = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v"),
                      F.count(F.when(F.col("c") == 1, 1)).alias("once"), F.count(F.when(F.col("c") == 2, 1)).alias("twice")).first()
    n, v = size["n"], size["v"]
    discount = min(max(size["once"] / max(size["once"] + 2 * size["twice"], 1), 0.1), 0.9)
    unseen = max(discount * v, 1) / max(n, 1)

    length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(length // block_bytes) + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    texts = docs.select(block.alias("block"), F.coalesce(training, F.lit(False)).alias("training"), "doc_id", "text").repartition(blocks, "block")

    def ask_pairs(table: pa.Table) -> pa.Table:
        pairs, _, _, count, _ = Block.of(table).pairs()
        return _asked(table.column("block")[0].as_py(), blocks, pairs, count)

    def ask_words(left: pa.Table, right: pa.Table) -> pa.Table:
        _, a, b, count, _ = Block.of(left).pairs()
        words, place = np.unique(np.append(b, END), return_inverse=True)
        count = np.bincount(place, np.append(count, 0), len(words)).astype(np.int64)
        c, first = np.divmod(_answers(right, 1)[0], 2)
        arc = (c > 0) & (first == 1)  # one of the blocks that hold an arc adds it to its word
        followed = np.bincount(np.searchsorted(words, a[arc]), 2 * c[arc] - 1, len(words)).astype(np.int64)
        return _asked(left.column("block")[0].as_py(), blocks, words, count, followed)

    # every step takes all columns of the texts, so that they are shuffled once for all
    by_block = texts.groupBy("block")
    pairs = _summed(by_block.applyInArrow(ask_pairs, _ASKED), lambda c, first: np.where(c >= LEAST, 2 * c + first, 0))
    words = _summed(by_block.cogroup(pairs.groupBy("block")).applyInArrow(ask_words, _ASKED), lambda sums, _: sums)
    model = pairs.withColumn("of", F.lit("pairs")).unionByName(words.withColumn("of", F.lit("words")))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return empty
        held = Block.of(left)
        _, a, b, _, place = held.pairs()
        words = np.unique(np.append(b, END))
        c, twice_followed = _answers(right.filter(pc.field("of") == "words"), 2)
        pair = _answers(right.filter(pc.field("of") == "pairs"), 1)[0] // 2
        known, arc = c > 0, pair > 0
        words, c, followed = words[known], c[known], twice_followed[known] / 2
        alone = np.log10(np.append(np.maximum(c - discount, 0.1) / max(n, 1), unseen))
        automaton = compile_automaton(words, c, followed, alone, a[arc], b[arc], pair[arc])
        count = np.append(c, 0)[automaton.find(words, b)]
        total = lambda x: pa.array(np.add.reduceat(x[place], held.bounds[:-1]))  # from distinct steps to whole texts
        return pa.table({
            "doc_id": left.column("doc_id"), "n_tokens": pa.array(np.diff(held.bounds)), "n_known": total((count > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(left.num_rows, n, np.int64)),
            "base_score": total(np.log10((count + 1) / (n + v + 1))), "score": total(automaton.read(a, b))})

    empty = pa.table({k: pa.array([], t) for k, t in [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                                                      ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]})
    return by_block.cogroup(model.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
