"""Toxicity scores over text restored from its disguises.

Words written as ``1d10t``, ``i.d.i.o.t`` or ``idiooot`` are taken as the noisy output of a
channel. The letters each character may stand for form a lattice, and a Viterbi search under a
character language model finds the likeliest spelling. The restored words are then scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.llm.labelled import training_texts

#: Letters that digits and signs stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}
SPACERS = " .,-_*~'"
SAMPLE_ROWS = 20_000
#: A word starts from this many imagined documents of average toxicity, plus a twentieth of
#: the toxic ones, so a word in few documents proves little.
PRIOR_ROWS = 20

_SIZE = 28  # boundary, a to z, any other letter
_CLASSES = np.zeros(256, np.int32)
_CLASSES[97:123] = _CLASSES[65:91] = np.arange(1, 27)
_CLASSES[128:] = 27
_ODD = re.compile(r"[0-9@$!|+.,\-_*~'][a-z]|([a-z])\1\1")
_LOOKALIKE = re.compile(rf"[{re.escape(''.join(LOOKALIKES))}]")
_DOUBLED = re.compile(rf"([{re.escape(''.join(LOOKALIKES))}])\1")
_SPACED = re.compile(r"(?<!\S)(?:\S[ .\-_*]){3,}\S(?!\S)")
_WORD = re.compile(r"[^\W\d_]+")
_PUNCTUATION = ".,;:?\"'()[]{}#%&*"
_CACHED_WORDS = 60_000


def _trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_SIZE ** 3, np.int64)
    for batch in batches:
        for text in batch.column(0).cast(pa.binary()):
            raw = text.as_py() or b""
            for at in range(0, len(raw), 1 << 20):
                c = np.pad(_CLASSES[np.frombuffer(raw[max(0, at - 2): at + (1 << 20)], np.uint8)], (0 if at else 2, 1))
                total += np.bincount((c[:-2] * _SIZE + c[1:-1]) * _SIZE + c[2:], minlength=_SIZE ** 3)
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total[cells])], ["cell", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a letter after two others, counted over every text in ``docs``.

    What reaches the driver is one count for each of 28 ** 3 letter triples at most.
    """
    rows = docs.select("text").mapInArrow(_trigram_counts, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    n = np.zeros(_SIZE ** 3)
    for r in rows:
        n[r["cell"]] = r["n"]
    n = n.reshape(_SIZE, _SIZE, _SIZE)
    single = (n.sum((0, 1)) + 1) / (n.sum() + _SIZE)
    double = (n.sum(0) + 5 * single) / (n.sum((0, 2))[:, None] + 5)
    return np.log((n + 5 * double) / (n.sum(2, keepdims=True) + 5))


def _letter(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else 27 if c.isalpha() else 0


def _lattice(word: str, doubled: bool = False) -> list[list[tuple[str, float]]]:
    """For each character or run of one character, what it may stand for and the cost of that.

    Two or more look-alikes in a row stand for one letter or two, with ``doubled`` for two only.
    """
    steps = []
    for run in re.finditer(r"(.)\1*", word, re.S):
        c, n = run[1], len(run[0])
        if c in SPACERS:
            steps.append([("", 1.0), (" ", 0.5)])
        elif c in LOOKALIKES:
            steps.append([(x * k, 1.0) for x in LOOKALIKES[c] for k in range(min(n, 2) if doubled else 1, min(n, 2) + 1)] + [(" ", 4.0)])
        elif n > 2:
            steps.append([(c, 1.0), (c + c, 1.0)])
        else:
            steps.append([(c * n, 0.0)])
    return steps


def restore(word: str, model: list[list[list[float]]], doubled: bool = False) -> str:
    """The likeliest plain spelling of a lower-case word, spaces between words included."""
    best = {(0, 0): (0.0, None)}  # last two letters to the cost and the path that led there
    for options in _lattice(word, doubled):
        reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (cost, path) in best.items():
            for letters, price in options:
                x, y, total = a, b, cost + price
                for c in letters:
                    z = _letter(c)
                    total -= model[x][y][z]
                    x, y = y, z
                if (x, y) not in reached or total < reached[x, y][0]:
                    reached[x, y] = (total, (path, letters) if letters else path)
        best = reached
    _, path = min(((cost - model[a][b][0], path) for (a, b), (cost, path) in best.items()), key=lambda x: x[0])
    parts = []
    while path:
        path, letters = path
        parts.append(letters)
    return "".join(parts[::-1])


class Reader:
    """Restored words of texts, with the words seen lately kept at hand."""

    def __init__(self, model: np.ndarray):
        self.model, self.known = model.tolist(), {}

    def words(self, token: str) -> list[str]:
        """The words a token may stand for.

        Signs and digits at its end are read both as letters and as no part of the word.
        """
        token = token.strip(_PUNCTUATION)
        alike = _LOOKALIKE.search(token) and _WORD.search(token)
        if not alike and not _ODD.search(token):
            return _WORD.findall(token)
        readings = [restore(token, self.model)]
        if _DOUBLED.search(token):
            readings.append(restore(token, self.model, doubled=True))
        found = [w for r in readings for w in _WORD.findall(r)]
        core = token.rstrip(_PUNCTUATION + "".join(LOOKALIKES))
        return list(dict.fromkeys(found + (self.words(core) if core != token else [])))

    def features(self, token: str) -> list[str]:
        """Each restored word and its first four, five and six letters."""
        return [f for w in self.words(token) for f in (w, *(w[:k] + "-" for k in (4, 5, 6) if len(w) > k))]

    def tokens(self, text: str) -> set[str]:
        text = text.lower()
        return {*text.split(), *(m.replace(" ", ".") for m in _SPACED.findall(text))}

    def lookup(self, token: str, value):
        """``value`` of the token's features, remembered."""
        got = self.known.get(token)
        if got is None:
            if len(self.known) >= _CACHED_WORDS:
                self.known.clear()
            got = self.known[token] = value(self.features(token))
        return got


def toxicity_scores(docs: DataFrame, examples: DataFrame, labels: DataFrame, label: str = "toxic",
                    sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``score`` and ``evidence`` for every whole text of ``docs``.

    ``score``, from 0 to 1, is the share of toxic documents among those with the text's most telling
    restored word or word beginning (``evidence``). A text without one scores 0.05 at most. Null counts as empty. The shares are learned from at most
    ``sample_rows`` rows of ``examples`` that ``labels`` marks, the character model from all of ``docs``.
    """
    characters = character_model(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(characters)
        for batch in batches:
            n, toxic = Counter(), Counter()
            for text, mark in zip(batch.column(0), batch.column(1).to_pylist()):
                found = {""}.union(*(reader.lookup(t, list) for t in reader.tokens(text.as_py())))
                n.update(found)
                if mark:
                    toxic.update(found)
            yield pa.RecordBatch.from_arrays([pa.array(list(n)), pa.array(list(n.values()), pa.int64()),
                                              pa.array([toxic[f] for f in n], pa.int64())], ["feature", "n", "toxic"])

    sample = training_texts(examples, labels, label, sample_rows)
    counts = (sample.mapInArrow(count, "feature string, n long, toxic long")
              .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")))
    total = counts.filter("feature = ''").first()
    average = (total["toxic"] + 1) / (total["n"] + 10) if total else 0.1
    prior = PRIOR_ROWS + (total["toxic"] if total else 0) / 20
    share = (F.col("toxic") + prior * average) / (F.col("n") + prior)
    telling = (counts.filter("feature <> ''").select("feature", share.alias("share")).filter(F.col("share") > 2 * average)
               .collect())  # each is in several toxic texts of the sample, so there are few
    weights = {r["feature"]: r["share"] for r in telling}
    least = min(average, 0.05)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(characters)
        strongest = lambda features: max(((weights[f], f) for f in features if f in weights), default=(least, None))
        for batch in batches:
            found = [max((reader.lookup(t, strongest) for t in reader.tokens(text.as_py() or "")), key=lambda x: x[0], default=(least, None))
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array([f for _, f in found], pa.string())],
                ["doc_id", "score", "evidence"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, evidence string")
