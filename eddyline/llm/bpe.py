"""Byte-level BPE encoding and decoding with a tokenization automaton.

The automaton has a state for each token, the one just read, and an arc for each token
that may follow it in a correct encoding. It starts with all arcs between bytes. Every
merge adds a gadget: the new token's state copies the arcs of the merge's right part, the arcs into
it copy those into the left part, and the arc from the left part to the right part goes. The
copies are kept as references, so the table is as small as the list of merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space between white space, or at the end after white space; these belong to longer gaps.
_WIDE_GAP = re.compile(r"\s \s|\s \Z")
_CACHED_WORDS = 80_000
_CACHED_LENGTH = 64  # characters; longer words hardly come again
_CACHED_PAIRS = 80_000
_ROWS = 256


def _byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Automaton:
    """A compiled vocabulary."""

    labels: list[bytes]  # the bytes of each token
    left: list[int]  # the parts each token was merged from
    right: list[int]
    born: list[int]  # the merge that made it, -1 for a byte
    cut: dict[tuple[int, int], int]  # arcs that a merge removed, and that merge
    special: dict[str, int]
    reach: dict[bytes, int] = field(default_factory=dict)  # the longest arc along each beginning of an arc, -1 for none
    shorter: list[int] = field(default_factory=list)  # the next shorter arc along the same bytes
    pairs: dict[int, bool] = field(default_factory=dict)

    def joins(self, a: int, b: int) -> bool:
        """Whether token ``b`` may follow ``a`` in a correct encoding, remembered for pairs met lately."""
        pair = a * len(self.labels) + b
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= _CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[pair] = self.follows(a, b, len(self.labels))
        return known

    def follows(self, a: int, b: int, merges: int) -> bool:
        """Whether token ``b`` may follow ``a`` once the first ``merges`` merges are in."""
        while True:
            if self.cut.get((a, b), merges) < merges:
                return False
            born_a, born_b = self.born[a], self.born[b]
            merges = max(born_a, born_b)
            if merges < 0:
                return True
            if born_a == merges:
                a = self.right[a]
            if born_b == merges:
                b = self.left[b]

    def longest_arc(self, word: bytes, start: int) -> int:
        """The longest arc along ``word`` from ``start``; most are about four bytes long, so the search begins there."""
        reach, end = self.reach, start + 4
        found = reach.get(word[start:end])
        if found is None:
            while found is None and end > start:
                end -= 1
                found = reach.get(word[start:end])
            return -1 if found is None else found
        while end < len(word):
            end += 1
            further = reach.get(word[start:end])
            if further is None:
                break
            found = further
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """Follow the longest arcs whose states may follow each other.

        A path without a broken arc is the encoding of what it has read, so a position where it
        cannot go on lies on no other path either and is passed over from then on.
        """
        size, labels, shorter = len(word), self.labels, self.shorter
        ids: list[int] = []
        closed: set[int] = set()
        i, token = 0, self.longest_arc(word, 0)
        while i < size:
            while token >= 0 and (i + len(labels[token]) in closed or ids and not self.joins(ids[-1], token)):
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                i += len(labels[token])
                token = self.longest_arc(word, i)
            else:
                closed.add(i)
                last = ids.pop()
                i -= len(labels[last])
                token = shorter[last]
        return ids


class Recent(dict):
    """What ``make`` returns for each key, remembered for keys met lately.

    When it is full, keys that were not asked for since it was last full are forgotten, so frequent ones stay.
    """

    def __init__(self, make: Callable[[str], list[int]], size: int = _CACHED_WORDS):
        super().__init__()
        self.make, self.size = make, size
        self.before: dict[str, list[int]] = {}

    def __missing__(self, key: str) -> list[int]:
        known = self.before.get(key)
        if known is None:
            known = self.make(key)
        if len(key) <= _CACHED_LENGTH:
            if len(self) >= self.size:
                self.before = self.copy()
                self.clear()
            self[key] = known
        return known


class Encoder:
    """An automaton together with the words that it has read lately."""

    def __init__(self, automaton: Automaton):
        names = "|".join(map(regex.escape, sorted(automaton.special, key=len, reverse=True)))
        self.special = automaton.special
        self.names = regex.compile(f"({names})") if names else None
        self.split = regex.compile(SPLIT)
        self.words = Recent(lambda word: automaton.encode_word(word.encode()))
        self.spaced = Recent(lambda piece: self._encode_piece(" " + piece))  # what follows a lone space, up to the next

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.names.split(text) if self.names else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif _WIDE_GAP.search(part):
                ids += self._encode_piece(part)
            else:  # a word always starts at a lone space, so what lies between spaces can be looked up whole
                first, *rest = part.split(" ")
                ids += self._encode_piece(first)
                ids += chain.from_iterable(map(self.spaced.__getitem__, rest))
        return ids

    def _encode_piece(self, piece: str) -> list[int]:
        return [i for word in self.split.findall(piece) for i in self.words[word]]


def compile_vocabulary(path: str) -> Automaton:
    """Build the automaton of a byte-level BPE vocabulary in the tokenizers JSON format."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    pre, model = spec["pre_tokenizer"], spec["model"]
    if spec["normalizer"] or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or model["type"] != "BPE":
        raise ValueError("only plain byte-level BPE vocabularies without a prefix space are supported")
    letters = _byte_letters()
    vocab = model["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    size = max([*vocab.values(), *special.values()]) + 1
    a = Automaton([b""] * size, [-1] * size, [-1] * size, [-1] * size, {}, special, shorter=[-1] * size)
    arcs: dict[bytes, int] = {}
    for token, i in vocab.items():
        if token not in special:
            a.labels[i] = bytes(letters[c] for c in token)
            if len(token) == 1:
                arcs[a.labels[i]] = i
    for n, pair in enumerate(model["merges"]):
        u, v = (vocab[x] for x in (pair.split(" ") if isinstance(pair, str) else pair))
        w = vocab["".join(pair.split(" ") if isinstance(pair, str) else pair)]
        if a.born[w] >= 0:
            raise ValueError(f"two merges make the token {a.labels[w]!r}")
        if a.follows(u, v, n):
            arcs[a.labels[w]] = w
        a.left[w], a.right[w], a.born[w] = u, v, n
        a.cut.setdefault((u, v), n)
        if u == v:  # three in a row merge from the left
            a.cut.setdefault((u, w), n)
    for text, i in special.items():
        a.labels[i] = text.encode()
    for start in sorted({label[:n] for label in arcs for n in range(1, len(label) + 1)}, key=len):
        before = a.reach.get(start[:-1], -1)
        token = a.reach[start] = arcs.get(start, before)
        if start in arcs:
            a.shorter[token] = before
    return a


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of each whole text; null counts as empty.

    ``vocabulary`` is the path of a byte-level BPE file on the machine that calls this. The
    names of special tokens inside a text become those tokens, as the tokenizers library
    does. Repeated rows are encoded each; an empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(compile_vocabulary(vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Automaton(**shared.value | {"pairs": {}}))  # what a task remembers goes with it
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                rows = [np.array(encoder.encode(t or ""), np.int32) for t in part.column(1).to_pylist()]
                offsets = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rows), pa.int32()))],
                    ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text``, the bytes that the arcs in ``ids`` emit; bytes that are not UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(compile_vocabulary(vocabulary).labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emit = shared.value.__getitem__
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                ids = part.column(1)
                values, offsets = ids.values.to_numpy(), ids.offsets.to_pylist()  # of the whole batch
                texts = [b"".join(map(emit, values[i:j].tolist())).decode("utf-8", "replace") for i, j in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
