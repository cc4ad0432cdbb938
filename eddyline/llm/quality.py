"""Quality scores from a byte-level convolutional network in numpy.

A text is cut into overlapping chunks that cover all of it. Learned filters slide over each
chunk's bytes and keep their strongest response; the mean over the chunks is combined into
one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.llm.labelled import training_texts

CHUNK = 512  # bytes; the next chunk starts OVERLAP bytes before this one ends
WIDTH, STEP, OVERLAP = 16, 4, 16  # bytes a filter sees, and how far it moves
CODE, FILTERS = 6, 24  # numbers that describe a byte, and filters
SAMPLE_ROWS = 6000
SAMPLE_CHUNKS = 6  # chunks of a training text, spread evenly over it
EPOCHS = 12


def chunks(text: bytes) -> np.ndarray:
    """The text as rows of CHUNK bytes, the last one padded with zeros; at least one row."""
    move = CHUNK - OVERLAP
    n = max(1, -(-(len(text) - OVERLAP) // move))
    padded = np.zeros(n * move + OVERLAP, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::move]


@dataclass
class Network:
    codes: np.ndarray  # 256 x CODE
    filters: np.ndarray  # WIDTH * CODE x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def windows(self, rows: np.ndarray) -> np.ndarray:
        coded = self.codes[rows]  # chunk, byte, code
        view = np.lib.stride_tricks.sliding_window_view(coded, WIDTH, axis=1)[:, ::STEP]
        return view.transpose(0, 1, 3, 2).reshape(len(rows), -1, WIDTH * CODE)

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each chunk."""
        return np.maximum((self.windows(rows) @ self.filters).max(axis=1) + self.bias, 0)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.weights + self.offset)))


def fit(texts: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 3) -> Network:
    """Train on the chunks of labelled texts with Adam; without texts every score is one half."""
    rng = np.random.default_rng(seed)
    f4 = np.float32
    net = Network(rng.normal(0, 0.5, (256, CODE)).astype(f4), rng.normal(0, 0.1, (WIDTH * CODE, FILTERS)).astype(f4),
                  np.zeros(FILTERS, f4), np.zeros(FILTERS, f4), np.zeros(1, f4))
    net.weights[:] = rng.normal(0, 0.1, FILTERS)
    if not len(texts):
        net.weights[:] = 0
        return net
    names = ["codes", "filters", "bias", "weights", "offset"]
    moment = {k: np.zeros_like(getattr(net, k)) for k in names}
    square = {k: np.zeros_like(getattr(net, k)) for k in names}
    step = 0
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32)):
            rows = np.concatenate([texts[i] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(texts[i]) for i in batch])
            share = (1 / np.bincount(owner))[owner].astype(f4)
            win = net.windows(rows)
            response = win @ net.filters
            top = response.argmax(axis=1)  # chunk, filter
            raw = np.take_along_axis(response, top[:, None], 1)[:, 0] + net.bias
            pooled = np.maximum(raw, 0)
            features = np.zeros((len(batch), FILTERS), f4)
            np.add.at(features, owner, pooled * share[:, None])
            error = ((net.score(features) - labels[batch]) / len(batch)).astype(f4)
            up = (error[owner] * share)[:, None] * net.weights * (raw > 0)  # chunk, filter
            best = win[np.arange(len(rows))[:, None], top]  # chunk, filter, window
            back = (up[:, :, None] * net.filters.T[None]).reshape(-1, CODE)
            codes = np.zeros_like(net.codes)
            at = (top * STEP)[:, :, None] + np.arange(WIDTH)
            np.add.at(codes, rows[np.arange(len(rows))[:, None, None], at].ravel(), back)
            grads = {"codes": codes, "filters": np.einsum("cfw,cf->wf", best, up), "bias": up.sum(0),
                     "weights": features.T @ error, "offset": np.array([error.sum()], f4)}
            step += 1
            for k, g in grads.items():
                moment[k] += 0.1 * (g - moment[k])
                square[k] += 0.001 * (g * g - square[k])
                rate = 0.01 * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                getattr(net, k)[...] -= rate * moment[k] / (np.sqrt(square[k]) + 1e-8)
    return net


def _sampled_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [chunks(t) for t in batch.column(0).cast(pa.binary()).to_pylist()]
        rows = [r[np.unique(np.linspace(0, len(r) - 1, SAMPLE_CHUNKS).astype(int))].tobytes() for r in rows]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["rows", "label"])


def quality_scores(docs: DataFrame, examples: DataFrame, labels: DataFrame, label: str = "quality",
                   sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id`` and ``score``, the probability from 0 to 1 that a whole text has label 1.

    The network learns from at most ``sample_rows`` rows of ``examples`` (``doc_id``,
    ``text``) that ``labels`` marks, and from SAMPLE_CHUNKS chunks of each; scoring reads every
    byte of every text. Null counts as empty; an empty text is scored like any other.
    """
    sample = (training_texts(examples, labels, label, sample_rows)
              .mapInArrow(_sampled_chunks, "rows binary, label int").collect())
    sample.sort(key=lambda r: bytes(r["rows"]))  # the same network whatever order rows arrive in
    net = fit([np.frombuffer(r["rows"], np.uint8).reshape(-1, CHUNK) for r in sample],
              np.array([r["label"] for r in sample], np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column(1):
                rows = chunks((text.as_py() or "").encode())
                total = np.zeros(FILTERS)
                for at in range(0, len(rows), 64):
                    total += net.pooled(rows[at: at + 64]).sum(axis=0)
                scores.append(float(net.score(total / len(rows))[0]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
