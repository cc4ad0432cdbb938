"""Sketches of shingle sets on texts made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eddyline.llm.near_dedup import _sketches, sketches_allow


@pytest.mark.parametrize("words", [6, 40, 300, 3000])
def test_sketches_never_rule_out_a_link(spark, words):
    rng = np.random.default_rng(words)
    pairs, texts = [], []
    for i in range(60):
        base = [f"w{n}" for n in rng.integers(0, 1 << 30, words)]
        other = list(base)
        for at in rng.integers(0, words, int(rng.integers(0, max(2, words // 12)))):
            other[at] = "changed" + str(rng.integers(0, 1 << 30))
        a, b = ({tuple(t[k:k + 5]) for k in range(words - 4)} for t in (base, other))
        pairs.append((2 * i, 2 * i + 1, len(a & b) / len(a | b)))
        texts += [" ".join(base), " ".join(other)]
    (sketches,) = _sketches(iter([pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["id", "text"])]))
    rows = sketches.to_pylist()
    df = spark.createDataFrame([(j, rows[x]["sketch"], rows[y]["sketch"], rows[x]["runs"] + rows[y]["runs"]) for x, y, j in pairs],
                               "similarity double, a array<long>, b array<long>, runs long")
    got = df.select("similarity", sketches_allow(F.col("a"), F.col("b"), F.col("runs")).alias("allowed")).collect()
    assert all(r.allowed for r in got if r.similarity >= 0.8)
    assert not any(r.allowed for r in got if r.similarity < 0.7)
