"""Embedding whitening, spelling variants and personal data on small tables with odd rows."""

import random
import re

import numpy as np
import pytest

from eddyline.llm.personal_data import KINDS, personal_data
from eddyline.llm.spelling import one_apart, spelling_variants, word_occurrences
from eddyline.llm.whitening import bidiagonalise, whitened

VECTORS = "vec_id long, embedding array<float>, n long, component int, x string"  # further columns with clashing names
DOCS = "doc_id long, text string, n string, word string, spans string, row string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0, 0, "x") for i, v in rows], VECTORS)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in texts], DOCS)


def test_whitening_equals_the_covariance_eigenvectors(spark):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1.5, 1]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900 + i, data[0].tolist()) for i in range(200)]
    odd = [(801, None), (802, []), (803, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (804, [float("nan")] * 6), (805, [float("inf")] + [0.0] * 5)]
    got = whitened(vectors(spark, rows + odd), components=4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * np.array([v for _, v in rows], float)).astype(int)
    distinct = np.unique(x, axis=0)
    mean, n = distinct.mean(axis=0), len(distinct)
    values, axes = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / n)
    want = ((x - mean) @ axes[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    assert sorted(set(got.vec_id)) == [i for i, _ in rows] and set(got.n) == {n}
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(-1, 4)), np.abs(want), atol=1e-9)
    assert got.deviation.tolist()[::4] == ((n * x - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(got.explained[:4], values[::-1][:4] / values.sum()) and got.identity_error.max() < 1e-12


@pytest.mark.parametrize("rows, kept", [([], 0), ([(1, None)], 0), ([(1, [1.0, 2.0])] * 3, 0), ([(None, [1.0, 2.0]), (None, [3.0, 2.0])], 2)])
def test_directions_without_variance_are_no_components(spark, rows, kept):
    assert whitened(vectors(spark, rows)).count() == kept


@pytest.mark.parametrize("spectrum", [[3, 3, 3, 1, 1], [5, 4, 0, 0, 0], [0, 0, 0, 0, 0], [1e6, 1, 1, 1e-3, 0]])
def test_bidiagonalisation_finds_equal_and_missing_singular_values(spectrum):
    rng = np.random.default_rng(2)
    left, right = np.linalg.qr(rng.normal(size=(40, 5)))[0], np.linalg.qr(rng.normal(size=(5, 5)))[0]
    a = left * spectrum @ right
    values, vectors = bidiagonalise(lambda q: (a.T @ (a @ q), (a @ q) @ (a @ q)), 5)
    assert np.allclose(values, sorted(spectrum, reverse=True), atol=1e-6 * max(spectrum) + 1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(5), atol=1e-9)


def apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_letter_index_finds_all_pairs_one_apart():
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(1, 7))) for _ in range(300)}) + ["x" * 700, "x" * 701]
    got = {frozenset((words[i], words[j])) for a, b in one_apart(words) for i, j in zip(a, b)}
    assert got == {frozenset((a, b)) for a in words for b in words if apart(a, b)}


@pytest.mark.parametrize("block", [8192, 7])
def test_spelling_variants_equal_brute_force(spark, block):
    rng = random.Random(4)
    counts = {"moonlight": 300, "moonlihht": 40, "moonlihhtt": 6}  # the last is a variant of a variant
    for base in ("lantern", "lanterns", "harbour", "éclairé"):
        for _ in range(12):
            i = rng.randrange(len(base))
            for word in (base, base[:i] + rng.choice("aeé") + base[i + 1:], base[:i] + base[i + 1:], base[:i] + "t" + base[i:]):
                counts[word] = counts.get(word, 0) + rng.choice([1, 6, 40, 300])
    texts = [(1, " ".join(w.upper() if w.isascii() else w for w, n in counts.items() for _ in range(n))), (2, None), (3, ""), (None, "1234 !? ab")]
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in words if apart(w, x)] for w in words}
    best = {w: min(x, key=lambda v: (-words[v], v)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if words[x] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = spelling_variants(word_occurrences(documents(spark, texts)), block).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(
        repr((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w)))) for w, n in words.items())
    assert root("moonlihhtt") == "moonlight"
    assert spelling_variants(word_occurrences(documents(spark, []))).count() == 0


# The plain patterns that the formats stand for, and what makes a match valid.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", "card": r"[0-9]([ -]?[0-9])+",
         "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_known_formats_equal_plain_patterns(spark):
    # addresses and numbers are random strings made up for the test
    rng = random.Random(5)
    pieces = ["a@b.c", "_d@e.f", "@", ".", "1.2.3.4", "300.1.2.3", ".5.6", "00255.1.1.1", "4000 0000 0000 0002", "4000-0000-0000-0002", "7", " ", "  ", "-",
              "+1 (555) 010-9999", "+", "(", "é🎉", "x" * 30, "+49 1234567 ", "12 34 56 78 90 12 34 52"]
    texts = [(i, "".join(rng.choice(pieces) for _ in range(rng.randrange(25)))) for i in range(1500)]
    texts += [(2001, None), (2002, ""), (2003, "9" * 60_000 + "a@" + "b." * 40_000 + "c"), (2004, "x@y " * 5000 + "1.1.1.1"), (7, "me@here.example"), (None, "me@here.example")]
    got = personal_data(documents(spark, texts)).collect()
    want = [(i, [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(PLAIN[k], t or "") if valid(k, m[0])]) for i, t in texts]
    assert sorted(repr((r.doc_id, [(s.kind, s.start, s.end) for s in r.spans if s.by_format])) for r in got) == sorted(map(repr, want))
    assert personal_data(documents(spark, [])).count() == 0


def test_words_around_known_numbers_give_unknown_ones_away(spark):
    # conversations and phone numbers are made up for the test
    texts = [(i, f"Please call me at +1 555 010 {1000 + i} tonight.") for i in range(8)]
    texts += [(20, "Please call me at 555 010 7777 tonight."), (21, "The order number 555 010 8888 has left."), (22, "My desk: 555 010 7777")]
    texts += [(30 + i, f"Reach us under +1 555 020 {1000 + i} or so.") for i in range(2)] + [(33, "Reach us under 555 010 7777 or so."), (34, "Reach us under 0170 555 3333 or so.")]
    text = dict(texts)
    got = {r.doc_id: [text[r.doc_id][s.start: s.end] for s in r.spans if not s.by_format] for r in personal_data(documents(spark, texts)).collect()}
    assert got[20] == got[22] == got[33] == ["555 010 7777"]  # by its own pattern, and as a known value elsewhere
    assert got[34] == ["0170 555 3333"]  # its pattern is trusted since the value above became known
    assert got[21] == [] and all(got[i] == [] for i in range(8))
