"""Near copies, licences, language model, classifiers, tokens and the pipeline on small tables with odd rows."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eddyline.llm.bpe import Recent, decode, encode
from eddyline.llm.language_model import _asked, _unpacked, score_texts
from eddyline.llm.licences import licence_scan
from eddyline.llm.near_dedup import components, near_copies
from eddyline.llm.quality import quality_scores
from eddyline.llm.toxicity import Reader, character_model, toxicity_scores
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, score string, n string, id string, label string"  # further columns with clashing names
ODD = [(901, None), (902, ""), (903, " \n\t"), (904, "one"), (905, "x" * 200_000), (906, "ünï 日本語 🎉 <|endoftext|> '퟿"), (907, "one")]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in rows], DOCS)


def sentence(rng, words=60):
    return " ".join(rng.choice("alder birch cedar elm fir hazel larch maple oak pine rowan willow yew".split()) + str(rng.randrange(40)) for _ in range(words))


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for base in range(12):
        words = sentence(rng, 120).split()
        for version in range(6):
            changed = list(words)
            for _ in range(version):
                changed[rng.randrange(120)] = "changed" + str(rng.randrange(10 ** 6))
            rows.append((len(rows), " ".join(changed)))
    rows += [(200, rows[0][1].upper()), (201, "few words here"), (202, "Few, words here"), (203, None), (204, ""), (204, "")]
    sets = {i: shingles(t.replace(",", "") if t else t) for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    first = {i: min(x for x in sets if sets[x] == s) for i, s in sets.items() if s}  # copies are linked to the first alone
    links = {i: 1 if first.get(i, i) != i else 0 for i in sets}
    for a in set(first.values()):
        links[a] = sum(x == a for x in first.values()) - 1 + sum(
            a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for b in set(first.values()))
    got = near_copies(table(spark, rows), block_texts=4).collect()
    assert len(got) == len(rows) and {r.doc_id: r.class_id for r in got} == label
    assert {r.doc_id: r.links for r in got} == links
    assert near_copies(table(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r.id: r.label for r in components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_licences_need_their_sentences_in_order(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining\n * a copy of this software. {}"
           "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND")
    include = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    rows = [(1, "Intro. " + mit.format(include)), (2, mit.format("")), (3, "licensed under the apache license version 2 0 and Licensed under CC BY 4.0."),
            *ODD]
    got = {r.doc_id: r.licences for r in licence_scan(table(spark, rows)).collect()}
    assert [x.licence for x in got[1]] == ["MIT"] and got[1][0].start == len("Intro. ")
    assert got[2] == [] and [x.licence for x in got[3]] == ["Apache-2.0", "CC-BY-4.0"]
    assert all(got[i] == [] for i, _ in ODD)


def test_every_licence_line_is_known(spark):
    lines = {"This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only", "All rights reserved.": "proprietary",
             "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Released under the MIT License.": "MIT",
             "Licensed under the Apache License, Version 2.0.": "Apache-2.0"}
    rows = [(i, f"Some text.\n{line}\nMore text.") for i, line in enumerate(lines)]
    rows.append((9, "Copyright the authors. All rights reserved.\nReleased under the MIT License."))
    got = {r.doc_id: [x.licence for x in r.licences] for r in licence_scan(table(spark, rows)).collect()}
    assert got == {i: [name] for i, name in enumerate(lines.values())} | {9: ["MIT"]}


def test_language_model_prefers_what_it_has_seen(spark):
    rng = random.Random(5)
    rows = [(i, "the cat sat on the mat " * rng.randrange(1, 5)) for i in range(100)] + ODD + [(950, "mat the on sat cat the"), (951, "the cat sat on the mat")]
    docs = table(spark, rows)
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 950, block_bytes=20_000).collect()}
    assert len(got) == len(rows)
    assert got[951].base_score == pytest.approx(got[950].base_score) and got[951].score > got[950].score + 2
    assert got[901].n_tokens == got[902].n_tokens == got[903].n_tokens == 1
    assert all(np.isfinite(r.score) and r.score < 0 for r in got.values())
    untrained = score_texts(docs, F.lit(False)).collect()
    assert len(untrained) == len(rows) and all(np.isfinite(r.score) for r in untrained)


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_language_model_equals_brute_force(spark, block_bytes):
    rng = random.Random(11)
    rows = [(i, " ".join(rng.choice("abcdefghij") * rng.choice([1, 1, 2]) for _ in range(rng.randrange(30)))) for i in range(80)] + [(80, "Zz a\tB  c"), (None, "a b"), (81, None)]
    train = [["</s>", *(t or "").lower().split(), "</s>"] for i, t in rows if i is not None and i % 5]
    one, two = Counter(w for t in train for w in t[1:]), Counter(p for t in train for p in zip(t, t[1:]))
    n, single = sum(one.values()), Counter(one.values())
    discount = min(max(single[1] / max(single[1] + 2 * single[2], 1), 0.1), 0.9)
    alone = lambda w: (max(one[w] - discount, 0.1) if w in one else max(discount * len(one), 1)) / n

    def p(a, b):
        arcs = {y: c - 0.5 for (x, y), c in two.items() if x == a and c >= 2}
        return arcs.get(b, 0) / max(one[a], 1) + (1 - sum(arcs.values()) / max(one[a], 1)) * alone(b)

    for r in score_texts(table(spark, rows), F.col("doc_id") % 5 != 0, block_bytes=block_bytes).collect():
        text = ["</s>", *(dict(rows)[r.doc_id] or "").lower().split(), "</s>"]
        assert (r.n_tokens, r.train_tokens) == (len(text) - 1, n)
        assert r.score == pytest.approx(sum(np.log10(p(a, b)) for a, b in zip(text, text[1:]))), r
        assert r.base_score == pytest.approx(sum(np.log10((one[w] + 1) / (n + len(one) + 1)) for w in text[1:]))


def test_few_bytes_are_sent_for_each_word_pair():
    pairs = np.unique(np.random.default_rng(3).integers(0, 1 << 64, 1_000_000, np.uint64))
    asked = _asked(0, 8, pairs, np.ones(len(pairs), np.int64))
    keys, numbers = (asked.column(c).to_pylist() for c in ("keys", "numbers"))
    assert len(keys) == 8 and (np.concatenate([_unpacked(k, np.uint64) for k in keys]) == pairs).all()
    assert sum(len(pa.compress(x, "lz4", asbytes=True)) for x in keys + numbers) < 7 * len(pairs)


def test_disguised_words_score_as_toxic_on_held_out_rows(spark):
    # "blorgwit" is a made-up insult; the disguises are made up for the test
    rng = random.Random(6)
    disguises = ["blorgwit", "bl0rgw1t", "b.l.o.r.g.w.i.t", "blooorgwit", "BLORGWIT"]
    rows = [(i, sentence(rng, 30) + (f" you {disguises[i % 5]} now" if i % 4 == 0 else " you friend now")) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None), (None, 1)], "doc_id long, toxic int")
    docs = table(spark, rows + ODD)
    got = {r.doc_id: r.score for r in toxicity_scores(docs, docs, labels).collect()}
    assert len(got) == len(rows) + len(ODD)
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(400, 600))
    assert all(0 <= got[i] < 0.3 for i, _ in ODD)
    assert toxicity_scores(docs, docs, labels.limit(0)).filter("score >= 0.3").count() == 0


def test_words_disguised_at_their_end_are_restored(spark):
    # the disguised insults are made up for the test
    docs = table(spark, [(i, "you idiot, what an ass and a idiot you are, not a bit of it was as it is") for i in range(50)])
    reader = Reader(character_model(docs))
    for token, word in [("idi07", "idiot"), ("idio7", "idiot"), ("1d10t", "idiot"), ("a55", "ass"), ("a$$", "ass"), ("idiot!", "idiot"), ("idi0t!", "idiot")]:
        assert word in reader.words(token), token
    assert reader.words("idiot.") == ["idiot"] and reader.words("2024") == []


def test_quality_is_learned_on_held_out_rows(spark):
    rng = random.Random(7)
    junk = lambda: "".join(rng.choice("#$%&*<>={}[]0123456789 ") for _ in range(600))
    rows = [(i, sentence(rng, 80) if i % 2 else junk()) for i in range(500)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    docs = table(spark, rows + ODD)
    got = {r.doc_id: r.score for r in quality_scores(docs, docs, labels).collect()}
    assert len(got) == len(rows) + len(ODD) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == bool(i % 2) for i in range(300, 500)]) > 0.95


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(8)
    letters = "aaabcdeeehilnoorsttu  \n\t'sßéя日🎉01.,!"
    rows = ODD + [(i, "".join(rng.choice(letters) for _ in range(rng.randrange(400)))) for i in range(300)]
    got = {r.doc_id: r for r in decode(encode(table(spark, rows), path), path).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].text == library.decode(ids, skip_special_tokens=False)


def test_frequent_words_stay_remembered():
    made = []
    words = Recent(lambda word: made.append(word) or [len(word)], size=3)
    for i in range(20):
        assert words["often"] == [5] and words[f"rare{i}"] == [len(f"rare{i}")]
    assert made.count("often") == 1


def test_pipeline_keeps_one_clean_text(spark, tmp_path):
    # the insult "blorgwit" and its labels are made up for the test
    rng = random.Random(9)
    item = sentence(rng, 30)
    rows = [(i, sentence(rng, 40) + (" blorgwit" if i % 4 == 0 else "")) for i in range(400)]
    clean = sentence(rng, 100)
    rows += [(500, clean), (501, clean.upper()), (502, clean + " more"), (503, "see " + item), (504, None), (505, sentence(rng, 40) + " bl0rgw1t")]
    twice, nameless = sentence(rng, 50), sentence(rng, 50)  # of rows with one id or none, each is judged by its own text
    rows += [(600, twice), (600, sentence(rng, 40) + " blorgwit"), (None, nameless), (None, nameless), (None, "see " + item), (None, sentence(rng, 40) + " blorgwit")]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [r.doc_id for r in out].count(600) == [r.doc_id for r in out].count(None) == 1
    kept = {r.doc_id for r in out if r.doc_id is not None}
    assert len(kept & {500, 501, 502}) == 1 and not kept & {503, 505} and 504 in kept
    assert {i for i in kept if i < 400} == {i for i in range(400) if i % 4}
