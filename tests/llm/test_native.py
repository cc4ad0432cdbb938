"""Sharding, exact copies, benchmark overlap and preference pairs on small tables with odd rows."""

import hashlib
import re
import zlib

import pytest
from pyspark.sql import functions as F

from eddyline.llm.contamination import contamination
from eddyline.llm.exact_dedup import copies
from eddyline.llm.preferences import conversations, preference_pairs
from eddyline.llm.sharding import jump_shard, shard_documents

DOCS = "doc_id long, text string, size string, shard string, w string, id string"  # further columns with clashing names
LONG = "Ein langer Satz ohne Ende " * 4000
ODD = [(1, "Same text."), (2, "same TEXT."), (3, None), (4, ""), (5, LONG), (6, LONG.upper()), (7, "straße"), (8, "STRAßE"),
       (9, "É"), (10, "é"), (10, "é"), (None, "no id"), (None, "no id")]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in rows], DOCS)


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("shards", [1, 2, 16, 60])
def test_one_more_shard_only_takes_rows(spark, shards):
    ids = spark.range(3000).select(jump_shard(F.col("id"), shards).alias("a"), jump_shard(F.col("id"), shards + 1).alias("b"))
    rows = ids.collect()
    assert all(r.b == r.a or r.b == shards for r in rows)
    counts = [sum(r.b == s for r in rows) for s in range(shards + 1)]
    assert min(counts) > 0.4 * 3000 / (shards + 1) and max(counts) < 2 * 3000 / (shards + 1)


def test_slots_are_gapless_and_rows_complete(spark):
    got = shard_documents(table(spark, ODD), 3).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in got) == sorted(
        (i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in ODD)
    for s in range(3):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    assert shard_documents(table(spark, []), 3).count() == 0


@pytest.mark.parametrize("identifier", [F.xxhash64, lambda c: F.length(c).cast("long")], ids=["hash", "colliding"])
def test_copies_equal_brute_force(spark, identifier):
    rows = ODD + [(20 + i, f"{w} text.") for i, w in enumerate(["some", "game", "same", "tame"])]  # equal lengths collide
    groups = {}
    for i, t in rows:
        groups.setdefault(folded(t), []).append(i)
    want = []
    for i, t in rows:
        group = groups[folded(t)]
        keep = max((x for x in group if x is not None), default=None)
        want.append((i, keep, len(group), i == keep, hashlib.sha256(folded(t).encode()).hexdigest()))
    assert sorted(map(repr, map(tuple, copies(table(spark, rows), identifier).collect()))) == sorted(map(repr, want))
    assert copies(table(spark, [])).count() == 0


def brute_force_overlap(text, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words, hit, found = word.findall(folded(text)), set(), set()
    for name, item in items:
        w = word.findall(folded(item))
        n = min(13, len(w))
        for at in range(len(w) - n + 1) if w else ():
            for i in range(len(words) - n + 1):
                if words[i: i + n] == w[at: at + n]:
                    hit.update(range(i, i + n))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_benchmark_overlap_equals_brute_force(spark):
    w = [f"word{i}" for i in range(60)]
    items = [(1, " ".join(w[:20])), (2, " ".join(w[10:40])), (3, "a short one"), (4, "a a a"), (5, ""), (6, None), (10, " ".join(w[:20])),
             (11, " ".join(["la"] * 30))]
    docs = [(1, " ".join(w[:13])), (2, " ".join(w[:12])), (3, "x, " + ", ".join(w[5:35]).upper() + " y"), (4, "It is A short... one!"),
            (5, "a a a a a b a a a"), (6, None), (7, ""), (8, "la " * 50), (9, "short one"), (10, "z " * 5000 + " ".join(w)), (11, "a short")]
    bench = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(table(spark, docs), bench).collect()}
    assert got == {i: brute_force_overlap(t, items) for i, t in docs}
    odd = [(None, docs[0][1]), (None, "clean"), (1, "clean too"), (1, docs[0][1])]
    assert sorted(r.n_hit for r in contamination(table(spark, odd), bench).collect()) == [0, 0, 13, 13]
    clean = contamination(table(spark, docs), bench.limit(0)).collect()
    assert len(clean) == len(docs) and all(r.n_hit == 0 and r["items"] == [] for r in clean)


def test_short_items_are_found_wherever_their_longest_word_stands(spark):
    items = [(100 * n + k, " ".join(f"w{n}x{k}x{i}" + "long" * (i == k) for i in range(n))) for n in range(1, 13) for k in range(n)]
    docs = [(i, "before " * 20 + t + " after" * 20) for i, t in items]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in contamination(table(spark, docs), bench).collect()}
    assert got == {i: (i // 100, [str(i)]) for i, _ in items}


def test_preference_pair_splits_at_first_difference(spark):
    # chat turns made up for the test
    turns = [(1, 2, "assistant", "Hello."), (1, 1, "user", "Hi"), (1, 1, "user", "Hi"), (2, 1, "user", "Hi"), (2, 2, "assistant", None),
             (2, 3, None, "?")]
    whole = conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    both = {r.conv_id: r.turns for r in whole.collect()}
    assert [t.text for t in both[1]] == ["Hi", "Hello."]
    kind = whole.schema["turns"].dataType.simpleString()
    rows = [(1, both[1], both[2]), (2, both[1], both[1]), (3, None, both[1]), (4, [], [])]
    got = {r.conv_id: r for r in preference_pairs(spark.createDataFrame(rows, f"conv_id long, chosen {kind}, rejected {kind}")).collect()}
    one = got[1]
    assert one.prompt_turns == 1 and one.prompt == "<|im_start|>user\nHi<|im_end|>\n"
    assert one.chosen == "<|im_start|>assistant\nHello.<|im_end|>\n"
    assert [one.chosen[s.start: s.end] for s in one.chosen_learn] == ["Hello.<|im_end|>\n"]
    assert [one.rejected[s.start: s.end] for s in one.rejected_learn] == ["<|im_end|>\n"]
    assert got[2].chosen == got[2].rejected == "" and got[2].prompt_turns == 2
    assert got[3].prompt == "" and got[3].chosen == "" and got[3].rejected.count("<|im_end|>") == 2
    assert got[4].prompt_turns == 0
