"""Near duplicates by an n-gram Jaccard join over a MinHash LSH forest.

A text is its set of five-word runs. Each tree of the forest sorts the texts by a MinHash
signature of its own; texts below one trie node share a signature prefix. Whole signatures
merge the closest texts first; prefixes are then shortened until pairs at the threshold
are found with the wanted recall. There, texts meet the centres of classes before they meet
each other. Pairs whose signatures or sketches rule out a link are passed over; every link is verified
on the full sets. Once the classes are known, the links inside them are counted: all pairs of a
class are compared, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.llm.text import ALNUM_WORDS, hashed_words, mix
from eddyline.workspace import stored

RUN = 5  # words in a shingle
THRESHOLD = 0.8
TREES = 20
DEPTH = 8
RECALL = 0.999
SAMPLE = 512  # hashes of a set that are compared before whole sets are
BINS = 512  # parts of the hash range that a sketch keeps the smallest hash of
BLOCK_TEXTS = 256  # texts of a class that are compared with as many others in one group
BLOCK_RUNS = 1 << 20  # shingles of such a block

_MANY = 2048  # shingles hashed at once
_COLUMNS = 4096  # shingles in one matrix product


def prefix_lengths(trees: int = TREES, depth: int = DEPTH, threshold: float = THRESHOLD, recall: float = RECALL) -> list[int]:
    """The signature prefixes to match: the whole, then the longest that reaches ``recall``.

    Two texts of similarity ``s`` share a prefix of length ``d`` in one of ``trees`` trees
    with probability ``1 - (1 - s**d)**trees``.
    """
    length = depth
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return sorted({depth, length}, reverse=True)


def least_share(threshold: float, sample: int) -> float:
    """The smallest estimate from ``sample`` hashes that leaves room for a similarity of ``threshold``.

    It lies four standard deviations below, which loses fewer than 1 in 10,000 of the pairs at the threshold.
    """
    return threshold - 4 * (threshold * (1 - threshold) / sample) ** 0.5


def maybe_similar(a: Column, b: Column, threshold: float = THRESHOLD) -> Column:
    """Whether two signatures leave room for a similarity of ``threshold``.

    Signatures are arrays of TREES longs with one byte for each of DEPTH hashes. The share of
    equal bytes estimates the similarity.
    """
    hashes = TREES * DEPTH
    differing = F.lit(0)
    for tree in range(TREES):
        bits = F.get(a, F.lit(tree)).bitwiseXOR(F.get(b, F.lit(tree)))
        for fold in (4, 2, 1):  # the lowest bit of a byte becomes 1 if any of its bits is
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, fold))
        differing = differing + F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))
    return differing <= int((1 - least_share(threshold, hashes)) * hashes)


def _shingles(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The distinct five-word runs of each text; a shorter text with words is one run."""
    words, bounds = hashed_words(texts, ALNUM_WORDS)
    for a, b in zip(bounds[:-1], bounds[1:]):
        w = words[a:b]
        runs = w[: max(len(w) - RUN + 1, min(len(w), 1))].copy()
        for k in range(1, min(RUN, len(w))):
            runs = mix(runs) + w[k: k + len(runs)]
        yield np.unique(runs)


def _signature(runs: np.ndarray, factors: np.ndarray) -> np.ndarray:
    best = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(runs), _MANY):
        np.minimum(best, (factors[:, None] * runs[None, at: at + _MANY]).min(axis=1), out=best)
    return best


def _forest(trees: int, depth: int):
    """A task body: texts to a digest of their shingle set, its size and their signatures."""
    factors = np.random.default_rng(5).integers(1, 1 << 63, trees * depth, np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids, digests, sizes, signatures = [], [], [], []
                for doc, runs in zip(part.column(0).to_pylist(), _shingles(part.column(1).cast(pa.binary()).to_pylist())):
                    if not len(runs):
                        continue
                    ids.append(doc)
                    digests.append(np.array([mix(runs).sum(), mix(runs ^ np.uint64(0x5BD1E995)).sum()]).tobytes())
                    sizes.append(len(runs))
                    sig = mix(_signature(runs, factors)).reshape(trees, depth)
                    signatures.append(sig.astype(np.uint8).view(np.int64)[:, 0].tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(signatures, pa.list_(pa.int64()))],
                    ["doc_id", "digest", "runs", "signature"])

    return run


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task body: texts to their number of shingles and one byte for the smallest hash in each of BINS bins, 0 if it is empty."""
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sizes, sketches = [], []
            for runs in _shingles(part.column(1).cast(pa.binary()).to_pylist()):
                hashes = np.sort(mix(runs ^ np.uint64(0x2545F491)))
                bins, first = np.unique(hashes // np.uint64((1 << 64) // BINS), return_index=True)
                sketch = np.zeros(BINS, np.uint8)
                sketch[bins.astype(np.int64)] = hashes[first] % np.uint64(255) + np.uint64(1)
                sizes.append(len(runs))
                sketches.append(sketch.view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))], ["id", "runs", "sketch"])


def sketches_allow(a: Column, b: Column, runs: Column, threshold: float = THRESHOLD) -> Column:
    """Whether two sketches leave room for a similarity of ``threshold``; ``runs`` is the shingles of both texts.

    The bins in use are a sample of the union without repeats, so for texts of fewer shingles than
    there are bins the estimate is nearly exact. As in ``least_share``, four standard deviations are allowed.
    """
    def used(bits: Column) -> Column:
        for fold in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, fold))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    # bins in use, and those among them that differ
    both = F.zip_with(a, b, lambda x, y: used(x.bitwiseOR(y)) * 1024 + used(x.bitwiseXOR(y)))
    total = F.aggregate(both, F.lit(0), lambda s, v: s + v)

    def allowed(counts: Column) -> Column:
        in_use, differing = F.floor(counts / 1024), counts % 1024
        spread = threshold * (1 - threshold) * F.greatest(1 / in_use - (1 + threshold) / runs, F.lit(0.0))
        return 1 - differing / in_use >= threshold - 4 * F.sqrt(spread) - 1e-9

    return F.get(F.transform(F.array(total), allowed), F.lit(0))  # a lambda's argument is computed only once


def _prefix(signature: Column, tree: int, length: int) -> Column:
    """The first ``length`` hashes of the signature that ``tree`` sorts by."""
    return F.get(signature, F.lit(tree)).bitwiseAND(F.lit((1 << 8 * length) - 1 if length < 8 else -1))


def _trie(nodes: DataFrame, length: int) -> DataFrame:
    """One row for each text and tree: ``id``, ``tree`` and the trie ``node`` at depth ``length``."""
    at = F.posexplode(F.array(*[F.xxhash64(F.lit(t), _prefix(F.col("signature"), t, length)) for t in range(TREES)]))
    return nodes.select("id", at.alias("tree", "node"))


def _first_meeting(a: Column, b: Column, length: int) -> Column:
    """The first tree in which two signatures share a node at depth ``length``."""
    return F.coalesce(*[F.when(_prefix(a, t, length) == _prefix(b, t, length), F.lit(t)) for t in range(TREES)])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task body: texts to their sorted shingle hashes."""
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sets = [(s ^ np.uint64(1 << 63)).view(np.int64) for s in _shingles(part.column(1).cast(pa.binary()).to_pylist())]
            offsets = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            values = np.concatenate(sets) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["id", "runs"])


def near_copies(docs: DataFrame, threshold: float = THRESHOLD, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Group documents whose word 5-gram sets have a Jaccard similarity of ``threshold`` or more.

    Words are lower-cased runs of letters, digits and non-ASCII characters. Returns one row
    per input row: ``doc_id``, ``class_id`` (the smallest ``doc_id`` that chains of similar
    texts lead to), ``class_size`` and ``links``, the number of similar texts. Texts with the same set of runs are one node, represented by its smallest
    ``doc_id``, and copies are linked to it alone. A text without words (null and empty
    texts too) stands alone with no links; one of 1 to 4 words equals only the same words.

    To find the classes, a pair that shares a trie node is compared unless its texts are in one
    class already, so a class never lacks a member for want of a comparison; pairs at the
    threshold share a node with probability 0.999. To count links, every pair of a class is compared.
    """
    whole, shorter = DEPTH, prefix_lengths(threshold=threshold)[-1]
    text = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    forest = stored(text.mapInArrow(_forest(TREES, DEPTH), "doc_id long, digest binary, runs long, signature array<long>"), "forest")
    sets = stored(forest.groupBy("digest").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.max("runs").alias("runs")), "sets")
    firsts = sets.select("id")
    nodes = forest.join(firsts, forest.doc_id == firsts.id, "left_semi").select(F.col("doc_id").alias("id"), "signature")

    edges = _verified(text, _likely(_star_pairs(_trie(nodes, whole)), nodes, threshold), threshold)
    labels = components(edges)
    mixed = _mixed(_trie(nodes, shorter), labels)
    centred = _likely(_centre_pairs(mixed, edges), nodes, threshold)
    edges = stored(edges.unionByName(_verified(text, centred, threshold)), "links")
    labels = components(edges)
    mixed = _mixed(mixed.select("id", "tree", "node"), labels)
    left = stored(mixed.select(F.col("id").alias("doc_id")).distinct(), "left-over")
    sketched = text.join(left, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text").mapInArrow(
        _sketches, "id long, runs long, sketch array<long>")
    crossed = _cross_pairs(mixed, nodes.join(stored(sketched, "sketches"), "id"), shorter, threshold)
    edges = stored(edges.unionByName(_verified(text, crossed, threshold)), "links")
    labels = components(edges)

    node = stored(sets.join(labels, "id", "left").withColumn("class_id", F.coalesce("label", "id")).drop("label"), "labelled")
    links = _link_counts(text, node, threshold, block_texts)
    node = node.join(links, "id", "left").select("digest", "id", "copies", "class_id", F.coalesce("links", F.lit(0)).alias("links"))
    node = stored(node, "classes")
    size = stored(node.groupBy("class_id").agg(F.sum("copies").alias("class_size")).filter("class_size > 1"), "class-sizes")
    member = stored(node.join(size, "class_id"), "members")
    member = forest.select("doc_id", "digest").join(member, "digest").select(
        "doc_id", "class_id", "class_size",
        (F.col("links") + F.when(F.col("doc_id") == F.col("id"), F.col("copies") - 1).otherwise(F.lit(1) - F.col("links"))).alias("links"))
    return docs.select("doc_id").join(stored(member.dropDuplicates(["doc_id"]), "memberships"), "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"), F.coalesce("links", F.lit(0)).cast("long").alias("links"))


def _star_pairs(trie: DataFrame) -> DataFrame:
    """Pair each text with one hub, of those below its trie nodes the one that it meets in the most trees.

    The hub of a node is its text with the most company over all trees. Among edited copies that is
    the text closest to what they have in common, so most are similar to it if they are to any.
    """
    size = trie.groupBy("node").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = stored(trie.join(size, "node").select("node", "id", "n"), "shared-nodes")
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    hubs = stored(shared.join(company, "id").groupBy("node").agg(F.max_by("id", F.struct("company", -F.col("id"))).alias("hub")), "hubs")
    met = shared.join(hubs, "node").filter("hub <> id").groupBy("id", "hub").agg(F.count(F.lit(1)).alias("trees"))
    best = met.groupBy("id").agg(F.max_by("hub", F.struct("trees", -F.col("hub"))).alias("hub"))
    return best.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _mixed(trie: DataFrame, labels: DataFrame) -> DataFrame:
    """The trie nodes with texts of different classes: ``tree``, ``node``, ``id``, ``class``, ``single``."""
    t = trie.join(labels, "id", "left").select(
        "tree", "node", "id", F.coalesce("label", "id").alias("class"), F.isnull("label").alias("single"))
    mixed = t.groupBy("node").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).filter("lo < hi").select("node")
    return stored(t.join(stored(mixed, "mixed-nodes"), "node"), "mixed")


def _centre_pairs(mixed: DataFrame, edges: DataFrame) -> DataFrame:
    """Pair single texts, and the centres of classes, with the centres of the classes they meet.

    The centre of a class is its text with the most links. Most texts of a large group are
    close to it, so few are left to be compared with each other.
    """
    degree = edges.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    centres = stored(mixed.filter("not single").select("id", "class").distinct().join(degree, "id")
                     .groupBy("class").agg(F.max_by("id", F.struct("links", -F.col("id"))).alias("centre")), "centres")
    classes = mixed.filter("not single").select("node", "class").distinct().join(centres, "class")
    singles = mixed.filter("single").select("node", F.col("id").alias("x"))
    pairs = singles.unionByName(classes.select("node", F.col("centre").alias("x"))).join(classes, "node").filter("x <> centre")
    return pairs.select(F.least("x", "centre").alias("a"), F.greatest("x", "centre").alias("b")).distinct()


def _likely(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose signatures leave room for a link."""
    for end in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("id").alias(end), F.col("signature").alias(f"s{end}")), end)
    return pairs.filter(maybe_similar(F.col("sa"), F.col("sb"), threshold)).select("a", "b")


def _cross_pairs(mixed: DataFrame, nodes: DataFrame, length: int, threshold: float) -> DataFrame:
    """Likely pairs below one trie node whose texts are in different classes so far, each from the first tree where they meet."""
    t = stored(mixed.join(nodes, "id"), "signed")
    x, y = (t.select("node", F.col("tree").alias(f"t{i}"), F.col("id").alias(i), F.col("signature").alias(f"s{i}"),
                     F.col("runs").alias(f"runs_{i}"), F.col("sketch").alias(f"sketch_{i}"), F.col("class").alias(f"c{i}"), F.col("single").alias(f"single_{i}")) for i in "xy")
    likely = (_first_meeting(F.col("sx"), F.col("sy"), length) == F.col("tx")) & maybe_similar(F.col("sx"), F.col("sy"), threshold)
    likely &= sketches_allow(F.col("sketch_x"), F.col("sketch_y"), F.col("runs_x") + F.col("runs_y"), threshold)
    found = x.filter("single_x").join(y.withColumnRenamed("node", "n"), (F.col("node") == F.col("n")) & F.expr("not single_y or x < y") & likely)
    # members of two classes meet only where both classes do, so no class is paired with itself
    classes = t.filter("not single").select("node", "class").distinct()
    between = classes.withColumnRenamed("class", "cx").join(classes.withColumnRenamed("class", "cy"), "node").filter("cx < cy")
    apart = between.join(x, ["node", "cx"]).withColumnsRenamed({"node": "n", "cy": "other"})
    merged = apart.join(y, (F.col("n") == F.col("node")) & (F.col("other") == F.col("cy")) & likely)
    return found.select("x", "y").unionByName(merged.select("x", "y")).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def _verified(text: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets reach the threshold."""
    pairs = stored(pairs, "pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    sets = stored(text.join(wanted, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text")
                  .mapInArrow(_shingle_sets, "id long, runs array<long>"), "shingle-sets")
    heads = sets.select("id", F.slice("runs", 1, SAMPLE).alias("runs"))
    close = _with_sets(pairs, heads).filter(sampled_jaccard(F.col("ra"), F.col("rb")) >= least_share(threshold, SAMPLE)).select("a", "b")
    both = _with_sets(stored(close, "close-pairs"), sets)
    return stored(both.filter(jaccard(F.col("ra"), F.col("rb")) >= threshold).select("a", "b"), "verified")


def _link_counts(text: DataFrame, nodes: DataFrame, threshold: float, block_texts: int) -> DataFrame:
    """``id`` and ``links``, the number of similar texts, for each text in a class of two or more.

    Large classes are dealt into blocks, and each pair of blocks is compared in a group of its own.
    """
    size = nodes.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"), F.sum("runs").alias("total")).filter("n > 1")
    blocks = F.ceil(F.greatest(F.col("n") / block_texts, F.col("total") / BLOCK_RUNS)).cast("int")
    member = stored(nodes.join(size, "class_id").select(
        "id", "class_id", "n", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block")), "class-blocks")
    large = member.filter("n > 2")
    sets = text.join(large.select(F.col("id").alias("doc_id")), "doc_id").select("doc_id", "text").mapInArrow(_shingle_sets, "id long, runs array<long>")
    met = (sets.join(large, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("class_id", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "id", "runs"))
    counted = met.groupBy("class_id", "x", "y").applyInArrow(_counter(threshold), "id long, links long")
    pairs = member.filter("n = 2").select("id", F.lit(1).cast("long").alias("links"))
    return stored(counted.groupBy("id").agg(F.sum("links").alias("links")).unionByName(pairs), "link-counts")


def _counter(threshold: float):
    """A group's body: the texts of one or two blocks to their numbers of links between the blocks."""

    def run(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("id").to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        x, y, block = (table.column(c).to_numpy() for c in ("x", "y", "block"))
        left, right = np.flatnonzero(block == x), np.flatnonzero(block == y)
        size = pc.list_value_length(table.column("runs")).to_numpy().astype(np.int64)
        shared = shared_counts(pc.list_flatten(table.column("runs")).to_numpy(), size, left, right)
        linked = shared / (size[left][:, None] + size[right] - shared) >= threshold
        linked &= ids[left][:, None] != ids[right]
        links = np.zeros(len(ids), np.int64)
        links[left] = linked.sum(axis=1)
        if x[0] != y[0]:
            links[right] = linked.sum(axis=0)
        return pa.table({"id": ids, "links": links})

    return run


def shared_counts(values: np.ndarray, size: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each set in ``left`` shares with each in ``right``; ``size`` cuts ``values`` into the sets."""
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    owner, often = np.repeat(np.arange(len(size)), size), times[column] > 1
    place = (np.cumsum(times > 1) - 1)[column[often]]  # values of one set alone are never shared
    owner, order = owner[often], np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((len(left), len(right)), np.int64)
    for at in range(0, int(place[-1]) + 1 if len(place) else 0, _COLUMNS):
        i, j = np.searchsorted(place, [at, at + _COLUMNS])
        holds = np.zeros((len(size), _COLUMNS), np.float32)
        holds[owner[i:j], place[i:j] - at] = 1
        shared += (holds[left] @ holds[right].T).astype(np.int64)
    return shared


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the shingles of both texts, ``ra`` and ``rb``."""
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("runs").alias("ra")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("runs").alias("rb")), "b"))


def sampled_jaccard(a: Column, b: Column, size: int = SAMPLE) -> Column:
    """Jaccard similarity estimated from the ``size`` smallest hashes of each set, both sorted.

    Up to the smaller of the two last hashes, the lists hold every element of either set: a
    random sample of their union. Sets of fewer than ``size`` elements have no such end.
    """
    end = F.least(*[F.when(F.size(x) == size, F.element_at(x, -1)) for x in (a, b)])
    upto = [F.when(end.isNull(), F.size(x)).otherwise(F.size(F.filter(x, lambda v: v <= end))) for x in (a, b)]
    shared = F.size(F.array_intersect(a, b))
    return shared / (upto[0] + upto[1] - shared)


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays of distinct values."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def components(edges: DataFrame) -> DataFrame:
    """Connected components: ``id`` and ``label``, the smallest id of its component.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest
    id next to it, until only stars are left. Ids without edges are not returned.
    """
    e = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct()
    state = None
    while True:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = stored(both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")), "lows")
        e = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        e = stored(e.filter("u > v").distinct(), "large-stars")
        low = stored(e.groupBy("u").agg(F.min("v").alias("m")), "lows")
        e = e.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        e = stored(e.select("e.*").filter("u > v").distinct(), "small-stars")
        now = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return e.select(F.col("u").alias("id"), F.col("v").alias("label")).unionByName(
                e.select(F.col("v").alias("id"), F.col("v").alias("label")).distinct())
        state = now
