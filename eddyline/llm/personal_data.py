"""Personal data in whole texts: known formats, and identifiers found by the words around them.

Addresses, card and phone numbers in their usual formats are seeds. The words around a seed form
patterns ("call me at _"). Patterns and the values that they surround make a graph: a pattern is
trusted where most of its values are already known, and a trusted pattern makes its other values
known, which in turn lend trust to further patterns. So a phone number without its country code is
found where phone numbers stand.

Texts are read once. What leaves that pass are the matches, their places and a few words around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddyline.workspace import stored

#: Formats by kind. Each starts where a run of its characters starts and never steps back into it,
#: so long runs take linear time. Cards are whole runs of 16 to 19 digits.
FORMATS = {
    "email": r"[A-Za-z0-9._%+-](?:(?<=\G.)|(?<![A-Za-z0-9._%+-]{2}))[A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9]{2})(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMATS)
#: What an identifier of unknown format may look like: 7 to 19 digits, or characters around an at sign.
UNKNOWN = r"[+(0-9](?<![0-9A-Za-z+(].)(?:[\x20().-]{0,2}[0-9]){6,18}+(?![\x20().-]{0,2}[0-9])|[^\s@](?<!\S.)[^\s@]{0,63}+@[^\s@]++"
#: Without one of these characters a text has no match, so most texts are searched for them alone.
NEEDED = ["@", "0-9", "0-9", "+", "0-9@"]
CANDIDATE = len(KINDS)
PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
NEARBY = 48  # characters on each side in which words are looked for

MIN_KNOWN = 3  # different known values that a trusted pattern surrounds
MIN_SHARE = 0.75  # of its values that are known
ROUNDS = 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit of a number of up to 20 digits is right."""
    digits = F.lpad(_digits(value), 20, "0")
    worth = F.transform(F.sequence(F.lit(1), F.lit(20)), lambda i: (
        F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)))
    return F.aggregate(worth, F.lit(0), lambda total, w: total + F.when(w > 9, w - 9).otherwise(w)) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    return (F.when(kind == 1, value.rlike(rf"^{PART}(?:\.{PART}){{3}}$"))
            .when(kind == 2, _luhn(value))
            .when(kind == 3, F.length(_digits(value)).between(8, 15))
            .otherwise(True))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")


def _matches(docs: DataFrame) -> DataFrame:
    """Rows with a number of their own and, for each format, all matches in order.

    A match has the length of the text since the last one, its own text and the words around it.
    """
    patterns = dict(enumerate([*FORMATS.values(), UNKNOWN]))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", *[F.when(F.col("text").rlike(f"[{NEEDED[k]}]"), F.regexp_extract_all("text", F.lit(p), F.lit(0))).alias(f"found{k}")
                              for k, p in patterns.items()])
    rows = rows.select("*", *[F.when(F.size(f"found{k}") > 0, F.split("text", p, -1)).alias(f"between{k}") for k, p in patterns.items()])

    def around(k):
        def match(value, i):
            left, right = F.element_at(f"between{k}", i + 1), F.element_at(f"between{k}", i + 2)
            return F.struct(F.char_length(left).alias("gap"), value.alias("value"),
                            F.slice(F.reverse(_words(F.right(left, F.lit(NEARBY)))), 1, 2).alias("before"),
                            F.slice(_words(F.left(right, F.lit(NEARBY))), 1, 1).alias("after"))

        return F.when(F.size(f"found{k}") > 0, F.transform(f"found{k}", match))

    return rows.select("row", "doc_id", F.array(*[F.struct(F.lit(k).alias("kind"), around(k).alias("matches")) for k in patterns]).alias("kinds"))


def _spans(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows with a number of their own, and the valid matches in them with their places.

    Of the identifiers of unknown format only those are kept that touch no valid match.
    """
    rows = stored(_matches(docs), "matches")
    each = (rows.select("row", F.explode("kinds").alias("k")).select("row", "k.kind", F.posexplode("k.matches").alias("at", "m"))
            .select("row", "kind", "at", "m.*").repartition("row"))
    length = F.char_length("value")
    end = F.sum(F.col("gap") + length).over(Window.partitionBy("row", "kind").orderBy("at"))
    placed = each.withColumn("end", end).withColumn("start", F.col("end") - length).filter(_valid(F.col("kind"), F.col("value")))
    by_place, known = Window.partitionBy("row").orderBy("start"), F.col("kind") < CANDIDATE
    earlier = F.max(F.when(known, F.col("end"))).over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    later = F.min(F.when(known, F.col("start"))).over(by_place.rowsBetween(0, Window.unboundedFollowing))
    touched = (F.coalesce(earlier, F.lit(0)) > F.col("start")) | (F.coalesce(later, F.col("end")) < F.col("end"))
    spans = placed.withColumn("touched", touched).filter(known | ~F.col("touched"))
    return rows.select("row", "doc_id"), stored(spans.select("row", "kind", "start", "end", "value", "before", "after"), "spans")


def discovered(spans: DataFrame, min_known: int = MIN_KNOWN, min_share: float = MIN_SHARE, rounds: int = ROUNDS) -> DataFrame:
    """Values of unknown format that trusted patterns surround, each with the ``found`` kind it belongs to.

    A pattern is the two words before a value, or the word on either side. It is trusted for a kind
    when at least ``min_known`` different values of that kind stand in it and they are ``min_share``
    of all its values that could be of the kind (an at sign for email addresses, none for others).
    A value in patterns of several kinds takes the one with the largest share (ties: the first kind).
    """
    before, after = F.col("before"), F.col("after")
    two = F.when(F.size(before) == 2, F.concat_ws(" ", before[1], before[0], F.lit("_")))
    around = F.when((F.size(before) > 0) & (F.size(after) > 0), F.concat_ws(" ", before[0], F.lit("_"), after[0]))
    edges = stored(spans.select("value", F.when(F.col("kind") < CANDIDATE, F.col("kind")).alias("kind"), F.explode(F.array(two, around)).alias("pattern"))
                   .filter(F.col("pattern").isNotNull()).groupBy("pattern", "value").agg(F.min("kind").alias("kind")), "pattern-values")
    found = None
    for _ in range(rounds):
        mail = F.contains("value", F.lit("@"))
        counts = edges.groupBy("pattern", mail.alias("mail")).agg(F.count(F.lit(1)).alias("all"), *[
            F.count_if(F.col("kind") == k).alias(str(k)) for k in range(CANDIDATE)])
        best = F.greatest(*[F.struct(F.col(str(k)).alias("known"), F.lit(-k).alias("order")) for k in range(CANDIDATE)])
        trusted = (counts.select("pattern", "mail", "all", best.alias("best"))
                   .filter((F.col("best.known") >= min_known) & (F.col("best.known") >= min_share * F.col("all")))
                   .select("pattern", "mail", F.struct((F.col("best.known") / F.col("all")).alias("share"), F.col("best.order")).alias("rank")))
        new = stored(edges.filter(F.col("kind").isNull()).withColumn("mail", mail).join(trusted, ["pattern", "mail"])
                     .groupBy("value").agg((-F.max("rank")["order"]).alias("found")), "found-values")
        found = new if found is None else found.unionByName(new)
        if new.isEmpty():
            break
        edges = stored(edges.join(new, "value", "left").select("pattern", "value", F.coalesce("kind", "found").alias("kind")), "pattern-values")
    return found


def personal_data(docs: DataFrame, min_known: int = MIN_KNOWN, min_share: float = MIN_SHARE, rounds: int = ROUNDS) -> DataFrame:
    """Personal data of every row: ``doc_id`` and ``spans``, an array of (kind, start, end, by_format).

    Spans count characters, the end is exclusive, and they are sorted by kind (in the order of
    ``FORMATS``) and start. ``by_format`` tells the known formats from identifiers that only the
    words around them gave away. Null and empty texts have no spans. Rows keep their repeated or
    null ids; other columns are not read.
    """
    rows, spans = _spans(docs)
    more = discovered(spans, min_known, min_share, rounds)
    by_format = spans.filter(F.col("kind") < CANDIDATE).select("row", "kind", "start", "end", F.lit(True).alias("by_format"))
    by_words = (spans.filter(F.col("kind") == CANDIDATE).join(more, "value")
                .select("row", F.col("found").alias("kind"), "start", "end", F.lit(False).alias("by_format")))
    found = by_format.unionByName(by_words).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end", "by_format"))).alias("found"))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(F.coalesce("found", F.array()), lambda s: F.struct(
        F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["by_format"].alias("by_format")))
    return rows.join(found, "row", "left").select("doc_id", named.alias("spans"))
