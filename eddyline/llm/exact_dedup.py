"""Exact duplicates by content-defined chunk recipes.

A text is cut where its content says so, each chunk becomes a short identifier, and texts
are equal when their ordered identifier lists are. Long texts are read once and never
shuffled; only identifiers and digests move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddyline.llm.text import ascii_lower
from eddyline.workspace import stored

#: A chunk ends after the first sentence or line end past 1,024 characters, at 8,192
#: characters at the latest, or with the text.
CHUNK = r"(?s).{1024,8191}?(?:[.!?]\s|\n)|.{1,8192}"


def copies(docs: DataFrame, identifier=F.xxhash64) -> DataFrame:
    """Find the group of equal texts of every document and the copy to keep.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Returns
    one row per input row: ``doc_id``, ``keep_id`` (the largest ``doc_id`` of its group),
    ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text. Rows repeated
    under one ``doc_id`` count as copies and share the decision.

    ``identifier`` maps a chunk to a 64-bit number. Every number is checked against the
    SHA-256 digests of the chunks behind it; where two chunks share a number, an ordinal
    tells them apart, so any identifier gives right groups.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    chunks = F.regexp_extract_all(F.col("_text"), F.lit(CHUNK), F.lit(0))
    recipes = stored(
        docs.select("doc_id", text.alias("_text")).select(
            "doc_id", F.sha2("_text", 256).alias("text_sha256"),
            F.transform(chunks, lambda c: F.struct(identifier(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")))
            .alias("chunks")),
        "recipes")
    recipe = recipes.select("doc_id", "text_sha256", _recipe(recipes).alias("recipe"))
    groups = stored(recipe.groupBy("recipe").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last"))
                    .filter("n > 1"), "copy-groups")
    keep = F.coalesce("last", "doc_id")
    return recipe.join(groups, "recipe", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def _recipe(recipes: DataFrame) -> Column:
    """The ordered identifiers of a row's chunks, once each stands for a single chunk."""
    known = recipes.select(F.explode("chunks").alias("c")).select("c.*").distinct()
    shared = known.groupBy("id").count().filter("count > 1").select("id")
    ordinal = F.row_number().over(Window.partitionBy("id").orderBy("digest"))
    # of 10^11 chunks some hundred share a 64-bit identifier by chance, so this list is short
    ambiguous = known.join(shared, "id").select("digest", ordinal.alias("ordinal")).collect()
    ids = F.transform("chunks", lambda c: c["id"])
    if not ambiguous:
        return F.struct(ids.alias("ids"))
    table = F.create_map(*[F.lit(x) for r in ambiguous for x in (bytes(r["digest"]), r["ordinal"])])
    return F.struct(ids.alias("ids"), F.transform("chunks", lambda c: table[c["digest"]]).alias("ordinals"))
