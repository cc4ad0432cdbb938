"""Preference pairs: one prompt, two completions, and what to learn of each.

A chosen and a rejected conversation share their first turns. The longest common run of turns is
rendered once as the prompt; what follows it in each conversation is a completion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` (``role``, ``text``) in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Repeated rows count once. Turns with
    equal numbers are ordered by role and text, those without a number come first.
    """
    ordered = F.array_distinct(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def _learned(turns: Column, role: str) -> Column:
    """Character spans of the turns by ``role``, their end marks included and their heads not."""
    ends = F.transform(turns, lambda _, i: F.aggregate(
        F.slice(turns, F.lit(1), i + 1), F.lit(0), lambda n, t: n + F.char_length(_head(t)) + F.char_length(_body(t))))
    spans = F.zip_with(turns, ends, lambda t, end: F.when(
        t["role"] == role, F.struct((end - F.char_length(_body(t))).alias("start"), end.alias("end"))))
    return F.filter(spans, lambda s: s.isNotNull())


def preference_pairs(pairs: DataFrame, role: str = "assistant") -> DataFrame:
    """Render pairs of conversations for preference training.

    ``pairs`` has ``conv_id`` and the turn arrays ``chosen`` and ``rejected``. Returns ``conv_id``,
    ``prompt_turns`` (how many turns both share), ``prompt``, ``chosen`` and ``rejected`` (rendered
    completions), and ``chosen_learn`` and ``rejected_learn``: the character spans of each completion that were
    written by ``role`` and count for the loss. Turns are equal when role and text are, nulls
    included. Equal conversations leave two empty completions; a null conversation is one without turns.
    """
    none = F.array().cast(pairs.schema["chosen"].dataType)
    p = pairs.select("conv_id", F.coalesce("chosen", none).alias("c"), F.coalesce("rejected", none).alias("r"))
    shorter = F.least(F.size("c"), F.size("r"))
    differs = F.filter(F.transform("c", lambda t, i: F.when(~t.eqNullSafe(F.get("r", i)), i)), lambda i: i.isNotNull())
    p = p.select("conv_id", "c", "r", F.coalesce(F.array_min(differs), shorter).alias("n"))
    rest = lambda c: F.slice(c, F.col("n") + 1, F.greatest(F.size(c) - F.col("n"), F.lit(0)))
    p = p.select("conv_id", "n", F.slice("c", F.lit(1), F.col("n")).alias("shared"), rest("c").alias("c"), rest("r").alias("r"))
    return p.select("conv_id", F.col("n").alias("prompt_turns"), _render(F.col("shared")).alias("prompt"),
                    _render(F.col("c")).alias("chosen"), _learned(F.col("c"), role).alias("chosen_learn"),
                    _render(F.col("r")).alias("rejected"), _learned(F.col("r"), role).alias("rejected_learn"))
