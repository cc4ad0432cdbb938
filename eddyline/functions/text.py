"""Text functions: tokenizing lines and the string expressions used on product names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column, sep: str = " ", keep_empty: bool = False) -> Column:
    """Array of tokens of ``line`` split on one separator character.

    Empty tokens (from runs of separators, or leading/trailing ones) are dropped unless
    ``keep_empty``. Case, punctuation, tabs and Unicode form are kept as written.
    """
    parts = F.split(line, "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep, -1)
    return parts if keep_empty else F.filter(parts, lambda t: t != F.lit(""))


def tokenize(line: Column, sep: str = " ") -> Column:
    """One row per non-empty token (use in ``select``)."""
    return F.explode(tokens(line, sep))


def clean_text(s: Column) -> Column:
    """Leading and trailing spaces removed, then lower-cased."""
    return F.lower(F.trim(s))
