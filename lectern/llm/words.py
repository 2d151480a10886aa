"""Counting words with Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words in texts.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def pieces(text: Column, between: str = WHITE_SPACE) -> Column:
    """The text cut at ``between``; an empty piece may stand at either end."""
    return F.split(F.coalesce(text, F.lit("")), between)


def piece_count(cut: Column) -> Column:
    """How many words ``pieces`` found."""
    empty_ends = ((F.element_at(cut, 1) == "").cast("int")
                  + ((F.size(cut) > 1) & (F.element_at(cut, -1) == "")).cast("int"))
    return (F.size(cut) - empty_ends).cast("long")
