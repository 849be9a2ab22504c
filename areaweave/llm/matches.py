"""Matches of a pattern inside a text column, with what stands between them, as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def between(text: Column, pattern: str) -> Column:
    """The parts of the text before, between and after the matches: one more than there are matches."""
    return F.split(text, pattern, -1)


def found(text: Column, pattern: str, group: int = 0) -> Column:
    """The leftmost non-overlapping matches, or one group of each."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def replace_matches(text: Column, pattern: str, new: Column) -> Column:
    """The text with its matches exchanged for the elements of ``new``, one for each match."""
    pieces = F.zip_with(between(text, pattern), new,
                        lambda part, value: F.concat(part, F.coalesce(value, F.lit(""))))
    return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)
