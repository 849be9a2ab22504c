"""Parsing raw text into numbers, and classifying raw text by what it parses as."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (either
# side of the point may be empty, not both), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^([0-9]+\.[0-9]*|\.[0-9]+)$"
_BLANKS = r"^\s+|\s+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_blanks(col: Column | str) -> Column:
    """Remove surrounding whitespace, tabs included (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(_c(col), _BLANKS, "")


def parse_number(col: Column | str) -> Column:
    """Parse text as a double, ignoring surrounding blanks.

    Anything that is not a plain decimal number (``'*'``, ``'N/D'``, ``'NaN'``,
    ``'1d'``) becomes null instead of raising under ANSI mode.
    """
    s = strip_blanks(col)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def value_type(col: Column | str) -> Column:
    """Classify raw text: 'integer', 'decimal', 'padded_number' or 'text'; null stays null."""
    c = _c(col)
    s = strip_blanks(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c.rlike(INTEGER_PATTERN), F.lit("integer"))
        .when(c.rlike(DECIMAL_PATTERN), F.lit("decimal"))
        .when(s.rlike(INTEGER_PATTERN) | s.rlike(DECIMAL_PATTERN), F.lit("padded_number"))
        .otherwise(F.lit("text"))
    )
