"""Census key construction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum widths of the four parts of a full zone key: state, municipality,
# locality and local zone code.
ZONE_KEY_WIDTHS = (2, 3, 4, 4)


def pad_min(col: Column | str, width: int, fill: str = "0") -> Column:
    """Left-pad ``col`` to at least ``width`` characters; longer text is kept whole.

    Spark's ``lpad`` truncates text longer than the target width, so it is
    only applied to shorter values.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, fill))


def zone_key(state: Column | str, municipality: Column | str, locality: Column | str,
             zone: Column | str) -> Column:
    """Full zone key: the four padded parts concatenated; null if any part is null."""
    parts = [pad_min(c, w) for c, w in zip((state, municipality, locality, zone), ZONE_KEY_WIDTHS)]
    return F.concat(*parts)


def local_zone_code(zone: Column | str) -> Column:
    """The padded four-character local zone code."""
    return pad_min(zone, ZONE_KEY_WIDTHS[3])


def normalize_zone_code(col: Column | str) -> Column:
    """Register zone codes: cut at the first '.', then pad to four characters.

    ``'123.0'`` becomes ``'0123'`` and ``'12A'`` becomes ``'012A'``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return pad_min(F.substring_index(c, ".", 1), ZONE_KEY_WIDTHS[3])
