"""Size-checked broadcasting.

A side of a join is broadcast only after a cheap aggregate has proved that
its estimated in-memory size is under a limit; otherwise the join stays a
shuffle join, where adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024


def broadcast_within(df: DataFrame, size: int, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its measured ``size`` in bytes is at most ``limit``."""
    return F.broadcast(df) if size <= limit else df


def geometry_row_bytes(n_vertices: Column, fixed: int = 128) -> Column:
    """Rough in-memory size of a polygon row: fixed overhead plus 16 bytes per vertex,
    doubled for the derived edge array."""
    return F.lit(fixed) + F.coalesce(n_vertices, F.lit(0)) * 48


def spread_over_cores(df: DataFrame) -> DataFrame:
    """The same rows, dealt evenly to all cores before work that takes far longer than reading them.

    A file of points is small for its rows, so otherwise a few tasks would do all of it.
    """
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism)
