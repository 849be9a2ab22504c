"""Polygon validity, so that overlays and unions only see well-formed polygons.

A geometry is valid when it is non-null and non-empty, every ring is closed
with at least four vertices and finite coordinates, no ring crosses or
touches itself, rings of a part meet at most at single points, holes lie
inside their shell, and the interiors of parts are disjoint.  Invalid
polygons are reported, never repaired.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areaweave.functions import geometry as G
from areaweave.operators import planar


@F.pandas_udf(T.StringType())
def _problem(xs: pd.Series, ys: pd.Series, ring_sizes: pd.Series, part_rings: pd.Series) -> pd.Series:
    out = []
    for i in range(len(xs)):
        if xs.iat[i] is None:
            out.append(None)
            continue
        out.append(planar.polygon_problem(np.asarray(xs.iat[i], float), np.asarray(ys.iat[i], float),
                                          np.asarray(ring_sizes.iat[i], int),
                                          np.asarray(part_rings.iat[i], int)))
    return pd.Series(out, dtype=object)


def geometry_problem(geometry: str | Column) -> Column:
    """'null', 'empty' or 'invalid' for a geometry that is not valid; null when valid."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    flat = G.flat_coordinates(g)
    return (F.when(g.isNull(), F.lit("null"))
            .when(F.size(G.vertices(g)) == 0, F.lit("empty"))
            .otherwise(_problem(flat["xs"], flat["ys"], flat["ring_sizes"], flat["part_rings"])))


def with_problem(df: DataFrame, geometry: str = "geometry", out: str = "problem") -> DataFrame:
    """Add the validity problem column."""
    return df.withColumn(out, geometry_problem(geometry))


def valid_only(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Keep rows whose geometry is valid."""
    return with_problem(df, geometry, "_problem").filter(F.col("_problem").isNull()).drop("_problem")
