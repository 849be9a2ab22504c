"""Polygon overlay: the shared area of every overlapping pair of two layers.

Candidate pairs come from the grid equi-join in ``spatial_join``; the exact
area of each pair's intersection is computed by a vectorised kernel on
consistently oriented edge arrays.  Only the area is produced, since the
interpolation reads nothing else from a fragment's shape.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areaweave.functions import geometry as G
from areaweave.operators import planar
from areaweave.operators.sizing import DEFAULT_BROADCAST_LIMIT, broadcast_within
from areaweave.operators.spatial_join import candidate_polygon_pairs, plan_grid, with_bbox

# Intersections at or below this area (m²) are treated as touching, not overlapping.
MIN_FRAGMENT_AREA = 1e-6


def _edge_matrix(ax, ay, bx, by) -> np.ndarray:
    if ax is None or len(ax) == 0:
        return np.zeros((0, 4))
    return np.column_stack((np.asarray(ax, float), np.asarray(ay, float),
                            np.asarray(bx, float), np.asarray(by, float)))


@F.pandas_udf(T.DoubleType())
def intersection_area(l_ax: pd.Series, l_ay: pd.Series, l_bx: pd.Series, l_by: pd.Series,
                      r_ax: pd.Series, r_ay: pd.Series, r_bx: pd.Series, r_by: pd.Series) -> pd.Series:
    """Exact intersection area of two polygons given as oriented edge coordinate arrays."""
    out = np.empty(len(l_ax))
    for i in range(len(l_ax)):
        out[i] = planar.pair_intersection_area(
            _edge_matrix(l_ax.iat[i], l_ay.iat[i], l_bx.iat[i], l_by.iat[i]),
            _edge_matrix(r_ax.iat[i], r_ay.iat[i], r_bx.iat[i], r_by.iat[i]))
    return pd.Series(out)


def _edge_columns(df: DataFrame, geometry: str, prefix: str) -> DataFrame:
    e = G.oriented_edges(geometry)
    return df.withColumn(f"{prefix}edges", e).withColumns({
        f"{prefix}{k}": F.col(f"{prefix}edges").getField(k) for k in ("ax", "ay", "bx", "by")
    }).drop(f"{prefix}edges")


def overlay_areas(left: DataFrame, right: DataFrame, left_geometry: str = "geometry",
                  right_geometry: str = "geometry", cell_size: float | None = None,
                  min_area: float = MIN_FRAGMENT_AREA,
                  broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """One row per pair of left and right rows whose polygons share more than ``min_area``.

    The first column of each input must be unique and not null.  Output: the left columns
    and the right columns (without the geometries, whose names must differ from each other
    and from all other columns), plus ``fragment_area``.  Both inputs should hold valid
    polygons only.
    """
    left_cols = [c for c in left.columns if c != left_geometry]
    right_cols = [c for c in right.columns if c != right_geometry]
    left_key, right_key = left.columns[0], right.columns[0]
    lp, rp = with_bbox(left, left_geometry, "_l"), with_bbox(right, right_geometry, "_r")
    grid = plan_grid(rp, right_geometry, "_r", cell_size)
    pairs = candidate_polygon_pairs(lp, rp, left_key, right_key, grid, broadcast_limit)
    left_shapes = _edge_columns(left, left_geometry, "_le_").drop(left_geometry)
    right_shapes = broadcast_within(_edge_columns(right, right_geometry, "_re_").drop(right_geometry),
                                    grid.shape_bytes, broadcast_limit)
    # So marked, the areas are not computed a second time for the filter, with Python workers of their own.
    area = intersection_area.asNondeterministic()(*[F.col(f"_le_{k}") for k in ("ax", "ay", "bx", "by")],
                                                  *[F.col(f"_re_{k}") for k in ("ax", "ay", "bx", "by")])
    return (pairs.join(left_shapes, left_key).join(right_shapes, right_key).withColumn("fragment_area", area)
            .filter(F.col("fragment_area") > min_area)
            .select(*left_cols, *right_cols, "fragment_area"))
