"""Area and centroid of the union of a polygon layer, without building the union.

The union's boundary is made of the pieces of each polygon's edges that no
other polygon covers.  Neighbouring polygons are paired with the grid join;
for each pair a vectorised kernel reports which pieces of the first
polygon's edges the second one covers.  The covered pieces are grouped per
edge (a group holds one entry per neighbour touching that edge), the
uncovered remainder of every edge is integrated with Green's theorem, and a
global sum gives the union's area and first moments.  Overlapping area is
therefore counted once and shared edges between neighbours cancel out.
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

_INTERVALS = T.ArrayType(T.StructType([
    T.StructField("e", T.IntegerType()), T.StructField("t0", T.DoubleType()), T.StructField("t1", T.DoubleType())]))


def _matrix(ax, ay, bx, by) -> np.ndarray:
    if ax is None or len(ax) == 0:
        return np.zeros((0, 4))
    return np.column_stack((np.asarray(ax, float), np.asarray(ay, float), np.asarray(bx, float),
                            np.asarray(by, float)))


@F.pandas_udf(_INTERVALS)
def _covered(p_ax: pd.Series, p_ay: pd.Series, p_bx: pd.Series, p_by: pd.Series,
             q_ax: pd.Series, q_ay: pd.Series, q_bx: pd.Series, q_by: pd.Series,
             q_wins: pd.Series) -> pd.Series:
    out = []
    for i in range(len(p_ax)):
        pe = _matrix(p_ax.iat[i], p_ay.iat[i], p_bx.iat[i], p_by.iat[i])
        qe = _matrix(q_ax.iat[i], q_ay.iat[i], q_bx.iat[i], q_by.iat[i])
        out.append([{"e": e, "t0": t0, "t1": t1}
                    for e, t0, t1 in planar.covered_intervals(pe, qe, bool(q_wins.iat[i]))])
    return pd.Series(out)


def union_moments(polygons: DataFrame, id_col: str = "fid", geometry: str = "geometry",
                  cell_size: float | None = None, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """One row ``area, x, y``: area and centroid of the union of valid polygons.

    ``id_col`` must be unique; it decides which of two identical boundary
    pieces is kept.
    """
    base = with_bbox(polygons.select(F.col(id_col).alias("_id"), F.col(geometry).alias("_g")), "_g", "_b")
    grid = plan_grid(base, "_g", cell_size=cell_size)
    origin = base.agg(F.min("_bxmin").alias("ox"), F.min("_bymin").alias("oy")).first()
    ox, oy = float(origin["ox"] or 0.0), float(origin["oy"] or 0.0)
    edges = base.select("_id", G.oriented_edges("_g").alias("_edges"))

    def boxes(side: str) -> DataFrame:
        return base.select(F.col("_id").alias(f"{side}id"), *[
            F.col(f"_b{end}").alias(f"_{side}{end}") for end in ("xmin", "ymin", "xmax", "ymax")])

    def shapes(side: str) -> DataFrame:
        rows = edges.select(F.col("_id").alias(f"{side}id"), *[
            F.col("_edges").getField(k).alias(f"{side}{k}") for k in ("ax", "ay", "bx", "by")])
        return broadcast_within(rows, grid.shape_bytes, broadcast_limit)

    pairs = candidate_polygon_pairs(boxes("l"), boxes("r"), "lid", "rid", grid, broadcast_limit)
    pairs = pairs.filter(F.col("lid") != F.col("rid")).join(shapes("l"), "lid").join(shapes("r"), "rid")
    cov = pairs.select(F.col("lid").alias("_id"), F.explode(_covered(
        *[F.col(f"l{k}") for k in ("ax", "ay", "bx", "by")],
        *[F.col(f"r{k}") for k in ("ax", "ay", "bx", "by")],
        F.col("rid") < F.col("lid"))).alias("c"))
    cov = cov.groupBy("_id", F.col("c.e").alias("e")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("c.t0").alias("t0"), F.col("c.t1").alias("t1")))).alias("cov"))

    each = edges.select("_id", F.posexplode("_edges").alias("e", "s"))
    each = each.join(cov, ["_id", "e"], "left")
    ax, ay = F.col("s.ax") - ox, F.col("s.ay") - oy
    dx, dy = F.col("s.bx") - F.col("s.ax"), F.col("s.by") - F.col("s.ay")

    def piece(t0, t1):
        px, py, qx, qy = ax + t0 * dx, ay + t0 * dy, ax + t1 * dx, ay + t1 * dy
        cr = px * qy - qx * py
        return F.struct((cr / 2).alias("a"), ((px + qx) * cr / 6).alias("mx"), ((py + qy) * cr / 6).alias("my"))

    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def add(s, p):
        return F.struct((s["a"] + p["a"]).alias("a"), (s["mx"] + p["mx"]).alias("mx"),
                        (s["my"] + p["my"]).alias("my"))

    def step(acc, iv):
        gap = F.when(iv["t0"] > acc["cur"], piece(acc["cur"], iv["t0"])).otherwise(zero)
        return F.struct(F.greatest(acc["cur"], iv["t1"]).alias("cur"), add(acc["sum"], gap).alias("sum"))

    init = F.struct(F.lit(0.0).alias("cur"), zero.alias("sum"))
    folded = F.aggregate(F.coalesce(F.col("cov"), F.array().cast("array<struct<t0:double,t1:double>>")),
                         init, step)
    tail = F.when(folded["cur"] < 1.0, piece(folded["cur"], F.lit(1.0))).otherwise(zero)
    total = add(folded["sum"], tail)
    sums = each.select(total.alias("m")).agg(F.sum("m.a").alias("area"), F.sum("m.mx").alias("mx"),
                                             F.sum("m.my").alias("my"))
    return sums.select("area", (F.col("mx") / F.col("area") + ox).alias("x"),
                       (F.col("my") / F.col("area") + oy).alias("y"))
