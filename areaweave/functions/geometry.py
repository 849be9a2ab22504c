"""Planar geometry on nested-array polygons, as Spark column expressions.

A geometry is ``array<array<array<struct<x:double,y:double>>>>``: parts, then
rings (shell first, then holes), then vertices with the first repeated at the
end.  Coordinates are planar metres.  All functions here are built from Spark
higher-order functions, so they run inside the JVM without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
GEOMETRY = T.ArrayType(T.ArrayType(RING))
EDGE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("ax", "ay", "bx", "by")])

# Points closer than this (in metres) to a polygon edge count as on the boundary.
BOUNDARY_TOLERANCE = 1e-7


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of one ring; positive when counter-clockwise.

    Coordinates are taken relative to the first vertex, which keeps the
    products small at UTM magnitudes and the result accurate.
    """
    n = F.size(ring)
    x0 = ring[0]["x"]
    y0 = ring[0]["y"]
    k = F.greatest(n - 1, F.lit(0))
    terms = F.zip_with(
        F.slice(ring, 1, k), F.slice(ring, 2, k),
        lambda a, b: (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0),
    )
    return F.when(n < 3, F.lit(0.0)).otherwise(_sum(terms) / 2.0)


def polygon_area(geom: Column | str) -> Column:
    """Area net of holes: shells add, holes subtract, parts add; ring direction is ignored.

    An empty geometry has area 0 and a null geometry has null area.
    """
    g = _c(geom)
    return F.aggregate(
        g, F.lit(0.0),
        lambda acc, part: acc + _sum(F.transform(
            part, lambda ring, i: F.when(i == 0, F.abs(ring_signed_area(ring)))
            .otherwise(-F.abs(ring_signed_area(ring))))),
    )


def vertices(geom: Column | str) -> Column:
    """All vertices of a geometry as one flat array."""
    return F.flatten(F.flatten(_c(geom)))


def bounding_box(geom: Column | str) -> list[Column]:
    """``[xmin, ymin, xmax, ymax]`` of a geometry; null for null or empty input."""
    v = vertices(geom)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return [F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)]


def edges(geom: Column | str) -> Column:
    """Every ring edge of a geometry as ``array<struct<ax, ay, bx, by>>``."""
    def ring_edges(ring: Column) -> Column:
        idx = F.when(F.size(ring) >= 2, F.sequence(F.lit(0), F.size(ring) - 2)) \
            .otherwise(F.array().cast("array<int>"))
        return F.transform(idx, lambda i: F.struct(
            ring[i]["x"].alias("ax"), ring[i]["y"].alias("ay"),
            ring[i + 1]["x"].alias("bx"), ring[i + 1]["y"].alias("by")))

    return F.flatten(F.flatten(F.transform(_c(geom), lambda part: F.transform(part, ring_edges))))


def point_in_polygon(px: Column, py: Column, edge_list: Column,
                     tolerance: float = BOUNDARY_TOLERANCE) -> Column:
    """True when (px, py) is inside or on the boundary of the polygon with ``edge_list``.

    Inside is decided by the even-odd rule over all rings, with a half-open rule
    on y and a cross-product side test (no division).  A point within
    ``tolerance`` of an edge counts as on the boundary.
    """
    def step(acc: Column, e: Column) -> Column:
        dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
        cross = dx * (py - e["ay"]) - dy * (px - e["ax"])
        up = (e["ay"] <= py) & (py < e["by"])
        down = (e["by"] <= py) & (py < e["ay"])
        crosses = (up & (cross > 0)) | (down & (cross < 0))
        tol = F.lit(tolerance)
        on_edge = (
            (F.abs(cross) <= tol * F.sqrt(dx * dx + dy * dy))
            & (px >= F.least(e["ax"], e["bx"]) - tol) & (px <= F.greatest(e["ax"], e["bx"]) + tol)
            & (py >= F.least(e["ay"], e["by"]) - tol) & (py <= F.greatest(e["ay"], e["by"]) + tol)
        )
        return F.struct(
            (acc["crossings"] + F.when(crosses, 1).otherwise(0)).alias("crossings"),
            (acc["boundary"] | on_edge).alias("boundary"),
        )

    init = F.struct(F.lit(0).alias("crossings"), F.lit(False).alias("boundary"))
    return F.aggregate(edge_list, init, step, lambda state: state["boundary"] | (state["crossings"] % 2 == 1))


# Directions in which a polygon's outermost corners are taken, each with its length.
_DIRECTIONS = [(lambda x, y: x, 1.0), (lambda x, y: y, 1.0), (lambda x, y: x + y, 2 ** 0.5), (lambda x, y: x - y, 2 ** 0.5)]


def outermost_corners(edge_list: Column) -> Column:
    """The first and last corner in each direction, as ``array<struct<at, x, y>>``."""
    def all_corners(direction) -> Column:
        def corner(x: Column, y: Column) -> Column:
            return F.struct(direction(x, y).alias("at"), x.alias("x"), y.alias("y"))

        return F.flatten(F.transform(edge_list, lambda e: F.array(corner(e["ax"], e["ay"]), corner(e["bx"], e["by"]))))

    return F.array(*[pick(all_corners(direction)) for direction, _ in _DIRECTIONS for pick in (F.array_min, F.array_max)])


def point_near_polygon(px: Column, py: Column, edge_list: Column, corners: Column, distance: float) -> Column:
    """True when the polygon with ``edge_list`` is at most ``distance`` away from (px, py).

    The distance is 0 inside and on the boundary; elsewhere, also inside a hole, it
    is that to the nearest point of an edge.  The polygon's ``outermost_corners`` settle most
    points: one of them is near enough, or all lie too far to one side.  Only for the others
    are the edges read.
    """
    near_corner, beyond = F.lit(False), F.lit(False)
    for k, (direction, length) in enumerate(_DIRECTIONS):
        first, last = corners[2 * k], corners[2 * k + 1]
        for c in (first, last):
            near_corner |= (px - c["x"]) * (px - c["x"]) + (py - c["y"]) * (py - c["y"]) <= distance * distance
        reach = (distance + 10 * BOUNDARY_TOLERANCE) * length
        beyond |= (direction(px, py) < first["at"] - reach) | (direction(px, py) > last["at"] + reach)

    def near_edge(e: Column) -> Column:
        dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
        squared = dx * dx + dy * dy
        along = F.when(squared > 0, ((px - e["ax"]) * dx + (py - e["ay"]) * dy) / squared).otherwise(0.0)
        along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
        off_x, off_y = px - e["ax"] - along * dx, py - e["ay"] - along * dy
        return off_x * off_x + off_y * off_y <= distance * distance

    return (F.when(near_corner, True).when(beyond, False)
            .otherwise(F.exists(edge_list, near_edge) | point_in_polygon(px, py, edge_list)))


def transform_vertices(geom: Column | str, fn) -> Column:
    """Apply ``fn(point_struct) -> point_struct`` to every vertex, keeping the nesting."""
    return F.transform(_c(geom), lambda part: F.transform(
        part, lambda ring: F.transform(ring, fn)))


def oriented_edges(geom: Column | str) -> Column:
    """Edges with every shell counter-clockwise and every hole clockwise.

    Degenerate rings (zero area) contribute no edges.  Used by the overlay-area
    kernel, which needs a consistent orientation.
    """
    def with_sign(ring: Column, i: Column) -> Column:
        s = F.signum(ring_signed_area(ring)) * F.when(i == 0, 1.0).otherwise(-1.0)
        return F.struct(ring.alias("r"), s.alias("s"))

    def ring_edges(rs: Column) -> Column:
        ring, s = rs["r"], rs["s"]
        idx = F.when((F.size(ring) >= 2) & (s != 0), F.sequence(F.lit(0), F.size(ring) - 2)) \
            .otherwise(F.array().cast("array<int>"))

        def edge(k: Column) -> Column:
            p, q = ring[k], ring[k + 1]
            fwd = F.struct(p["x"].alias("ax"), p["y"].alias("ay"), q["x"].alias("bx"), q["y"].alias("by"))
            rev = F.struct(q["x"].alias("ax"), q["y"].alias("ay"), p["x"].alias("bx"), p["y"].alias("by"))
            return F.when(s > 0, fwd).otherwise(rev)

        return F.transform(idx, edge)

    signed = F.transform(_c(geom), lambda part: F.transform(part, with_sign))
    return F.flatten(F.flatten(F.transform(signed, lambda part: F.transform(part, ring_edges))))


def flat_coordinates(geom: Column | str) -> dict[str, Column]:
    """Flat vertex arrays plus ring sizes and rings per part, for vectorised kernels."""
    g = _c(geom)
    return {
        "xs": F.transform(vertices(g), lambda p: p["x"]),
        "ys": F.transform(vertices(g), lambda p: p["y"]),
        "ring_sizes": F.flatten(F.transform(g, lambda part: F.transform(part, lambda r: F.size(r)))),
        "part_rings": F.transform(g, lambda part: F.size(part)),
    }
