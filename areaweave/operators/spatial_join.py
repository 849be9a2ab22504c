"""Grid-indexed spatial joins between point and polygon layers.

Catalyst has no spatial index and would plan a nested-loop join for a
geometric predicate.  Instead each polygon's bounding box is exploded into the
square grid cells it touches and the join becomes an equi-join on the cell
(Patel and DeWitt, 1996).  The grid has levels: a polygon much larger than most
others gets cells of a coarser level, so no polygon touches more than a few
cells.  A point lies in exactly one cell of each level, so point joins need no
deduplication.  Polygon-polygon pairs meet at the coarser level of the two and
are kept only in the cell that holds the lower-left corner of the two boxes'
intersection (Dittrich and Seeger, 2000), which removes duplicates without a
``distinct``.

Cells carry only a polygon's key and box, and whether they lie wholly inside the
polygon, where no point needs the exact test.  Edges are fetched by key for the
candidates that pass the box test.  Cells and shapes are each broadcast only
after an aggregate has shown their real number and size to be small; otherwise
the joins shuffle and adaptive execution splits hot cells and keys (one zone
may hold a large share of all points).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areaweave.functions import geometry as G
from areaweave.operators.sizing import DEFAULT_BROADCAST_LIMIT, broadcast_within, geometry_row_bytes

DEFAULT_CELL_SIZE = 1000.0
# In-memory size of a broadcast cell row: a key, a box, a cell and the hash entry.
CELL_ROW_BYTES = 160
# A polygon's box is at most so many cells of its level wide and high; each level's
# cells are so many times as wide as those of the level below.
MAX_CELLS_ACROSS = 4
LEVEL_FACTOR = 8.0
LEVELS = 16


class Grid(NamedTuple):
    """The grid of a polygon layer: cell sizes in use, size of its cell rows and of its shapes."""

    cell_sizes: tuple[float, ...]
    finest: float
    cell_bytes: int
    shape_bytes: int


def with_bbox(df: DataFrame, geometry: str = "geometry", prefix: str = "_b", margin: float = 0.0) -> DataFrame:
    """Add bounding-box columns ``{prefix}xmin`` .. ``{prefix}ymax``, ``margin`` wider on each side."""
    xmin, ymin, xmax, ymax = G.bounding_box(geometry)
    return df.withColumns({f"{prefix}xmin": xmin - margin, f"{prefix}ymin": ymin - margin,
                           f"{prefix}xmax": xmax + margin, f"{prefix}ymax": ymax + margin})


def _cell_range(prefix: str, axis: str, size: Column) -> tuple[Column, Column]:
    return F.floor(F.col(f"{prefix}{axis}min") / size), F.floor(F.col(f"{prefix}{axis}max") / size)


def _level_size(prefix: str, finest: float) -> Column:
    """Cell size of the finest level at which a polygon's box touches few cells."""
    extent = F.greatest(F.col(f"{prefix}xmax") - F.col(f"{prefix}xmin"), F.col(f"{prefix}ymax") - F.col(f"{prefix}ymin"))
    sizes = F.array(*[F.lit(finest * LEVEL_FACTOR ** k) for k in range(LEVELS)])
    return F.coalesce(F.get(F.filter(sizes, lambda size: size * MAX_CELLS_ACROSS >= extent), F.lit(0)),
                      F.lit(finest * LEVEL_FACTOR ** LEVELS))


def plan_grid(boxed: DataFrame, geometry: str = "geometry", prefix: str = "_b",
              cell_size: float | None = None) -> Grid:
    """Choose the finest cell size (median polygon extent unless given) for a layer with boxes,
    and find the levels in use and the number of cells that its boxes touch."""
    extent = F.greatest(F.col(f"{prefix}xmax") - F.col(f"{prefix}xmin"), F.col(f"{prefix}ymax") - F.col(f"{prefix}ymin"))
    row = boxed.agg(F.percentile_approx(extent, 0.5).alias("median_extent"),
                    F.sum(geometry_row_bytes(F.size(G.vertices(geometry)))).alias("bytes")).first()
    median = row["median_extent"]
    finest = float(cell_size or (median if median and median > 0 else DEFAULT_CELL_SIZE))
    size = F.col("_cs")
    (x0, x1), (y0, y1) = _cell_range(prefix, "x", size), _cell_range(prefix, "y", size)
    found = (boxed.filter(F.col(f"{prefix}xmin").isNotNull()).withColumn("_cs", _level_size(prefix, finest))
             .agg(F.sum((x1 - x0 + 1) * (y1 - y0 + 1)).alias("cells"), F.collect_set(size).alias("sizes")).first())
    return Grid(tuple(sorted(found["sizes"])) or (finest,), finest, int(found["cells"] or 0) * CELL_ROW_BYTES, int(row["bytes"] or 0))


def explode_cells(df: DataFrame, finest: float, prefix: str = "_b", coarser: tuple[float, ...] = ()) -> DataFrame:
    """One row per polygon and grid cell its bounding box touches (cell size ``_cs``, cells ``_cx``, ``_cy``).

    A polygon has cells of its own level (size ``_own``), and of those levels in ``coarser`` that are above it.
    """
    own = df.withColumn("_own", _level_size(prefix, finest))
    levels = F.array("_own", *[F.lit(size) for size in coarser])
    sizes = F.array_distinct(F.filter(levels, lambda size: size >= F.col("_own")))
    return (own.withColumn("_cs", F.explode(sizes) if coarser else F.col("_own"))
            .withColumn("_cx", F.explode(F.sequence(*_cell_range(prefix, "x", F.col("_cs")))))
            .withColumn("_cy", F.explode(F.sequence(*_cell_range(prefix, "y", F.col("_cs"))))))


def _inner_cell(edges: Column) -> Column:
    """Whether the cell lies wholly inside the polygon: no edge's box comes near it, and its middle is inside."""
    size = F.col("_cs")
    x0, y0 = F.col("_cx") * size, F.col("_cy") * size
    margin = size * 1e-6 + 2 * G.BOUNDARY_TOLERANCE
    touched = F.exists(edges, lambda e: (F.greatest(e["ax"], e["bx"]) >= x0 - margin) & (F.least(e["ax"], e["bx"]) <= x0 + size + margin)
                       & (F.greatest(e["ay"], e["by"]) >= y0 - margin) & (F.least(e["ay"], e["by"]) <= y0 + size + margin))
    return ~touched & G.point_in_polygon(x0 + size / 2, y0 + size / 2, edges)


def _box(key: str | Column, prefix: str) -> list:
    return [key, *[f"{prefix}{side}" for side in ("xmin", "ymin", "xmax", "ymax")]]


def join_points_to_polygons(points: DataFrame, polygons: DataFrame, x: str = "x", y: str = "y",
                            geometry: str = "geometry", cell_size: float | None = None,
                            broadcast_limit: int = DEFAULT_BROADCAST_LIMIT, how: str = "inner",
                            distance: float | None = None) -> DataFrame:
    """Spatial join of points to the polygons that contain them, or that lie within ``distance`` of them.

    The first column of ``polygons`` must be unique and not null.  With ``how='inner'``
    there is one row per point row and polygon row that contains it: a point on the
    boundary matches (so a point on a shared edge matches every polygon it touches); a
    point in no polygon, or with null coordinates, has no row.  Output columns are the
    point columns followed by the polygon columns other than ``geometry``.  With
    ``how='left_anti'`` the result is the point rows contained in no polygon.  Polygons
    with null or empty geometry never match.  With a ``distance``, a point matches every polygon
    whose nearest point is at most that far away: 0 inside and on the boundary, and
    inside a hole the way to the nearest edge.
    """
    key = polygons.columns[0]
    poly_cols = [c for c in polygons.columns if c != geometry]
    # Boxes grow by the boundary tolerance, so points that the predicate counts
    # as on an edge are not lost to the box or cell filters first.
    boxed = with_bbox(polygons, geometry, margin=(distance or 0.0) + G.BOUNDARY_TOLERANCE)
    grid = plan_grid(boxed, geometry, cell_size=cell_size)
    cells = explode_cells(boxed.select(*_box(F.col(key).alias("_key"), "_b"), G.edges(geometry).alias("_of")), grid.finest)
    cells = cells.withColumn("_inner", _inner_cell(F.col("_of"))).drop("_of", "_own")
    cells = broadcast_within(cells, grid.cell_bytes, broadcast_limit)
    shapes = polygons.select(F.col(key).alias("_shape"), *[F.col(c).alias(f"_of_{c}") for c in poly_cols],
                             G.edges(geometry).alias("_edges"))
    if distance is not None:
        shapes = shapes.withColumn("_corners", G.outermost_corners(F.col("_edges")))
    # The corners about double a small polygon's row.
    shapes = broadcast_within(shapes, grid.shape_bytes * (1 if distance is None else 2), broadcast_limit)
    nan = F.lit(float("nan"))
    pts = points.withColumns({"_px": F.coalesce(F.col(x), nan), "_py": F.coalesce(F.col(y), nan)})
    # A point looks for polygons at every level that the layer uses, which for most layers is one.
    sizes = [F.lit(size) for size in grid.cell_sizes]
    placed = pts.withColumn("_pcs", F.explode(F.array(*sizes)) if len(sizes) > 1 else sizes[0])
    pcx, pcy = cell_of(F.col(x), F.col(y), F.col("_pcs"))
    placed = placed.withColumns({"_pcx": pcx, "_pcy": pcy})
    near = ((F.col("_pcs") == F.col("_cs")) & (F.col("_pcx") == F.col("_cx")) & (F.col("_pcy") == F.col("_cy"))
            & F.col("_px").between(F.col("_bxmin"), F.col("_bxmax"))
            & F.col("_py").between(F.col("_bymin"), F.col("_bymax")))
    point = F.col("_px"), F.col("_py"), F.col("_edges")
    matches = G.point_in_polygon(*point) if distance is None else G.point_near_polygon(*point, F.col("_corners"), distance)
    inside = (F.col("_key") == F.col("_shape")) & (F.col("_inner") | matches)
    joined = placed.join(cells, near).join(shapes, inside)
    if how == "left_anti":
        # Whether a point is inside depends on its place alone, so places stand for rows.
        taken = joined.select("_px", "_py").distinct()
        return pts.join(taken, ["_px", "_py"], "left_anti").select(*points.columns)
    return joined.select(*points.columns, *[F.col(f"_of_{c}").alias(c) for c in poly_cols])


def candidate_polygon_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str, grid: Grid,
                            broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Keys of the left and right polygons whose bounding boxes intersect, each pair once.

    Both inputs must carry bounding boxes (``_lxmin``.. and ``_rxmin``.. prefixes) and keys
    of different names; ``grid`` is that of the right layer.
    """
    size = F.col("_cs")
    left_sizes = left.filter(F.col("_lxmin").isNotNull()).agg(F.collect_set(_level_size("_l", grid.finest))).first()[0]
    lc = explode_cells(left.select(*_box(left_key, "_l")), grid.finest, "_l", grid.cell_sizes).withColumnRenamed("_own", "_lown")
    rc = explode_cells(right.select(*_box(right_key, "_r")), grid.finest, "_r", tuple(left_sizes)) \
        .withColumnsRenamed({"_cx": "_rcx", "_cy": "_rcy", "_cs": "_rcs", "_own": "_rown"})
    rx, ry = F.greatest("_lxmin", "_rxmin"), F.greatest("_lymin", "_rymin")
    cond = ((size == F.col("_rcs")) & (F.col("_cx") == F.col("_rcx")) & (F.col("_cy") == F.col("_rcy"))
            & (size == F.greatest("_lown", "_rown"))
            & (rx <= F.least("_lxmax", "_rxmax")) & (ry <= F.least("_lymax", "_rymax"))
            & (F.floor(rx / size) == F.col("_cx")) & (F.floor(ry / size) == F.col("_cy")))
    # Each level of the left layer can add a few more cells to a right polygon, at most as many as at its own.
    return lc.join(broadcast_within(rc, grid.cell_bytes * (1 + len(left_sizes)), broadcast_limit), cond).select(left_key, right_key)


# Cell number given to points without coordinates; no polygon ever covers it.
NO_CELL = -(2 ** 62)


def cell_of(x: Column, y: Column, size: Column) -> tuple[Column, Column]:
    """Grid cell of a point, never null.

    A non-nullable key keeps the optimizer from inferring ``isnotnull(key)`` and
    pushing that filter, with the whole coordinate expression inlined, below
    the projection stages that compute the point.  (Point coordinates in the
    join condition are likewise made non-nullable, with NaN, which matches no box.)
    """
    none = F.lit(NO_CELL).cast("bigint")
    return F.coalesce(F.floor(x / size), none), F.coalesce(F.floor(y / size), none)
