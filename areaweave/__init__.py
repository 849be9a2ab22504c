"""areaweave: small-area geospatial analytics on Spark DataFrames.

The package turns raw census zone polygons, target unit polygons, census block
tables, zipped business-register snapshots (as archive lines) and incident
reports into per-zone and per-unit indicators.  Points are placed in zones by a
grid-indexed spatial join, zone measures move to units by areal interpolation,
and reports, rankings and map classes are computed as ordinary DataFrames.

Sub-packages:

* ``functions`` - column expressions: zone keys, number parsing, planar
  geometry and the WGS84/UTM projection.
* ``operators`` - reusable table operators: spatial join, polygon overlay,
  polygon validity, union centroid, size-checked broadcasting.
* ``sources`` - raw table readers, register archive decoding and stage tables.
* ``plans`` - the feature pipeline and one job per report or table.
* ``streaming`` - incremental and streaming versions of the ingest and count jobs.
"""

__version__ = "0.1.0"
