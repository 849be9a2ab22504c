"""Raw input tables, stored as one Parquet table each under a source folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

ZONE_POLYGONS = "zone_polygons"
UNIT_POLYGONS = "unit_polygons"
CENSUS_BLOCKS = "census_blocks"
REGISTER_LINES = "register_lines"
INCIDENT_REPORTS = "incident_reports"
# The unit feature table that an earlier run saved.
STORED_UNIT_FEATURES = "stored_unit_features"

RAW_TABLES = (ZONE_POLYGONS, UNIT_POLYGONS, CENSUS_BLOCKS, REGISTER_LINES, INCIDENT_REPORTS)


def table_path(source_dir: str, name: str) -> str:
    return posixpath.join(source_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def table_glob(source_dir: str, name: str) -> str:
    """A path pattern matching exactly one raw table, usable as a streaming file source
    (which needs a folder or pattern, not a single file path)."""
    return posixpath.join(source_dir.rstrip("/"), f"{name}.parque[t]")
