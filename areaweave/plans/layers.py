"""Base layers: census zones, census measures per zone, and target units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaweave.functions import geometry as G
from areaweave.functions.keys import local_zone_code, pad_min, zone_key
from areaweave.functions.parse import parse_number, value_type

CENSUS_MEASURES = ["population", "schooling", "dwellings", "dwellings_online"]
ZONE_KEY_PARTS = ["state_code", "municipality_code", "locality_code", "zone_code"]


def load_zones(zone_polygons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Zone layer and the rows rejected for a null key part.

    Returns ``(zones, rejected)``: zones has ``fid, zone_id, zone_code,
    zone_area, geometry`` (area in m², net of holes; invalid and repeated
    features are kept), rejected has the ``fid`` of each row with a null part.
    """
    has_key = F.lit(True)
    for c in ZONE_KEY_PARTS:
        has_key = has_key & F.col(c).isNotNull()
    zones = zone_polygons.filter(has_key).select(
        "fid",
        zone_key(*ZONE_KEY_PARTS).alias("zone_id"),
        local_zone_code("zone_code").alias("zone_code"),
        G.polygon_area("geometry").alias("zone_area"),
        "geometry",
    )
    rejected = zone_polygons.filter(~has_key).select("fid")
    return zones, rejected


def duplicate_keys(df: DataFrame, key: str, out_key: str | None = None) -> DataFrame:
    """Keys carried by two or more rows, with the row count and the sorted ``fid`` list."""
    return (df.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).alias(out_key or key))
            .agg(F.count("*").alias("row_count"), F.sort_array(F.collect_list("fid")).alias("fids"))
            .filter(F.col("row_count") >= 2))


def census_rows(census_blocks: DataFrame) -> DataFrame:
    """Block rows (subtotal and total rows removed) with their zone key."""
    return (census_blocks.filter(pad_min("block", 3) != "000")
            .withColumn("zone_id", zone_key("state", "municipality", "locality", "zone")))


def census_by_zone(census_blocks: DataFrame) -> DataFrame:
    """One row per zone: summed population and dwellings (0 when all unknown) and
    the plain mean of the known schooling values (null when none)."""
    rows = census_rows(census_blocks).select("zone_id", *[parse_number(m).alias(m) for m in CENSUS_MEASURES])
    return rows.groupBy("zone_id").agg(
        F.coalesce(F.sum("population"), F.lit(0.0)).alias("population"),
        F.coalesce(F.sum("dwellings"), F.lit(0.0)).alias("dwellings"),
        F.coalesce(F.sum("dwellings_online"), F.lit(0.0)).alias("dwellings_online"),
        F.avg("schooling").alias("mean_schooling"),
    )


def _long_measures(df: DataFrame, id_cols: list[str]) -> DataFrame:
    return df.select(*id_cols, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("raw_value")) for m in CENSUS_MEASURES])))


def census_coercion_report(census_blocks: DataFrame) -> DataFrame:
    """Distinct raw measure texts that coercion turns into null, with their row counts."""
    long = _long_measures(census_rows(census_blocks), [])
    return (long.filter(F.col("raw_value").isNotNull() & parse_number("raw_value").isNull())
            .groupBy("measure", "raw_value").agg(F.count("*").alias("row_count")))


def census_subtotal_check(census_blocks: DataFrame) -> DataFrame:
    """Each zone's published subtotal row against the sum of its block rows."""
    sub = (census_blocks
           .filter((pad_min("block", 3) == "000") & (pad_min("zone", 4) != "0000"))
           .withColumn("zone_id", zone_key("state", "municipality", "locality", "zone"))
           .groupBy("zone_id").agg(F.max(parse_number("population")).alias("subtotal_population")))
    blocks = census_by_zone(census_blocks).select("zone_id", F.col("population").alias("block_population"))
    return (sub.join(blocks, "zone_id", "left")
            .withColumn("difference", F.col("subtotal_population") - F.col("block_population")))


def value_type_tally(census_blocks: DataFrame) -> DataFrame:
    """What the raw measure texts parse as, per column, over all rows."""
    long = _long_measures(census_blocks, [])
    return (long.filter(F.col("raw_value").isNotNull())
            .groupBy(F.col("measure").alias("column"), value_type("raw_value").alias("value_type"))
            .agg(F.count("*").alias("value_count")))


def load_units(unit_polygons: DataFrame) -> DataFrame:
    """Unit layer keyed by ``unit_id``; all rows and attributes kept as given."""
    return unit_polygons.select("fid", F.col("unit_key").alias("unit_id"), "unit_name", "borough",
                                "district", "geometry")
