"""Per-zone features: points placed in zones, business and incident counts, densities."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaweave.functions.projection import lonlat_to_utm
from areaweave.operators.sizing import spread_over_cores
from areaweave.operators.spatial_join import join_points_to_polygons

# Incident categories counted as high impact (exact text, case and accents count).
HIGH_IMPACT_CATEGORIES = [
    "ROBO A PEATÓN EN VÍA PÚBLICA",
    "ROBO DE VEHÍCULO CON O SIN VIOLENCIA",
    "ROBO A COMERCIO CON VIOLENCIA",
    "VIOLACIÓN",
    "HOMICIDIO INTENCIONAL",
    "LESIONES POR ARMA DE FUEGO",
    "ROBO A VIVIENDA CON VIOLENCIA",
    "ROBO A USUARIO DE CAJERO",
    "ROBO A REPARTIDOR",
    "PRIVACIÓN ILEGAL DE LA LIBERTAD",
    "FEMINICIDIO",
    "SECUESTRO EXPRÉS",
]

# Epsilons added to areas before dividing: a fixed one for area weights and
# business densities, a configurable one for incident density, schooling and
# the online percentage.
AREA_EPSILON = 1e-9
RATE_EPSILON = 1e-6
UTM_SRID = 32614


def load_incidents(incident_reports: DataFrame,
                   categories: list[str] = HIGH_IMPACT_CATEGORIES) -> DataFrame:
    """Located reports in the listed categories; repeated reports and all dates kept.

    Coordinates are cast with ANSI semantics, so an unreadable coordinate
    fails the job instead of silently emptying the table.
    """
    return (incident_reports.filter(F.col("category").isin(categories))
            .withColumns({"latitude": F.col("latitude").cast("double"),
                          "longitude": F.col("longitude").cast("double")})
            .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("report_id", "opened_at", "occurred_at", "category", "latitude", "longitude"))


#: Unicode white space.
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_category(text: str) -> str:
    """The text without accents, case and surplus white space."""
    letters = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    return BLANKS.sub(" ", letters).strip(" ").casefold()


def lost_incident_categories(incident_reports: DataFrame, categories: list[str] = HIGH_IMPACT_CATEGORIES) -> DataFrame:
    """Every category text outside the list, how many reports it loses, and which listed category it spells differently.

    Reports are counted first, so only distinct texts are compared.
    """
    listed = {plain_category(c): c for c in categories}

    @F.pandas_udf("string")
    def meant(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else listed.get(plain_category(text)))

    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    counts = (incident_reports.filter(F.col("category").isNull() | ~F.col("category").isin(categories))
              .groupBy("category").agg(F.count(F.lit(1)).alias("report_count"), F.count_if(located).alias("located_count")))
    return counts.select("category", meant("category").alias("listed_category"), "report_count", "located_count")


def _zone_side(zones: DataFrame, with_code: bool = False) -> DataFrame:
    cols = [F.col("fid").alias("zone_fid"), "zone_id"]
    if with_code:
        cols.append(F.col("zone_code").alias("zone_match_code"))
    return zones.select(*cols, "geometry")


#: What a match tells of the establishment and its zone; register columns may follow.
MATCH_COLUMNS = ["archive_path", "line_number", "establishment_id", "activity_code", "zone_fid", "zone_id",
                 "zone_code", "x", "y"]


def establishment_zone_matches(establishments: DataFrame, zones: DataFrame, srid: int = UTM_SRID,
                               cell_size: float | None = None) -> DataFrame:
    """Each establishment row paired with every zone row containing its projected point.

    Besides ``MATCH_COLUMNS`` a match carries the row's ``snapshot``, ``staff_band`` and
    ``declared_code`` (its own zone code), so no report has to join the register again.
    """
    pts = lonlat_to_utm(
        spread_over_cores(establishments.select(
            "archive_path", "line_number", "establishment_id", "activity_code", "snapshot",
            "staff_band", F.col("zone_code").alias("declared_code"), "lat", "lon")),
        srid, "lon", "lat", "x", "y")
    m = join_points_to_polygons(pts, _zone_side(zones, True), cell_size=cell_size)
    return m.withColumnRenamed("zone_match_code", "zone_code").select(
        *MATCH_COLUMNS, "snapshot", "staff_band", "declared_code")


def incident_zone_matches(incidents: DataFrame, zones: DataFrame, srid: int = UTM_SRID,
                          cell_size: float | None = None) -> DataFrame:
    """Each incident row paired with every zone row containing its projected point."""
    pts = lonlat_to_utm(incidents, srid, "longitude", "latitude", "x", "y")
    m = join_points_to_polygons(pts, _zone_side(zones), cell_size=cell_size)
    return m.select("report_id", "opened_at", "occurred_at", "category", "zone_fid", "zone_id", "x", "y")


def unmatched_points(establishments: DataFrame, incidents: DataFrame, zones: DataFrame,
                     srid: int = UTM_SRID, cell_size: float | None = None) -> DataFrame:
    """Input points contained in no zone row, as one anti-join per source."""
    geo = _zone_side(zones)
    est = lonlat_to_utm(establishments.select("archive_path", "line_number", "lat", "lon"), srid, "lon", "lat")
    est = join_points_to_polygons(est, geo, cell_size=cell_size, how="left_anti").select(
        F.lit("establishment").alias("source"),
        F.concat_ws("#", "archive_path", F.col("line_number").cast("string")).alias("record_id"),
        "lon", "lat")
    inc = lonlat_to_utm(incidents.select("report_id", "latitude", "longitude"), srid, "longitude", "latitude")
    inc = join_points_to_polygons(inc, geo, cell_size=cell_size, how="left_anti").select(
        F.lit("incident").alias("source"), F.col("report_id").alias("record_id"),
        F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    return est.unionByName(inc)


def _business_counts(matches: DataFrame, key: str) -> DataFrame:
    return matches.groupBy(key).agg(
        F.count("establishment_id").alias("business_count"),
        F.count_distinct("activity_code").alias("activity_diversity"),
    )


def economic_features(zones: DataFrame, matches: DataFrame, key: str = "zone_id") -> DataFrame:
    """Business count and distinct activity codes per zone key, as densities per km².

    ``key='zone_id'`` pools rows sharing a full key; ``key='zone_code'`` pools all
    zones sharing a local code (the legacy grouping).  Every zone row is kept.
    """
    counts = _business_counts(matches, key)
    base = zones.select("fid", "zone_id", *(["zone_code"] if key == "zone_code" else []),
                        (F.col("zone_area") / 1e6).alias("area_km2"))
    out = base.join(counts, key, "left").withColumns({
        "business_count": F.coalesce("business_count", F.lit(0)).cast("bigint"),
        "activity_diversity": F.coalesce("activity_diversity", F.lit(0)).cast("bigint"),
    })
    return out.withColumns({
        "business_density": F.col("business_count") / (F.col("area_km2") + AREA_EPSILON),
        "diversity_density": F.col("activity_diversity") / (F.col("area_km2") + AREA_EPSILON),
    }).select("fid", "zone_id", *(["zone_code"] if key == "zone_code" else []), "area_km2",
              "business_count", "activity_diversity", "business_density", "diversity_density")


def security_features(zones: DataFrame, matches: DataFrame, epsilon: float = RATE_EPSILON) -> DataFrame:
    """Incident count per zone key and its rate per km² (null area counts as 0)."""
    return incident_rates(zones, matches.groupBy("zone_id").agg(F.count("*").alias("incident_count")), epsilon)


def incident_rates(zones: DataFrame, counts: DataFrame, epsilon: float = RATE_EPSILON) -> DataFrame:
    """The same from one ``incident_count`` per zone key."""
    base = zones.select("fid", "zone_id", (F.coalesce(F.col("zone_area"), F.lit(0.0)) / 1e6).alias("area_km2"))
    out = base.join(counts, "zone_id", "left").withColumn(
        "incident_count", F.coalesce("incident_count", F.lit(0)).cast("bigint"))
    return out.withColumn("incident_density", F.col("incident_count") / (F.col("area_km2") + epsilon)) \
        .select("fid", "zone_id", "area_km2", "incident_count", "incident_density")


def attach_census(zones: DataFrame, census: DataFrame) -> DataFrame:
    """Zone rows with their census measures; rows without census data are dropped."""
    return (zones.join(census, "zone_id", "left").filter(F.col("population").isNotNull())
            .select("fid", "zone_id", "zone_code", "zone_area", "population", "dwellings",
                    "dwellings_online", "mean_schooling"))


ZONE_MEASURES = ["population", "dwellings", "dwellings_online", "mean_schooling", "business_count",
                 "activity_diversity", "business_density", "diversity_density", "incident_density"]


def zone_features(attached: DataFrame, zones: DataFrame, economic: DataFrame,
                  security: DataFrame) -> DataFrame:
    """One wide row per census-covered zone row; unknown measures become 0."""
    eco = economic.select("fid", "business_count", "activity_diversity", "business_density",
                          "diversity_density")
    sec = security.select("fid", "incident_density")
    geo = zones.select("fid", "geometry")
    out = attached.join(eco, "fid", "left").join(sec, "fid", "left").join(geo, "fid", "left")
    return out.select("fid", "zone_id", "zone_code", "zone_area",
                      *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in ZONE_MEASURES],
                      "geometry")


def zone_activity_mix(matches: DataFrame, key: str = "zone_id", digits: int = 2) -> DataFrame:
    """Businesses per zone key and activity sector (the first ``digits`` characters of
    the activity code), with the sector's share of the zone's coded businesses.

    Rows without an activity code are left out of both counts.  Counts are taken
    per (zone, sector) with a map-side combine before the zone totals are joined
    back, so a zone holding most businesses adds only one row per sector.
    """
    coded = matches.filter(F.col("activity_code").isNotNull() & F.col("establishment_id").isNotNull())
    per_sector = coded.groupBy(key, F.substring("activity_code", 1, digits).alias("sector")).agg(
        F.count(F.lit(1)).alias("business_count"))
    totals = per_sector.groupBy(key).agg(F.sum("business_count").alias("_zone_total"))
    return (per_sector.join(totals, key)
            .select(key, "sector", "business_count",
                    (F.col("business_count") / F.col("_zone_total")).alias("sector_share")))


def unit_surroundings(units: DataFrame, establishments: DataFrame, incidents: DataFrame, distance: float = 1000.0,
                      srid: int = UTM_SRID, cell_size: float | None = None) -> DataFrame:
    """Businesses, distinct activity codes and incidents within ``distance`` metres of each unit's polygon.

    ``units`` must be valid and have unique ``fid`` values.  A point near several units counts for
    each, and repeated rows count each time; a unit with nothing near it has zeros.
    """
    polygons = units.select(F.col("fid").alias("_unit"), "geometry")

    def near(points: DataFrame, lon: str, lat: str) -> DataFrame:
        placed = lonlat_to_utm(spread_over_cores(points), srid, lon, lat, "x", "y").drop(lon, lat)
        return join_points_to_polygons(placed, polygons, cell_size=cell_size, distance=distance)

    business = _business_counts(near(establishments.select("establishment_id", "activity_code", "lat", "lon"), "lon", "lat"), "_unit")
    incident = near(incidents.select("latitude", "longitude"), "longitude", "latitude").groupBy("_unit").agg(
        F.count("*").alias("incident_count"))
    counts = business.join(incident, "_unit", "full").withColumnRenamed("_unit", "fid")
    return units.select("fid", "unit_id").join(counts, "fid", "left").select(
        "fid", "unit_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("business_count", "activity_diversity", "incident_count")])
