"""Areal interpolation: moving zone measures onto target units by shared area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaweave.functions import geometry as G
from areaweave.operators.overlay import overlay_areas
from areaweave.plans.features import AREA_EPSILON, RATE_EPSILON

COUNT_MEASURES = ["population", "dwellings", "dwellings_online", "business_count", "activity_diversity"]
DENSITY_MEASURES = ["business_density", "diversity_density", "incident_density"]
UNIT_MEASURES = ["population", "dwellings", "dwellings_online", "schooling_x_population", "business_count",
                 "activity_diversity", "business_density", "diversity_density", "incident_density",
                 "mean_schooling", "pct_online"]
UNIT_COLUMNS = ["fid", "unit_id", "unit_name", "borough", "district", "geometry", *UNIT_MEASURES]


def zone_unit_fragments(units: DataFrame, zones: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Every overlapping (unit row, zone row) pair with its shared area and zone-area weight.

    Both inputs must hold valid geometry only.
    """
    left = units.select(F.col("fid").alias("unit_fid"), "unit_id", F.col("geometry").alias("_ugeom"))
    right = zones.select(F.col("fid").alias("zone_fid"), "zone_id", "zone_area",
                         F.col("geometry").alias("_zgeom"))
    pairs = overlay_areas(left, right, "_ugeom", "_zgeom", cell_size=cell_size)
    return pairs.withColumn("weight", F.col("fragment_area") / (F.col("zone_area") + AREA_EPSILON))


def areal_interpolation(fragments: DataFrame, epsilon: float = RATE_EPSILON) -> DataFrame:
    """One row per unit id: area-weighted counts, area-weighted mean densities,
    population-weighted schooling and the online percentage.

    ``fragments`` must carry the zone measures.  Rows sharing a unit id pool.
    Weights are not renormalised, so zone area outside every unit is lost, and
    ``activity_diversity`` is an apportioned sum of per-zone distinct counts.
    """
    w, a = F.col("weight"), F.col("fragment_area")
    aggs = [F.sum(F.col(m) * w).alias(m) for m in COUNT_MEASURES]
    aggs.append(F.sum(F.col("mean_schooling") * F.col("population") * w).alias("schooling_x_population"))
    aggs += [F.try_divide(F.sum(F.col(m) * a), F.sum(a)).alias(m) for m in DENSITY_MEASURES]
    out = fragments.groupBy("unit_id").agg(*aggs)
    out = out.withColumns({
        "mean_schooling": F.col("schooling_x_population") / (F.col("population") + epsilon),
        "pct_online": 100.0 * F.col("dwellings_online") / (F.col("dwellings") + epsilon),
    })
    return out.select("unit_id", *UNIT_MEASURES)


def round_half_even(col: str, digits: int):
    """Round a double half to even at ``digits`` places, on the scaled double (1.015 -> 1.01)."""
    scale = 10.0 ** digits
    return F.rint(F.col(col) * scale) / scale


def unit_features(units: DataFrame, interpolated: DataFrame) -> DataFrame:
    """Every unit row with its unit id's pooled measures; units without fragments drop out.

    Population is rounded to whole people and schooling and the online
    percentage to two decimals; the other measures stay unrounded.
    """
    out = units.join(interpolated, "unit_id", "left").filter(F.col("population").isNotNull())
    out = out.withColumns({"population": round_half_even("population", 0),
                           "mean_schooling": round_half_even("mean_schooling", 2),
                           "pct_online": round_half_even("pct_online", 2)})
    return out.select(*UNIT_COLUMNS)


def interpolation_accuracy(units: DataFrame, fragments: DataFrame, zone_features: DataFrame,
                           business_units: DataFrame, incident_units: DataFrame,
                           epsilon: float = RATE_EPSILON) -> DataFrame:
    """Estimates of each unit row from its zones beside what truly lies inside its polygon.

    ``business_units`` and ``incident_units`` hold the ``fid`` of the unit row around each
    establishment and incident, once for every point.  They are counted before any join.
    """
    zones = zone_features.select(F.col("fid").alias("zone_fid"), "business_count", "incident_density")
    estimates = fragments.join(zones, "zone_fid").groupBy(F.col("unit_fid").alias("fid")).agg(
        F.sum(F.col("business_count") * F.col("weight")).alias("estimated_businesses"),
        (F.sum(F.col("incident_density") * F.col("fragment_area")) / F.sum("fragment_area"))
        .alias("estimated_incident_density"))
    businesses = business_units.groupBy("fid").agg(F.count(F.lit(1)).alias("businesses"))
    incidents = incident_units.groupBy("fid").agg(F.count(F.lit(1)).alias("incidents"))
    actual = F.coalesce("incidents", F.lit(0)) / (F.col("unit_area") / 1e6 + epsilon)
    return (units.select("fid", "unit_id", G.polygon_area("geometry").alias("unit_area")).join(estimates, "fid")
            .join(businesses, "fid", "left").join(incidents, "fid", "left")
            .withColumns({"actual_businesses": F.coalesce("businesses", F.lit(0)).cast("bigint"),
                          "actual_incident_density": actual})
            .select("fid", "unit_id", "estimated_businesses", "actual_businesses",
                    (F.col("estimated_businesses") - F.col("actual_businesses")).alias("business_error"),
                    "estimated_incident_density", "actual_incident_density",
                    (F.col("estimated_incident_density") - F.col("actual_incident_density"))
                    .alias("incident_density_error")))


def zone_coverage(zones: DataFrame, fragments: DataFrame) -> DataFrame:
    """Share of each zone's area inside some unit (overlapping units each count)."""
    covered = fragments.groupBy("zone_fid").agg(F.sum("fragment_area").alias("covered"))
    z = zones.select(F.col("fid").alias("zone_fid"), "zone_id", "zone_area")
    out = z.join(covered, "zone_fid", "left")
    share = F.when(F.col("zone_area") == 0, F.lit(None).cast("double")) \
        .otherwise(F.coalesce(F.col("covered"), F.lit(0.0)) / F.col("zone_area"))
    return out.select("zone_fid", "zone_id", share.alias("covered_share"))


def interpolation_loss(zones: DataFrame, interpolated: DataFrame) -> DataFrame:
    """Population in census-covered zones against the population reaching the units."""
    both = (zones.select(F.col("population").alias("z"), F.lit(None).cast("double").alias("u"))
            .unionByName(interpolated.select(F.lit(None).cast("double").alias("z"), F.col("population").alias("u"))))
    out = both.agg(F.sum("z").alias("zone_population"), F.sum("u").alias("unit_population"))
    lost = F.col("zone_population") - F.col("unit_population")
    return out.select(
        F.col("zone_population").cast("double"), F.col("unit_population").cast("double"),
        lost.alias("lost"),
        F.when(F.col("zone_population") == 0, F.lit(None).cast("double"))
        .otherwise(100.0 * lost / F.col("zone_population")).alias("lost_pct"))


def unit_incident_history(fragments: DataFrame, incident_matches: DataFrame,
                          epsilon: float = RATE_EPSILON) -> DataFrame:
    """Monthly high-impact incidents per unit id, apportioned from zones.

    Incidents are counted per zone key and month of occurrence first (undated
    reports are left out), so a zone holding most of the reports adds only one
    row per month.  Each fragment then carries its zone's monthly count: the
    unit's ``incident_count`` is the zone-area-weighted sum, as for the other
    counts, and its ``incident_density`` is the fragment-area-weighted mean of
    the zones' monthly rates per km² over all of the unit's fragments (a zone
    without incidents that month weighs in with rate 0).
    """
    month = F.trunc(F.col("occurred_at").cast("date"), "month")
    zone_months = (incident_matches.filter(F.col("occurred_at").isNotNull())
                   .groupBy("zone_id", month.alias("month")).agg(F.count(F.lit(1)).alias("zone_incidents")))
    frags = fragments.select("unit_id", "zone_id", "zone_area", "fragment_area", "weight")
    covered = frags.groupBy("unit_id").agg(F.sum("fragment_area").alias("_covered"))
    rate = F.col("zone_incidents") / (F.col("zone_area") / 1e6 + epsilon)
    out = frags.join(zone_months, "zone_id").groupBy("unit_id", "month").agg(
        F.sum(F.col("zone_incidents") * F.col("weight")).alias("incident_count"),
        F.sum(rate * F.col("fragment_area")).alias("_rate_area"))
    return (out.join(covered, "unit_id")
            .select("unit_id", "month", "incident_count",
                    F.try_divide(F.col("_rate_area"), F.col("_covered")).alias("incident_density")))
