"""Histories over the register snapshots: per establishment, per zone and per unit.

The list of snapshots is small (one date for each register download), so it may be
numbered in one task, broadcast or written into an expression.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areaweave.plans.features import AREA_EPSILON, RATE_EPSILON
from areaweave.plans.maps import BALANCE_OFFSET

#: What an establishment keeps for as long as a run of its timeline lasts.
TRAITS = ["activity_code", "staff_band", "zone_code"]


def snapshot_dates(clean: DataFrame) -> list[datetime.date]:
    """The snapshots of the clean register, oldest first."""
    return sorted(row[0] for row in clean.select("snapshot").distinct().collect())


def date_array(dates: list[datetime.date]) -> Column:
    return F.array(*[F.lit(d) for d in dates]).cast("array<date>")


def _listed_once(clean: DataFrame) -> DataFrame:
    """One row of ``traits`` per id and snapshot; if a snapshot repeats an id, the first line of the first archive counts."""
    return (clean.filter(F.col("establishment_id").isNotNull()).groupBy("establishment_id", "snapshot")
            .agg(F.min_by(F.struct(*TRAITS), F.struct("archive_path", "line_number")).alias("traits")))


def business_survival(clean: DataFrame) -> DataFrame:
    """How many of each snapshot's newcomers every later snapshot still lists, by activity sector.

    The sector is the two-digit start of the activity code at the opening, else null.  Ids of the first
    snapshot that lists any are left out, as they may be much older.  An id is brought together once,
    as its opening and the set of its snapshots; then only counts move.
    """
    dates = snapshot_dates(clean)
    listed = _listed_once(clean).groupBy("establishment_id").agg(
        F.min("snapshot").alias("opened_in"), F.min_by("traits", "snapshot")["activity_code"].alias("code"),
        F.collect_list("snapshot").alias("snapshots"))
    sector = F.when(F.col("code").rlike("^[0-9]{2}"), F.substring("code", 1, 2))
    counts = (listed.select("opened_in", sector.alias("sector"), F.explode("snapshots").alias("snapshot"))
              .groupBy("opened_in", "sector", "snapshot").agg(F.count(F.lit(1)).alias("listed")))
    # One row per cohort, with its few counts as a map.
    cohorts = counts.groupBy("opened_in", "sector").agg(F.map_from_entries(F.collect_list(F.struct("snapshot", "listed"))).alias("by_date"))
    earliest = counts.agg(F.min("opened_in").alias("earliest"))
    later = F.filter(date_array(dates), lambda d: d >= F.col("opened_in"))
    opened, found = F.col("by_date")[F.col("opened_in")], F.coalesce(F.try_element_at("by_date", F.col("snapshot")), F.lit(0))
    return (cohorts.join(F.broadcast(earliest), F.col("opened_in") > F.col("earliest")).withColumn("snapshot", F.explode(later))
            .select("opened_in", "sector", "snapshot", opened.alias("opened"), found.alias("listed"), (found / opened).alias("share")))


def establishment_timeline(clean: DataFrame) -> DataFrame:
    """One row per establishment and unbroken run of snapshots that list it unchanged.

    A run ends when a snapshot lacks the id or when its activity, staff band or zone code
    changes.  Repeated lines are combined before the shuffle by id, so an id has at most one row per snapshot there.
    """
    numbers = clean.select("snapshot").distinct().select(
        "snapshot", F.row_number().over(Window.orderBy("snapshot")).alias("position"),
        F.max("snapshot").over(Window.partitionBy()).alias("latest"))
    listed = _listed_once(clean)
    by_id = Window.partitionBy("establishment_id").orderBy("snapshot")
    goes_on = ((F.col("position") == F.lag("position").over(by_id) + 1)
               & F.col("traits").eqNullSafe(F.lag("traits").over(by_id)))
    runs = (listed.join(F.broadcast(numbers), "snapshot")
            .withColumn("starts", F.when(goes_on, 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(by_id)))
    return (runs.groupBy("establishment_id", "run")
            .agg(F.min("snapshot").alias("valid_from"), F.max("snapshot").alias("valid_to"),
                 F.count(F.lit(1)).alias("snapshot_count"), F.max("latest").alias("latest"),
                 F.first("traits").alias("traits"))
            .select("establishment_id", "valid_from", "valid_to", "snapshot_count",
                    (F.col("valid_to") == F.col("latest")).alias("is_current"), "traits.*"))


def zone_business_history(matches: DataFrame, zones: DataFrame, snapshots: list[datetime.date]) -> DataFrame:
    """Business count, activity diversity and density of every zone row in every snapshot.

    ``matches`` places the whole clean register in the zones.  Zones without businesses count 0.
    """
    counts = matches.groupBy("snapshot", "zone_id").agg(F.count("establishment_id").alias("business_count"),
                                                        F.count_distinct("activity_code").alias("activity_diversity"))
    grid = zones.select("fid", "zone_id", "zone_area", F.explode(date_array(snapshots)).alias("snapshot"))
    out = grid.join(counts, ["snapshot", "zone_id"], "left").withColumns({
        "business_count": F.coalesce("business_count", F.lit(0)).cast("bigint"),
        "activity_diversity": F.coalesce("activity_diversity", F.lit(0)).cast("bigint")})
    return out.select("snapshot", "fid", "zone_id", "business_count", "activity_diversity",
                      (F.col("business_count") / (F.col("zone_area") / 1e6 + AREA_EPSILON)).alias("business_density"))


def unit_balance_history(zone_history: DataFrame, incident_matches: DataFrame, fragments: DataFrame,
                         snapshots: list[datetime.date]) -> DataFrame:
    """Balance index per unit id and snapshot: business density against incident density.

    An incident belongs to the first snapshot after the day it happened, so each snapshot is set
    against what happened since the one before.  Both densities are means over the unit's
    fragments, weighted by area, and scaled to 0..1 among the units of the same snapshot.
    """
    day = F.col("occurred_at").cast("date")
    period = F.get(F.filter(date_array(snapshots), lambda s: s > day), 0)
    incidents = (incident_matches.groupBy("zone_id", period.alias("snapshot")).agg(F.count(F.lit(1)).alias("incidents"))
                 .filter(F.col("snapshot").isNotNull()))
    parts = fragments.filter(F.col("unit_id").isNotNull()).select("unit_id", F.col("zone_fid").alias("fid"),
                                                                  "zone_area", "fragment_area")
    rate = F.coalesce("incidents", F.lit(0)) / (F.coalesce("zone_area", F.lit(0.0)) / 1e6 + RATE_EPSILON)

    def area_mean(value: Column) -> Column:
        return F.sum(value * F.col("fragment_area")) / F.sum("fragment_area")

    units = (parts.join(zone_history.select("fid", "zone_id", "snapshot", "business_density"), "fid")
             .join(incidents, ["zone_id", "snapshot"], "left").groupBy("snapshot", "unit_id")
             .agg(area_mean(F.col("business_density")).alias("business_density"),
                  area_mean(rate).alias("incident_density")))
    densities = ["business_density", "incident_density"]
    ranges = units.groupBy("snapshot").agg(*[f(d).alias(f"{d}_{end}") for d in densities
                                             for f, end in ((F.min, "min"), (F.max, "max"))])

    def scaled(d: str) -> Column:
        low, high = F.col(f"{d}_min"), F.col(f"{d}_max")
        return F.when(high == low, F.lit(0.0)).otherwise((F.col(d) - low) / (high - low))

    return (units.join(F.broadcast(ranges), "snapshot")
            .select("snapshot", "unit_id", *densities, scaled("business_density").alias("business_scaled"),
                    scaled("incident_density").alias("incident_scaled"))
            .withColumn("balance_index", F.col("business_scaled") / (F.col("incident_scaled") + BALANCE_OFFSET)))
