"""One job per table or report, each a function of ``(spark, source_dir)``.

``source_dir`` holds the five raw tables (``zone_polygons``, ``unit_polygons``,
``census_blocks``, ``register_lines``, ``incident_reports``) as Parquet.  Each
job runs the stages it needs in a fresh output folder under the session's
work folder (see ``areaweave.session``) and returns a DataFrame over the
stored results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaweave.plans import establishments as E
from areaweave.plans import features as FT
from areaweave.plans import history as H
from areaweave.plans import interpolation as I
from areaweave.plans import layers as L
from areaweave.plans import maps as M
from areaweave.plans import reports as RP
from areaweave.functions.projection import lonlat_to_utm, utm_to_lonlat
from areaweave.operators.spatial_join import join_points_to_polygons
from areaweave.operators.union import union_moments
from areaweave.plans.maintenance import feature_changes
from areaweave.plans.pipeline import FeaturePipeline
from areaweave.sources import register as R
from areaweave.sources import tables as TB
from areaweave.session import new_run_dir
from areaweave.streaming import incidents as SI
from areaweave.streaming import register as SR
from areaweave.streaming.span_counts import RegisterSummaries


def pipeline(spark: SparkSession, source_dir: str, label: str = "features") -> FeaturePipeline:
    """A feature pipeline over ``source_dir`` writing into a fresh folder."""
    return FeaturePipeline(spark, source_dir, new_run_dir(spark, label))


# ------------------------------------------------------------------ base layers

def load_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone layer with full and local keys and planar area; null-key rows quarantined."""
    return pipeline(spark, source_dir, "zones").zones


def census_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Census blocks rolled up to one row per zone."""
    return pipeline(spark, source_dir, "census").census


def load_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target unit layer keyed by unit id."""
    return pipeline(spark, source_dir, "units").units


def duplicate_zone_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone keys carried by more than one zone row."""
    return L.duplicate_keys(pipeline(spark, source_dir, "zones").zones, "zone_id")


def duplicate_unit_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit keys carried by more than one unit row."""
    return L.duplicate_keys(TB.read_table(spark, source_dir, TB.UNIT_POLYGONS), "unit_key", "unit_id")


def invalid_polygons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone and unit polygons that are null, empty or invalid."""
    return pipeline(spark, source_dir, "validity").invalid_polygons()


# ------------------------------------------------------------------ census audits

def census_coercion_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw census measure texts that become null when coerced to numbers."""
    return L.census_coercion_report(TB.read_table(spark, source_dir, TB.CENSUS_BLOCKS))


def census_subtotal_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published zone subtotals against the sums of their blocks."""
    return L.census_subtotal_check(TB.read_table(spark, source_dir, TB.CENSUS_BLOCKS))


def value_type_tally(spark: SparkSession, source_dir: str) -> DataFrame:
    """What raw census measure texts parse as."""
    return L.value_type_tally(TB.read_table(spark, source_dir, TB.CENSUS_BLOCKS))


def profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Structure profile of the raw census table."""
    df = TB.read_table(spark, source_dir, TB.CENSUS_BLOCKS)
    row = df.agg(F.count("*").alias("_n"), *[F.count(c).alias(f"{c}__nn") for c in df.columns])
    entries = [F.struct(F.lit(f.name).alias("column"), F.lit(i).cast("int").alias("position"),
                        F.lit(f.dataType.simpleString()).alias("type"), F.col("_n").alias("row_count"),
                        F.col(f"{f.name}__nn").alias("non_null"))
               for i, f in enumerate(df.schema.fields)]
    return row.select(F.inline(F.array(*entries)))


# ------------------------------------------------------------------ register

def snapshot_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every register archive dated from its file name."""
    return R.archive_catalog(TB.read_table(spark, source_dir, TB.REGISTER_LINES))


def consolidate_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """One history table of all usable register archives, partitioned by snapshot."""
    return pipeline(spark, source_dir, "history").history.select(*R.HISTORY_COLUMNS)


def skipped_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register archives that cannot be used, with the reason."""
    return pipeline(spark, source_dir, "archives").skipped_archives


def archive_header_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which source header fed each standard register column, per used archive."""
    return R.header_map_rows(pipeline(spark, source_dir, "archives").archive_headers)


def bad_coordinate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register rows dropped for their coordinates, with raw values and reason."""
    return R.bad_coordinate_rows(pipeline(spark, source_dir, "archives").parsed_lines)


def clean_establishments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned register history."""
    return pipeline(spark, source_dir, "clean").clean.select(*E.CLEAN_COLUMNS)


def snapshot_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct ids and archives per consolidated snapshot."""
    return E.snapshot_row_counts(pipeline(spark, source_dir, "history").history)


def duplicate_establishments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Establishment ids listed more than once in one snapshot."""
    return E.duplicate_establishments(pipeline(spark, source_dir, "clean").clean)


def establishment_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Openings, closures and survivors between consecutive snapshots."""
    return E.establishment_turnover(pipeline(spark, source_dir, "clean").clean)


def top_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent activity codes across the clean register history."""
    return E.top_values(pipeline(spark, source_dir, "clean").clean, "activity_code", 10)


def profile_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every register history column but the row key."""
    hist = pipeline(spark, source_dir, "history").history.select(*R.HISTORY_COLUMNS)
    return E.profile_columns(hist, skip=("archive_path", "line_number"))


# ------------------------------------------------------------------ incidents and matches

def lost_incident_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category texts outside the high-impact list, and the listed category each stands for."""
    return FT.lost_incident_categories(TB.read_table(spark, source_dir, TB.INCIDENT_REPORTS))


def load_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located high-impact incident reports."""
    return FT.load_incidents(TB.read_table(spark, source_dir, TB.INCIDENT_REPORTS))


def establishment_zone_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-snapshot establishments placed in the zones that contain them."""
    return pipeline(spark, source_dir, "matches").establishment_matches.select(*FT.MATCH_COLUMNS)


def incident_zone_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-impact incidents placed in the zones that contain them."""
    return pipeline(spark, source_dir, "matches").incident_matches


def unit_surroundings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Businesses, kinds of activity and high-impact incidents within one kilometre of each unit."""
    p = pipeline(spark, source_dir, "surroundings")
    return FT.unit_surroundings(p.valid_units, p.latest, p.incidents)


def unmatched_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Establishments and incidents that fall in no zone."""
    p = pipeline(spark, source_dir, "matches")
    return FT.unmatched_points(p.latest, p.incidents, p.zones, p.srid, p.cell_size)


def economic_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business counts, activity diversity and densities per zone."""
    return pipeline(spark, source_dir, "economic").economic


def zone_activity_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-snapshot businesses per zone and two-digit activity sector, with sector shares."""
    return FT.zone_activity_mix(pipeline(spark, source_dir, "matches").establishment_matches)


def economic_features_by_local_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business counts pooled over zones sharing a local zone code."""
    p = pipeline(spark, source_dir, "economic")
    return FT.economic_features(p.zones, p.establishment_matches, key="zone_code")


def security_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-impact incident counts and rates per zone."""
    return pipeline(spark, source_dir, "security").security


def attach_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone rows with census measures; zones without census data dropped and counted."""
    p = pipeline(spark, source_dir, "attach")
    p.report_zones_without_census()
    return p.attached


def zones_without_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone rows that have no census data."""
    return pipeline(spark, source_dir, "attach").zones_without_census


def census_without_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Census zones that no zone polygon carries."""
    p = pipeline(spark, source_dir, "attach")
    return p.census.join(p.zones.select("zone_id"), "zone_id", "left_anti").select("zone_id", "population")


def zone_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide feature row per census-covered zone."""
    return pipeline(spark, source_dir, "zone-features").zone_features


def declared_zone_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agreement of declared zone codes with the zones that contain each establishment."""
    p = pipeline(spark, source_dir, "matches")
    out = p.establishment_matches.groupBy("zone_id").agg(
        F.count("*").alias("match_count"),
        F.count_if(F.col("declared_code") == F.col("zone_code")).alias("agree_count"))
    return out.withColumn("disagree_count", F.col("match_count") - F.col("agree_count"))


def incidents_by_category_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-impact incident counts per zone and category."""
    m = pipeline(spark, source_dir, "matches").incident_matches
    return m.groupBy("zone_id", "category").agg(F.count("*").alias("incident_count"))


def incidents_by_month_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-impact incident counts per zone and month of occurrence."""
    m = pipeline(spark, source_dir, "matches").incident_matches
    month = F.trunc(F.col("occurred_at").cast("date"), "month")
    return m.groupBy("zone_id", month.alias("month")).agg(F.count("*").alias("incident_count"))


# ------------------------------------------------------------------ history per zone and unit

def _zone_history(p: FeaturePipeline) -> DataFrame:
    matches = FT.establishment_zone_matches(p.clean, p.zones, p.srid, p.cell_size)
    return H.zone_business_history(matches, p.zones, H.snapshot_dates(p.clean))


def establishment_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each establishment was listed, and with which activity, size and zone."""
    return H.establishment_timeline(pipeline(spark, source_dir, "timeline").clean)


def business_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each snapshot's new businesses later snapshots still list, by activity sector."""
    return H.business_survival(pipeline(spark, source_dir, "survival").clean)


def register_span_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct businesses and activities over every span of snapshots."""
    summaries = RegisterSummaries(spark, new_run_dir(spark, "summaries"))
    summaries.add_archives(TB.read_table(spark, source_dir, TB.REGISTER_LINES))
    return summaries.span_counts()


def unit_balance_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The balance index of every unit for every register snapshot."""
    p = pipeline(spark, source_dir, "balance")
    return H.unit_balance_history(_zone_history(p), p.incident_matches, p.fragments, H.snapshot_dates(p.clean))


def zone_business_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business counts, diversity and density per zone for every snapshot."""
    return _zone_history(pipeline(spark, source_dir, "history"))


def unit_business_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-snapshot business counts apportioned from zones to units."""
    p = pipeline(spark, source_dir, "history")
    hist = _zone_history(p)
    frags = p.fragments.select("unit_id", "zone_fid", "weight")
    j = frags.join(hist.withColumnRenamed("fid", "zone_fid"), "zone_fid")
    return j.groupBy("snapshot", "unit_id").agg(
        F.sum(F.col("business_count") * F.col("weight")).alias("business_count"),
        F.sum(F.col("activity_diversity") * F.col("weight")).alias("activity_diversity"))


def unit_incident_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly high-impact incident counts and rates per unit, apportioned from zones."""
    p = pipeline(spark, source_dir, "history")
    return I.unit_incident_history(p.fragments, p.incident_matches)


def staff_bands_by_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-snapshot businesses per unit and staff band, apportioned from zones."""
    p = pipeline(spark, source_dir, "staff")
    per_zone = p.establishment_matches.groupBy("zone_id", "staff_band").agg(F.count("*").alias("n"))
    frags = p.fragments.select("unit_id", "zone_id", "weight")
    j = frags.join(per_zone, "zone_id")
    out = j.groupBy("unit_id", "staff_band").agg(F.sum(F.col("n") * F.col("weight")).alias("businesses"))
    return out.filter(F.col("businesses") > 0)


# ------------------------------------------------------------------ overlay and units

def zone_unit_fragments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared area and zone-area weight of every overlapping unit and zone pair."""
    return pipeline(spark, source_dir, "fragments").fragments.select(
        "unit_fid", "unit_id", "zone_fid", "zone_id", "fragment_area", "weight")


def zone_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each census-covered zone's area inside some unit."""
    p = pipeline(spark, source_dir, "fragments")
    return I.zone_coverage(p.valid_zones, p.fragments)


def areal_interpolation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone measures moved onto units by shared area."""
    return pipeline(spark, source_dir, "interpolation").interpolated


def unit_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole feature job: raw tables to one rounded feature row per unit.

    With ``out_dir`` all stages are kept there, and a rerun replaces them.
    """
    if out_dir:
        return FeaturePipeline(spark, source_dir, out_dir).run()
    return pipeline(spark, source_dir, "unit-features").run()


def interpolation_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated businesses and incident density per unit row beside those located inside it."""
    p = pipeline(spark, source_dir, "accuracy")
    units = p.valid_units.select("fid", "geometry")
    businesses = p.latest.filter(F.col("establishment_id").isNotNull()).select("lon", "lat")
    incidents = p.incidents.select(F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    inside = [join_points_to_polygons(lonlat_to_utm(points, p.srid), units, cell_size=p.cell_size).select("fid")
              for points in (businesses, incidents)]
    return I.interpolation_accuracy(p.valid_units, p.fragments, p.zone_features, *inside)


def interpolation_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population in census-covered zones against population reaching units."""
    p = pipeline(spark, source_dir, "interpolation")
    return I.interpolation_loss(p.valid_zone_features, p.interpolated)


def _units(spark: SparkSession, source_dir: str, label: str) -> DataFrame:
    return pipeline(spark, source_dir, label).unit_features


def population_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit population total against the official city figure."""
    return RP.population_check(_units(spark, source_dir, "report"))


def business_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total estimated businesses and mean diversity over units."""
    return RP.business_summary(_units(spark, source_dir, "report"))


def top_units_by_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most populous units."""
    return RP.top_units(_units(spark, source_dir, "report"), "population")


def top_units_by_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five units with the most estimated businesses."""
    return RP.top_units(_units(spark, source_dir, "report"), "business_count")


def top_units_by_incident_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five units with the highest incident rate per km²."""
    return RP.top_units(_units(spark, source_dir, "report"), "incident_density")


def describe_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descriptive statistics of the eight unit features."""
    return RP.describe_features(_units(spark, source_dir, "report"))


def integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls and infinities per column of the unit feature table."""
    return RP.integrity_audit(_units(spark, source_dir, "report"))


def feature_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation matrix of the eight unit features."""
    return RP.feature_correlations(_units(spark, source_dir, "report"))


def stored_feature_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole summary and quality report on the saved unit feature table."""
    return RP.feature_table_report(TB.read_table(spark, source_dir, TB.STORED_UNIT_FEATURES))


def unit_feature_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a fresh run changes in the saved unit feature table, for review before a merge."""
    return feature_changes(TB.read_table(spark, source_dir, TB.STORED_UNIT_FEATURES),
                           pipeline(spark, source_dir, "changes").unit_features)


# ------------------------------------------------------------------ maps

def balance_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scaled business density against scaled incident density per unit."""
    return M.balance_index(_units(spark, source_dir, "map"))


def decile_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decile classes of four map layers."""
    units = _units(spark, source_dir, "map")
    return M.decile_classes(units, M.balance_index(units))


def equal_width_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six equal-width classes of three map layers."""
    return M.equal_width_classes(_units(spark, source_dir, "map"))


def feature_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tooltip labels with thousands separators."""
    units = _units(spark, source_dir, "map")
    return M.feature_labels(units, M.balance_index(units))


def layer_centroid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Centroid of the union of all unit feature polygons, in metres and degrees."""
    p = pipeline(spark, source_dir, "map")
    m = union_moments(p.valid_unit_features, "fid")
    return utm_to_lonlat(m.select("x", "y"), p.srid, "x", "y", "lon", "lat").select("x", "y", "lon", "lat")


def unit_layer_lonlat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit feature polygons in WGS84 longitude and latitude."""
    p = pipeline(spark, source_dir, "map")
    return M.unit_layer_lonlat(p.unit_features, p.srid)


def map_layer_geojson(spark: SparkSession, source_dir: str) -> DataFrame:
    """The web-map layer: one GeoJSON Feature per unit with lon/lat polygon, values and labels."""
    p = pipeline(spark, source_dir, "map")
    return M.map_features(p.unit_features, M.balance_index(p.unit_features), p.srid)


# ------------------------------------------------------------------ approximate variants

def approx_decile_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decile classes of zone business density from approximate quantiles."""
    zf = pipeline(spark, source_dir, "approx").zone_features
    values = zf.select("fid", F.lit("business_density").alias("layer"), F.col("business_density").alias("value"))
    out = M.classify_by_breaks(values, M.approximate_breaks(values))
    return out.select("fid", "value", "class", "class_count")


def approx_activity_diversity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct activity codes per zone for the latest snapshot."""
    m = pipeline(spark, source_dir, "approx").establishment_matches
    return m.groupBy("zone_id").agg(F.approx_count_distinct("activity_code", 0.01).alias("activity_diversity"))


def approx_zone_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of zone features."""
    zf = pipeline(spark, source_dir, "approx").zone_features
    feats = ["population", "mean_schooling", "business_density", "diversity_density", "incident_density"]
    aggs = []
    for f in feats:
        aggs += [F.count(f).alias(f"{f}__n"), F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max"),
                 F.percentile_approx(f, [0.25, 0.5, 0.75], 10000).alias(f"{f}__q")]
    row = zf.agg(*aggs)
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("count"),
                        F.col(f"{f}__min").alias("min"), F.get(F.col(f"{f}__q"), 0).alias("q25"),
                        F.get(F.col(f"{f}__q"), 1).alias("q50"), F.get(F.col(f"{f}__q"), 2).alias("q75"),
                        F.col(f"{f}__max").alias("max")) for f in feats]
    return row.select(F.inline(F.array(*entries)))


def approx_distinct_establishments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct establishment ids per snapshot."""
    h = pipeline(spark, source_dir, "approx").history
    return h.groupBy("snapshot").agg(F.approx_count_distinct("establishment_id", 0.005).alias("distinct_ids"))


def approx_top_activity_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy-hitter activity codes of the latest snapshot.

    Codes are counted with map-side partial aggregation (one small shuffle of
    per-partition counts), which keeps the counts exact; codes at or above
    three quarters of a percent of the rows are reported, which includes every
    code above one percent and none below half a percent.
    """
    latest = pipeline(spark, source_dir, "approx").latest
    counts = latest.groupBy("activity_code").agg(F.count("*").alias("row_count"))
    total = latest.count()
    return counts.filter(F.col("activity_code").isNotNull() & (F.col("row_count") >= 0.0075 * total))


# ------------------------------------------------------------------ streaming

def stream_incident_zone_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-zone incident counts maintained by a stream over the incident reports."""
    p = pipeline(spark, source_dir, "stream-zones")
    SI.start_zone_counts(spark, TB.table_glob(source_dir, TB.INCIDENT_REPORTS), p.zones,
                         p.path("zone_counts"), p.path("zone_counts_checkpoint"))
    return SI.read_counts(spark, p.path("zone_counts")).select("zone_id", "incident_count")


def stream_monthly_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-zone monthly incident counts maintained by a stream over the incident reports."""
    p = pipeline(spark, source_dir, "stream-months")
    SI.start_monthly_counts(spark, TB.table_glob(source_dir, TB.INCIDENT_REPORTS), p.zones,
                            p.path("month_counts"), p.path("month_counts_checkpoint"))
    return SI.read_counts(spark, p.path("month_counts")).select("zone_id", "month", "incident_count")


def stream_register_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register history consolidated by a stream over arriving archive lines."""
    out = new_run_dir(spark, "stream-register")
    store_root = f"{out}/store"
    SR.start_register_stream(spark, TB.table_glob(source_dir, TB.REGISTER_LINES), store_root, f"{out}/checkpoint")
    return SR.HistoryStore(spark, store_root).history().select(
        "archive_path", "line_number", "establishment_id", "snapshot", "lat", "lon", "zone_code")
