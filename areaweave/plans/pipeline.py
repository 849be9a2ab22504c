"""The feature pipeline: raw tables to per-zone and per-unit features.

``FeaturePipeline`` builds each stage once, on demand, and writes the stages
that later work shares (zones, census by zone, register history and clean
register, matches, zone features, fragments and unit features) under its
output folder, reading them back so that every later plan starts from files.
Rerunning into the same folder replaces the outputs, unless ``reuse`` is set:
then stages that were completely written before are opened as they are, so reports on a
finished run read no raw table.

Data flow::

    census blocks --> sum/mean per zone -------------------------------+
    register lines -> archives -> history -> clean -> latest -> zone --+-> zone features -+
    incident reports -> high-impact -> zone ---------------------------+                  +-> overlay -> units
    unit polygons -----------------------------------------------------------------------+
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaweave.operators.validity import valid_only, with_problem
from areaweave.plans import establishments as E
from areaweave.plans import features as FT
from areaweave.plans import interpolation as I
from areaweave.plans import layers as L
from areaweave.sources import register as R
from areaweave.sources import tables as TB
from areaweave.sources.stages import path_exists, read_stage, with_srid, write_stage

log = logging.getLogger("areaweave")


class NoUsableArchives(RuntimeError):
    """Raised when no register archive can be consolidated."""


class FeaturePipeline:
    """Stages of the feature job over the five raw tables in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, out_dir: str, srid: int = FT.UTM_SRID,
                 cell_size: float | None = None, reuse: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.out_dir = out_dir.rstrip("/")
        self.srid = srid
        self.cell_size = cell_size
        self.reuse = reuse

    # -------------------------------------------------------------- helpers
    def raw(self, name: str) -> DataFrame:
        return TB.read_table(self.spark, self.source_dir, name)

    def path(self, stage: str) -> str:
        return posixpath.join(self.out_dir, stage)

    def _stage(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """The stored stage, built and written first unless it may be reused and is complete."""
        if self.reuse and path_exists(self.spark, posixpath.join(self.path(name), "_SUCCESS")):
            return read_stage(self.spark, self.path(name))
        return write_stage(build(), self.path(name), partition_by)

    # -------------------------------------------------------------- zones
    @cached_property
    def _zones_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return (self._stage("zones", lambda: L.load_zones(self.raw(TB.ZONE_POLYGONS))[0]),
                self._stage("zones_rejected", lambda: L.load_zones(self.raw(TB.ZONE_POLYGONS))[1]))

    @property
    def zones(self) -> DataFrame:
        return self._zones_and_rejects[0]

    @property
    def zones_rejected(self) -> DataFrame:
        return self._zones_and_rejects[1]

    @cached_property
    def census(self) -> DataFrame:
        return self._stage("census_by_zone", lambda: L.census_by_zone(self.raw(TB.CENSUS_BLOCKS)))

    @cached_property
    def units(self) -> DataFrame:
        return L.load_units(self.raw(TB.UNIT_POLYGONS))

    # -------------------------------------------------------------- register
    @cached_property
    def archive_status(self) -> DataFrame:
        return self._stage("archive_status", lambda: R.archive_status(self.raw(TB.REGISTER_LINES)))

    @cached_property
    def archive_headers(self) -> DataFrame:
        headers = self._stage("archive_headers", lambda: R.header_map(self.raw(TB.REGISTER_LINES), self.archive_status))
        n = headers.count()
        if n == 0:
            raise NoUsableArchives("no register archive is usable; refusing to reuse an older history")
        self._broadcast_headers = n <= R.MAX_BROADCAST_ARCHIVES
        return headers

    @cached_property
    def parsed_lines(self) -> DataFrame:
        headers = self.archive_headers
        if self._broadcast_headers:
            headers = F.broadcast(headers)
        return R.parse_lines(self.raw(TB.REGISTER_LINES), headers)

    @cached_property
    def history(self) -> DataFrame:
        return self._stage("register_history", lambda: R.history_rows(self.parsed_lines), ["snapshot"])

    @cached_property
    def skipped_archives(self) -> DataFrame:
        return self.archive_status.filter(F.col("reason").isNotNull()).select("archive_path", "reason")

    @cached_property
    def clean(self) -> DataFrame:
        return self._stage("register_clean", lambda: E.clean_establishments(self.history), ["snapshot"])

    @cached_property
    def latest(self) -> DataFrame:
        return E.latest_snapshot(self.clean)

    # -------------------------------------------------------------- incidents
    @cached_property
    def incidents(self) -> DataFrame:
        return FT.load_incidents(self.raw(TB.INCIDENT_REPORTS))

    # -------------------------------------------------------------- matches and features
    @cached_property
    def establishment_matches(self) -> DataFrame:
        return self._stage("establishment_matches", lambda: FT.establishment_zone_matches(
            self.latest, self.zones, self.srid, self.cell_size))

    @cached_property
    def incident_matches(self) -> DataFrame:
        return self._stage("incident_matches", lambda: FT.incident_zone_matches(
            self.incidents, self.zones, self.srid, self.cell_size))

    @cached_property
    def economic(self) -> DataFrame:
        return FT.economic_features(self.zones, self.establishment_matches)

    @cached_property
    def security(self) -> DataFrame:
        return FT.security_features(self.zones, self.incident_matches)

    @cached_property
    def attached(self) -> DataFrame:
        return FT.attach_census(self.zones, self.census)

    @cached_property
    def zones_without_census(self) -> DataFrame:
        return self.zones.join(self.census.select("zone_id"), "zone_id", "left_anti").select("fid", "zone_id")

    def report_zones_without_census(self) -> int:
        n = self.zones_without_census.count()
        log.info("%d zone rows have no census data and leave the analysis", n)
        return n

    @cached_property
    def zone_features(self) -> DataFrame:
        return self._stage("zone_features", lambda: FT.zone_features(
            self.attached, self.zones, self.economic, self.security))

    # -------------------------------------------------------------- overlay and units
    @cached_property
    def valid_zones(self) -> DataFrame:
        """Zones with census data and a valid polygon, which are those that the overlay cuts.

        Stored, like the valid units, as the overlay reads each layer several times. So no task needs
        Python workers for the checks beside that for the areas.
        """
        return self._stage("valid_zones", lambda: valid_only(self.zones.join(self.attached.select("fid"), "fid", "left_semi")))

    @cached_property
    def valid_zone_features(self) -> DataFrame:
        return valid_only(self.zone_features)

    @cached_property
    def valid_units(self) -> DataFrame:
        return self._stage("valid_units", lambda: valid_only(self.units))

    @cached_property
    def valid_unit_features(self) -> DataFrame:
        return self._stage("valid_unit_features", lambda: valid_only(self.unit_features.select("fid", "geometry")))

    @cached_property
    def fragments(self) -> DataFrame:
        """Which share of each zone lies in which unit; needs neither register nor incidents."""
        return self._stage("fragments", lambda: I.zone_unit_fragments(
            self.valid_units, self.valid_zones, self.cell_size))

    @cached_property
    def interpolated(self) -> DataFrame:
        measures = self.zone_features.select(F.col("fid").alias("zone_fid"), *FT.ZONE_MEASURES)
        return I.areal_interpolation(self.fragments.join(measures, "zone_fid"))

    @cached_property
    def unit_features(self) -> DataFrame:
        uf = self._stage("unit_features", lambda: with_srid(I.unit_features(self.units, self.interpolated), self.srid))
        total = uf.agg(F.sum("population")).first()[0]
        log.info("total unit population: %s", total)
        return uf

    def invalid_polygons(self) -> DataFrame:
        z = with_problem(self.raw(TB.ZONE_POLYGONS).select("fid", "geometry"))
        u = with_problem(self.raw(TB.UNIT_POLYGONS).select("fid", "geometry"))
        def pick(df: DataFrame, layer: str) -> DataFrame:
            return df.filter(F.col("problem").isNotNull()).select(
                F.lit(layer).alias("layer"), "fid", F.col("problem").alias("reason"))

        return pick(z, "zone").unionByName(pick(u, "unit"))

    def run(self) -> DataFrame:
        """Run every stage from the raw tables and return the stored unit features."""
        self.report_zones_without_census()
        return self.unit_features
