"""The unit feature table, kept current while register archives and incident reports arrive.

Zones, units and census stay as they are, so their layers and the overlay are built once.  New
input is placed in the zones once, when it arrives: businesses as matches of the latest snapshot,
incidents as one count per zone and batch.  A refresh derives the zone features from these,
compares them with the stored ones and recomputes only the units that a changed zone reaches.

Every step writes a partition of its own or a new table version, and the record that a step is
done comes last.  A stopped job is run again with the same input: nothing is lost or counted twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaweave.plans import establishments as E
from areaweave.plans import features as FT
from areaweave.plans import interpolation as I
from areaweave.plans.maintenance import upsert_table
from areaweave.plans.pipeline import FeaturePipeline
from areaweave.session import new_run_dir
from areaweave.sources.register import archive_side
from areaweave.sources.stages import VersionedTable, path_exists, with_srid, write_stage
from areaweave.streaming.register import ingest_new_archives

PLACED_SCHEMA = "clean_rows bigint, snapshot date, archive_path string"
MATCH_SCHEMA = "zone_id string, establishment_id string, activity_code string, snapshot date, archive_path string"
COUNT_SCHEMA = "zone_id string, incident_count bigint, batch string"


class CurrentFeatures:
    """A unit feature table under ``root`` over the zones, units and census of ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str, srid: int = FT.UTM_SRID):
        self.spark, self.root, self.srid = spark, root.rstrip("/"), srid
        self.layers = FeaturePipeline(spark, source_dir, self._path("layers"), srid, reuse=True)
        self.zone_state = VersionedTable(spark, self._path("zone_features"))
        self.table = VersionedTable(spark, self._path("unit_features"))

    def _path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def _read(self, name: str, schema: str) -> DataFrame:
        if not path_exists(self.spark, self._path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _write(self, rows: DataFrame, name: str, *partitions: str) -> None:
        """Replace the partitions that ``rows`` have and leave all others."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(self._path(name)))

    def add_archives(self, lines: DataFrame) -> None:
        """Take in the archives among ``lines`` (each one whole) that are not stored yet.

        Only archives of the latest snapshot are placed in the zones; older ones change no feature.
        """
        store = ingest_new_archives(self.spark, lines, self._path("register"))
        placed = self._read("placed_archives", PLACED_SCHEMA)
        new = write_stage(store.done().join(archive_side(placed.select("archive_path")), "archive_path", "left_anti"),
                          new_run_dir(self.spark, "new-archives"))
        clean = E.clean_establishments(store.history().join(archive_side(new.select("archive_path")), "archive_path", "left_semi"))
        counts = clean.groupBy("archive_path").agg(F.count(F.lit(1)).alias("clean_rows"))
        sizes = write_stage(new.join(counts, "archive_path", "left")
                            .select(F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"), "snapshot", "archive_path"),
                            new_run_dir(self.spark, "new-archive-sizes"))
        latest = self._latest(placed.unionByName(sizes))
        if latest is not None and not sizes.filter((F.col("snapshot") == F.lit(latest)) & (F.col("clean_rows") > 0)).isEmpty():
            matches = FT.establishment_zone_matches(clean.filter(F.col("snapshot") == F.lit(latest)), self.layers.zones, self.srid)
            self._write(matches.select("zone_id", "establishment_id", "activity_code", "snapshot", "archive_path"),
                        "establishment_matches", "snapshot", "archive_path")
        self._write(sizes, "placed_archives", "snapshot", "archive_path")

    @staticmethod
    def _latest(placed: DataFrame):
        return placed.filter("clean_rows > 0").agg(F.max("snapshot")).first()[0]

    def add_reports(self, reports: DataFrame, batch: str) -> None:
        """Count the incidents of one batch per zone; a batch that is repeated under its name replaces itself."""
        matches = FT.incident_zone_matches(FT.load_incidents(reports), self.layers.zones, self.srid)
        counts = matches.groupBy("zone_id").agg(F.count(F.lit(1)).alias("incident_count"))
        self._write(counts.withColumn("batch", F.lit(batch)), "incident_counts", "batch")

    def _zone_measures(self, latest) -> DataFrame:
        zones = self.layers.zones
        businesses = self._read("establishment_matches", MATCH_SCHEMA).filter(F.col("snapshot") == F.lit(latest).cast("date"))
        incidents = self._read("incident_counts", COUNT_SCHEMA).groupBy("zone_id").agg(F.sum("incident_count").alias("incident_count"))
        wide = FT.zone_features(self.layers.attached, zones, FT.economic_features(zones, businesses), FT.incident_rates(zones, incidents))
        return wide.select(F.col("fid").alias("zone_fid"), *FT.ZONE_MEASURES)

    def touched_units(self, measures: DataFrame) -> DataFrame:
        """Ids of the units that share area with a zone whose measures differ from the stored ones."""
        stored = self.zone_state.read()
        changed = measures if stored is None else measures.subtract(stored.select(*measures.columns))
        return self.layers.fragments.join(changed.select("zone_fid"), "zone_fid", "left_semi").select("unit_id").distinct()

    def refresh(self) -> DataFrame | None:
        """Bring the units that new input touches up to date and return the whole table.

        None before the first usable archive has arrived.
        """
        placed = self._read("placed_archives", PLACED_SCHEMA)
        if placed.isEmpty():
            return None
        measures = write_stage(self._zone_measures(self._latest(placed)), new_run_dir(self.spark, "zone-measures"))
        touched = write_stage(self.touched_units(measures), new_run_dir(self.spark, "touched-units"))
        if self.table.current_path() is None or not touched.isEmpty():
            fragments = self.layers.fragments.join(touched, "unit_id", "left_semi").join(measures, "zone_fid")
            fresh = I.unit_features(self.layers.units.join(touched, "unit_id", "left_semi"), I.areal_interpolation(fragments))
            upsert_table(self.spark, self.table.root, with_srid(fresh, self.srid))
            # The zones' new state comes last: after a stop before it, the same units are computed again.
            self.zone_state.replace(measures)
        return self.table.read()
