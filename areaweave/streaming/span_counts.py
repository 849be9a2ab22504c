"""Distinct businesses and activities over any span of snapshots, from stored summaries.

Every archive is read once, when it arrives, and leaves one sketch of its establishment ids and
one of its activity codes.  Sketches merge without loss, so a span needs only those of its
archives, in whatever order these came; repeated rows and downloads change nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areaweave.plans import establishments as E
from areaweave.plans.history import date_array, snapshot_dates
from areaweave.sources.register import archive_side
from areaweave.sources.stages import path_exists
from areaweave.streaming.register import consolidate_lines

SCHEMA = "snapshot date, ids binary, activities binary, archive_path string"
#: 2 ** 16 buckets keep the standard error of a count near 0.4 %, in at most 64 KB a sketch.
LOG_BUCKETS = 16


class RegisterSummaries:
    """One stored row of sketches per archive under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, posixpath.join(root.rstrip("/"), "summaries")

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def add_archives(self, lines: DataFrame) -> None:
        """Summarise the archives among ``lines`` (each one whole) that have no summary yet.

        An archive that cannot be used or has no clean row gets an empty one.  Each archive owns its
        partition, so a run that is repeated after a stop replaces what it left.
        """
        known = self.read().select("archive_path")
        history, skipped, done = consolidate_lines(lines.join(archive_side(known), "archive_path", "left_anti"))
        sketches = E.clean_establishments(history).groupBy("archive_path").agg(
            F.hll_sketch_agg("establishment_id", LOG_BUCKETS).alias("ids"),
            F.hll_sketch_agg("activity_code", LOG_BUCKETS).alias("activities"))
        archives = done.unionByName(skipped.select("archive_path"), allowMissingColumns=True)
        (archives.join(sketches, "archive_path", "left").select("snapshot", "ids", "activities", "archive_path")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("archive_path").parquet(self.path))

    def span_counts(self) -> DataFrame:
        """Estimated distinct ids and activity codes for every pair of a first and a last snapshot."""
        used = self.read().filter("ids is not null")
        each = used.groupBy("snapshot").agg(*[F.hll_union_agg(name).alias(name) for name in ("ids", "activities")])
        firsts = F.filter(date_array(snapshot_dates(used)), lambda first: first <= F.col("snapshot"))
        span = Window.partitionBy("first_snapshot").orderBy("snapshot").rowsBetween(Window.unboundedPreceding, 0)
        return (each.withColumn("first_snapshot", F.explode(firsts))
                .select("first_snapshot", F.col("snapshot").alias("last_snapshot"),
                        F.hll_sketch_estimate(F.hll_union_agg("ids").over(span)).alias("distinct_ids"),
                        F.hll_sketch_estimate(F.hll_union_agg("activities").over(span)).alias("distinct_activities")))
