"""Streaming incident counts per zone, kept current as reports arrive.

Reports are read with Structured Streaming from a folder of Parquet files;
each arriving row is filtered to the high-impact categories, projected and
placed in the static zone layer by a stream-static broadcast join, then
counted.  No watermark is set, so rows filed long after the event still
update their count.  The running totals live in the checkpointed state store,
and each micro-batch replaces the output table atomically with the full
result, so a restart from the checkpoint neither drops nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from areaweave.plans.features import UTM_SRID, incident_zone_matches, load_incidents
from areaweave.sources.stages import VersionedTable


def _replace_each_batch(spark: SparkSession, output_root: str):
    table = VersionedTable(spark, output_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch)

    return write


def _source(spark: SparkSession, reports_path: str, max_files_per_trigger: int | None) -> DataFrame:
    schema = spark.read.parquet(reports_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(reports_path)


def _run(counts: DataFrame, spark: SparkSession, output_root: str, checkpoint: str,
         wait: bool) -> StreamingQuery:
    query = (counts.writeStream.outputMode("complete")
             .foreachBatch(_replace_each_batch(spark, output_root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    if wait:
        query.awaitTermination()
    return query


def start_zone_counts(spark: SparkSession, reports_path: str, zones: DataFrame, output_root: str,
                      checkpoint: str, max_files_per_trigger: int | None = None, srid: int = UTM_SRID,
                      wait: bool = True) -> StreamingQuery:
    """Maintain high-impact incident counts per zone id from a stream of reports."""
    matches = incident_zone_matches(load_incidents(_source(spark, reports_path, max_files_per_trigger)),
                                    zones, srid)
    counts = matches.groupBy("zone_id").agg(F.count("*").alias("incident_count"))
    return _run(counts, spark, output_root, checkpoint, wait)


def start_monthly_counts(spark: SparkSession, reports_path: str, zones: DataFrame, output_root: str,
                         checkpoint: str, max_files_per_trigger: int | None = None, srid: int = UTM_SRID,
                         wait: bool = True) -> StreamingQuery:
    """Maintain per-zone counts by calendar month of occurrence; undated reports are left out."""
    matches = incident_zone_matches(load_incidents(_source(spark, reports_path, max_files_per_trigger)),
                                    zones, srid)
    month = F.trunc(F.col("occurred_at").cast("date"), "month")
    counts = (matches.filter(F.col("occurred_at").isNotNull())
              .groupBy("zone_id", month.alias("month")).agg(F.count("*").alias("incident_count")))
    return _run(counts, spark, output_root, checkpoint, wait)


def read_counts(spark: SparkSession, output_root: str) -> DataFrame | None:
    """The current result table of a count stream."""
    return VersionedTable(spark, output_root).read()
