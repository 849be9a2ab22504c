"""Incremental register consolidation: batch catch-up and streaming arrival.

The history store is Parquet partitioned by ``snapshot`` and then by
``archive_path``, so every archive owns exactly one partition folder.  New
archives are written with dynamic partition overwrite: rewriting an archive
replaces its own partition and touches nothing else, which makes every write
idempotent.  A job that stops half-way is simply run again; archives already
present are skipped, archives half-written are rewritten whole.

Two entry points share the consolidation rules of the batch job:

* ``ingest_new_archives`` - add the archives of a line table that the store
  does not hold yet (restartable batch catch-up);
* ``start_register_stream`` - a Structured Streaming query over a landing
  folder in which each archive's lines arrive whole, processed per
  micro-batch with ``foreachBatch``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from areaweave.sources import register as R
from areaweave.session import new_run_dir
from areaweave.sources.stages import path_exists, write_stage

STORE_COLUMNS = ["line_number", "establishment_id", "name", "activity_code", "staff_raw", "lat", "lon",
                 "postal_code", "zone_code", "registered", "snapshot", "archive_path"]
STORE_SCHEMA = T.StructType([
    T.StructField("line_number", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in ("establishment_id", "name", "activity_code", "staff_raw")],
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    *[T.StructField(c, T.StringType()) for c in ("postal_code", "zone_code", "registered")],
    T.StructField("snapshot", T.DateType()), T.StructField("archive_path", T.StringType()),
])
SKIPPED_SCHEMA = T.StructType([T.StructField("reason", T.StringType()),
                               T.StructField("archive_path", T.StringType())])
DONE_SCHEMA = T.StructType([T.StructField("snapshot", T.DateType()),
                            T.StructField("archive_path", T.StringType())])


class HistoryStore:
    """Folder layout of an incremental register history."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history_path = posixpath.join(self.root, "history")
        self.skipped_path = posixpath.join(self.root, "skipped")
        self.done_path = posixpath.join(self.root, "done")

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def history(self) -> DataFrame:
        return self._read(self.history_path, STORE_SCHEMA).select(*R.HISTORY_COLUMNS)

    def skipped(self) -> DataFrame:
        return self._read(self.skipped_path, SKIPPED_SCHEMA).select("archive_path", "reason")

    def done(self) -> DataFrame:
        """Archives recorded as fully written."""
        return self._read(self.done_path, DONE_SCHEMA).select("archive_path", "snapshot")

    def write(self, history_rows: DataFrame, skipped: DataFrame, done: DataFrame) -> None:
        """Write (or rewrite) whole archives, their skip reasons and their done records."""
        (history_rows.select(*STORE_COLUMNS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot", "archive_path").parquet(self.history_path))
        (skipped.select("reason", "archive_path").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("archive_path").parquet(self.skipped_path))
        (done.select("snapshot", "archive_path").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("archive_path").parquet(self.done_path))


def consolidate_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Consolidate a line table holding whole archives.

    Returns ``(history_rows, skipped, done)``: the history rows, the unusable
    archives with their reason, and one record per usable archive.
    """
    # One row per archive each, written once and read by all that follows.
    spark = lines.sparkSession
    status = write_stage(R.archive_status(lines), new_run_dir(spark, "archive-status"))
    headers = write_stage(R.header_map(lines, status), new_run_dir(spark, "archive-headers"))
    parsed = R.parse_lines(lines, R.archive_side(headers))
    history_rows = R.history_rows(parsed)
    skipped = status.filter(F.col("reason").isNotNull()).select("archive_path", "reason")
    done = status.filter(F.col("reason").isNull()).select("archive_path", "snapshot")
    return history_rows, skipped, done


def ingest_new_archives(spark: SparkSession, lines: DataFrame, store_root: str) -> HistoryStore:
    """Add to the store every archive of ``lines`` it does not hold yet.

    Archives with a done or skip record are left alone.  The rest are consolidated and
    written whole, also those of which a stopped run left a part in the history: the done
    record comes last.
    """
    store = HistoryStore(spark, store_root)
    known = store.done().select("archive_path").unionByName(store.skipped().select("archive_path"))
    new_lines = lines.join(R.archive_side(known), "archive_path", "left_anti")
    history_rows, skipped, done = consolidate_lines(new_lines)
    store.write(history_rows, skipped, done)
    return store


def start_register_stream(spark: SparkSession, landing_path: str, store_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Consolidate archives as their lines land in ``landing_path`` (Parquet files).

    Each micro-batch must hold whole archives.  Batches replayed after a stop
    rewrite the same archive partitions, so no archive is repeated.
    """
    schema = spark.read.parquet(landing_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_path)
    store = HistoryStore(spark, store_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            history_rows, skipped, done = consolidate_lines(batch)
            store.write(history_rows, skipped, done)
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query
