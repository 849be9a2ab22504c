"""Stage tables: intermediate and final results written as Parquet and read back.

Writing a stage cuts the lineage, so later jobs that share it read files
instead of recomputing the plan, and a lost executor only costs the tasks
of the current stage.  Layers with geometry carry their coordinate system as
field metadata (``srid``) on the geometry column.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

SRID_KEY = "srid"


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` (replacing what was there) and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def with_srid(df: DataFrame, srid: int, geometry: str = "geometry") -> DataFrame:
    """Record the coordinate system of ``geometry`` in the column metadata."""
    return df.withMetadata(geometry, {SRID_KEY: srid})


def srid_of(df: DataFrame, geometry: str = "geometry") -> int | None:
    return df.schema[geometry].metadata.get(SRID_KEY)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file under a temporary name, then rename it to a name not yet taken."""
    fs, p, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p) or not _rename(fs, tmp, p):
        raise IOError(f"could not move {tmp} to {path}")


def _rename(fs, old, new) -> bool:
    return fs.rename(old, new)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


class VersionedTable:
    """A table replaced atomically: each version is a new folder, and numbered pointer
    files name the folders in the order of their completion.

    The pointer with the highest number counts.  It appears by one rename and nothing is
    deleted, so after a stop at any step readers find the old table or the new one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _pointer(self, number: int) -> str:
        return posixpath.join(self.root, f"_CURRENT-{number:09d}")

    def current_number(self) -> int:
        """The number of the newest pointer, 0 before the first version."""
        fs, _, jvm = _fs(self.spark, self.root)
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(posixpath.join(self.root, "_CURRENT-" + "[0-9]" * 9)))
        return max((int(f.getPath().getName().rpartition("-")[2]) for f in found or ()), default=0)

    def current_path(self) -> str | None:
        number = self.current_number()
        return posixpath.join(self.root, read_text(self.spark, self._pointer(number)).strip()) if number else None

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return self.spark.read.parquet(path) if path else None

    def replace(self, df: DataFrame) -> DataFrame:
        name = f"v-{uuid.uuid4().hex}"
        path = posixpath.join(self.root, name)
        number = self.current_number()
        df.write.mode("errorifexists").parquet(path)
        write_new_text(self.spark, self._pointer(number + 1), name)
        return self.spark.read.parquet(path)
