"""Keeping stored tables current: key-based upserts with atomic replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaweave.plans.interpolation import UNIT_MEASURES
from areaweave.sources.stages import VersionedTable


def merge_by_key(stored: DataFrame | None, fresh: DataFrame, key: str = "fid") -> DataFrame:
    """Every fresh row, plus every stored row whose key the fresh rows do not have."""
    if stored is None:
        return fresh
    kept = stored.join(fresh.select(key), key, "left_anti").select(*fresh.columns)
    return fresh.unionByName(kept)


def feature_changes(stored: DataFrame, fresh: DataFrame, features: list[str] = UNIT_MEASURES) -> DataFrame:
    """How every feature of every unit row would change if ``fresh`` were merged into ``stored``.

    ``status`` tells on which side the ``fid`` stands.  NaN in the stored table counts as unknown.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        values = [F.nullif(F.col(f).cast("double"), F.lit(float("nan"))).alias(f) for f in features]
        return df.select("fid", F.col("unit_id").alias(f"{name}_id"), F.struct(*values).alias(name))

    both = side(stored, "stored").join(side(fresh, "fresh"), "fid", "full")
    status = (F.when(F.col("stored").isNull(), "fresh_only").when(F.col("fresh").isNull(), "stored_only")
              .otherwise("both"))
    unit_id = F.when(F.col("fresh").isNull(), F.col("stored_id")).otherwise(F.col("fresh_id"))
    return (both.select("fid", unit_id.alias("unit_id"), status.alias("status"), F.inline(F.array(*[
                F.struct(F.lit(f).alias("feature"), F.col(f"stored.{f}").alias("stored_value"),
                         F.col(f"fresh.{f}").alias("fresh_value")) for f in features])))
            .select("fid", "feature", "unit_id", "status", "stored_value", "fresh_value",
                    (F.col("fresh_value") - F.col("stored_value")).alias("change")))


def upsert_table(spark: SparkSession, table_root: str, fresh: DataFrame, key: str = "fid") -> DataFrame:
    """Merge ``fresh`` into the versioned table at ``table_root`` and switch to the result.

    The merged table is written as a new version and made current by renaming
    a small pointer file, so readers see either the old or the new table.  Running
    the merge again (for example after a stop) yields the same table.
    """
    table = VersionedTable(spark, table_root)
    return table.replace(merge_by_key(table.read(), fresh, key))
