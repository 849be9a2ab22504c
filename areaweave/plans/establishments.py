"""Register history jobs: cleaning, snapshot selection and history reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areaweave.functions.keys import normalize_zone_code

# Staff-size spellings (lower-cased, not trimmed) and the band each maps to.
STAFF_BANDS = {
    "1": "0-5", "0 a 5 personas": "0-5",
    "2": "6-10", "6 a 10 personas": "6-10",
    "3": "11-30", "11 a 30 personas": "11-30",
    "4": "31-50", "31 a 50 personas": "31-50",
    "5": "51-100", "51 a 100 personas": "51-100",
    "6": "101-250", "101 a 250 personas": "101-250",
    "7": "251 y más", "251 y mas personas": "251 y más", "251 y más personas": "251 y más",
    "13": "No especificado", "no especificado": "No especificado",
}

CLEAN_COLUMNS = ["archive_path", "line_number", "establishment_id", "snapshot", "lat", "lon",
                 "zone_code", "postal_code", "activity_code", "staff_band"]


def staff_band(col: str = "staff_raw"):
    """Map a raw staff-size text to its band; unknown or null text gives null."""
    bands = F.create_map(*[x for k, v in STAFF_BANDS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(bands, F.lower(F.col(col)))


def clean_establishments(history: DataFrame) -> DataFrame:
    """Drop null-island rows and rows without a zone code; standardise staff bands and zone codes."""
    keep = ~((F.col("lat") == 0) & (F.col("lon") == 0)) & F.col("zone_code").isNotNull()
    return (history.filter(keep)
            .withColumns({"staff_band": staff_band(), "zone_code": normalize_zone_code("zone_code")})
            .select(*CLEAN_COLUMNS))


def latest_snapshot(df: DataFrame, col: str = "snapshot") -> DataFrame:
    """All rows at the table-wide latest snapshot (not the latest row per establishment).

    The maximum is computed first, so the filter is a literal that prunes
    snapshot partitions at the scan.
    """
    latest = df.agg(F.max(col)).first()[0]
    if latest is None:
        return df.limit(0)
    return df.filter(F.col(col) == F.lit(latest))


def duplicate_establishments(clean: DataFrame) -> DataFrame:
    """Establishment ids listed more than once in one snapshot."""
    return (clean.filter(F.col("establishment_id").isNotNull())
            .groupBy("snapshot", "establishment_id")
            .agg(F.count("*").alias("row_count"), F.count_distinct("archive_path").alias("archive_count"))
            .filter(F.col("row_count") >= 2))


def snapshot_row_counts(history: DataFrame) -> DataFrame:
    """Rows, distinct ids and archives per snapshot."""
    return history.groupBy("snapshot").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("establishment_id").alias("distinct_ids"),
        F.count_distinct("archive_path").alias("archive_count"),
    )


def establishment_turnover(clean: DataFrame) -> DataFrame:
    """Openings, closures and survivors between consecutive snapshots, also those without any id.

    The snapshots are numbered (one row each, broadcast).  One shuffle brings each id's
    numbers together as a set, so repeated rows never multiply; the set tells at which
    steps the id opened, stayed or closed, and the steps are counted with a map-side combine.
    """
    numbered = clean.select("snapshot").distinct().select(
        "snapshot", F.row_number().over(Window.orderBy("snapshot")).alias("step"),
        F.lag("snapshot").over(Window.orderBy("snapshot")).alias("previous_snapshot"))
    listed = (clean.filter(F.col("establishment_id").isNotNull()).select("establishment_id", "snapshot")
              .join(F.broadcast(numbered.select("snapshot", "step")), "snapshot")
              .groupBy("establishment_id").agg(F.collect_set("step").alias("steps")))

    def changes(step: Column) -> Column:
        came = F.when(F.array_contains("steps", step - 1), "kept").otherwise("opened")
        left = F.when(~F.array_contains("steps", step + 1), "closed")
        return F.array(F.struct(step.alias("step"), came.alias("change")), F.struct((step + 1).alias("step"), left.alias("change")))

    each = listed.select(F.inline(F.flatten(F.transform("steps", changes))))
    kinds = ("opened", "closed", "kept")
    counts = each.groupBy("step").agg(*[F.count_if(F.col("change") == kind).alias(kind) for kind in kinds])
    return (numbered.filter("step > 1").join(counts, "step", "left")
            .select("snapshot", "previous_snapshot", *[F.coalesce(kind, F.lit(0)).cast("bigint").alias(kind) for kind in kinds]))


def top_values(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values of ``col`` (ties by value), ranked 1..k."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("row_count"))
    top = counts.orderBy(F.desc("row_count"), F.asc(col)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("row_count"), F.asc(col)))) \
        .select(F.col("rank").cast("int"), col, "row_count")


def profile_columns(df: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """Per column: totals, nulls, distinct values, and a numeric summary (doubles)
    or the most frequent value (strings and dates).

    All of it comes from one count per column and value, combined before the shuffle.
    """
    fields = [f for f in df.schema.fields if f.name not in skip]
    value = lambda f, numeric: F.col(f.name).cast("double" if numeric else "string") \
        if (f.dataType.typeName() == "double") == numeric else F.lit(None).cast("double" if numeric else "string")
    counts = (df.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("column"), value(f, False).alias("text"),
                                                    value(f, True).alias("number")) for f in fields])))
              .groupBy("column", "text", "number").agg(F.count(F.lit(1)).alias("n")))
    known = F.when(F.col("text").isNotNull() | F.col("number").isNotNull(), F.col("n"))
    summary = counts.groupBy("column").agg(
        F.sum("n").alias("total"), F.coalesce(F.sum(known), F.lit(0)).alias("non_null"), F.count(known).alias("distinct"),
        (F.sum(F.col("number") * F.col("n")) / F.sum(F.when(F.col("number").isNotNull(), F.col("n")))).alias("mean"),
        F.min("number").alias("min"), F.max("number").alias("max"),
        F.min_by(F.struct("text", "n"), F.when(F.col("text").isNotNull(), F.struct(-F.col("n"), F.col("text")))).alias("top"))
    names = df.sparkSession.createDataFrame([(f.name,) for f in fields], "column string")
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return names.join(F.broadcast(summary), "column", "left").select(
        "column", zero("total"), zero("non_null"), F.coalesce(F.col("total") - F.col("non_null"), F.lit(0)).alias("null_count"),
        zero("distinct"), "mean", "min", "max", F.col("top.text").alias("top_value"), F.col("top.n").alias("top_count"))
