"""Reports over the unit feature table: totals, rankings, summaries and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areaweave.plans.interpolation import UNIT_COLUMNS
from areaweave.plans.maps import exact_quantiles

# Official total population of the city, for reconciliation.
OFFICIAL_POPULATION = 9209944

FEATURE_GROUPS = [
    ("demographic", "population"), ("demographic", "mean_schooling"), ("demographic", "pct_online"),
    ("economic", "business_count"), ("economic", "activity_diversity"), ("economic", "business_density"),
    ("economic", "diversity_density"), ("security", "incident_density"),
]
FEATURES = [f for _, f in FEATURE_GROUPS]
QUARTILES = [0.25, 0.5, 0.75]
QUARTILE_NAMES = ["q25", "q50", "q75"]


def population_check(units: DataFrame, official: int = OFFICIAL_POPULATION) -> DataFrame:
    """Total (rounded) unit population against the official figure."""
    total = units.agg(F.sum("population").alias("total_population"))
    diff = F.col("total_population") - F.lit(official)
    return total.select(F.col("total_population").cast("double"), F.lit(official).cast("bigint").alias("official"),
                        diff.alias("difference"), (100.0 * diff / F.lit(official)).alias("difference_pct"))


def business_summary(units: DataFrame) -> DataFrame:
    """Total estimated businesses, mean activity diversity per unit row, and the row count."""
    return units.agg(F.sum("business_count").cast("double").alias("total_businesses"),
                     F.avg("activity_diversity").alias("mean_diversity"),
                     F.count("*").alias("unit_rows"))


def top_units(units: DataFrame, by: str, k: int = 5) -> DataFrame:
    """The ``k`` unit rows with the largest ``by``; null and NaN rank last, ties by unit id then fid."""
    v = F.when(F.isnan(F.col(by)), F.lit(None).cast("double")).otherwise(F.col(by))
    order = [v.desc_nulls_last(), F.col("unit_id").asc_nulls_last(), F.col("fid").asc()]
    top = units.select("fid", "unit_id", "unit_name", "population", "business_count", "incident_density") \
        .orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "fid", "unit_id", "unit_name", "population", "business_count", "incident_density")


def describe_features(units: DataFrame, groups: list[tuple[str, str]] = FEATURE_GROUPS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each feature.

    The moments come from one aggregate; the quartiles are exact order-statistic
    quantiles (see ``maps.exact_quantiles``) over the features in long form.
    """
    aggs = []
    for _, f in groups:
        c = F.col(f)
        aggs += [F.count(c).alias(f"{f}__n"), F.avg(c).alias(f"{f}__mean"),
                 F.stddev_samp(c).alias(f"{f}__std"), F.min(c).alias(f"{f}__min"),
                 F.max(c).alias(f"{f}__max")]
    row = units.agg(*aggs)
    entries = [F.struct(F.lit(g).alias("feature_group"), F.lit(f).alias("feature"),
                        F.col(f"{f}__n").alias("count"), F.col(f"{f}__mean").alias("mean"),
                        F.col(f"{f}__std").alias("std"), F.col(f"{f}__min").alias("min"),
                        F.col(f"{f}__max").alias("max"))
               for g, f in groups]
    moments = row.select(F.inline(F.array(*entries)))
    values = units.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("layer"), F.col(f).cast("double").alias("value")) for _, f in groups])))
    q = exact_quantiles(values.filter(F.col("value").isNotNull()), QUARTILES)
    quartiles = q.groupBy(F.col("layer").alias("feature")).agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name) for p, name in zip(QUARTILES, QUARTILE_NAMES)])
    return moments.join(quartiles, "feature", "left").select(
        "feature_group", "feature", "count", "mean", "std", "min", *QUARTILE_NAMES, "max")


def integrity_audit(df: DataFrame) -> DataFrame:
    """Null counts per column and infinity counts in double columns, plus a '*' total row."""
    aggs, entries = [], []
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__null"))
        if f.dataType.typeName() == "double":
            aggs.append(F.count_if(c.isin(float("inf"), float("-inf"))).alias(f"{f.name}__inf"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{f.name}__inf"))
        entries.append((f.name, F.col(f"{f.name}__null"), F.col(f"{f.name}__inf")))
    row = df.agg(*aggs)
    total_null = sum((e[1] for e in entries), F.lit(0))
    total_inf = sum((e[2] for e in entries), F.lit(0))
    structs = [F.struct(F.lit(n).alias("column"), a.cast("bigint").alias("null_count"),
                        b.cast("bigint").alias("inf_count")) for n, a, b in entries]
    structs.append(F.struct(F.lit("*").alias("column"), total_null.cast("bigint").alias("null_count"),
                            total_inf.cast("bigint").alias("inf_count")))
    return row.select(F.inline(F.array(*structs)))


def feature_correlations(units: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Pearson correlation of every ordered feature pair over rows where both are known.

    Null when fewer than two such rows exist or a side has zero variance.  Each
    row is unpivoted into its unordered feature pairs and one grouped aggregate
    computes every pair; pairs are then mirrored, so the matrix is symmetric.
    """
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i:]]
    long = units.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                 F.col(a).cast("double").alias("xa"), F.col(b).cast("double").alias("xb"))
        for a, b in pairs])))
    long = long.filter(F.col("xa").isNotNull() & F.col("xb").isNotNull())
    stats = long.groupBy("feature_a", "feature_b").agg(
        F.count("*").alias("n"), F.var_samp("xa").alias("va"), F.var_samp("xb").alias("vb"),
        F.corr("xa", "xb").alias("r"))
    valid = (F.col("n") >= 2) & (F.col("va") > 0) & (F.col("vb") > 0) & ~F.isnan(F.col("r"))
    value = F.when(valid, F.when(F.col("feature_a") == F.col("feature_b"), F.lit(1.0)).otherwise(F.col("r")))
    stats = stats.select("feature_a", "feature_b", value.alias("correlation"))
    grid = units.sparkSession.createDataFrame(
        [(a, b, a if i <= j else b, b if i <= j else a)
         for i, a in enumerate(features) for j, b in enumerate(features)],
        "feature_a string, feature_b string, ka string, kb string")
    keyed = stats.withColumnsRenamed({"feature_a": "ka", "feature_b": "kb"})
    return grid.join(F.broadcast(keyed), ["ka", "kb"], "left").select("feature_a", "feature_b", "correlation")


def _measures(report: DataFrame, name: str, *key: str) -> DataFrame:
    """A report in long form: one row for each of its rows and numeric columns."""
    numbers = [f.name for f in report.schema.fields
               if f.name not in (*key, "fid") and f.dataType.typeName() in ("double", "long", "integer")]
    unit = [F.col(c) if c in report.columns else F.lit(None).cast(kind).alias(c)
            for c, kind in (("fid", "bigint"), ("unit_name", "string"))]
    item = F.concat_ws("|", *[F.col(k).cast("string") for k in key])
    rows = report.select(item.alias("item"), *unit, F.inline(F.array(*[
        F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers])))
    return rows.select(F.lit(name).alias("report"), "item", "measure", "fid", "unit_name",
                       F.nullif("value", F.lit(float("nan"))).alias("value"))


def feature_table_report(saved: DataFrame) -> DataFrame:
    """Every summary and quality report on a saved unit feature table, in one long table.

    Raises when the table lacks a column of the unit features.  NaN counts as unknown; so do
    infinite values, except in the integrity audit, which counts them by themselves.
    """
    missing = [c for c in UNIT_COLUMNS if c not in saved.columns]
    if missing:
        raise ValueError(f"the saved feature table lacks {', '.join(missing)}")
    doubles = [f.name for f in saved.schema.fields if f.name in UNIT_COLUMNS and f.dataType.typeName() == "double"]

    def without(*odd: float) -> DataFrame:
        return saved.select(*UNIT_COLUMNS).withColumns({c: F.when(~F.col(c).isin(*odd), F.col(c)) for c in doubles})

    nan, infinity = float("nan"), float("inf")
    units = without(nan, infinity, -infinity)
    parts = [
        _measures(population_check(units), "population_check"),
        _measures(business_summary(units), "business_summary"),
        _measures(describe_features(units), "describe_features", "feature"),
        _measures(integrity_audit(without(nan)), "integrity_audit", "column"),
        _measures(feature_correlations(units), "feature_correlations", "feature_a", "feature_b"),
        _measures(top_units(units, "population"), "top_units_by_population", "rank"),
        _measures(top_units(units, "business_count"), "top_units_by_businesses", "rank"),
        _measures(top_units(units, "incident_density"), "top_units_by_incident_density", "rank"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
