"""Reports and map classes over the unit feature table, against pandas and numpy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from areaweave.plans import reports as RP
from areaweave.plans import jobs


@pytest.fixture(scope="module")
def units(spark, sf001):
    return jobs.pipeline(spark, sf001, "report-test").unit_features


@pytest.fixture(scope="module")
def frame(units):
    return units.drop("geometry").toPandas()


def close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(a, b, rel_tol=tol, abs_tol=1e-9)


def test_describe(units, frame):
    rows = {r.feature: r for r in RP.describe_features(units).collect()}
    for _, f in RP.FEATURE_GROUPS:
        s = frame[f].dropna()
        r = rows[f]
        assert r["count"] == len(s)
        assert close(r["mean"], s.mean()) and close(r["std"], s.std(ddof=1))
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert r[name] == float(s.quantile(q)), (f, name)


def test_correlations(units, frame):
    rows = {(r.feature_a, r.feature_b): r.correlation for r in RP.feature_correlations(units).collect()}
    assert len(rows) == 64
    for a in RP.FEATURES:
        for b in RP.FEATURES:
            both = pd.DataFrame({"a": frame[a], "b": frame[b]}).dropna()
            expected = None if len(both) < 2 or both.a.std() == 0 or both.b.std() == 0 else \
                (1.0 if a == b else float(np.corrcoef(both.a, both.b)[0, 1]))
            assert close(rows[(a, b)], expected, 1e-7), (a, b)
            assert rows[(a, b)] == rows[(b, a)]


def test_top_units(units, frame):
    for by in ("population", "business_count", "incident_density"):
        got = RP.top_units(units, by).collect()
        exp = frame.sort_values([by, "unit_id", "fid"], ascending=[False, True, True],
                                na_position="last").head(5)
        assert [r.fid for r in got] == list(exp.fid)
        assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_population_check_and_summary(units, frame):
    r = RP.population_check(units).first()
    assert close(r.total_population, frame.population.sum())
    assert close(r.difference_pct, 100 * (frame.population.sum() - RP.OFFICIAL_POPULATION) / RP.OFFICIAL_POPULATION)
    s = RP.business_summary(units).first()
    assert close(s.total_businesses, frame.business_count.sum()) and s.unit_rows == len(frame)


def test_integrity(units, frame):
    rows = RP.integrity_audit(units).collect()
    assert [r.column for r in rows] == units.columns + ["*"]
    by = {r.column: r for r in rows}
    for c in frame.columns:
        assert by[c].null_count == int(frame[c].isna().sum())
    assert by["*"].null_count == sum(r.null_count for r in rows[:-1])


def _deciles(values: np.ndarray):
    breaks = np.unique(pd.Series(values).quantile(np.linspace(0, 1, 11)).values)
    m = len(breaks)
    return breaks, [1 + int(np.sum(breaks[1:m - 1] <= v)) if m > 1 else 1 for v in values]


def test_label_rounding(spark):
    df = spark.createDataFrame([(1, 1234567.5, 0.125, None)], "fid long, a double, b double, c double")
    from pyspark.sql import functions as F
    r = df.select(F.format_number("a", 0), F.format_number("b", 2), F.format_number("c", 1)).first()
    assert list(r) == ["1,234,568", "0.12", None]
