"""Unit incident history against a pandas reading of the same fragments and matches."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from areaweave.plans import interpolation as I
from areaweave.plans import jobs
from areaweave.plans.features import RATE_EPSILON


@pytest.fixture(scope="module")
def p(spark, sf001):
    return jobs.pipeline(spark, sf001, "history-test")


def test_unit_incident_history_matches_pandas(p):
    frags = p.fragments.select("unit_id", "zone_id", "zone_area", "fragment_area", "weight").toPandas()
    matches = p.incident_matches.select("zone_id", "occurred_at").toPandas()
    matches = matches[matches.occurred_at.notna()]
    matches["month"] = pd.to_datetime(matches.occurred_at).dt.to_period("M").dt.to_timestamp().dt.date
    zone_months = matches.groupby(["zone_id", "month"]).size().rename("n").reset_index()
    j = frags.merge(zone_months, on="zone_id")
    j["count_w"] = j.n * j.weight
    j["rate_a"] = j.n / (j.zone_area / 1e6 + RATE_EPSILON) * j.fragment_area
    covered = frags.groupby("unit_id").fragment_area.sum()
    agg = j.groupby(["unit_id", "month"]).agg(count=("count_w", "sum"), rate_a=("rate_a", "sum")).reset_index()
    expected = {(r.unit_id, r.month): (r["count"], r.rate_a / covered[r.unit_id]) for _, r in agg.iterrows()}
    got = {(r.unit_id, r.month): (r.incident_count, r.incident_density)
           for r in I.unit_incident_history(p.fragments, p.incident_matches).collect()}
    assert set(got) == set(expected) and len(got) > 0
    for k, (c, d) in expected.items():
        assert math.isclose(got[k][0], c, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(got[k][1], d, rel_tol=1e-9, abs_tol=1e-9)


def test_unit_incident_history_sums_to_dated_incidents(p):
    """Summed over months, each unit's count equals the weighted count of its zones' dated incidents."""
    from pyspark.sql import functions as F

    hist = I.unit_incident_history(p.fragments, p.incident_matches)
    per_unit = {r.unit_id: r.total for r in hist.groupBy("unit_id").agg(F.sum("incident_count").alias("total")).collect()}
    dated = p.incident_matches.filter(F.col("occurred_at").isNotNull()).groupBy("zone_id").count()
    direct = (p.fragments.join(dated, "zone_id").groupBy("unit_id")
              .agg(F.sum(F.col("count") * F.col("weight")).alias("total")).collect())
    for r in direct:
        assert math.isclose(per_unit[r.unit_id], r.total, rel_tol=1e-9)


def test_zone_activity_mix_matches_pandas(p):
    from areaweave.plans import features as FT

    m = p.establishment_matches.select("zone_id", "establishment_id", "activity_code").toPandas()
    m = m[m.activity_code.notna() & m.establishment_id.notna()].copy()
    m["sector"] = m.activity_code.str[:2]
    counts = m.groupby(["zone_id", "sector"]).size()
    totals = m.groupby("zone_id").size()
    got = {(r.zone_id, r.sector): (r.business_count, r.sector_share)
           for r in FT.zone_activity_mix(p.establishment_matches).collect()}
    assert set(got) == set(counts.index) and len(got) > 0
    for (z, s), n in counts.items():
        assert got[(z, s)][0] == n
        assert math.isclose(got[(z, s)][1], n / totals[z], rel_tol=1e-12)
