"""The whole feature job on the hand-worked case."""

from __future__ import annotations

import math

import pytest

from areaweave.operators.union import union_moments
from areaweave.operators.validity import valid_only
from areaweave.plans import features as FT
from areaweave.plans.pipeline import FeaturePipeline
from tests import golden


@pytest.fixture(scope="module")
def golden_pipeline(spark, tmp_path_factory):
    src = str(tmp_path_factory.mktemp("golden-src"))
    golden.write_tables(spark, src)
    return FeaturePipeline(spark, src, str(tmp_path_factory.mktemp("golden-out")))


def test_zone_counts(golden_pipeline):
    eco = {r.fid: (r.business_count, r.activity_diversity) for r in golden_pipeline.economic.collect()}
    assert eco == {1: (3, 2), 2: (2, 2), 3: (1, 1), 4: (0, 0)}
    sec = {r.fid: r.incident_count for r in golden_pipeline.security.collect()}
    assert sec == {1: 1, 2: 2, 3: 1, 4: 0}


def test_local_code_pooling(golden_pipeline):
    p = golden_pipeline
    eco = {r.fid: (r.business_count, r.activity_diversity)
           for r in FT.economic_features(p.zones, p.establishment_matches, key="zone_code").collect()}
    assert eco[1] == (4, 2) and eco[3] == (4, 2)


def test_unit_features(golden_pipeline):
    rows = {r.unit_id: r for r in golden_pipeline.run().collect()}
    assert set(rows) == set(golden.EXPECTED)
    for unit, expected in golden.EXPECTED.items():
        for name, value in zip(golden.MEASURES, expected):
            assert math.isclose(rows[unit][name], value, abs_tol=1e-4), (unit, name, rows[unit][name], value)
    assert sum(r.population for r in rows.values()) == 3200


def test_centroid_of_union(golden_pipeline):
    units = valid_only(golden_pipeline.unit_features.select("fid", "geometry"))
    row = union_moments(units).first()
    assert math.isclose(row.x - golden.OX, 1013.8889, abs_tol=1e-3)
    assert math.isclose(row.y - golden.OY, 805.5556, abs_tol=1e-3)


def test_invalid_and_uncovered_units_drop_out(golden_pipeline):
    problems = {(r.layer, r.fid): r.reason for r in golden_pipeline.invalid_polygons().collect()}
    assert problems == {("unit", 15): "invalid"}
    fids = {r.fid for r in golden_pipeline.unit_features.collect()}
    assert fids == {11, 12, 13}
