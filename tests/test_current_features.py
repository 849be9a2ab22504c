"""The unit feature table kept current: equal to a full run after every batch, in any order and split."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from areaweave.plans import jobs
from areaweave.plans.interpolation import UNIT_MEASURES
from areaweave.session import new_run_dir
from areaweave.sources import tables as TB
from areaweave.streaming.current_features import PLACED_SCHEMA, CurrentFeatures


def assert_same_features(got, expected):
    got, expected = ({r.fid: r for r in df.collect()} for df in (got, expected))
    assert set(got) == set(expected) and got
    for fid, row in expected.items():
        for name in UNIT_MEASURES:
            assert math.isclose(got[fid][name], row[name], rel_tol=1e-9, abs_tol=1e-9), (fid, name)
        assert got[fid].geometry == row.geometry


def test_batches_equal_a_full_run_and_touch_few_units(spark, sf0001, monkeypatch):
    lines, reports = (TB.read_table(spark, sf0001, name) for name in (TB.REGISTER_LINES, TB.INCIDENT_REPORTS))
    full = jobs.pipeline(spark, sf0001, "full").unit_features
    paths = [r.archive_path for r in lines.select("archive_path").distinct().orderBy(F.desc("archive_path")).collect()]
    root = new_run_dir(spark, "current-test")
    current = CurrentFeatures(spark, sf0001, root)
    assert current.refresh() is None
    current.add_archives(lines.filter(F.col("archive_path").isin(paths[::2])))
    current.add_reports(reports.filter("pmod(hash(report_id), 3) = 0"), "a")
    current.refresh()

    # A stop after the units were written, before the zones' state was: the next run repairs it.
    current.add_archives(lines.filter(F.col("archive_path").isin(paths[1::2])))
    current.add_reports(reports.filter("pmod(hash(report_id), 3) = 1"), "b")
    with monkeypatch.context() as patch:
        patch.setattr(current.zone_state, "replace", lambda df: (_ for _ in ()).throw(IOError("stopped")))
        with pytest.raises(IOError, match="stopped"):
            current.refresh()
    current = CurrentFeatures(spark, sf0001, root)
    current.add_archives(lines)
    current.add_reports(reports.filter("pmod(hash(report_id), 3) = 1"), "b")
    current.add_reports(reports.filter("pmod(hash(report_id), 3) = 2"), "c")
    assert_same_features(current.refresh(), full)

    # Without new input nothing is recomputed; one report more touches only units around its zone.
    version = current.table.current_path()
    current.refresh()
    assert current.table.current_path() == version
    one = current.layers.incidents.join(current.layers.incident_matches.join(
        current.layers.fragments, "zone_id", "left_semi").select("report_id"), "report_id", "left_semi").limit(1)
    current.add_reports(reports.join(one.select("report_id"), "report_id", "left_semi").limit(1), "d")
    touched = current.touched_units(current._zone_measures(current._latest(current._read("placed_archives", PLACED_SCHEMA))))
    assert 0 < touched.count() < full.select("unit_id").distinct().count()
