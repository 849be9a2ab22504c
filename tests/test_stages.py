"""Table replacement and incremental ingest that stop half-way and run again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areaweave.plans import jobs
from areaweave.plans import reports as RP
from areaweave.plans.maintenance import upsert_table
from areaweave.plans.pipeline import FeaturePipeline
from areaweave.session import new_run_dir
from areaweave.sources import stages
from areaweave.sources.stages import srid_of
from areaweave.streaming.register import ingest_new_archives


@pytest.mark.parametrize("step", ["write_new_text", "_rename"])
def test_upsert_after_a_stop_gives_the_same_table(spark, monkeypatch, step):
    root = new_run_dir(spark, "stopped-upsert")
    stages.VersionedTable(spark, root).replace(spark.createDataFrame([(1, "old"), (2, "old")], "fid long, v string"))
    fresh = spark.createDataFrame([(2, "new"), (3, "new")], "fid long, v string")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(stages, step, stop)
        with pytest.raises(KeyboardInterrupt):
            upsert_table(spark, root, fresh)
    assert {tuple(r) for r in stages.VersionedTable(spark, root).read().collect()} == {(1, "old"), (2, "old")}
    expected = {(1, "old"), (2, "new"), (3, "new")}
    for _ in range(2):
        assert {tuple(r) for r in upsert_table(spark, root, fresh).collect()} == expected


def test_half_written_archive_is_written_again(spark):
    # Two made-up archives of two businesses each.
    text = ["id,nom_estab,latitud,longitud", "1,a,19.4,-99.1", "2,b,19.5,-99.2"]
    rows = [(f"x/denue_09_{month}22_csv.zip", "d.csv", 9, k, bytearray(line.encode()))
            for month in ("05", "11") for k, line in enumerate(text)]
    lines = spark.createDataFrame(rows, "archive_path string, member_name string, member_bytes long, line_number long, line binary")
    root = new_run_dir(spark, "stopped-ingest")
    whole = ingest_new_archives(spark, lines, new_run_dir(spark, "whole-ingest"))
    # A stopped run left one line of the first archive, and no record that it is done.
    part = whole.history().filter(F.col("archive_path").contains("0522") & (F.col("establishment_id") == "1"))
    part.write.partitionBy("snapshot", "archive_path").parquet(f"{root}/history")
    for _ in range(2):
        store = ingest_new_archives(spark, lines, root)
        assert sorted(map(tuple, store.history().collect())) == sorted(map(tuple, whole.history().collect()))
        assert store.done().count() == 2


def test_a_finished_run_is_opened_without_its_raw_tables(spark, sf0001, tmp_path):
    """A second pipeline on the folder reads the stored stages; without ``reuse`` it replaces them."""
    out = str(tmp_path / "run")
    first = jobs.unit_features(spark, sf0001, out).drop("geometry").collect()
    opened = FeaturePipeline(spark, str(tmp_path / "no-raw-tables"), out, reuse=True)
    assert sorted(opened.unit_features.drop("geometry").collect(), key=str) == sorted(first, key=str)
    assert srid_of(opened.unit_features) == opened.srid
    assert RP.population_check(opened.unit_features).first().total_population > 0
    again = jobs.unit_features(spark, sf0001, out)
    assert {r.fid for r in again.collect()} == {r.fid for r in first}
