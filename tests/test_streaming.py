"""Streaming and incremental jobs against their batch versions, including a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from areaweave.plans import jobs
from areaweave.sources import tables as TB
from areaweave.streaming import incidents as SI
from areaweave.streaming import register as SR


@pytest.fixture(scope="module")
def p(spark, sf001):
    return jobs.pipeline(spark, sf001, "stream-test")


def _land(spark, df, folder, parts, salt):
    """Write ``df`` into ``folder`` as ``parts`` files split by a hash of ``salt``."""
    bucket = F.abs(F.xxhash64(*salt)) % parts
    for k in range(parts):
        df.filter(bucket == k).coalesce(1).write.mode("append").parquet(folder)


def _batch_zone_counts(p):
    return {r.zone_id: r["count"] for r in p.incident_matches.groupBy("zone_id").count().collect()}


def test_zone_counts_stream_survives_restart(spark, p, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(scratch, "landing")
    raw = TB.read_table(spark, sf001, TB.INCIDENT_REPORTS)
    first, second = raw.filter(F.abs(F.xxhash64("report_id")) % 3 != 0), raw.filter(F.abs(F.xxhash64("report_id")) % 3 == 0)
    _land(spark, first, landing, 2, ["report_id"])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    SI.start_zone_counts(spark, landing, p.zones, out, ckpt, max_files_per_trigger=1)
    mid = {r.zone_id: r.incident_count for r in SI.read_counts(spark, out).collect()}
    assert sum(mid.values()) < sum(_batch_zone_counts(p).values()) or second.count() == 0
    # More files arrive; the query restarts from its checkpoint.
    _land(spark, second, landing, 2, ["report_id"])
    SI.start_zone_counts(spark, landing, p.zones, out, ckpt, max_files_per_trigger=1)
    final = {r.zone_id: r.incident_count for r in SI.read_counts(spark, out).collect()}
    assert final == _batch_zone_counts(p)


def test_monthly_stream_matches_batch(spark, p, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(scratch, "landing")
    _land(spark, TB.read_table(spark, sf001, TB.INCIDENT_REPORTS), landing, 3, ["report_id"])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    SI.start_monthly_counts(spark, landing, p.zones, out, ckpt, max_files_per_trigger=1)
    got = {(r.zone_id, r.month): r.incident_count for r in SI.read_counts(spark, out).collect()}
    month = F.trunc(F.col("occurred_at").cast("date"), "month")
    expected = {(r.zone_id, r.month): r["count"] for r in p.incident_matches.filter(F.col("occurred_at").isNotNull())
                .groupBy("zone_id", month.alias("month")).count().collect()}
    assert got == expected


def test_register_stream_matches_batch_history(spark, p, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(scratch, "landing")
    lines = TB.read_table(spark, sf001, TB.REGISTER_LINES)
    # Each archive's lines arrive whole, in one file per group of archives.
    _land(spark, lines, landing, 3, ["archive_path"])
    store_root = os.path.join(scratch, "store")
    SR.start_register_stream(spark, landing, store_root, os.path.join(scratch, "ckpt"))
    cols = ["archive_path", "line_number", "establishment_id", "snapshot", "lat", "lon", "zone_code"]
    got = sorted(tuple(r) for r in SR.HistoryStore(spark, store_root).history().select(*cols).collect())
    expected = sorted(tuple(r) for r in p.history.select(*cols).collect())
    assert got == expected
