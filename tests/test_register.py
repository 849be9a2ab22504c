"""Register archive dating, decoding, header matching and cleaning."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from areaweave.plans import establishments as E
from areaweave.plans import jobs
from areaweave.sources import register as R
from tests import register_reference as ref

DATES = [
    ("denue_09_csv.zip", datetime.date(2025, 5, 1)),
    ("denue_09_csv (1).zip", datetime.date(2025, 5, 1)),
    ("denue_09_25022015_csv.zip", datetime.date(2015, 2, 1)),
    ("denue_09_1122_csv.zip", datetime.date(2022, 11, 1)),
    ("denue_09_2015_csv.zip", datetime.date(2015, 1, 1)),
    ("denue_09_1114_csv.zip", None),
    ("denue_09_2026_csv.zip", None),
    ("other_09_1122.zip", None),
    ("denue_09_1122_csv.txt", None),
]


def test_snapshot_dates(spark):
    df = spark.createDataFrame([(n,) for n, _ in DATES], "file_name string")
    got = dict(df.select("file_name", R.snapshot_from_name(F.col("file_name")).alias("s")).collect())
    assert got == dict(DATES)


def test_staff_bands_and_zone_codes(spark):
    rows = [("1", "0-5"), ("0 A 5 Personas", "0-5"), ("13", "No especificado"), ("8", None),
            ("251 Y MÁS PERSONAS", "251 y más"), (" 1", None), (None, None)]
    df = spark.createDataFrame([(a,) for a, _ in rows], "staff_raw string")
    got = [r[0] for r in df.select(E.staff_band()).collect()]
    assert got == [b for _, b in rows]
    from areaweave.functions.keys import normalize_zone_code, zone_key
    z = spark.createDataFrame([("123.0",), ("12A",), ("12345",)], "z string")
    assert [r[0] for r in z.select(normalize_zone_code("z")).collect()] == ["0123", "012A", "12345"]
    k = spark.createDataFrame([("9", "2", "1", "3A")], "a string, b string, c string, d string")
    assert k.select(zone_key("a", "b", "c", "d")).first()[0] == "090020001003A"


def test_csv_fields(spark):
    # Made-up lines: quoted commas, doubled quotes, empty fields at both ends, a very long field, a short line.
    long = "x, " * 17_000
    lines = {'a,"b, c",,"say ""hi""",': ["a", "b, c", None, 'say "hi"', None],
             ",a,b,,": [None, "a", "b", None, None],
             f'1,"{long}",2,3,4': ["1", long, "2", "3", "4"],
             "a,b": ["a", "b", None, None, None]}
    df = spark.createDataFrame([(line,) for line in lines], "t string")
    assert {r.t: r.f for r in df.select("t", R.split_csv_line(F.col("t"), 5).alias("f")).collect()} == lines


def test_malformed_utf8_line_keeps_its_fields(spark):
    # A made-up archive whose second line holds a byte that is no UTF-8.
    header = b"\xef\xbb\xbfid,nom_estab,latitud,longitud"
    rows = [("x/denue_09_1122_csv.zip", "d.csv", 9, k, bytearray(line))
            for k, line in enumerate([header, b"7,caf\xe9,19.4,-99.1"])]
    lines = spark.createDataFrame(rows, "archive_path string, member_name string, member_bytes long, line_number long, line binary")
    parsed = R.parse_lines(lines, R.header_map(lines, R.archive_status(lines))).first()
    assert (parsed.establishment_id, parsed.name, parsed.lat, parsed.lon) == ("7", "caf\ufffd", 19.4, -99.1)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_consolidation_matches_plain_python(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    history, parsed, skipped = ref.consolidate(os.path.join(folder, "register_lines.parquet"))
    p = jobs.pipeline(spark, folder, "register-test")
    got = {(r.archive_path, r.line_number): r for r in p.history.collect()}
    assert set(got) == set(history)
    for key, rec in history.items():
        row = got[key]
        for col in ("establishment_id", "name", "activity_code", "staff_raw", "postal_code", "zone_code",
                    "registered", "lat", "lon", "snapshot"):
            assert row[col] == rec[col], (key, col, row[col], rec[col])
    assert dict((r.archive_path, r.reason) for r in p.skipped_archives.collect()) == skipped
    bad = {(r.archive_path, r.line_number): r for r in R.bad_coordinate_rows(p.parsed_lines).collect()}
    for key, rec in parsed.items():
        lat, lon = rec["lat"], rec["lon"]
        if lat is None or lon is None:
            reason = "missing"
        elif abs(lat) > 90 or abs(lon) > 180:
            reason = "out_of_range"
        elif lat == 0 and lon == 0:
            reason = "zero"
        else:
            reason = None
        if reason is None:
            assert key not in bad
        else:
            assert bad[key].reason == reason and bad[key].lat_raw == rec["lat_raw"], key


def test_clean_register_rules(spark, sf001):
    p = jobs.pipeline(spark, sf001, "register-test")
    clean = p.clean
    assert clean.filter((F.col("lat") == 0) & (F.col("lon") == 0)).count() == 0
    assert clean.filter(F.col("zone_code").isNull() | (F.length("zone_code") < 4)).count() == 0
    kept = p.history.filter(~((F.col("lat") == 0) & (F.col("lon") == 0)) & F.col("zone_code").isNotNull())
    assert clean.count() == kept.count()


def test_header_map_long_form(spark, sf001):
    p = jobs.pipeline(spark, sf001, "register-test")
    rows = R.header_map_rows(p.archive_headers).collect()
    used = p.archive_status.filter(F.col("reason").isNull()).count()
    assert len(rows) == 9 * used
    for r in rows:
        if r.source_position is None:
            assert r.source_header is None
        else:
            assert ref.fold(r.source_header) in ref.ALIASES[r.standard_column]
