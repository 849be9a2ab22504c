"""A small hand-worked case written as the five raw tables.

Zones Z1-Z4 and units N1-N5 are boxes, a triangle and a bow tie in planar
metres, shifted into UTM zone 14N; points are given in metres and stored as
longitude/latitude.  The expected unit measures were worked out by hand from
the interpolation rules.  All names, codes and records are made up for the test.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from areaweave.functions.projection import utm_to_lonlat

OX, OY = 480000.0, 2140000.0
GEOM = "array<array<array<struct<x:double,y:double>>>>"


def box(x0, y0, x1, y1, hole=None):
    def ring(a, b, c, d):
        return [(OX + a, OY + b), (OX + c, OY + b), (OX + c, OY + d), (OX + a, OY + d), (OX + a, OY + b)]
    part = [ring(x0, y0, x1, y1)]
    if hole:
        part.append(ring(*hole)[::-1])
    return [[[(float(x), float(y)) for x, y in r] for r in part]]


def poly(*pts):
    return [[[(float(OX + x), float(OY + y)) for x, y in pts]]]


ZONES = [
    # fid, state, municipality, locality, zone code, geometry
    (1, "9", "2", "1", "1", box(0, 0, 1000, 1000)),
    (2, "09", "002", "0001", "0002", box(1000, 0, 2000, 1000)),
    (3, "9", "3", "1", "1", box(0, 1000, 1000, 2000, hole=(250, 1250, 750, 1750))),
    (4, "9", "2", "1", "4", box(1000, 1000, 2000, 2000)),
]
UNITS = [
    (11, "001-001", "Uno", "B", 1, box(0, 0, 1500, 1000)),
    (12, "001-002", "Dos", "B", 1, box(1500, 0, 2000, 2000)),
    (13, "001-003", "Tres", "B", 2, poly((0, 1000), (1000, 1000), (0, 2000), (0, 1000))),
    (14, "001-004", "Cuatro", "B", 2, box(3000, 0, 4000, 1000)),
    (15, "001-005", "Cinco", None, None, poly((0, 0), (1000, 1000), (1000, 0), (0, 1000), (0, 0))),
]
BLOCKS = [
    # state, municipality, locality, zone, block, population, schooling, dwellings, online
    ("9", "2", "1", "1", "000", "9999", "9", "999", "999"),
    ("9", "2", "1", "1", "001", "600", "10", "200", "150"),
    ("9", "2", "1", "1", "002", "400", "12", "100", "*"),
    ("09", "002", "0001", "0002", "1", "2000", "8", "500", "250"),
    ("9", "3", "1", "1", "001", "400", "*", "100", "*"),
]
LATEST = [(100, 100, "A"), (200, 200, "A"), (1000, 500, "B"), (1800, 500, "C"), (500, 1500, "A"),
          (100, 1100, "A")]
OLDER = [(300, 300, "D")]
INCIDENTS = [(500, 500, "HOMICIDIO INTENCIONAL"), (1200, 200, "FEMINICIDIO"), (1300, 300, "FEMINICIDIO"),
             (250, 1500, "VIOLACIÓN"), (600, 600, "FRAUDE")]

EXPECTED = {
    # unit: population, dwellings, online, schooling x population, businesses, diversity,
    #       business density, diversity density, incident density, mean schooling, pct online
    "001-001": (2000, 550, 275, 19000, 4, 3, 8 / 3, 2, 4 / 3, 9.5, 50),
    "001-002": (1000, 250, 125, 8000, 1, 1, 2, 2, 2, 8, 50),
    "001-003": (200, 50, 0, 0, 0.5, 0.5, 4 / 3, 4 / 3, 4 / 3, 0, 0),
}
MEASURES = ["population", "dwellings", "dwellings_online", "schooling_x_population", "business_count",
            "activity_diversity", "business_density", "diversity_density", "incident_density",
            "mean_schooling", "pct_online"]


def _lonlat(spark: SparkSession, pts):
    df = spark.createDataFrame([(float(OX + x), float(OY + y)) for x, y in pts], "x double, y double")
    return [(r.lon, r.lat) for r in utm_to_lonlat(df, 32614).collect()]


def write_tables(spark: SparkSession, folder: str) -> None:
    """Write the five raw tables of the case under ``folder``."""
    def path(t: str) -> str:
        return os.path.join(folder, f"{t}.parquet")

    spark.createDataFrame(ZONES, f"fid long, state_code string, municipality_code string, locality_code string, "
                          f"zone_code string, geometry {GEOM}").write.parquet(path("zone_polygons"))
    spark.createDataFrame(UNITS, f"fid long, unit_key string, unit_name string, borough string, district long, "
                          f"geometry {GEOM}").write.parquet(path("unit_polygons"))
    spark.createDataFrame([(*b[:5], "Loc", *b[5:]) for b in BLOCKS],
                          "state string, municipality string, locality string, zone string, block string, "
                          "locality_name string, population string, schooling string, dwellings string, "
                          "dwellings_online string").write.parquet(path("census_blocks"))
    rows = []
    for archive, pts in (("r/denue_09_0124_csv.zip", LATEST), ("r/denue_09_0123_csv.zip", OLDER)):
        coords = _lonlat(spark, [(x, y) for x, y, _ in pts])
        text = ["id,nom_estab,codigo_act,per_ocu,latitud,longitud,cod_postal,ageb"]
        for i, ((lon, lat), (_, _, code)) in enumerate(zip(coords, pts)):
            text.append(f'{100 + i},"Shop {i}, Ltd",{code},1,{lat!r},{lon!r},01000,0001')
        data = [t.encode("latin-1") for t in text]
        size = sum(len(d) + 1 for d in data)
        rows += [(archive, "data.csv", size, n, d) for n, d in enumerate(data)]
    spark.createDataFrame(rows, "archive_path string, member_name string, member_bytes long, line_number long, "
                          "line binary").write.parquet(path("register_lines"))
    coords = _lonlat(spark, [(x, y) for x, y, _ in INCIDENTS])
    inc = [(f"R{i}", None, None, c, None, None, lat, lon) for i, ((lon, lat), (_, _, c)) in
           enumerate(zip(coords, INCIDENTS))]
    (spark.createDataFrame(inc, "report_id string, opened_at string, occurred_at string, category string, "
                           "offense string, borough string, latitude double, longitude double")
     .withColumns({"opened_at": F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"),
                   "occurred_at": F.lit("2019-12-31 00:00:00").cast("timestamp_ntz")})
     .write.parquet(path("incident_reports")))
