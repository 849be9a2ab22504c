"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement reads the raw tables registered as views under their own
names and is written independently of the Spark code; tests compare the
Spark result with it.  Queries that need spatial predicates or the overlay
have no statement here: they are checked against brute-force and JTS
results instead.
"""

from __future__ import annotations

from areaweave.plans.features import HIGH_IMPACT_CATEGORIES
from areaweave.sources.register import SNAPSHOT_OVERRIDES


def _pad(col: str, n: int) -> str:
    return f"(CASE WHEN length({col}) >= {n} THEN {col} ELSE lpad({col}, {n}, '0') END)"


def _num(col: str) -> str:
    s = rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"
    return (rf"(CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def _zone_id(state: str, mun: str, loc: str, zone: str) -> str:
    return f"({_pad(state, 2)} || {_pad(mun, 3)} || {_pad(loc, 4)} || {_pad(zone, 4)})"


_RING_AREA = ("abs(coalesce(list_sum(list_transform(range(1, len(ring)), lambda k: "
              "(ring[k].x - ring[1].x) * (ring[k + 1].y - ring[1].y) "
              "- (ring[k + 1].x - ring[1].x) * (ring[k].y - ring[1].y))), 0) / 2)")
_AREA = (f"(CASE WHEN geometry IS NULL THEN NULL ELSE coalesce(list_sum(list_transform(geometry, lambda part: "
         f"list_sum(list_transform(part, lambda ring, i: (CASE WHEN i = 1 THEN 1 ELSE -1 END) * {_RING_AREA})))), 0) END)")

ZONES_SQL = f"""
SELECT fid,
       {_zone_id('state_code', 'municipality_code', 'locality_code', 'zone_code')} AS zone_id,
       {_pad('zone_code', 4)} AS zone_code,
       CAST({_AREA} AS DOUBLE) AS zone_area,
       geometry
FROM zone_polygons
WHERE state_code IS NOT NULL AND municipality_code IS NOT NULL
  AND locality_code IS NOT NULL AND zone_code IS NOT NULL
"""

CENSUS_BY_ZONE_SQL = f"""
WITH b AS (
  SELECT {_zone_id('state', 'municipality', 'locality', 'zone')} AS zone_id,
         {_num('population')} AS population, {_num('schooling')} AS schooling,
         {_num('dwellings')} AS dwellings, {_num('dwellings_online')} AS dwellings_online
  FROM census_blocks WHERE {_pad('block', 3)} <> '000')
SELECT zone_id,
       CAST(coalesce(sum(population), 0) AS DOUBLE) AS population,
       CAST(coalesce(sum(dwellings), 0) AS DOUBLE) AS dwellings,
       CAST(coalesce(sum(dwellings_online), 0) AS DOUBLE) AS dwellings_online,
       avg(schooling) AS mean_schooling
FROM b GROUP BY zone_id
"""

_MEASURES = ["population", "schooling", "dwellings", "dwellings_online"]

CENSUS_COERCION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, {m} AS raw_value, count(*) AS row_count FROM census_blocks "
    f"WHERE {_pad('block', 3)} <> '000' AND {m} IS NOT NULL AND {_num(m)} IS NULL GROUP BY {m}"
    for m in _MEASURES)

CENSUS_SUBTOTAL_SQL = f"""
WITH sub AS (
  SELECT {_zone_id('state', 'municipality', 'locality', 'zone')} AS zone_id,
         max({_num('population')}) AS subtotal_population
  FROM census_blocks WHERE {_pad('block', 3)} = '000' AND {_pad('zone', 4)} <> '0000'
  GROUP BY 1),
blk AS ({CENSUS_BY_ZONE_SQL})
SELECT sub.zone_id, sub.subtotal_population, blk.population AS block_population,
       sub.subtotal_population - blk.population AS difference
FROM sub LEFT JOIN blk ON sub.zone_id = blk.zone_id
"""

_TRIMMED = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_INT = "'^-?[0-9]+$'"
_DEC = r"'^([0-9]+\.[0-9]*|\.[0-9]+)$'"


def _vtype(c: str) -> str:
    t = _TRIMMED.format(c=c)
    return (f"(CASE WHEN regexp_matches({c}, {_INT}) THEN 'integer' "
            f"WHEN regexp_matches({c}, {_DEC}) THEN 'decimal' "
            f"WHEN regexp_matches({t}, {_INT}) OR regexp_matches({t}, {_DEC}) THEN 'padded_number' "
            f"ELSE 'text' END)")


VALUE_TYPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS \"column\", {_vtype(m)} AS value_type, count(*) AS value_count "
    f"FROM census_blocks WHERE {m} IS NOT NULL GROUP BY 2" for m in _MEASURES)

_CENSUS_COLUMNS = ["state", "municipality", "locality", "zone", "block", "locality_name", "population",
                   "schooling", "dwellings", "dwellings_online"]
PROFILE_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST({i} AS INTEGER) AS position, 'string' AS type, "
    f"count(*) AS row_count, count({c}) AS non_null FROM census_blocks"
    for i, c in enumerate(_CENSUS_COLUMNS))

_OVERRIDES = " ".join(f"WHEN '{k}' THEN DATE '{v}-01'" for k, v in SNAPSHOT_OVERRIDES.items())
SNAPSHOT_CATALOG_SQL = rf"""
WITH f AS (SELECT DISTINCT archive_path, regexp_extract(archive_path, '([^/]*)$', 1) AS file_name
           FROM register_lines),
k AS (SELECT *, regexp_replace(regexp_replace(file_name, '\.zip$', ''), '\s*\(\d+\)$', '') AS key FROM f),
r AS (SELECT *, regexp_extract(key, '(\d{{4}})', 1) AS run FROM k)
SELECT archive_path, file_name,
  CASE WHEN NOT (starts_with(file_name, 'denue_') AND ends_with(file_name, '.zip')) THEN NULL
       ELSE coalesce(
         CASE key {_OVERRIDES} END,
         CASE WHEN run <> '' AND TRY_CAST(substr(run, 1, 2) AS INT) BETWEEN 1 AND 12
                   AND TRY_CAST(substr(run, 3, 2) AS INT) BETWEEN 15 AND 99
              THEN make_date(2000 + CAST(substr(run, 3, 2) AS INT), CAST(substr(run, 1, 2) AS INT), 1) END,
         CASE WHEN run <> '' AND TRY_CAST(run AS INT) BETWEEN 2010 AND 2025
              THEN make_date(CAST(run AS INT), 1, 1) END)
  END AS snapshot
FROM r
"""

DUPLICATE_UNIT_KEYS_SQL = """
SELECT unit_key AS unit_id, count(*) AS row_count, list_sort(list(fid)) AS fids
FROM unit_polygons WHERE unit_key IS NOT NULL GROUP BY unit_key HAVING count(*) >= 2
"""

DUPLICATE_ZONE_KEYS_SQL = f"""
WITH z AS ({ZONES_SQL})
SELECT zone_id, count(*) AS row_count, list_sort(list(fid)) AS fids
FROM z GROUP BY zone_id HAVING count(*) >= 2
"""

ZONES_WITHOUT_CENSUS_SQL = f"""
WITH z AS ({ZONES_SQL}), c AS ({CENSUS_BY_ZONE_SQL})
SELECT fid, zone_id FROM z WHERE zone_id NOT IN (SELECT zone_id FROM c)
"""

CENSUS_WITHOUT_ZONE_SQL = f"""
WITH z AS ({ZONES_SQL}), c AS ({CENSUS_BY_ZONE_SQL})
SELECT zone_id, population FROM c WHERE zone_id NOT IN (SELECT zone_id FROM z)
"""

ATTACH_CENSUS_SQL = f"""
WITH z AS ({ZONES_SQL}), c AS ({CENSUS_BY_ZONE_SQL})
SELECT z.fid, z.zone_id, z.zone_code, z.zone_area, c.population, c.dwellings, c.dwellings_online,
       c.mean_schooling
FROM z JOIN c ON z.zone_id = c.zone_id
"""

_CATEGORIES = ", ".join("'" + c.replace("'", "''") + "'" for c in HIGH_IMPACT_CATEGORIES)
LOAD_INCIDENTS_SQL = f"""
SELECT report_id, opened_at, occurred_at, category, latitude, longitude
FROM incident_reports
WHERE category IN ({_CATEGORIES}) AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

LOAD_UNITS_SQL = """
SELECT fid, unit_key AS unit_id, unit_name, borough, district, geometry FROM unit_polygons
"""

ORACLES: dict[str, str] = {
    "load_zones": ZONES_SQL,
    "census_by_zone": CENSUS_BY_ZONE_SQL,
    "load_units": LOAD_UNITS_SQL,
    "census_coercion_report": CENSUS_COERCION_SQL,
    "census_subtotal_check": CENSUS_SUBTOTAL_SQL,
    "value_type_tally": VALUE_TYPE_SQL,
    "profile_table": PROFILE_TABLE_SQL,
    "snapshot_catalog": SNAPSHOT_CATALOG_SQL,
    "duplicate_unit_keys": DUPLICATE_UNIT_KEYS_SQL,
    "duplicate_zone_keys": DUPLICATE_ZONE_KEYS_SQL,
    "zones_without_census": ZONES_WITHOUT_CENSUS_SQL,
    "census_without_zone": CENSUS_WITHOUT_ZONE_SQL,
    "attach_census": ATTACH_CENSUS_SQL,
    "load_incidents": LOAD_INCIDENTS_SQL,
}
