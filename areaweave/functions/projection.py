"""WGS84 longitude/latitude <-> UTM (transverse Mercator), as Spark column expressions.

Uses the sixth-order Krueger series in the form given by Karney (2011),
"Transverse Mercator with an accuracy of a few nanometers", J. Geodesy 85.
The conformal-latitude step is exact and the inverse solves it by Newton
iteration, so round trips close far below a micrometre inside a UTM zone.

The computation is written as a list of stages.  Each stage reads named
values of the previous stages and defines new ones; stages are applied either
as successive projections of a DataFrame (point columns) or as successive
``transform`` calls over vertex arrays (polygons).  Staging keeps the
expression tree linear instead of repeating shared sub-expressions.
"""

from __future__ import annotations

import math
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

_N = WGS84_F / (2 - WGS84_F)
_E2 = WGS84_F * (2 - WGS84_F)
_E = math.sqrt(_E2)
_A_RECT = WGS84_A / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64 + _N ** 6 / 256)

# Krueger series coefficients to sixth order in the third flattening n
# (Karney 2011, eqs. 35 and 36): alpha for the forward, beta for the inverse map.
_ALPHA = [
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16 + 41 * _N ** 4 / 180 - 127 * _N ** 5 / 288
    + 7891 * _N ** 6 / 37800,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5 + 557 * _N ** 4 / 1440 + 281 * _N ** 5 / 630
    - 1983433 * _N ** 6 / 1935360,
    61 * _N ** 3 / 240 - 103 * _N ** 4 / 140 + 15061 * _N ** 5 / 26880 + 167603 * _N ** 6 / 181440,
    49561 * _N ** 4 / 161280 - 179 * _N ** 5 / 168 + 6601661 * _N ** 6 / 7257600,
    34729 * _N ** 5 / 80640 - 3418889 * _N ** 6 / 1995840,
    212378941 * _N ** 6 / 319334400,
]
_BETA = [
    _N / 2 - 2 * _N ** 2 / 3 + 37 * _N ** 3 / 96 - _N ** 4 / 360 - 81 * _N ** 5 / 512
    + 96199 * _N ** 6 / 604800,
    _N ** 2 / 48 + _N ** 3 / 15 - 437 * _N ** 4 / 1440 + 46 * _N ** 5 / 105
    - 1118711 * _N ** 6 / 3870720,
    17 * _N ** 3 / 480 - 37 * _N ** 4 / 840 - 209 * _N ** 5 / 4480 + 5569 * _N ** 6 / 90720,
    4397 * _N ** 4 / 161280 - 11 * _N ** 5 / 504 - 830251 * _N ** 6 / 7257600,
    4583 * _N ** 5 / 161280 - 108847 * _N ** 6 / 3991680,
    20648693 * _N ** 6 / 638668800,
]

NEWTON_STEPS = 4

Getter = Callable[[str], Column]
Stage = Callable[[Getter], dict]


def utm_zone_srid(zone: int, north: bool = True) -> int:
    """EPSG code of a WGS84 UTM zone."""
    return (32600 if north else 32700) + zone


def _zone_of(srid: int) -> tuple[float, bool]:
    if 32601 <= srid <= 32660:
        return -183.0 + 6.0 * (srid - 32600), True
    if 32701 <= srid <= 32760:
        return -183.0 + 6.0 * (srid - 32700), False
    raise ValueError(f"unsupported coordinate system EPSG:{srid}; only WGS84 UTM zones are supported")


def _sigma(tau: Column) -> Column:
    return F.sinh(F.lit(_E) * F.atanh(F.lit(_E) * tau / F.sqrt(1 + tau * tau)))


def _conformal(tau: Column, sigma: Column) -> Column:
    return tau * F.sqrt(1 + sigma * sigma) - sigma * F.sqrt(1 + tau * tau)


def forward_stages(srid: int, lon: str = "lon", lat: str = "lat", out_x: str = "x",
                   out_y: str = "y") -> list[Stage]:
    """Stages taking degrees ``lon``/``lat`` to UTM metres ``out_x``/``out_y``."""
    lon0, north = _zone_of(srid)
    fn = 0.0 if north else UTM_FALSE_NORTHING_SOUTH
    k = UTM_K0 * _A_RECT

    def s1(g: Getter) -> dict:
        return {"_lam": F.radians(g(lon) - F.lit(lon0)), "_tau": F.tan(F.radians(g(lat)))}

    def s2(g: Getter) -> dict:
        return {"_lam": g("_lam"), "_tau": g("_tau"), "_sig": _sigma(g("_tau"))}

    def s3(g: Getter) -> dict:
        return {"_lam": g("_lam"), "_taup": _conformal(g("_tau"), g("_sig"))}

    def s4(g: Getter) -> dict:
        lam, taup = g("_lam"), g("_taup")
        return {
            "_xi": F.atan2(taup, F.cos(lam)),
            "_eta": F.asinh(F.sin(lam) / F.sqrt(taup * taup + F.cos(lam) * F.cos(lam))),
        }

    def s5(g: Getter) -> dict:
        xi, eta = g("_xi"), g("_eta")
        x, y = eta, xi
        for j, a in enumerate(_ALPHA, start=1):
            y = y + F.lit(a) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
            x = x + F.lit(a) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
        return {out_x: F.lit(UTM_FALSE_EASTING) + F.lit(k) * x, out_y: F.lit(fn) + F.lit(k) * y}

    return [s1, s2, s3, s4, s5]


def inverse_stages(srid: int, x: str = "x", y: str = "y", out_lon: str = "lon",
                   out_lat: str = "lat") -> list[Stage]:
    """Stages taking UTM metres ``x``/``y`` to degrees ``out_lon``/``out_lat``."""
    lon0, north = _zone_of(srid)
    fn = 0.0 if north else UTM_FALSE_NORTHING_SOUTH
    k = UTM_K0 * _A_RECT

    def s1(g: Getter) -> dict:
        return {"_xi": (g(y) - F.lit(fn)) / F.lit(k), "_eta": (g(x) - F.lit(UTM_FALSE_EASTING)) / F.lit(k)}

    def s2(g: Getter) -> dict:
        xi, eta = g("_xi"), g("_eta")
        xip, etap = xi, eta
        for j, b in enumerate(_BETA, start=1):
            xip = xip - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
            etap = etap - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
        return {"_xip": xip, "_etap": etap}

    def s3(g: Getter) -> dict:
        xip, etap = g("_xip"), g("_etap")
        taup = F.sin(xip) / F.sqrt(F.sinh(etap) * F.sinh(etap) + F.cos(xip) * F.cos(xip))
        return {"_lam": F.atan2(F.sinh(etap), F.cos(xip)), "_taup": taup, "_tau": taup}

    def newton(g: Getter) -> dict:
        tau, taup = g("_tau"), g("_taup")
        sig = _sigma(tau)
        return {"_lam": g("_lam"), "_taup": taup, "_tau": tau, "_ti": _conformal(tau, sig)}

    def update(g: Getter) -> dict:
        tau, taup, ti = g("_tau"), g("_taup"), g("_ti")
        d = ((taup - ti) / F.sqrt(1 + ti * ti)
             * (1 + (1 - _E2) * tau * tau) / ((1 - _E2) * F.sqrt(1 + tau * tau)))
        return {"_lam": g("_lam"), "_taup": taup, "_tau": tau + d}

    def final(g: Getter) -> dict:
        return {out_lon: F.lit(lon0) + F.degrees(g("_lam")), out_lat: F.degrees(F.atan(g("_tau")))}

    return [s1, s2, s3] + [newton, update] * NEWTON_STEPS + [final]


def apply_to_columns(df: DataFrame, stages: list[Stage]) -> DataFrame:
    """Run the stages as successive projections, keeping the original columns."""
    temps: set[str] = set()
    for stage in stages:
        new = stage(F.col)
        temps.update(n for n in new if n.startswith("_"))
        df = df.withColumns(new)
    return df.drop(*[t for t in temps if t in df.columns])


def apply_to_points(points: Column, stages: list[Stage], out: tuple[str, str]) -> Column:
    """Run the stages over an array of ``struct<x, y>`` points, returning new point structs."""
    def as_struct(stage: Stage):
        def build(p: Column) -> Column:
            return F.struct(*[v.alias(n) for n, v in stage(lambda name: p[name]).items()])
        return build

    arr = points
    for stage in stages:
        arr = F.transform(arr, as_struct(stage))
    return F.transform(arr, lambda p: F.struct(p[out[0]].alias("x"), p[out[1]].alias("y")))


def lonlat_to_utm(df: DataFrame, srid: int, lon: str = "lon", lat: str = "lat",
                  out_x: str = "x", out_y: str = "y") -> DataFrame:
    """Add projected coordinates ``out_x``/``out_y`` (metres) for WGS84 ``lon``/``lat``."""
    return apply_to_columns(df, forward_stages(srid, lon, lat, out_x, out_y))


def utm_to_lonlat(df: DataFrame, srid: int, x: str = "x", y: str = "y",
                  out_lon: str = "lon", out_lat: str = "lat") -> DataFrame:
    """Add WGS84 ``out_lon``/``out_lat`` (degrees) for projected ``x``/``y``."""
    return apply_to_columns(df, inverse_stages(srid, x, y, out_lon, out_lat))


def geometry_to_lonlat(geom: Column | str, srid: int) -> Column:
    """Convert every vertex of a UTM geometry to WGS84, x as longitude and y as latitude."""
    g = F.col(geom) if isinstance(geom, str) else geom
    stages = inverse_stages(srid, "x", "y", "lon", "lat")
    return F.transform(g, lambda part: F.transform(
        part, lambda ring: apply_to_points(ring, stages, ("lon", "lat"))))
