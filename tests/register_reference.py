"""A plain-Python reading of the register consolidation rules, for brute-force comparison.

It walks the archive lines one by one with the standard ``csv`` module and
``unicodedata`` accent folding, sharing no code with the Spark version.
"""

from __future__ import annotations

import csv
import datetime
import re
import unicodedata

import pyarrow.parquet as pq

ALIASES = {
    "establishment_id": ["id", "llave denue"],
    "name": ["nom_estab", "nombre de la unidad economica"],
    "activity_code": ["codigo_act", "codigo de la clase de actividad scian", "codigo de la clase de actividad"],
    "staff_raw": ["per_ocu", "descripcion estrato personal ocupado", "personal ocupado (estrato)"],
    "lat": ["latitud"],
    "lon": ["longitud"],
    "postal_code": ["cod_postal", "codigo postal"],
    "zone_code": ["ageb", "area geoestadistica basica"],
    "registered": ["fecha_alta", "fecha de incorporacion al denue"],
}
OVERRIDES = {"denue_09_csv": (2025, 5), "denue_inegi_09": (2016, 1), "denue_09_25022015_csv": (2015, 2)}
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def snapshot(file_name: str):
    if not (file_name.startswith("denue_") and file_name.endswith(".zip")):
        return None
    key = re.sub(r"\s*\(\d+\)$", "", file_name[:-4])
    if key in OVERRIDES:
        return datetime.date(*OVERRIDES[key], 1)
    m = re.search(r"(\d{4})", key)
    if not m:
        return None
    run = m.group(1)
    month, yy = int(run[:2]), int(run[2:])
    if 1 <= month <= 12 and 15 <= yy <= 99:
        return datetime.date(2000 + yy, month, 1)
    if 2010 <= int(run) <= 2025:
        return datetime.date(int(run), 1, 1)
    return None


def fold(h: str) -> str:
    h = h.lower().strip()
    return "".join(c for c in unicodedata.normalize("NFKD", h) if not unicodedata.combining(c))


def number(s):
    if s is None:
        return None
    t = s.strip()
    return float(t) if NUMBER.match(t) else None


def consolidate(path: str):
    """Return (history rows keyed by (archive, line), parsed rows, skipped {archive: reason})."""
    t = pq.read_table(path).to_pylist()
    archives = {}
    for r in t:
        archives.setdefault(r["archive_path"], []).append(r)
    history, parsed, skipped = {}, {}, {}
    for path_, rows in archives.items():
        snap = snapshot(path_.rsplit("/", 1)[-1])
        if snap is None:
            skipped[path_] = "undated"
            continue
        members = {}
        for r in rows:
            members[r["member_name"]] = r["member_bytes"]
        csvs = sorted((-b, n) for n, b in members.items() if n.endswith(".csv"))
        if not csvs:
            skipped[path_] = "no_csv"
            continue
        member = csvs[0][1]
        lines = sorted((r for r in rows if r["member_name"] == member), key=lambda r: r["line_number"])
        head = lines[0]["line"]
        utf8 = head.startswith(b"\xef\xbb\xbf")
        dec = (lambda b: b.decode("utf-8")) if utf8 else (lambda b: b.decode("latin-1"))
        headers = next(csv.reader([dec(head).lstrip("﻿")]))
        folded = [fold(h) for h in headers]
        pos = {std: next((i for i, h in enumerate(folded) if h in al), None) for std, al in ALIASES.items()}
        for r in lines[1:]:
            fields = next(csv.reader([dec(r["line"])]), [])
            rec = {}
            for std, p in pos.items():
                v = fields[p] if p is not None and p < len(fields) else None
                rec[std] = v if v != "" else None
            rec["lat_raw"], rec["lon_raw"] = rec["lat"], rec["lon"]
            rec["lat"], rec["lon"] = number(rec["lat"]), number(rec["lon"])
            rec["snapshot"] = snap
            parsed[(path_, r["line_number"])] = rec
            if rec["lat"] is None or rec["lon"] is None or abs(rec["lat"]) > 90 or abs(rec["lon"]) > 180:
                continue
            history[(path_, r["line_number"])] = rec
    return history, parsed, skipped
