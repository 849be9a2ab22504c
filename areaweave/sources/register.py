"""Business-register archives: dating, member choice, header matching and line parsing.

The register arrives as archives (one per snapshot download) whose member
files are comma-separated text.  The input table holds one row per physical
line of each member: ``archive_path, member_name, member_bytes, line_number,
line`` with the line as raw bytes.  Everything here is column expressions
and small per-archive aggregates, so the line table is processed in a single
pass with no shuffle of line rows: per-archive facts (date, chosen member,
encoding, header positions) form a table with one row per archive that is
broadcast to the line scan after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areaweave.functions.parse import parse_number, strip_blanks

# Archive names that carry no usable date, mapped to their snapshot month
# (name without '.zip' and without a copy suffix -> 'YYYY-MM').
SNAPSHOT_OVERRIDES = {
    "denue_09_csv": "2025-05",
    "denue_inegi_09": "2016-01",
    "denue_09_25022015_csv": "2015-02",
}
# A four-digit run is read as MMYY when the month is 1-12 and YY lies in this range,
MMYY_YEAR_RANGE = (15, 99)
# otherwise as a year (meaning its January) when it lies in this range.
YEAR_RANGE = (2010, 2025)

# The nine standard register columns and the header spellings that feed them,
# after lower-casing, trimming and accent removal.  The first matching header wins.
HEADER_ALIASES = {
    "establishment_id": ["id", "llave denue"],
    "name": ["nom_estab", "nombre de la unidad economica"],
    "activity_code": ["codigo_act", "codigo de la clase de actividad scian",
                      "codigo de la clase de actividad"],
    "staff_raw": ["per_ocu", "descripcion estrato personal ocupado", "personal ocupado (estrato)"],
    "lat": ["latitud"],
    "lon": ["longitud"],
    "postal_code": ["cod_postal", "codigo postal"],
    "zone_code": ["ageb", "area geoestadistica basica"],
    "registered": ["fecha_alta", "fecha de incorporacion al denue"],
}
STANDARD_COLUMNS = list(HEADER_ALIASES)

# Accented lower-case letters of Latin-1 and their plain forms, for header folding.
ACCENTED = "àáâãäåèéêëìíîïòóôõöùúûüýÿñç"
PLAIN = "aaaaaaeeeeiiiiooooouuuuyync"

# Rows of a one-row-per-archive table that may be broadcast to the line scan;
# beyond this the join with the lines shuffles instead.
MAX_BROADCAST_ARCHIVES = 200_000

UTF8_BOM_HEX = "EFBBBF"


def fold_header(col: Column) -> Column:
    """Lower-case, trim surrounding whitespace and strip accents from a header name."""
    return F.translate(strip_blanks(F.lower(col)), ACCENTED, PLAIN)


def split_csv_line(text: Column, width: int) -> Column:
    """The first ``width`` fields of one CSV line, unquoted; empty and missing fields are null."""
    names = [f"f{k}" for k in range(width)]
    row = F.from_csv(text, ", ".join(f"{name} string" for name in names), {"quote": '"', "escape": '"'})
    # A one-element array holds the parsed line, so that it is parsed once for all fields.
    return F.get(F.transform(F.array(row), lambda r: F.array(*(F.nullif(r[name], F.lit("")) for name in names))), 0)


def archive_side(per_archive: DataFrame, limit: int = MAX_BROADCAST_ARCHIVES) -> DataFrame:
    """A one-row-per-archive table, marked for broadcast only after a count shows
    it holds at most ``limit`` rows."""
    return F.broadcast(per_archive) if per_archive.count() <= limit else per_archive


# ------------------------------------------------------------------ catalog

def snapshot_from_name(file_name: Column, overrides: dict[str, str] = SNAPSHOT_OVERRIDES,
                       mmyy_years: tuple[int, int] = MMYY_YEAR_RANGE,
                       year_range: tuple[int, int] = YEAR_RANGE) -> Column:
    """First day of the snapshot month encoded in an archive file name, or null.

    Only names starting with 'denue_' and ending in '.zip' are archives.  The
    copy suffix of a duplicate download (' (1)') is ignored, so the copy gets the
    same date as its original.
    """
    stem = F.regexp_replace(file_name, r"\.zip$", "")
    key = F.regexp_replace(stem, r"\s*\(\d+\)$", "")
    override = F.create_map(*[x for k, v in overrides.items() for x in (F.lit(k), F.lit(v))])
    fixed = F.to_date(F.concat(F.try_element_at(override, key), F.lit("-01")), "yyyy-MM-dd")
    run = F.regexp_extract(key, r"(\d{4})", 1)
    month = F.substring(run, 1, 2).try_cast("int")
    yy = F.substring(run, 3, 2).try_cast("int")
    year = run.try_cast("int")
    mmyy = F.when((run != "") & month.between(1, 12) & yy.between(*mmyy_years),
                  F.make_date(F.lit(2000) + yy, month, F.lit(1)))
    as_year = F.when((run != "") & year.between(*year_range), F.make_date(year, F.lit(1), F.lit(1)))
    is_archive = file_name.startswith("denue_") & file_name.endswith(".zip")
    return F.when(is_archive, F.coalesce(fixed, mmyy, as_year))


def archive_catalog(lines: DataFrame) -> DataFrame:
    """One row per archive: ``archive_path, file_name, snapshot`` (null when undatable)."""
    files = lines.select("archive_path").distinct()
    name = F.regexp_extract(F.col("archive_path"), r"([^/]*)$", 1)
    return files.select("archive_path", name.alias("file_name")) \
        .withColumn("snapshot", snapshot_from_name(F.col("file_name")))


def archive_status(lines: DataFrame) -> DataFrame:
    """One row per archive with its date, chosen data member and, if unusable, the reason.

    The data member is the member named '*.csv' with the most bytes (ties: the
    smallest name).  ``reason`` is 'undated', 'no_csv' or null for usable archives.
    """
    members = (lines.groupBy("archive_path", "member_name")
               .agg(F.max("member_bytes").alias("member_bytes")))
    is_csv = F.col("member_name").endswith(".csv")
    chosen = (members.filter(is_csv).groupBy("archive_path")
              .agg(F.min_by("member_name", F.struct(-F.col("member_bytes"), F.col("member_name")))
                   .alias("data_member")))
    status = archive_catalog(lines).join(chosen, "archive_path", "left")
    reason = (F.when(F.col("snapshot").isNull(), F.lit("undated"))
              .when(F.col("data_member").isNull(), F.lit("no_csv")))
    return status.withColumn("reason", reason)


# ------------------------------------------------------------------ headers

def _decode(line: Column, utf8: Column) -> Column:
    """The line as text; bytes that are no valid UTF-8 become replacement characters."""
    return F.when(utf8, F.make_valid_utf8(line.cast("string"))).otherwise(F.decode(line, "ISO-8859-1"))


def header_map(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Per usable archive: encoding flag, raw header fields and, per standard
    column, the 0-based position and raw text of the header that feeds it."""
    usable = status.filter(F.col("reason").isNull()).select(
        F.col("archive_path").alias("_usable_path"), "snapshot", "data_member")
    heads = (lines.filter(F.col("line_number") == 0)
             .select("archive_path", "member_name", "line")
             .join(usable, (F.col("archive_path") == F.col("_usable_path"))
                   & (F.col("member_name") == F.col("data_member")), "inner")
             .select("archive_path", "snapshot", "data_member", "line"))
    utf8 = F.hex(F.substring(F.col("line"), 1, 3)) == UTF8_BOM_HEX
    text = F.regexp_replace(_decode(F.col("line"), utf8), "^\ufeff", "")
    heads = heads.select("archive_path", "snapshot", "data_member", utf8.alias("utf8"), text.alias("text"))
    # No header line has more fields than this; what a shorter one lacks is cut off again.
    fields = F.length("text") - F.length(F.replace(F.col("text"), F.lit(","), F.lit(""))) + 1
    width = heads.agg(F.max(fields)).first()[0] or 1
    heads = heads.select("archive_path", "snapshot", "data_member", "utf8",
                         F.slice(split_csv_line(F.col("text"), width), F.lit(1), fields).alias("headers"))
    indexed = F.transform(F.col("headers"), lambda h, i: F.struct(fold_header(h).alias("h"), i.alias("i")))
    cols = {}
    for std, aliases in HEADER_ALIASES.items():
        hits = F.filter(indexed, lambda s: s["h"].isin(aliases))
        cols[f"{std}_pos"] = F.get(hits, 0)["i"]
    out = heads.withColumns(cols)
    return out.withColumns({f"{std}_header": F.get(F.col("headers"), F.col(f"{std}_pos"))
                            for std in STANDARD_COLUMNS})


def header_map_rows(headers: DataFrame) -> DataFrame:
    """Long form: one row per usable archive and standard column."""
    entries = F.array(*[F.struct(F.lit(std).alias("standard_column"),
                                 F.col(f"{std}_header").alias("source_header"),
                                 F.col(f"{std}_pos").alias("source_position"))
                        for std in STANDARD_COLUMNS])
    return headers.select("archive_path", F.inline(entries))


# ------------------------------------------------------------------ lines

def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every data line of every usable archive's data member, split into the
    nine standard string columns plus parsed ``lat``/``lon`` and the snapshot.

    ``headers`` (one row per archive) must be small enough to broadcast; the
    caller checks that.  The raw ``lat_raw``/``lon_raw`` texts are kept for
    quarantine reports.
    """
    h = headers.select(F.col("archive_path").alias("_header_path"), "data_member", "snapshot", "utf8",
                       *[f"{s}_pos" for s in STANDARD_COLUMNS])
    data = lines.filter(F.col("line_number") >= 1).select("archive_path", "member_name", "line_number", "line")
    width = headers.agg(F.max(F.size("headers"))).first()[0] or 1
    joined = data.join(h, (F.col("archive_path") == F.col("_header_path"))
                       & (F.col("member_name") == F.col("data_member")), "inner")
    # Each line is split once.  The split array comes out of a one-element explode, so it is
    # a generator output: filters on the fields (such as the coordinate checks) stay above
    # it instead of being pushed into the join with the split expression copied into them.
    positions = [f"{s}_pos" for s in STANDARD_COLUMNS]
    split = joined.select("archive_path", "line_number", "snapshot", *positions,
                          F.explode(F.array(split_csv_line(_decode(F.col("line"), F.col("utf8")), width)))
                          .alias("_fields"))
    parsed = split.select("archive_path", "line_number", "snapshot",
                          *[F.get(F.col("_fields"), F.col(f"{s}_pos")).alias(s) for s in STANDARD_COLUMNS])
    return (parsed.withColumnsRenamed({"lat": "lat_raw", "lon": "lon_raw"})
            .withColumns({"lat": parse_number("lat_raw"), "lon": parse_number("lon_raw")}))


def coordinate_problem(lat: Column, lon: Column) -> Column:
    """Why a register row's coordinates are unusable: 'missing', 'out_of_range', or null."""
    return (F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
            .when((F.abs(lat) > 90) | (F.abs(lon) > 180), F.lit("out_of_range")))


HISTORY_COLUMNS = ["archive_path", "line_number", "establishment_id", "name", "activity_code",
                   "staff_raw", "lat", "lon", "postal_code", "zone_code", "registered", "snapshot"]


def history_rows(parsed: DataFrame) -> DataFrame:
    """Consolidated history: rows with usable coordinates, no deduplication."""
    return parsed.filter(coordinate_problem(F.col("lat"), F.col("lon")).isNull()).select(*HISTORY_COLUMNS)


def bad_coordinate_rows(parsed: DataFrame) -> DataFrame:
    """Rows dropped for their coordinates, by consolidation or by cleaning (null island)."""
    lat, lon = F.col("lat"), F.col("lon")
    reason = F.coalesce(coordinate_problem(lat, lon),
                        F.when((lat == 0) & (lon == 0), F.lit("zero")))
    return (parsed.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("archive_path", "line_number", "lat_raw", "lon_raw", "reason"))
