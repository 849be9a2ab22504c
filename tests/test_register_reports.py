"""Reports on the register, the matches and the unit features, against pandas readings of the same stages."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from areaweave.plans import establishments as E
from areaweave.plans import features as FT
from areaweave.plans import history as H
from areaweave.plans import interpolation as I
from areaweave.plans import jobs
from areaweave.plans import reports as RP
from areaweave.plans.maintenance import feature_changes
from areaweave.session import new_run_dir
from areaweave.streaming.span_counts import RegisterSummaries
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def p(request, spark, data_root):
    pipeline = jobs.pipeline(spark, f"{data_root}/{request.param}", "register-reports")
    # Every job of this module reads the stages of one pipeline.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "pipeline", lambda *_: pipeline)
        yield pipeline


@pytest.fixture(scope="module")
def clean(p):
    return p.clean.toPandas()


@pytest.fixture(scope="module")
def matches(p):
    return p.establishment_matches.toPandas()


def rows(df):
    return [tuple(r) for r in df.collect()]


def records(frame):
    return list(frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None))


def test_snapshot_row_counts(spark, p):
    h = p.history.toPandas()
    expected = h.groupby("snapshot").agg(n=("archive_path", "size"), ids=("establishment_id", "nunique"),
                                         archives=("archive_path", "nunique")).reset_index()
    assert_same_rows(rows(jobs.snapshot_row_counts(spark, "")), records(expected))


def test_duplicate_establishments(spark, p, clean):
    g = clean[clean.establishment_id.notna()].groupby(["snapshot", "establishment_id"]).archive_path.agg(["size", "nunique"])
    assert_same_rows(rows(jobs.duplicate_establishments(spark, "")), records(g[g["size"] >= 2].reset_index()))


def test_turnover(spark, p, clean):
    ids = {s: set(g.establishment_id.dropna()) for s, g in clean.groupby("snapshot")}
    days = sorted(ids)
    expected = [(b, a, len(ids[b] - ids[a]), len(ids[a] - ids[b]), len(ids[a] & ids[b])) for a, b in zip(days, days[1:])]
    assert_same_rows(rows(jobs.establishment_turnover(spark, "")), expected)


def test_turnover_across_a_snapshot_without_ids(spark):
    listed = [("2020-01-01", "a"), ("2020-01-01", "b"), ("2020-01-01", "b"), ("2021-01-01", None), ("2022-01-01", "b"), ("2022-01-01", "c")]
    found = E.establishment_turnover(spark.createDataFrame(listed, "snapshot string, establishment_id string"))
    assert sorted(rows(found)) == [("2021-01-01", "2020-01-01", 0, 2, 0), ("2022-01-01", "2021-01-01", 2, 0, 0)]
    assert E.establishment_turnover(found.select("snapshot", F.lit(None).cast("string").alias("establishment_id")).limit(0)).count() == 0


def test_top_values_and_profile(spark, p, clean):
    counts = sorted(((-n, code) for code, n in clean.activity_code.value_counts().items()))[:10]
    assert_same_rows(rows(jobs.top_values(spark, "")), [(k + 1, code, -n) for k, (n, code) in enumerate(counts)])
    h = p.history.toPandas()
    for r in jobs.profile_column(spark, "").collect():
        column = h[r["column"]]
        assert (r["total"], r["non_null"], r["null_count"]) == (len(h), column.count(), column.isna().sum())
        assert r["distinct"] == column.nunique()
        if r["column"] in ("lat", "lon"):
            for name, value in (("mean", column.mean()), ("min", column.min()), ("max", column.max())):
                assert math.isclose(r[name], value, rel_tol=1e-12)
        elif column.count():
            top = min((-n, str(v)) for v, n in column.value_counts().items())
            assert (r["top_value"], r["top_count"]) == (top[1], -top[0])


def test_survival(spark, p, clean):
    known = clean[clean.establishment_id.notna()].sort_values(["archive_path", "line_number"]).drop_duplicates(["establishment_id", "snapshot"])
    dates, opened, cohorts = sorted(clean.snapshot.unique()), known.groupby("establishment_id").snapshot.min(), {}
    for r in known[known.snapshot == known.establishment_id.map(opened)].itertuples():
        code = r.activity_code or ""
        sector = code[:2] if len(code) > 1 and set(code[:2]) <= set("0123456789") else None
        cohorts.setdefault((r.snapshot, sector), set()).add(r.establishment_id)
    listed = {d: set(known[known.snapshot == d].establishment_id) for d in dates}
    expected = [(first, sector, d, len(ids), len(ids & listed[d]), len(ids & listed[d]) / len(ids))
                for (first, sector), ids in cohorts.items() if first > opened.min() for d in dates if d >= first]
    assert_same_rows(rows(jobs.business_survival(spark, "")), expected)


def test_span_counts_from_summaries_added_one_by_one(spark, p, clean):
    """Archives come in any order, one of them twice; each is summarised once."""
    lines = p.raw("register_lines")
    archives = sorted(r[0] for r in lines.select("archive_path").distinct().collect())
    summaries = RegisterSummaries(spark, new_run_dir(spark, "span-test"))
    for part in (archives[1::2], archives[:2], archives):
        summaries.add_archives(lines.filter(F.col("archive_path").isin(part)))
    assert summaries.read().count() == len(archives)
    got = {(r.first_snapshot, r.last_snapshot): r for r in summaries.span_counts().collect()}
    dates = sorted(clean.snapshot.unique())
    assert set(got) == {(a, b) for a in dates for b in dates if a <= b}
    for (first, last), r in got.items():
        span = clean[(clean.snapshot >= first) & (clean.snapshot <= last)]
        for estimate, exact in ((r.distinct_ids, span.establishment_id.nunique()), (r.distinct_activities, span.activity_code.nunique())):
            assert abs(estimate - exact) <= (1 if exact < 50 else 0.02 * exact)


def test_matches_carry_their_register_row(spark, p, clean, matches):
    """The carried columns equal those of a join back to the register, and the reports use them rightly."""
    key = ["archive_path", "line_number"]
    joined = matches[key + ["zone_id", "zone_code"]].merge(p.latest.toPandas(), on=key, suffixes=("", "_own"))
    joined["agree"] = joined.zone_code == joined.zone_code_own
    g = joined.groupby("zone_id").agree.agg(["size", "sum"]).reset_index()
    g["rest"] = g["size"] - g["sum"]
    assert_same_rows(rows(jobs.declared_zone_check(spark, "")), records(g))
    bands = joined.groupby(["zone_id", "staff_band"], dropna=False).size().rename("n").reset_index()
    shares = p.fragments.select("unit_id", "zone_id", "weight").toPandas().merge(bands, on="zone_id")
    shares["businesses"] = shares.n * shares.weight
    expected = shares.groupby(["unit_id", "staff_band"], dropna=False).businesses.sum().reset_index()
    assert_same_rows(rows(jobs.staff_bands_by_unit(spark, "")), records(expected[expected.businesses > 0]))


def test_incidents_by_zone(spark, p):
    m = p.incident_matches.toPandas()
    m["month"] = pd.to_datetime(m.occurred_at).dt.to_period("M").dt.to_timestamp().dt.date
    for job, column in ((jobs.incidents_by_category_zone, "category"), (jobs.incidents_by_month_zone, "month")):
        expected = m.groupby(["zone_id", column], dropna=False).size().reset_index()
        assert_same_rows(rows(job(spark, "")), records(expected))


def test_unmatched_points(spark, p, matches):
    key = ["archive_path", "line_number"]
    latest = p.latest.select(*key).toPandas().merge(matches[key].drop_duplicates(), on=key, how="left", indicator=True)
    expected = [f"{r.archive_path}#{r.line_number}" for r in latest[latest._merge == "left_only"].itertuples()]
    taken = {tuple(r) for r in p.incident_matches.select("report_id", "occurred_at", "opened_at").collect()}
    expected += [r[0] for r in p.incidents.select("report_id", "occurred_at", "opened_at").collect() if tuple(r) not in taken]
    assert sorted(r.record_id for r in jobs.unmatched_points(spark, "").collect()) == sorted(expected)


def test_business_history_of_zones_and_units(spark, p, clean):
    history = jobs.zone_business_history(spark, "").toPandas()
    zones = p.zones.select("fid", "zone_id", "zone_area").toPandas()
    assert len(history) == len(zones) * clean.snapshot.nunique()
    latest = history[history.snapshot == clean.snapshot.max()].merge(p.economic.toPandas(), on="fid", suffixes=("", "_now"))
    for c in ("business_count", "activity_diversity", "business_density"):
        assert latest[c].equals(latest[f"{c}_now"].rename(c)), c
    frags = p.fragments.select("unit_id", F.col("zone_fid").alias("fid"), "weight").toPandas().merge(history, on="fid")
    for c in ("business_count", "activity_diversity"):
        frags[c] = frags[c] * frags.weight
    expected = frags.groupby(["snapshot", "unit_id"], dropna=False)[["business_count", "activity_diversity"]].sum()
    assert_same_rows(rows(jobs.unit_business_history(spark, "")), records(expected.reset_index()))


def test_coverage_and_loss(spark, p):
    zones = p.valid_zone_features.select("fid", "zone_id", "zone_area", "population").toPandas()
    f = p.fragments.toPandas()
    covered = f.groupby("zone_fid").fragment_area.sum()
    expected = [(z.fid, z.zone_id, covered.get(z.fid, 0.0) / z.zone_area if z.zone_area else None)
                for z in zones.itertuples()]
    assert_same_rows(rows(jobs.zone_coverage(spark, "")), expected)
    reached = (f.merge(zones[["fid", "population"]], left_on="zone_fid", right_on="fid")
               .eval("population * weight").sum())
    total = zones.population.sum()
    assert_same_rows(rows(jobs.interpolation_loss(spark, "")),
                     [(total, reached, total - reached, 100 * (total - reached) / total)])


def test_approximate_reports_stay_near_the_exact_ones(spark, p, matches):
    exact = matches.groupby("zone_id").activity_code.nunique()
    for r in jobs.approx_activity_diversity(spark, "").collect():
        assert abs(r.activity_diversity - exact[r.zone_id]) <= max(1, 0.05 * exact[r.zone_id])
    ids = p.history.toPandas().groupby("snapshot").establishment_id.nunique()
    for r in jobs.approx_distinct_establishments(spark, "").collect():
        assert abs(r.distinct_ids - ids[r.snapshot]) <= max(1, 0.02 * ids[r.snapshot])
    codes = p.latest.select("activity_code").toPandas().activity_code
    top = {r.activity_code: r.row_count for r in jobs.approx_top_activity_codes(spark, "").collect()}
    assert top == {c: n for c, n in codes.value_counts().items() if n >= 0.0075 * len(codes)}
    zones = p.zone_features.drop("geometry").toPandas()
    for r in jobs.approx_zone_quartiles(spark, "").collect():
        values = zones[r.feature]
        assert (r["count"], r["min"], r["max"]) == (values.count(), values.min(), values.max())
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert (values < got).mean() <= q + 0.01 and (values <= got).mean() >= q - 0.01
    for r in jobs.approx_decile_classes(spark, "").collect():
        assert 1 <= r["class"] <= r.class_count <= 10
        below = (zones.business_density < r.value).mean()
        if r.class_count == 10:
            assert below - 0.11 <= (r["class"] - 1) / 10 <= (zones.business_density <= r.value).mean() + 0.01


def test_timeline(p, clean):
    days = sorted(clean.snapshot.unique())
    listed = clean[clean.establishment_id.notna()].sort_values(["archive_path", "line_number"])
    expected = []
    for key, group in listed.groupby("establishment_id"):
        states = {}
        for r in group.itertuples():
            states.setdefault(r.snapshot, tuple(None if pd.isna(v) else v for v in (r.activity_code, r.staff_band, r.zone_code)))
        run = None
        for k, day in enumerate(days):
            if day not in states:
                run = None
            elif run is not None and run[5:] == list(states[day]):
                run[2], run[3], run[4] = day, run[3] + 1, k == len(days) - 1
            else:
                run = [key, day, day, 1, k == len(days) - 1, *states[day]]
                expected.append(run)
    got = [list(r) for r in H.establishment_timeline(p.clean).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_balance_history(spark, p):
    history = jobs.zone_business_history(spark, "").toPandas()
    incidents = p.incident_matches.select("zone_id", "occurred_at").toPandas().dropna()
    f = p.fragments.select("unit_id", F.col("zone_fid").alias("fid"), "zone_area", "fragment_area").toPandas()
    expected, before = [], pd.Timestamp.min
    for day in sorted(history.snapshot.unique()):
        inside = incidents[(incidents.occurred_at >= before) & (incidents.occurred_at < pd.Timestamp(day))]
        before = pd.Timestamp(day)
        j = f.dropna(subset="unit_id").merge(history[history.snapshot == day], on="fid")
        j["i"] = j.zone_id.map(inside.zone_id.value_counts()).fillna(0) / (j.zone_area / 1e6 + 1e-6) * j.fragment_area
        j["b"] = j.business_density * j.fragment_area
        g = j.groupby("unit_id")[["b", "i", "fragment_area"]].sum()
        b, i = g.b / g.fragment_area, g.i / g.fragment_area
        bs, js = (((v - v.min()) / (v.max() - v.min())) if v.max() > v.min() else v * 0 for v in (b, i))
        expected += [(day, u, b[u], i[u], bs[u], js[u], bs[u] / (js[u] + 0.1)) for u in g.index]
    assert_same_rows(rows(jobs.unit_balance_history(spark, "")), expected)


def test_interpolation_accuracy(spark, p):
    """Against the matches of each point with the units as if these were zones."""
    from areaweave.plans import features as FT

    units = p.valid_units.select("fid", F.col("unit_id").alias("zone_id"), F.lit("").alias("zone_code"), "geometry")
    businesses = FT.establishment_zone_matches(p.latest, units).toPandas().dropna(subset="establishment_id").zone_fid.value_counts()
    incidents = FT.incident_zone_matches(p.incidents, units).toPandas().zone_fid.value_counts()
    zones = p.zone_features.select(F.col("fid").alias("zone_fid"), "business_count", "incident_density").toPandas()
    f = p.fragments.toPandas().merge(zones, on="zone_fid")
    f["b"], f["i"] = f.business_count * f.weight, f.incident_density * f.fragment_area
    g = f.groupby("unit_fid")[["b", "i", "fragment_area"]].sum()
    got = jobs.interpolation_accuracy(spark, "").collect()
    assert {r.fid for r in got} == set(g.index) and len(got) == len(g) > 0
    for r in got:
        assert math.isclose(r.estimated_businesses, g.b[r.fid], rel_tol=1e-9, abs_tol=1e-9)
        assert r.actual_businesses == businesses.get(r.fid, 0)
        assert math.isclose(r.estimated_incident_density, g.i[r.fid] / g.fragment_area[r.fid], rel_tol=1e-9, abs_tol=1e-9)
        assert (r.actual_incident_density > 0) == (incidents.get(r.fid, 0) > 0)
        assert r.business_error == r.estimated_businesses - r.actual_businesses


UNITS = ("fid bigint, unit_id string, unit_name string, borough string, district bigint, geometry string, "
         + ", ".join(f"{m} double" for m in I.UNIT_MEASURES))


def unit_row(fid, value):
    return (fid, f"U-{fid}", f"unit {fid}", None, fid, None, *[value] * len(I.UNIT_MEASURES))


def test_report_on_a_saved_table(spark):
    saved = spark.createDataFrame([unit_row(1, 10.0), unit_row(2, 20.0), unit_row(3, float("nan")),
                                   unit_row(4, float("inf")), unit_row(5, None)], UNITS)
    got = {(r.report, r.item, r.measure): r for r in RP.feature_table_report(saved).collect()}
    value = lambda *key: got[key].value
    assert value("population_check", "", "total_population") == 30
    assert value("business_summary", "", "unit_rows") == 5
    assert value("describe_features", "population", "count") == 2
    assert value("describe_features", "population", "q50") == 15
    assert (value("integrity_audit", "population", "null_count"), value("integrity_audit", "population", "inf_count")) == (2, 1)
    assert math.isclose(value("feature_correlations", "population|business_count", "correlation"), 1)
    top = got["top_units_by_population", "1", "population"]
    assert (top.fid, top.unit_name, top.value) == (2, "unit 2", 20)
    assert value("top_units_by_population", "3", "population") is None
    assert not any(r.value is not None and math.isnan(r.value) for r in got.values())
    with pytest.raises(ValueError, match="pct_online"):
        RP.feature_table_report(saved.drop("pct_online"))


def test_feature_changes(spark):
    stored = spark.createDataFrame([unit_row(1, 10.0), unit_row(2, float("nan")), unit_row(3, 5.0)], UNITS)
    fresh = spark.createDataFrame([unit_row(1, 12.0), unit_row(2, 1.0), unit_row(4, 7.0)], UNITS)
    got = feature_changes(stored, fresh)
    assert got.count() == 4 * len(I.UNIT_MEASURES)
    assert sorted(tuple(r) for r in got.filter("feature = 'population'").collect()) == [
        (1, "population", "U-1", "both", 10, 12, 2), (2, "population", "U-2", "both", None, 1, None),
        (3, "population", "U-3", "stored_only", 5, None, None), (4, "population", "U-4", "fresh_only", None, 7, None)]


def test_lost_categories(spark):
    """Spellings made up for the test."""
    texts = ["VIOLACIÓN", "violacio\u0301n", " Robo\u00a0a \t repartidor ", "ROBO", None, None, "", "SECUESTRO  EXPRES"]
    reports = spark.createDataFrame([(t, "1" if k % 2 else None, "2") for k, t in enumerate(texts)], "category string, latitude string, longitude string")
    assert_same_rows(rows(FT.lost_incident_categories(reports)), [
        (texts[1], "VIOLACIÓN", 1, 1), (texts[2], "ROBO A REPARTIDOR", 1, 0), ("ROBO", None, 1, 1), (None, None, 2, 1),
        ("", None, 1, 0), (texts[7], "SECUESTRO EXPRÉS", 1, 1)])
