"""The star schema on small hand-built raw tables."""

from __future__ import annotations

import datetime as dt

import pytest

from outagelens import catalog
from outagelens.operators.checks import MissingColumnsError, ModelBuildError

RAW = "period string, facility string, facilityName string, generator string, capacity double, outage double, percentOutage double, batch long, seq long"


def write_raw(spark, folder, rows, schema=RAW):
    full = [tuple(r) + (None,) * (9 - len(r)) if len(r) < 9 else tuple(r) for r in rows]
    data = [r[:4] + (r[4], r[5], r[6], r[7] if r[7] is not None else 1, r[8] if r[8] is not None else i) for i, r in enumerate(full)]
    spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{folder}/outage_obs.parquet")
    return folder


def ts(y, m, d):
    return dt.datetime(y, m, d)


def test_plant_dimension_numbers_in_text_order(spark, scratch):
    write_raw(spark, scratch, [("2021-05-09", "9", "Quarry Lake", "3A"), ("2021-05-09", "31", "Elm", "20"), ("2021-04-02", "31", "Elm", "4")])
    rows = catalog.dim_plant(spark, scratch).orderBy("PlantKey").collect()
    assert catalog.dim_plant(spark, scratch).columns == ["PlantKey", "EIA_FacilityID", "PlantName", "UnitName", "Generator"]
    assert [(r.PlantKey, r.EIA_FacilityID, r.UnitName) for r in rows] == [(1, "31", "Unit 20"), (2, "31", "Unit 4"), (3, "9", "Unit 3A")]


def test_facilities_sort_as_text(spark, scratch):
    write_raw(spark, scratch, [("2025-01-01", f, "P", "1") for f in ("46", "204", "1715")])
    keys = {r.EIA_FacilityID: r.PlantKey for r in catalog.dim_plant(spark, scratch).collect()}
    assert keys == {"1715": 1, "204": 2, "46": 3}


def test_date_dimension_attributes(spark, scratch):
    days = [dt.date(2020, 2, 27) + dt.timedelta(k) for k in range(7)]
    write_raw(spark, scratch, [(d.isoformat(), "58", "Heron Marsh", "B2") for d in days])
    got = {r.Date: (r.DateKey, r.Year, r.Month, r.DayOfWeek, r.IsWeekend) for r in catalog.dim_date(spark, scratch).collect()}
    assert got == {d: (int(f"{d:%Y%m%d}"), d.year, d.month, f"{d:%A}", d.weekday() > 4) for d in days}


def test_event_collapse(spark, scratch):
    # One outage runs over the leap day, another of the same generator follows after a gap.
    raw = [(d, "31", "Elm", "4") for d in ("2024-02-28", "2024-02-29", "2024-03-01", "2024-03-02", "2024-03-09")]
    raw += [("2024-02-29", "9", "Quarry Lake", "3A"), ("2024-03-01", "9", "Quarry Lake", "3A")]
    write_raw(spark, scratch, raw)
    fact = catalog.fact_outage(spark, scratch).orderBy("OutageKey").collect()
    got = [(r.OutageKey, r.PlantKey, r.DateKey, r.OutageStartTimestamp, r.OutageEndTimestamp, r.OutageDurationHours, r.EIA_OutageID) for r in fact]
    assert got == [
        (1, 1, 20240228, ts(2024, 2, 28), ts(2024, 3, 3), 96.0, "31-4-20240228"),
        (2, 1, 20240309, ts(2024, 3, 9), ts(2024, 3, 10), 24.0, "31-4-20240309"),
        (3, 2, 20240229, ts(2024, 2, 29), ts(2024, 3, 2), 48.0, "9-3A-20240229"),
    ]


def test_repeated_day_starts_a_new_event(spark, scratch):
    write_raw(spark, scratch, [("2025-01-0%d" % d, "1", "P", "1") for d in (1, 2, 2, 3)])
    spans = sorted((r.OutageStartTimestamp.day, r.OutageEndTimestamp.day) for r in catalog.fact_outage(spark, scratch).collect())
    assert spans == [(1, 3), (2, 4)]
    dedup = sorted((r.OutageStartTimestamp.day, r.OutageEndTimestamp.day) for r in catalog.fact_outage_dedup(spark, scratch).collect())
    assert dedup == [(1, 4)]


def test_same_day_twice_gives_two_events_with_one_id(spark, scratch):
    write_raw(spark, scratch, [("2025-01-01", "1", "P", "1"), ("2025-01-01", "1", "P", "1")])
    fact = catalog.fact_outage(spark, scratch).collect()
    assert len(fact) == 2 and {r.EIA_OutageID for r in fact} == {"1-1-20250101"}
    assert sorted(r.OutageKey for r in fact) == [1, 2]


def test_many_repeats_split_over_chunks(spark, scratch):
    # A day sent many times: each extra copy is a one-day event.
    raw = [("2025-01-01", "1", "P", "1")] + [("2025-01-02", "1", "P", "1")] * 7 + [("2025-01-03", "1", "P", "1")]
    write_raw(spark, scratch, raw)
    from outagelens.plans import model as M

    obs = catalog.observations(spark, scratch)
    small_chunks = M.fact_outage(obs, M.dim_plant(obs), chunk=2)
    spans = sorted((r.OutageStartTimestamp.day, r.OutageEndTimestamp.day) for r in small_chunks.collect())
    assert spans == [(1, 3)] + [(2, 3)] * 5 + [(2, 4)]
    assert sorted(r.OutageKey for r in small_chunks.collect()) == list(range(1, 8))
    tags = M.run_id(obs, M.dim_plant(obs), chunk=2)
    assert tags.count() == 9 and tags.select("period", "run_id").distinct().count() == 9


def test_runs_across_new_year_and_leap_day(spark, scratch):
    days = ["2023-12-31", "2024-01-01", "2024-02-28", "2024-02-29", "2024-03-01"]
    write_raw(spark, scratch, [(d, "1", "P", "1") for d in days])
    hours = sorted(r.OutageDurationHours for r in catalog.fact_outage(spark, scratch).collect())
    assert hours == [48.0, 72.0]


def test_period_parsing(spark, scratch):
    periods = ["2025-01", " 2025-01-03 ", "2025-1-3", "junk", "2026-13-40", "", "2025", "2024-02-29"]
    write_raw(spark, scratch, [(p, "1", "P", "1") for p in periods])
    got = [r.period for r in catalog.normalize_observations(spark, scratch).orderBy("seq").collect()]
    assert got == [dt.date(2025, 1, 1), dt.date(2025, 1, 3), None, None, None, None, None, dt.date(2024, 2, 29)]


def test_bad_period_fails_the_build(spark, scratch):
    write_raw(spark, scratch, [("junk", "1", "P", "1"), ("2025-01-01", "1", "P", "1")])
    with pytest.raises(ModelBuildError, match="1 raw rows"):
        catalog.fact_outage(spark, scratch)


def test_generator_with_two_names_fails_naming_it(spark, scratch):
    write_raw(spark, scratch, [("2025-01-01", "7", "Plant A", "1"), ("2025-01-02", "7", "Plant A ", "1")])
    assert [tuple(r) for r in catalog.many_to_one_check(spark, scratch).collect()] == [("7", "1", 2)]
    with pytest.raises(ModelBuildError, match="7/1"):
        catalog.fact_outage(spark, scratch)


def test_missing_columns_are_named_in_order(spark, scratch):
    spark.createDataFrame([("2025-01-01", "1")], "period string, facility string").write.parquet(f"{scratch}/outage_obs.parquet")
    with pytest.raises(MissingColumnsError, match="facilityName, generator"):
        catalog.raw_scan_checked(spark, scratch)


def _marsh_and_weir(spark, folder):
    """Two outages at Heron Marsh, the first of two days, and one at Copper Weir between them."""
    marsh = [(d, "58", "Heron Marsh", "B2") for d in ("2019-07-30", "2019-07-31", "2020-12-31")]
    return write_raw(spark, folder, [*marsh, ("2020-11-02", "612", "Copper Weir", "7")])


def test_queries_filter_page_and_count(spark, scratch):
    folder = _marsh_and_weir(spark, scratch)

    def ask(**filters):
        found = catalog.query_outages(spark, folder, **({"page": 1, "limit": 50, "facility_id": None, "start_date": None} | filters))
        return [(r.position, r.total, r.EIA_OutageID) for r in found.orderBy("position").collect()]

    newest_first = ["58-B2-20201231", "612-7-20201102", "58-B2-20190730"]
    assert ask() == [(k, 3, i) for k, i in enumerate(newest_first, 1)]
    assert ask(page=2, limit=2) == [(3, 3, newest_first[2])]
    assert ask(facility_id="58") == [(1, 2, newest_first[0]), (2, 2, newest_first[2])]
    assert ask(start_date="2020-11-02", end_date="2020-12-30") == [(1, 1, newest_first[1])]
    assert ask(page=3, limit=2) == []


def test_name_filter_is_a_case_insensitive_regex(spark, scratch):
    folder = _marsh_and_weir(spark, scratch)
    assert catalog.filter_plant_name(spark, folder, plant_name="^h.*MARSH$").count() == 2
    assert catalog.filter_plant_name(spark, folder, plant_name="^h.*MARSH$", regex=False).count() == 0
    from outagelens.operators.checks import InvalidQueryError

    with pytest.raises(InvalidQueryError):
        catalog.filter_plant_name(spark, folder, plant_name="weir)")


def test_start_range_uses_the_start_only(spark, scratch):
    write_raw(spark, scratch, [("2025-01-0%d" % d, "1", "P", "1") for d in (1, 2, 3)])
    assert catalog.filter_start_range(spark, scratch, start_date="2025-01-02", end_date=None).count() == 0
    assert catalog.filter_start_range(spark, scratch, start_date="2025-01-01", end_date="2025-01-01").count() == 1
    assert catalog.filter_start_range(spark, scratch, start_date="2025-01-03", end_date="2025-01-01").count() == 0


def test_bad_parameters_fail(spark, scratch):
    from outagelens.operators.checks import InvalidQueryError

    folder = _marsh_and_weir(spark, scratch)
    for kwargs in ({"page": 0}, {"limit": 1001}, {"start_date": "2025-02-30"}, {"plant_key": 0}):
        with pytest.raises(InvalidQueryError):
            args = {"page": 1, "limit": 10, "facility_id": None, "start_date": None}
            args.update(kwargs)
            catalog.query_outages(spark, folder, **args)


def test_star_schema_build_reports_counts(spark, scratch):
    got = {r.table: r.rows for r in catalog.star_schema_build(spark, _marsh_and_weir(spark, scratch)).collect()}
    assert got == {"dim_plant": 2, "dim_date": 4, "fact_outage": 3}


def test_failed_build_keeps_the_published_model(spark, scratch):
    from outagelens.plans.build import build_snapshot
    from outagelens.sources.snapshots import ModelStore

    store = ModelStore(spark, f"{scratch}/store")
    good = spark.createDataFrame([("2025-01-01", "1", "P", "1")], "period string, facility string, facilityName string, generator string")
    build_snapshot(spark, good, store)
    before = store.current()["snapshot"]
    bad = spark.createDataFrame([("junk", "1", "P", "1")], "period string, facility string, facilityName string, generator string")
    with pytest.raises(ModelBuildError):
        build_snapshot(spark, bad, store)
    assert store.current()["snapshot"] == before
    assert store.read()["fact_outage"].count() == 1


def test_orphan_fact_stays_in_view_and_leaves_reports(spark, scratch):
    from outagelens.plans import reports as R
    from outagelens.plans.view import outage_view

    m = {t: df.cache() for t, df in catalog.model(spark, _marsh_and_weir(spark, scratch)).items()}
    # The weir's plant row and the marsh's first day go missing, as after a damaged load.
    plants, dates = m["dim_plant"].where("EIA_FacilityID = '58'"), m["dim_date"].where("DateKey <> 20190730")
    view = {r.EIA_OutageID: (r.PlantName, r.Date) for r in outage_view(plants, dates, m["fact_outage"]).collect()}
    assert view == {
        "58-B2-20190730": ("Heron Marsh", None),
        "58-B2-20201231": ("Heron Marsh", dt.date(2020, 12, 31)),
        "612-7-20201102": (None, dt.date(2020, 11, 2)),
    }
    assert R.hours_by_facility(m["fact_outage"], plants).count() == 1
    assert sorted(tuple(r) for r in R.events_by_month(m["fact_outage"], dates).collect()) == [(2020, 11, 1), (2020, 12, 1)]


def test_bounds_and_names_are_taken_as_given(spark, small_dir):
    from outagelens.operators.checks import InvalidQueryError

    every = catalog.outage_view(spark, small_dir).count()
    assert catalog.filter_start_range(spark, small_dir, end_date="9999-12-31").count() == every
    assert catalog.filter_combined(spark, small_dir).count() == catalog.match_total(spark, small_dir).first()[0] == every
    for bad in ("", "2024-01-01\n", "2024-02-30"):
        with pytest.raises(InvalidQueryError):
            catalog.filter_start_range(spark, small_dir, start_date=bad)
