"""Pages of the outage view, deep ones included (all events are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from outagelens.plans import view as V


@pytest.fixture(scope="module")
def events(spark):
    starts = [dt.datetime(2019, 12, 30) + dt.timedelta(days=k * k % 7) for k in range(40)]
    rows = [(k, k % 5 + 1, s, s.year) for k, s in enumerate(starts, start=1)]
    return spark.createDataFrame(rows, f"OutageKey long, PlantKey long, OutageStartTimestamp timestamp_ntz, {V.VIEW_YEAR} int")


@pytest.mark.parametrize("topk_rows", [3, 12, 1000])
def test_pages_follow_each_other(events, topk_rows):
    pages = [V.sorted_page(events, page, 9, topk_rows).orderBy("position").collect() for page in (1, 2, 3, 4, 5, 6)]
    assert [len(p) for p in pages] == [9, 9, 9, 9, 4, 0]
    found = [r for p in pages for r in p]
    assert [r.position for r in found] == list(range(1, 41))
    in_order = events.drop(V.VIEW_YEAR).orderBy(*V.view_order()).collect()
    assert [r.OutageKey for r in found] == [r.OutageKey for r in in_order]


def test_far_beyond_the_last_page(events):
    assert V.sorted_page(events, 10**18, 1000).count() == 0


def test_deep_pages_read_only_their_years(events, tmp_path, capsys):
    events.write.partitionBy(V.VIEW_YEAR).parquet(f"{tmp_path}/view")
    page = V.sorted_page(events.sparkSession.read.parquet(f"{tmp_path}/view"), 5, 9, topk_rows=20)
    assert {r.OutageStartTimestamp.year for r in page.collect()} == {2019}
    page.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert filters and all(V.VIEW_YEAR in line and "2019" in line for line in filters)
