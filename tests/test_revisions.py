"""Revisions of reported outage days (all records are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from outagelens import catalog
from outagelens.plans.revisions import RevisionStore, reports, version_starts
from tests.feedkit import FeedFolder, rec
from tests.helpers import frame_rows, shuffles

REPORTS = "period date, facility string, generator string, capacity double, outage double, percentOutage double, load long, seq long"
DAY = dt.date(2024, 2, 29)


def _loads(spark):
    values = [(1, 4.0), (2, 4.0), (3, None), (4, None), (5, 4.0), (7, 6.0)]
    rows = [(DAY, "8", "A", 9.0, v, None, load, 2) for load, v in values]
    rows += [(DAY, "8", "A", 9.0, 77.0, None, load, 1) for load, _ in values]  # an earlier row of the same load
    rows += [(DAY, "8", "B", 9.0, 1.0, 5.0, 3, 1), (None, "8", "B", 9.0, 1.0, 5.0, 3, 2)]
    return spark.createDataFrame(rows, REPORTS)


def test_loads_one_by_one_equal_all_at_once(spark, scratch):
    loads, once, stepwise = _loads(spark), RevisionStore(spark, f"{scratch}/once"), RevisionStore(spark, f"{scratch}/steps")
    once.extend(reports(loads))
    for load in range(1, 8):
        stepwise.extend(reports(loads.where(f"load = {load}")))
    assert frame_rows(stepwise.read()) == frame_rows(once.read())
    kept = once.read().where("generator = 'A'").orderBy("version").select("version", "outage", "from_load", "to_load")
    assert [tuple(r) for r in kept.collect()] == [(1, 4.0, 1, 3), (2, None, 3, 5), (3, 4.0, 5, 7), (4, 6.0, 7, None)]


def _feed(*outages):
    f = FeedFolder()
    for run_id, outage in enumerate(outages, start=1):
        f.run(run_id).page(run_id, 0, 2, [rec("2024-02-29", "8", "A", capacity=9.0, outage=outage)])
    return f


def test_later_runs_extend_and_changed_runs_restart(spark, scratch):
    history = [("2024-02-29", "8", "Plant", "A", 9.0, 1.0, None, 3, 0)]
    seen = lambda: [(r.outage, r.from_load, r.to_load) for r in catalog.observation_revisions(spark, scratch).orderBy("version").collect()]
    _feed(1.0, 2.0).write(spark, scratch, history=history)
    assert seen() == [(1.0, 3, 5), (2.0, 5, None)]
    _feed(1.0, 2.0, 3.0).write(spark, scratch)
    assert seen() == [(1.0, 3, 5), (2.0, 5, 6), (3.0, 6, None)]
    assert len(RevisionStore(spark, catalog._raw_store(spark, scratch, "revisions").root).versions.current().parts) == 3
    _feed(4.0, 4.0, 3.0).write(spark, scratch)
    assert seen() == [(1.0, 3, 4), (4.0, 4, 6), (3.0, 6, None)]


def test_reports_are_shuffled_once(spark):
    assert shuffles(version_starts(reports(_loads(spark)))) == ["period, facility, generator"]
