"""Logged runs applied to nothing, and the outages they change (all records are made up for the tests)."""

from __future__ import annotations

from outagelens import catalog
from tests.feedkit import FeedFolder, rec
from tests.helpers import frame_rows

HISTORY = [(d, "7", "Plant", "G", 2.0, 1.0, 50.0, 1, k) for k, d in enumerate(["2023-05-02", "2023-05-04", "2023-05-09"])]


def test_runs_build_the_table_in_order(spark, scratch):
    f = FeedFolder()
    for run_id in (1, 2, 3, 4, 5):
        f.run(run_id, mode="full" if run_id == 4 else "incremental", early_stop=False, max_records=2 if run_id == 3 else 0)
    f.page(1, 0, 3, status=403)
    f.page(2, 0, 4, [rec("2023-05-02", "7", "G"), rec("2023-05-02", "7", "G"), rec("junk", "7", "G"), rec("2023-05-01", None, "G")])
    f.page(3, 0, 4, [rec("2023-05-02", "7", "G"), rec("2023-05-03", None, "G"), rec("2023-05-04", "7", "G"), rec("2023-05-05", "7", "G")])
    f.page(4, 0, 1, status=401)
    f.page(5, 0, 3, [rec("2023-05-04", "7", "G", capacity=5.0)])
    folder = f.write(spark, scratch, history=HISTORY)
    report = [tuple(r) for r in catalog.extract_report(spark, folder).orderBy("run_id").collect()]
    assert report == [
        (1, "full", "failed", None, None, None, 0),
        (2, "full", "written", 4, 1, 3, 3),
        (3, "incremental", "written", 2, 1, 1, 3),  # the repeated day is stored once from here on
        (4, "full", "failed", None, None, None, 3),
        (5, "incremental", "unchanged", 0, 0, 0, 3),
    ]
    table = catalog.raw_table_from_runs(spark, folder).select("period", "facility", "generator", "capacity")
    assert frame_rows(table) == [("2023-05-02", "7", "G", None), ("2023-05-04", "7", "G", None), (None, "7", "G", None)]


def test_no_written_run_leaves_an_empty_table(spark, scratch):
    folder = FeedFolder().run(1).page(1, 0, 3, status=403).write(spark, scratch, history=HISTORY)
    assert catalog.raw_table_from_runs(spark, folder).count() == 0


def test_changed_outages_and_the_view_after_a_refresh(spark, scratch):
    new = [rec(d, "7", "G") for d in ("2023-05-12", "2023-05-10", "2023-05-03")]
    folder = FeedFolder().run(12, early_stop=False).page(12, 0, 4, new).write(spark, scratch, history=HISTORY)
    assert frame_rows(catalog.outage_changes(spark, folder)) == [
        ("7", "G", "2023-05-02", "end_moved", "2023-05-03", "2023-05-05"),
        ("7", "G", "2023-05-04", "removed", "2023-05-05", None),
        ("7", "G", "2023-05-09", "end_moved", "2023-05-10", "2023-05-11"),
        ("7", "G", "2023-05-12", "added", None, "2023-05-13"),
    ]
    starts = lambda: sorted(r.OutageStartTimestamp.day for r in catalog.refreshed_outage_view(spark, folder).collect())
    assert starts() == [2, 9, 12]
    FeedFolder().run(12).page(12, 0, 3, status=403).write(spark, folder)
    assert starts() == [2, 4, 9]  # the model of the stored history
