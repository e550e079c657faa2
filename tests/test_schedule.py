"""Models and generator keys after each logged run (all records are made up for the tests)."""

from __future__ import annotations

from outagelens import catalog
from outagelens.config import path_exists
from tests.feedkit import FeedFolder, rec


def _runs():
    f = FeedFolder()
    for run_id in range(1, 7):
        f.run(run_id, mode="full" if run_id in (1, 4) else "incremental", early_stop=False)
    f.page(1, 0, 7, [
        rec("2021-06-03", "9", "1", "Mill"), rec("2021-06-02", "9", "1", "Mill"), rec("2021-06-02", "9", "1", "MILL"),
        rec("2021-06-02", "9", "01", "Hill"), rec("soon", "10", "2", "Dam"), rec("2021-06-01", "11", "2", None),
    ])
    f.page(2, 0, 3, status=403)
    f.page(3, 0, 3, [rec("2021-06-04", "9", "1", "Hill"), rec("2021-06-04", "12", "A", "Lake")])
    f.page(4, 0, 5, [rec("2021-06-06", "9", "1", "b"), rec("2021-06-05", "9", "1", "a"), rec("2021-06-05", "8", "1", "c"), rec("junk", "8", "1", "d")])
    f.page(5, 0, 3, [rec("2021-06-07", "9", "1", None), rec("2021-06-07", "12", "A", "Lake")])
    f.page(6, 0, 3, [rec("2021-06-07", "12", "A", "Lake")])
    return f


def test_keys_never_change(spark, scratch):
    folder = _runs().write(spark, scratch, history=[])
    assert [tuple(r) for r in catalog.stable_plant_keys(spark, folder).orderBy("PlantKey").collect()] == [
        (1, "10", "2", 1, False), (2, "11", "2", 1, False), (3, "9", "01", 1, False), (4, "9", "1", 1, True),
        (5, "12", "A", 3, True), (6, "8", "1", 4, True),
    ]


def test_a_repaired_model_follows_each_run(spark, scratch):
    folder = _runs().write(spark, scratch, history=[])
    events = catalog.scheduled_refreshes(spark, folder).orderBy("OutageKey").collect()
    assert [(e.EIA_OutageID, e.PlantName, e.OutageDurationHours) for e in events] == [
        ("12-A-20210607", "Lake", 24.0), ("8-1-20210605", "c", 24.0), ("9-1-20210605", "a", 72.0),
    ]
    done = catalog.schedule(spark, folder)
    log = [tuple(r) for r in done.logs.read().orderBy("run_id").collect()]
    assert log == [
        (1, "published", None, 1, 3), (2, "failed", "denied page", None, None), (3, "published", None, 1, 4),
        (4, "published", None, 1, 2), (5, "published", None, 1, 3), (6, "unchanged", None, None, None),
    ]
    models = spark.read.parquet(done.models.manifest_path).orderBy("version").collect()
    assert [path_exists(spark, m.snapshot) for m in models] == [False, False, True, True]


def test_nothing_published(spark, scratch):
    folder = FeedFolder().run(1).page(1, 0, 3, status=403).write(spark, scratch, history=[])
    assert catalog.scheduled_refreshes(spark, folder).count() == 0
    assert catalog.stable_plant_keys(spark, folder).count() == 0
