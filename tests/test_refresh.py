"""The refresh job on small made-up feeds: success, a failed extract and a failed build."""

from __future__ import annotations

from outagelens import catalog
from tests.feedkit import FeedFolder, rec

HISTORY = [("2024-03-01", "31", "Plant", "K1", 1.0, 1.0, 100.0, 1, 0)]


def published(spark, folder) -> list[tuple]:
    rows = catalog.refreshed_view(spark, folder).collect()
    return sorted((r.EIA_FacilityID, r.Generator, r.OutageStartTimestamp.date().isoformat()) for r in rows)


def test_readers_see_the_last_successful_refresh(spark, scratch):
    feed = FeedFolder().run(12, early_stop=False)
    feed.page(12, 0, 3, [rec("2024-03-09", "31", "K1"), rec("2024-03-08", "31", "K1")]).write(spark, scratch, history=HISTORY)
    report = catalog.refresh(spark, scratch).first()
    assert (report.status, report.raw_rows, report.plant_rows, report.date_rows, report.outage_rows) == ("ok", 3, 1, 3, 2)
    want = [("31", "K1", "2024-03-01"), ("31", "K1", "2024-03-08")]
    assert published(spark, scratch) == want
    assert catalog.fact_outage(spark, scratch).count() == 1  # the model of the stored history is another
    shown = {(r.table, r.position) for r in catalog.refreshed_preview(spark, scratch, head=1).collect()}
    assert shown == {(t, 1) for t in ("raw", "dim_plant", "dim_date", "fact_outage")}

    FeedFolder().run(12).page(12, 0, 3, status=403).write(spark, scratch)
    assert catalog.refresh(spark, scratch).first().status == "failed"
    assert published(spark, scratch) == want

    renamed = [rec("2024-03-20", "31", "K1", name="Another name")]
    FeedFolder().run(12, early_stop=False).page(12, 0, 3, renamed).write(spark, scratch)
    report = catalog.refresh(spark, scratch).first()
    assert (report.status, report.raw_rows, report.outage_rows) == ("failed", 2, None)
    assert published(spark, scratch) == want
