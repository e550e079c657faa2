"""Landing, unnesting, cutoff, caps and extracts on small made-up feeds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from outagelens import catalog
from outagelens.operators.checks import FeedFailedError
from tests.feedkit import FeedFolder, body, rec


def hist_row(period, facility, generator, name="Plant", batch=1, seq=0, capacity=1.0):
    return (period, facility, name, generator, capacity, 1.0, 100.0, batch, seq)


def test_landing_picks_the_deciding_attempt(spark, scratch):
    f = FeedFolder().run(1, max_retries=3)
    f.page(1, 0, 2, status=None, error="reset", attempt=1).page(1, 0, 2, [rec("2025-01-01", "A", "1")] * 2, attempt=2)
    f.page(1, 2, 2, status=401, attempt=1).page(1, 2, 2, [rec("2025-01-01", "A", "1")], attempt=2)
    f.page(1, 4, 2, status=500, attempt=1).page(1, 4, 2, status=500, attempt=2).page(1, 4, 2, status=500, attempt=3)
    f.page(1, 4, 2, [rec("2025-01-01", "B", "1")], attempt=4)
    f.write(spark, scratch)
    got = {r.page_offset: (r.status, r.attempts, r.body is not None) for r in catalog.land_feed_pages(spark, scratch).collect()}
    assert got == {0: ("ok", 2, True), 2: ("denied", 1, False), 4: ("failed", 3, False)}


def test_unnest_keeps_positions_and_number_text(spark, scratch):
    f = FeedFolder().run(1)
    f.page(1, 10, 3, [rec("2025-01-01", "A", 8), rec("junk", 7, "02", capacity=1.5), {"period": "2025-01-02"}])
    f.write(spark, scratch)
    rows = catalog.page_unnest(spark, scratch).orderBy("seq").collect()
    assert [(r.pos, r.seq, r.facility, r.generator, r.capacity) for r in rows] == [
        (0, 10, "A", "8", None), (1, 11, "7", "02", 1.5), (2, 12, None, None, None)
    ]


def test_cutoff_reasons_and_full_extract(spark, scratch):
    # Pages of three; the second is short, so the third is never reached. One row has no generator.
    f = FeedFolder().run(1, mode="full", max_records=50)
    f.page(1, 0, 3, [rec("2023-11-30", "812", "7B"), rec("2023-11-30", "812", None), rec("2023-11-29", "x9", 40)])
    f.page(1, 3, 3, [rec("2023-11-28", "x9", 40), rec("2023-10", "77", "7B")])
    f.page(1, 6, 3, [rec("2023-11-27", "never", "1")] * 3)
    f.write(spark, scratch)
    cut = {r.page_offset: (r.records, r.reason) for r in catalog.page_cutoff(spark, scratch).collect()}
    assert cut == {0: (3, None), 3: (2, "short")}
    out = catalog.full_extract(spark, scratch, run_id=1).orderBy("seq").collect()
    want = [("2023-11-30", "812", "7B"), ("2023-11-29", "x9", "40"), ("2023-11-28", "x9", "40"), ("2023-10", "77", "7B")]
    assert [(r.period, r.facility, r.generator) for r in out] == want
    counts = {r.run_id: tuple(r)[1:] for r in catalog.ingest_counts(spark, scratch).collect()}
    assert counts == {1: (2, 5, 1, 4, False)}


def test_cap_counts_before_dropping_incomplete_rows(spark, scratch):
    f = FeedFolder().run(1, mode="full", max_records=3)
    f.page(1, 0, 2, [rec("2025-01-01", "A", "1"), rec("2025-01-01", None, "2")])
    f.page(1, 2, 2, [rec("2025-01-01", "B", "1"), rec("2025-01-01", "C", "1")])
    f.write(spark, scratch)
    assert sorted(r.rank for r in catalog.record_cap(spark, scratch).collect()) == [1, 2, 3]
    assert catalog.full_extract(spark, scratch, run_id=1).count() == 2


def test_failed_stop_page_fails_the_extract(spark, scratch):
    f = FeedFolder().run(1, mode="full")
    f.page(1, 0, 2, [rec("2025-01-01", "A", "1")] * 2).page(1, 2, 2, status=503).page(1, 4, 2, [rec("2025-01-01", "B", "1")] * 2)
    f.write(spark, scratch)
    with pytest.raises(FeedFailedError):
        catalog.full_extract(spark, scratch, run_id=1)
    assert catalog.full_extract(spark, scratch, run_id=1, allow_partial=True).count() == 2
    assert catalog.ingest_counts(spark, scratch).first().failed is True


def test_incremental_adds_only_new_keys(spark, scratch):
    f = FeedFolder().run(12, max_records=0)
    f.page(12, 0, 3, [rec("2024-06-03", "310", "GT4"), rec("2024-06-02", "310", "GT4"), rec("2024-06-02", "55", "03")])
    f.page(12, 3, 3, [rec("2024-06-02", "55", "3"), rec("2024-06-01", "310", "GT4")])
    f.write(spark, scratch, history=[hist_row("2024-06-01", "310", "GT4"), hist_row("2024-06-02", "55", "03", seq=1)])
    out = catalog.incremental_extract(spark, scratch).collect()
    assert sorted((r.period.isoformat(), r.facility, r.generator, r.batch) for r in out) == [
        ("2024-06-01", "310", "GT4", 1), ("2024-06-02", "310", "GT4", 2), ("2024-06-02", "55", "03", 1),
        ("2024-06-02", "55", "3", 2), ("2024-06-03", "310", "GT4", 2),
    ]


def test_first_incremental_run_starts_the_history(spark, scratch):
    f = FeedFolder().run(12)
    f.page(12, 0, 5, [rec("2024-06-03", "310", "GT4"), rec("junk", "55", "03")])
    f.write(spark, scratch)
    assert sorted(str(r.period) for r in catalog.incremental_extract(spark, scratch).collect()) == ["2024-06-03", "None"]


def test_text_after_the_json_makes_a_body_unreadable(spark, scratch):
    f = FeedFolder().run(1)
    f.page(1, 0, 1, raw_body=body([rec("2024-01-05", "9", "1")]) + " and more")  # corrupted on purpose
    f.write(spark, scratch)
    assert catalog.page_unnest(spark, scratch).count() == 0
    assert [r.reason for r in catalog.page_cutoff(spark, scratch).collect()] == ["unreadable"]


def test_merge_precedence(spark, scratch):
    # History wins over a changed row; the earlier page wins; the last copy on a page wins.
    f = FeedFolder().run(12, early_stop=False)
    f.page(12, 0, 3, [rec("2025-01-01", "A", "1", capacity=9.0), rec("2025-03-01", "N", "1", capacity=1.0), rec("2025-03-01", "N", "1", capacity=2.0)])
    f.page(12, 3, 3, [rec("2025-03-01", "N", "1", capacity=3.0), rec("2025-03-02", None, "1"), rec("2025-03-03", "Q", "1")])
    f.write(spark, scratch, history=[hist_row("2025-01-01", "A", "1", capacity=5.0)])
    out = {(r.facility, r.period.isoformat()): r for r in catalog.incremental_extract(spark, scratch).collect()}
    assert out[("A", "2025-01-01")].capacity == 5.0
    assert out[("N", "2025-03-01")].capacity == 2.0 and out[("N", "2025-03-01")].seq == 2
    assert ("Q", "2025-03-03") in out and len(out) == 3
    fresh = catalog.new_rows_anti_join(spark, scratch, run_id=12).collect()
    assert sorted(r.seq for r in fresh) == [1, 2, 4, 5]
    corrections = catalog.ignored_corrections(spark, scratch).collect()
    assert [(r.facility, r.seq) for r in corrections] == [("A", 0)]


def test_early_stop_misses_backfills(spark, scratch):
    f = FeedFolder().run(12, early_stop=True)
    f.page(12, 0, 2, [rec("2025-01-01", "A", "1"), rec("2025-01-02", "A", "1")])
    f.page(12, 2, 2, [rec("2024-12-01", "Z", "9"), rec("2025-01-01", "A", "1")])
    f.write(spark, scratch, history=[hist_row("2025-01-01", "A", "1"), hist_row("2025-01-02", "A", "1")])
    assert [tuple(r) for r in catalog.early_stop_page(spark, scratch).collect()] == [(12, 0)]
    assert [(r.page_offset, r.facility) for r in catalog.missed_backfills(spark, scratch).collect()] == [(2, "Z")]
    assert catalog.incremental_extract(spark, scratch).count() == 2


def test_field_profile_and_health(spark, scratch):
    f = FeedFolder().run(1)
    f.page(1, 0, 2, [rec("2025-01-01", "A", 8, outageType=None), rec("2025-01-01", "A", "9")])
    f.page(1, 2, 2, raw_body='{"response":{"data":[{"period":')
    f.page(1, 4, 2, status=None, error="timeout")
    f.write(spark, scratch)
    prof = {r.field: (r.present, r.non_null, r.numbers) for r in catalog.feed_field_profile(spark, scratch).collect()}
    assert prof["generator"] == (2, 2, 1) and prof["outageType"] == (1, 0, 0) and prof["facility"] == (2, 2, 0)
    health = catalog.feed_run_health(spark, scratch).first()
    assert (health.pages, health.attempts, health.network_errors, health.ok_pages, health.failed_pages, health.unreadable_pages, health.records) == (3, 3, 1, 2, 1, 1, 2)


def test_empty_feed_writes_nothing(spark, scratch):
    f = FeedFolder().run(1, mode="full")
    f.page(1, 0, 2, [])
    f.write(spark, scratch, history=[hist_row("2025-01-01", "A", "1")])
    out = catalog.full_extract(spark, scratch, run_id=1)
    assert out.count() == 1  # the old table stays
