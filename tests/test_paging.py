"""Runs that stop paging early against a loop over pages; records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from outagelens import catalog
from tests.feedkit import FeedFolder, rec
from tests.helpers import frame_rows


def day(text) -> dt.date | None:
    try:
        return dt.date.fromisoformat(text)
    except (TypeError, ValueError):
        return None


def page_by_page(feed: FeedFolder) -> list[tuple]:
    """The requests of each run, found by asking for one page after another."""
    sent, table, exists = [], [], False
    for run_id, _, mode, cap, retries, delay, early in sorted(feed.runs):
        pages = sorted({(a[2], a[3]) for a in feed.attempts if a[1] == run_id})
        full = mode == "full" or not exists
        known = {} if full else {k: None for k in table if None not in k}
        newest = max((k[0] for k in table if k[0]), default=None)
        gathered, failed = [], False
        for offset, length in pages:
            body = None
            for a in sorted((a for a in feed.attempts if a[1:3] == (run_id, offset)), key=lambda a: a[4]):
                if a[4] > retries:
                    break
                sent.append((a[0], run_id, offset, a[4], delay * 2 ** (a[4] - 1) if a[5] is None and a[4] < retries else 0))
                failed = a[5] != 200
                if a[5] in (200, 401, 403):
                    body = a[7]
                    break
            if failed:
                break
            try:
                records = json.loads(body)["response"]["data"]
            except (ValueError, KeyError):
                break
            if full:
                fresh = records
            else:
                dated = [(r, (day(r["period"]), r["facility"], r["generator"])) for r in records if day(r["period"])]
                fresh = [(r, k) for r, k in dated if None in k or k not in known]
                known |= {k: None for _, k in fresh if None not in k}
            gathered += fresh
            old = not full and early and newest and dated and not fresh and max(k[0] for _, k in dated) <= newest
            if len(records) < length or old or (cap and len(gathered) >= cap):
                break
        gathered = gathered[:cap] if cap else gathered
        if failed:
            continue
        if full:
            keys = [(day(r["period"]), r["facility"], r["generator"]) for r in gathered if None not in (r["period"], r["facility"], r["generator"])]
        else:
            keys = [k for _, k in gathered if None not in k]
        if keys:
            table, exists = (keys if full else table + keys), True
    return sorted(sent)


def test_requests_equal_those_of_a_loop_over_pages(spark, scratch):
    rng, feed = random.Random(4), FeedFolder()
    one = lambda late: rec(rng.choice([f"2024-02-{rng.randint(1, 9) + late:02d}"] * 9 + ["junk"]), rng.choice(["3", "3", "4", None]), "G")
    for run_id in range(1, 9):
        feed.run(run_id, mode="full" if run_id in (1, 6) else "incremental", max_records=rng.choice([0, 0, 4, 5]), max_retries=2, early_stop=run_id != 3)
        for k in range(6):
            fate = rng.random()
            if fate < 0.2:
                feed.page(run_id, 3 * k, 3, status=None, error="timeout")
            if fate < 0.05:
                feed.page(run_id, 3 * k, 3, status=503, attempt=2).page(run_id, 3 * k, 3, [one(0)], attempt=3)
            elif fate > 0.95:
                feed.page(run_id, 3 * k, 3, status=401)
            else:
                feed.page(run_id, 3 * k, 3, [one(run_id) for _ in range(3 if k < 5 else 1)], attempt=2 if fate < 0.2 else 1)
    folder = feed.write(spark, scratch)
    got = catalog.extract_from_feed(spark, folder)
    assert got.columns == ["response_id", "run_id", "page_offset", "attempt", "wait_s"]
    want = page_by_page(feed)
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) < len(feed.attempts)


def test_a_page_after_the_cap_cannot_fail_the_run(spark, scratch):
    feed = FeedFolder().run(1, mode="full", max_records=2)
    feed.page(1, 0, 2, [rec("2024-02-01", "3", "G"), rec("2024-02-02", "3", "G")]).page(1, 2, 2, status=403)
    assert [r.page_offset for r in catalog.extract_from_feed(spark, feed.write(spark, scratch)).collect()] == [0]


def test_only_new_rows_are_written_and_counts_are_kept(spark, scratch):
    history = [(f"2024-01-{k:02d}", "3", "Plant", "G", 1.0, 1.0, 100.0, 1, k) for k in range(1, 29)]
    feed = FeedFolder().run(12, early_stop=False).run(1, mode="full")
    feed.page(12, 0, 5, [rec("2024-02-01", "3", "G"), rec("2024-01-05", "3", "G", capacity=7.0), rec("2024-02-02", None, "G")])
    feed.page(1, 0, 5, status=200, raw_body='{"response": {"data": []}}')
    folder = feed.write(spark, scratch, history=history)
    assert catalog.extract_counts(spark, folder) == {}
    merged = catalog.incremental_extract(spark, folder)
    assert merged.count() == 29 and merged.where("batch = 2").count() == 1
    assert catalog.extract_counts(spark, folder) == {"run_id": 12, "pages": 1, "collected": 3, "dropped": 1, "kept": 2, "new": 1}
    files = set(merged.inputFiles())
    again = catalog.incremental_extract(spark, folder)
    assert frame_rows(again) == frame_rows(merged)
    written = set(again.inputFiles()) - files  # the history's files are shared
    assert spark.read.parquet(*written).count() == 1
    catalog.raw_sink(spark, folder)
    assert catalog.full_extract(spark, folder).count() == 29  # a run without rows leaves the table as it was


def test_pages_are_parsed_once_and_the_store_grows_with_the_log(spark, scratch):
    feed = FeedFolder().run(1).run(2).run(3)
    assert catalog.page_unnest(spark, feed.page(3, 0, 1, status=403).write(spark, scratch)).count() == 0
    feed.page(1, 0, 1, [rec("2024-02-01", "3", "G")]).page(2, 0, 1, [rec("2024-02-02", "3", "G")])
    folder = feed.write(spark, scratch)
    first = catalog.land_feed_pages(spark, folder)
    again = catalog.page_unnest(spark, folder)
    assert set(again.inputFiles()) == set(first.inputFiles()) and "from_json" not in again._jdf.queryExecution().toString()
    feed.page(2, 1, 1, [rec("2024-02-03", "3", "G")]).write(spark, folder)
    grown = catalog.page_unnest(spark, folder)
    assert sorted(r.period for r in grown.collect()) == ["2024-02-01", "2024-02-02", "2024-02-03"]
    assert len(set(grown.inputFiles()) & set(first.inputFiles())) == 2  # only the second run was landed anew


def test_text_after_a_body_and_measures_sent_as_text(spark, scratch):
    good = '{"response": {"data": [{"period": "2024-02-01", "facility": 7, "generator": "G", "capacity": "12.5", "outage": 3, "percentOutage": "x"}]}}'
    feed = FeedFolder().run(1)
    for k, text in enumerate([good, good + "] junk", good + ', "end": 1}', " " + good + " \n", "[]", "", good + good]):
        feed.page(1, k, 1, raw_body=text)
    folder = feed.write(spark, scratch)
    rows = catalog.page_unnest(spark, folder)
    assert frame_rows(rows.select("page_offset", "facility", "capacity", "outage", "percentOutage")) == [(0, "7", 12.5, 3.0, None), (3, "7", 12.5, 3.0, None)]
    assert catalog.page_cutoff(spark, folder).where("page_offset = 1").first().reason == "unreadable"
