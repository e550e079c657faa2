"""The feed source and live extracts, with requests answered from files: no network. All records are made up."""

from __future__ import annotations

import json
import os

import pytest

from outagelens.operators.checks import FeedFailedError
from outagelens.plans.extract import extract_live
from outagelens.sources.rest import fetch_feed, fetch_page, read_wave
from outagelens.sources.snapshots import TableVersions
from tests.feedkit import body, rec
from tests.filefeed import FileFeed, answer


def _page(folder, offset, *answers):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"page-{offset}.json"), "w") as file:
        json.dump(answers, file)


def _requests(folder) -> list[int]:
    with open(os.path.join(folder, "requests")) as log:
        return sorted(map(int, log.read().split()))


def test_retry_rules(scratch):
    sleeps = []
    opts = {"url": scratch, "max_retries": 3, "retry_delay_s": 5, "page_length": 2}
    _page(scratch, 0, (200, "{}"))
    _page(scratch, 2, (401, None))
    _page(scratch, 4, (None, None), (None, None), (200, "{}"))
    _page(scratch, 6, (500, None))
    fetch = lambda offset: fetch_page(opts, offset, 2, sleeps.append, answer)[2:4]
    assert fetch(0) == ("ok", 1)
    assert fetch(2) == ("denied", 1) and sleeps == []
    assert fetch(4) == ("ok", 3) and sleeps == [5.0, 10.0]
    sleeps.clear()
    assert fetch(6) == ("failed", 3) and sleeps == []
    assert fetch(8) == ("failed", 3)


def test_a_run_is_fetched_once(spark, scratch):
    feed = f"{scratch}/feed"
    for offset, records in ((0, [rec("2025-03-02", "A", "1")] * 2), (2, [rec("2025-03-01", "A", "1")] * 2), (4, [])):
        _page(feed, offset, (200, body(records)))
    opts = {"url": feed, "api_key": "made-up-key", "page_length": 2, "max_retries": 2}
    assert read_wave(spark, opts, 0, 2, FileFeed).count() == 2
    landed = [fetch_feed(spark, opts, f"{scratch}/landed", 1, wave_pages=2, source=FileFeed).collect() for _ in range(2)]
    assert sorted(r.page_offset for r in landed[0]) == [0, 2, 4, 6] and sorted(landed[0]) == sorted(landed[1])
    assert _requests(feed) == [0, 0, 2, 2, 4, 6, 6]  # the first two waves' pages, and a retry; nothing the second time
    assert all("made-up-key" not in str(r) for r in landed[0])


def test_live_extracts_stop_paging_early(spark, scratch):
    feed = f"{scratch}/feed"
    for k in range(40):  # one page a day, newest first; the last ones are denied
        _page(feed, 2 * k, (200, body([rec(f"2025-04-{30 - k:02d}", f, "G") for f in "AB"])) if k < 20 else (403, None))
    opts = {"url": feed, "page_length": 2, "max_retries": 1}
    raw = TableVersions(spark, f"{scratch}/raw")
    run = {"run_id": 1, "mode": "full", "max_records": 5, "early_stop": True}
    first = extract_live(spark, opts, run, raw, f"{scratch}/landed", source=FileFeed)
    assert first.table.count() == 5 and _requests(feed) == [0, 2, 4]
    assert first.counts["collected"] == 5

    _page(feed, 0, (200, body([rec("2025-05-01", "A", "G"), rec("2025-04-30", "A", "G")])))
    run = {"run_id": 2, "mode": "incremental", "max_records": 0, "early_stop": True}
    history = raw.read().where("period > '2025-04-28'")
    history.write.parquet(f"{scratch}/history")
    added = extract_live(spark, opts, run, raw, f"{scratch}/landed", spark.read.parquet(f"{scratch}/history"), wave_pages=2, source=FileFeed)
    assert added.counts["new"] == 1 and added.table.count() == 5
    assert max(_requests(feed)) == 4  # the second page is old

    run = {"run_id": 3, "mode": "full", "max_records": 0, "early_stop": True}
    with pytest.raises(FeedFailedError):
        extract_live(spark, opts, run, raw, f"{scratch}/landed", source=FileFeed)
    assert raw.read().count() == 5
