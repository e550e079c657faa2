"""Reading the paged outage feed over HTTP with a Python data source.

Each input partition is a block of consecutive pages ``(offset, length)``,
fetched on an executor, so a wave of pages downloads in parallel. Per page:

* 401 or 403 makes the page ``denied`` at once (no retry, no pause);
* another HTTP error is retried at once, up to ``max_retries`` attempts;
* a network error is retried after ``retry_delay_s * 2**(attempt - 1)`` s;
* a page that runs out of attempts is ``failed``.

Rows have the landed-page shape (``page_offset, page_length, status,
attempts, body``), so everything downstream of landing reads them unchanged.
The API key is sent as a request parameter only: it is never part of a row
or of an error text, and it can be read from an environment variable on the
executors (``api_key_env``) instead of being passed as an option.

Pages are fetched in waves; :func:`fetch_feed` keeps requesting waves until one
contains a stopping page (failed, denied, unreadable, empty or short) or the
caller has what it needs. A run is landed once: a rerun reads the stored bodies
instead of fetching again.
"""

from __future__ import annotations

import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from outagelens.sources.snapshots import TableVersions

LANDED_SCHEMA = "page_offset long, page_length long, status string, attempts long, body string"
SOURCE_NAME = "outage_feed"


def _http_get(url: str, params: dict, timeout: float):
    """One GET: (status, body, error). Network failures give status None."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as exc:
        return exc.code, None, f"HTTP {exc.code}"
    except (urllib.error.URLError, TimeoutError, OSError) as exc:
        return None, None, type(exc).__name__


def fetch_page(options: dict, offset: int, length: int, sleep=time.sleep, get=_http_get) -> tuple:
    """Fetch one page with the retry rules; returns a landed-page row. ``get`` sends one request."""
    url = options["url"]
    key = options.get("api_key") or os.environ.get(options.get("api_key_env", ""), "")
    retries = max(1, int(options.get("max_retries", 3)))
    delay = float(options.get("retry_delay_s", 5))
    timeout = float(options.get("timeout_s", 30))
    params = {"api_key": key, "offset": offset, "length": length}
    for attempt in range(1, retries + 1):
        status, body, _ = get(url, params, timeout)
        if status in (401, 403):
            return (offset, length, "denied", attempt, None)
        if status == 200:
            return (offset, length, "ok", attempt, body)
        if status is None and attempt < retries:
            sleep(delay * 2 ** (attempt - 1))
    return (offset, length, "failed", retries, None)


class _PagePartition(InputPartition):
    """A block of consecutive page offsets, fetched one after another by one task."""

    def __init__(self, offsets: list[int]):
        super().__init__(offsets[0])
        self.offsets = offsets


class FeedReader(DataSourceReader):
    """Splits a wave into blocks of pages and fetches them; a subclass can send requests another way."""

    get = staticmethod(_http_get)

    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        start = int(self.options.get("start_offset", 0))
        length = int(self.options.get("page_length", 5000))
        pages = int(self.options.get("pages", 1))
        parts = max(1, min(pages, int(self.options.get("partitions", pages))))
        offsets = [start + i * length for i in range(pages)]
        size = -(-pages // parts)
        return [_PagePartition(offsets[i : i + size]) for i in range(0, pages, size)]

    def read(self, partition):
        length = int(self.options.get("page_length", 5000))
        for offset in partition.offsets:
            yield fetch_page(self.options, offset, length, get=self.get)


class OutageFeedSource(DataSource):
    """``spark.read.format("outage_feed")``: one wave of feed pages."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return LANDED_SCHEMA

    def reader(self, schema):
        return FeedReader(self.options)


def read_wave(spark: SparkSession, options: dict, start_offset: int, pages: int, source: type[DataSource] = OutageFeedSource) -> DataFrame:
    """One wave of ``pages`` pages starting at ``start_offset``.

    The pages are split into as many blocks as the cluster runs tasks at once
    (the ``partitions`` option overrides it); each task fetches its block in
    order, so the wave fetches that many pages concurrently and lands as
    that many files.
    """
    spark.dataSource.register(source)
    opts = {k: str(v) for k, v in options.items()}
    opts.setdefault("partitions", str(spark.sparkContext.defaultParallelism))
    opts.update(start_offset=str(start_offset), pages=str(pages))
    return spark.read.format(source.name()).options(**opts).load()


def fetch_feed(
    spark: SparkSession,
    options: dict,
    landing_path: str,
    run_id: int,
    wave_pages: int = 16,
    max_pages: int | None = None,
    settled: Callable[[DataFrame], bool] | None = None,
    source: type[DataSource] = OutageFeedSource,
) -> DataFrame:
    """The landed pages of a run: ``run_id`` plus the landed-page columns.

    Waves are fetched until one holds a stopping page, ``max_pages`` are reached, or ``settled``
    says of the pages so far that no more are needed. Each wave is as long as all before it, at
    least ``wave_pages``, so ``settled`` reads few pages twice. A wave can hold pages after the
    last one needed. A run that was fetched to its end is read from ``landing_path``, not fetched
    again; one that was interrupted starts anew.
    """
    from outagelens.sources.feed import page_stops, parse_bodies

    store = TableVersions(spark, f"{landing_path.rstrip('/')}/run-{run_id}")
    length, fetched, parts = int(options.get("page_length", 5000)), 0, []
    while store.current() is None:
        pages = max(wave_pages, fetched)
        pages = pages if max_pages is None else min(pages, max_pages - fetched)
        wave = read_wave(spark, options, fetched * length, pages, source).withColumn("run_id", F.lit(run_id).cast("long"))
        parts.append(store.new_part())
        wave.write.parquet(parts[-1])
        fetched += pages
        ended = not page_stops(parse_bodies(spark.read.parquet(parts[-1]))).where("reason is not null").isEmpty()
        if ended or fetched == max_pages or settled is not None and settled(spark.read.parquet(*parts)):
            store.publish(parts, f"{fetched} pages")
    return store.read()
