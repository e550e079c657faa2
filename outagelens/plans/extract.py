"""Extract jobs: feed pages into the raw observation table.

A full extract replaces the raw table with one run's records. An incremental
extract is an insert-only merge: only keys that are neither stored nor seen on
an earlier page of the run are added, and a stored key is never changed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from outagelens.config import code_version, fresh_path, work_root
from outagelens.operators.checks import FeedFailedError
from outagelens.plans import history as H
from outagelens.plans import model as M
from outagelens.plans.build import fingerprint
from outagelens.sources import feed as FD
from outagelens.sources.rest import OutageFeedSource, fetch_feed
from outagelens.sources.snapshots import TableVersions

RAW_COLUMNS = (
    "period",
    "facility",
    "facilityName",
    "generator",
    "capacity",
    "outage",
    "percentOutage",
    "outageType",
    "batch",
    "seq",
)
KEY = list(M.KEY)


class Feed:
    """The frames derived from logged fetch attempts, built lazily and shared."""

    def __init__(self, responses: DataFrame | None, runs: DataFrame, landed: DataFrame | None = None):
        self.responses = responses
        self.runs = runs
        self.landed = landed if landed is not None else FD.land_pages(responses, runs)
        self.parsed = FD.parse_bodies(self.landed)
        self.records = FD.unnest_records(self.parsed)
        self.stops = FD.page_stops(self.parsed)
        self.kept_pages = FD.cut_pages(self.stops)
        self.kept = FD.kept_records(self.records, self.kept_pages)

    @classmethod
    def from_landed(cls, landed: DataFrame, runs: DataFrame) -> "Feed":
        """Frames over pages already landed (for example by the HTTP source)."""
        return cls(None, runs, landed=landed)

    def stored(self, path: str) -> "Feed":
        """The same feed over pages that are landed and parsed once, under ``path``, in a folder for each run."""
        self.parsed.write.partitionBy("run_id").parquet(path)
        parsed = self.parsed.sparkSession.read.schema(self.parsed.schema).parquet(path)
        return Feed(self.responses, self.runs, landed=parsed)

    def for_run(self, run_id: int) -> "Feed":
        """The same frames restricted to one run (the filter reaches the scan)."""
        return self.only_runs([run_id])

    def only_runs(self, run_ids: list[int]) -> "Feed":
        """The same frames restricted to these runs."""
        chosen = F.col("run_id").isin(run_ids)
        responses = None if self.responses is None else self.responses.where(chosen)
        return Feed(responses, self.runs.where(chosen), landed=self.landed.where(chosen))

    def capped(self) -> DataFrame:
        """Kept records within each run's record cap, with their arrival rank."""
        return FD.cap_records(FD.arrival_ranks(self.kept, self.kept_pages), self.runs)

    def incoming(self) -> DataFrame:
        """Kept records whose period parses, period as a date."""
        return FD.with_parsed_period(self.kept).where(F.col("period").isNotNull())

    def failures(self) -> DataFrame:
        return FD.run_failures(self.kept_pages)


def new_rows(incoming: DataFrame, history_keys: DataFrame) -> DataFrame:
    """Incoming rows whose key is not stored and not on an earlier page of the run.

    All repeats of a new key on its first page stay; a null identifier matches
    nothing, so such rows are new.
    """
    first_page = (
        incoming.where(F.col("facility").isNotNull() & F.col("generator").isNotNull())
        .groupBy("run_id", *KEY)
        .agg(F.min("page_offset").alias("__first"))
    )
    unseen = incoming.join(history_keys, KEY, "left_anti")
    return (
        unseen.join(first_page, ["run_id", *KEY], "left")
        .where(F.col("__first").isNull() | (F.col("page_offset") == F.col("__first")))
        .drop("__first")
    )


def early_stop_pages(incoming: DataFrame, fresh: DataFrame, runs: DataFrame, high_water) -> DataFrame:
    """Per run, the first page that is entirely old and adds no new key.

    A candidate page has a parsed period, its newest period is on or before the
    history's newest day, and it contributes no new row. Null when none
    qualifies or the history is empty.
    """
    pages = incoming.groupBy("run_id", "page_offset").agg(F.max("period").alias("__newest"))
    adds = fresh.groupBy("run_id", "page_offset").agg(F.count(F.lit(1)).alias("__new"))
    if high_water is None:
        stops = pages.where(F.lit(False))
    else:
        stops = pages.join(adds, ["run_id", "page_offset"], "left_anti").where(
            F.col("__newest") <= F.lit(high_water)
        )
    first = stops.groupBy("run_id").agg(F.min("page_offset").cast("long").alias("stop_offset"))
    return runs.select("run_id").join(first, "run_id", "left")


def high_water_value(history: DataFrame):
    return H.high_water_mark(history).first()["max_period"]


def require_run_ok(feed: Feed, run_id: int, allow_partial: bool = False) -> None:
    """Fail an extract whose run kept a denied page or stopped on a failed page."""
    if allow_partial:
        return
    row = feed.failures().where(F.col("run_id") == run_id).first()
    if row is not None and row["failed"]:
        raise FeedFailedError(f"run {run_id} cannot be extracted: {row['why']}")


def full_extract_rows(feed: Feed, batch: int = 1) -> DataFrame:
    """A fresh raw table from the feed: cutoff, cap, complete records; text periods."""
    capped = FD.drop_incomplete(feed.capped())
    return capped.select(
        *[c for c in RAW_COLUMNS if c not in ("batch", "seq")],
        F.lit(batch).cast("long").alias("batch"),
        "seq",
    )


def numbered_pages(pages: DataFrame, fresh: DataFrame | None, incoming: DataFrame | None = None) -> DataFrame:
    """A run's kept pages with ``added``, the rows each gives, and ``so_far``, those up to and with it.

    Without ``fresh`` every record counts; else only the new rows do, and ``newest`` is the
    greatest parsed period on the page. There is one row per page, not per record.
    """
    if fresh is None:
        counted = pages.withColumn("added", F.col("records"))
    else:
        newest = incoming.groupBy("page_offset").agg(F.max("period").alias("newest"))
        added = fresh.groupBy("page_offset").agg(F.count("*").alias("added"))
        counted = pages.join(newest, "page_offset", "left").join(added, "page_offset", "left").na.fill(0, ["added"])
    upto = Window.partitionBy("run_id").orderBy("page_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumn("so_far", F.sum("added").over(upto))


@dataclass(frozen=True)
class Gathered:
    """What one run gathers, before the check for missing identifiers.

    ``last_page`` is the offset of the last page that the run has to request
    (None if it has no page), ``last_status`` how that page was landed. ``settled`` is
    false where the pages given don't show yet where the run ends.
    """

    rows: DataFrame
    last_page: int | None
    last_status: str | None
    settled: bool


def gather(feed: Feed, run: dict, history_keys: DataFrame | None, high_water, path: str) -> Gathered:
    """The rows that one run takes from its feed, and the page at which its paging can end.

    ``feed`` holds the run's pages alone. Without ``history_keys`` it is a full run: every record counts.
    Otherwise only new rows do (:func:`new_rows`), and with ``early_stop`` paging ends at the
    first page that is entirely old. ``max_records`` ends it where the rows reach that number, and
    cuts the rest. New rows are stored once under ``path``, since counting and taking them both need them.
    """
    pages = feed.kept_pages
    ends = F.col("is_stop")
    if history_keys is None:
        rows = feed.kept
        numbered = numbered_pages(pages, None)
    else:
        incoming = feed.incoming()
        new_rows(incoming, history_keys).write.parquet(path)
        rows = incoming.sparkSession.read.parquet(path)
        numbered = numbered_pages(pages, rows, incoming)
        if run["early_stop"] and high_water is not None:
            ends = ends | (F.coalesce(F.col("newest") <= F.lit(high_water), F.lit(False)) & (F.col("added") == 0))
    most = run["max_records"] if run["max_records"] and run["max_records"] > 0 else None
    if most:
        ends = ends | (F.col("so_far") >= most)
    # The first page that ends the paging, else the last of all.
    rank = F.struct(~ends, F.when(ends, F.col("page_offset")).otherwise(-F.col("page_offset")))
    last = numbered.agg(F.min_by(F.struct("page_offset", "status", "so_far", "added", ends.alias("ends")), rank).alias("last")).first()["last"]
    if last is None:
        return Gathered(rows, None, None, False)
    rows = rows.where(F.col("page_offset") <= last.page_offset)
    if most and last.so_far > most:  # the last page holds more than the run may take
        take = most - (last.so_far - last.added)
        here = F.col("page_offset") == last.page_offset
        cut = rows.where(here).orderBy("pos").limit(int(take))
        rows = rows.where(~here).unionByName(cut)
    return Gathered(rows, last.page_offset, last.status, last.ends)


def as_batch(rows: DataFrame, batch: int) -> DataFrame:
    """Complete rows as one load of the raw table."""
    loaded = FD.drop_incomplete(rows).withColumn("batch", F.lit(batch).cast("long"))
    return loaded.select(*RAW_COLUMNS)


def next_batch(history: DataFrame) -> int:
    top = history.agg(F.max("batch").alias("b")).first()["b"]
    return int(top or 0) + 1


def unique_history(spark: SparkSession, history: DataFrame) -> str:
    """The folder that holds ``history`` normalized and with one row per key.

    It is written once for each state of the history's files, so later runs only read it.
    """
    name = fingerprint(history) if history.inputFiles() else uuid.uuid4().hex
    store = TableVersions(spark, f"{work_root(spark)}/unique-history/{code_version()}/{name}")
    version = store.current()
    if version:
        return version.parts[0]
    obs = M.normalize_observations(history)
    missing = [F.lit(None).cast("string").alias("outageType")] if "outageType" not in obs.columns else []
    return store.write(H.keep_latest(obs.select("*", *missing)).select(*RAW_COLUMNS))


def ingest_counts(feed: Feed) -> DataFrame:
    """Per run: kept pages, records collected (after cutoff and cap), dropped, kept, failing."""
    pages = feed.kept_pages.groupBy("run_id").agg(F.count(F.lit(1)).cast("long").alias("pages"))
    capped = feed.capped()
    counts = capped.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("collected"),
        F.count_if(~FD.complete(capped)).cast("long").alias("dropped"),
    )
    out = (
        feed.runs.select("run_id")
        .join(pages, "run_id", "left")
        .join(counts, "run_id", "left")
        .join(feed.failures().select("run_id", "failed"), "run_id", "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "run_id",
        F.coalesce("pages", zero).alias("pages"),
        F.coalesce("collected", zero).alias("collected"),
        F.coalesce("dropped", zero).alias("dropped"),
        (F.coalesce("collected", zero) - F.coalesce("dropped", zero)).alias("kept"),
        F.coalesce("failed", F.lit(False)).alias("failed"),
    )


@dataclass(frozen=True)
class ExtractResult:
    """Outcome of an extract job: what it wrote (None if nothing), the table after it, and its counts."""

    run_id: int
    mode: str
    written: str | None
    table: DataFrame | None
    counts: dict[str, int]


def _reported(feed: Feed) -> dict[str, int]:
    """The counts that are kept with the version that a run writes."""
    row = ingest_counts(feed).first().asDict()
    return {k: int(row[k]) for k in ("run_id", "pages", "collected", "dropped", "kept")}


def run_full_extract(
    spark: SparkSession, feed: Feed, run_id: int, raw: TableVersions, allow_partial: bool = False
) -> ExtractResult:
    """Replace the raw table with one run's records, as a new version.

    Nothing is written when no record remains; the previous version stays.
    """
    one = feed.for_run(run_id)
    require_run_ok(one, run_id, allow_partial)
    counts = _reported(one)
    if not counts["kept"]:
        return ExtractResult(run_id, "full", None, raw.read(), counts)
    path = raw.write(full_extract_rows(one), f"full extract of run {run_id}", counts)
    return ExtractResult(run_id, "full", path, spark.read.parquet(path), counts)


def run_incremental_extract(
    spark: SparkSession,
    feed: Feed,
    run_id: int,
    raw: TableVersions,
    history: DataFrame | None,
    allow_partial: bool = False,
) -> ExtractResult:
    """Add one run's unseen keys to the history, as a new version that shares the old one's files.

    Missing or key-less history turns the run into a full extract. Only the new rows are
    written; their keys are new, so the version is the plain union of both. Without new
    rows nothing is written and the history, one row per key, is the result.
    """
    if history is None or any(c not in history.columns for c in M.KEY):
        return run_full_extract(spark, feed, run_id, raw, allow_partial)
    one = feed.for_run(run_id)
    require_run_ok(one, run_id, allow_partial)
    base = unique_history(spark, history)
    stored = spark.read.parquet(base)
    newest, batch = stored.agg(F.max("period"), F.max("batch")).first()
    run = one.runs.first().asDict()
    found = gather(one, run, stored.where("period is not null").select(*KEY), newest, fresh_path(spark, "new-rows"))
    part, seen = raw.new_part(), Observation()
    new = H.keep_latest(as_batch(found.rows, int(batch or 0) + 1))
    new.observe(seen, F.count(F.lit(1)).alias("new")).write.parquet(part)
    counts = _reported(one) | {"new": seen.get["new"]}
    if not counts["new"]:
        return ExtractResult(run_id, "incremental", None, stored, counts)
    raw.publish([base, part], f"incremental extract of run {run_id}", counts)
    return ExtractResult(run_id, "incremental", part, spark.read.parquet(base, part), counts)


def extract_live(
    spark: SparkSession,
    options: dict,
    run: dict,
    raw: TableVersions,
    landing_path: str,
    history: DataFrame | None = None,
    wave_pages: int = 16,
    source: type = OutageFeedSource,
) -> ExtractResult:
    """Fetch one run from the live feed and add it to the raw table.

    ``run`` has ``run_id``, ``mode``, ``max_records`` and ``early_stop``; ``options`` are those of the
    feed source, retry rules included. Paging ends as soon as the run's rows are settled: at
    the feed's end, at the record cap, or at the first page with nothing new. Pages that a
    wave fetched beyond that point are ignored, and can't fail the run.
    """
    runs = spark.createDataFrame([(run["run_id"], run["mode"], run["max_records"], run["early_stop"])], "run_id long, mode string, max_records long, early_stop boolean")
    full = history is None or run["mode"] == "full"
    keys, newest = None, None
    if not full:
        stored = spark.read.parquet(unique_history(spark, history))
        keys, newest = stored.where("period is not null").select(*KEY), high_water_value(stored)

    def found(landed: DataFrame) -> Gathered:
        return gather(Feed.from_landed(landed, runs), run, keys, newest, fresh_path(spark, "new-rows"))

    # Each full page brings its whole length to a full run, so the cap tells the number of pages.
    most = -(-run["max_records"] // int(options.get("page_length", 5000))) if full and run["max_records"] else None
    landed = fetch_feed(spark, options, landing_path, run["run_id"], wave_pages, most, None if full else lambda pages: found(pages).settled, source)
    feed = Feed.from_landed(landed.where(F.col("page_offset") <= found(landed).last_page), runs)
    if full:
        return run_full_extract(spark, feed, run["run_id"], raw)
    return run_incremental_extract(spark, feed, run["run_id"], raw, history)
