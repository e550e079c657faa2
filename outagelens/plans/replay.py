"""Apply logged extract runs in order, each to the raw table that the runs before it left.

The runs depend on each other, so they are applied one after another; each is a
distributed job that writes only the rows it adds. The table after a run is a
version that shares the folders of the versions before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from outagelens.config import fresh_path
from outagelens.plans import extract as X
from outagelens.plans import history as H
from outagelens.plans import model as M
from outagelens.plans.build import fingerprint
from outagelens.sources import feed as FD
from outagelens.sources.snapshots import TableVersions

REPORT_SCHEMA = (
    "run_id long, mode string, status string, collected long, dropped long, valid long, table_rows long, why string, last_page long, "
    "parts array<string>"
)


@dataclass(frozen=True)
class Replay:
    """The folders of the table after the last run (none if nothing was ever written), and of the report: a row per run."""

    spark: SparkSession
    parts: tuple[str, ...]
    report_path: str

    @property
    def table(self) -> DataFrame | None:
        return self.spark.read.parquet(*self.parts) if self.parts else None

    @property
    def report(self) -> DataFrame:
        return self.spark.read.parquet(self.report_path)

    def written_runs(self) -> list:
        """The runs that wrote the table, in order, each with the folders (``parts``) of the table after it."""
        return self.report.where("status = 'written'").orderBy("run_id").collect()


@dataclass
class _Table:
    """The raw table between two runs: its folders, rows, and the newest day among them."""

    parts: list[str]
    rows: int
    newest: object
    unique: bool = False  # normalized, with one row per key
    merged: _Table | None = None  # the same rows made unique, once an incremental run needed them


def apply_runs(spark: SparkSession, feed: X.Feed, stop_paging: bool = False) -> Replay:
    """Apply the feed's runs in order of ``run_id``, starting without a table.

    A full run replaces the table; an incremental one adds unseen keys, or works
    as a full run while there is no table. A run that fails, or that has no
    complete row, leaves the table as it was; ``why`` keeps a failure's reason.

    A run fails on a denied page or a failed last page. With ``stop_paging`` it requests no
    page after the one that settles its rows (``last_page``), so what comes later can't fail it.
    """
    root = fresh_path(spark, "replayed-runs")
    versions = TableVersions(spark, f"{root}/raw")
    feed = feed.stored(f"{root}/landed")
    failed = {r["run_id"]: r["why"] for r in feed.failures().where("failed").collect()}  # one row per run
    table, batch, report = None, 0, []

    def write(rows: DataFrame) -> tuple[str, int, object]:
        part, seen = versions.new_part(), Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.max("period").alias("newest")).write.parquet(part)
        return part, seen.get["rows"], seen.get["newest"]

    for run in feed.runs.orderBy("run_id").collect():
        run_id, mode = run["run_id"], "full" if table is None else run["mode"]
        if run_id in failed and not stop_paging:
            report.append((run_id, mode, "failed", None, None, None, table.rows if table else 0, failed[run_id], None, None))
            continue
        merged = table if table is None or table.unique else table.merged
        if mode == "incremental" and merged is None:  # a full run left the table as received
            received = M.normalize_observations(spark.read.parquet(*table.parts))
            part, rows, newest = write(H.keep_latest(received))
            merged = table.merged = _Table([part], rows, newest, unique=True)
        keys = None if mode == "full" else spark.read.parquet(*merged.parts).where("period is not null").select(*X.KEY)
        found = X.gather(feed.for_run(run_id), run.asDict(), keys, merged.newest if keys else None, f"{root}/new-rows/{run_id}")
        if found.last_status in ("denied", "failed"):
            report.append((run_id, mode, "failed", None, None, None, table.rows if table else 0, failed[run_id], found.last_page, None))
            continue
        collected, valid = found.rows.agg(F.count("*"), F.count_if(FD.complete(found.rows))).first()
        status = "unchanged"
        if valid:
            status, batch = "written", batch + 1
            new = X.as_batch(found.rows, batch)
            part, rows, newest = write(new if mode == "full" else H.keep_latest(new))
            if mode == "full":
                table = _Table([part], rows, newest)
            else:
                newest = max((d for d in (newest, merged.newest) if d is not None), default=None)
                table = _Table([*merged.parts, part], merged.rows + rows, newest, unique=True)
            versions.publish(table.parts, f"{mode} extract of run {run_id}", {"collected": collected, "dropped": collected - valid, "kept": valid})
        parts = table.parts if status == "written" else None
        report.append((run_id, mode, status, collected, collected - valid, valid, table.rows if table else 0, None, found.last_page, parts))
    path = f"{root}/report"
    spark.createDataFrame(report, REPORT_SCHEMA).write.parquet(path)
    return Replay(spark, tuple(table.parts) if table else (), path)


def stored_replay(spark: SparkSession, feed: X.Feed, root: str) -> Replay:
    """:func:`apply_runs`, done once for each state of the log and kept under ``root``."""
    store = TableVersions(spark, root)
    files, version = f"{fingerprint(feed.responses)} {fingerprint(feed.runs)}", store.current()
    if version is None or version.note != files:
        done = apply_runs(spark, feed)
        store.publish([done.report_path, *done.parts], files)
        return done
    return Replay(spark, version.parts[1:], version.parts[0])


def requests_sent(feed: X.Feed, report: DataFrame) -> DataFrame:
    """Every request of the runs in ``report``: its logged attempt, and the seconds paused after it.

    Pages up to a run's last one are requested, each until an attempt decides its outcome. Only
    a network error before the last allowed attempt is followed by a pause. Nothing but ids
    and offsets is returned, so no credential can be.
    """
    runs = feed.runs.select("run_id", "max_retries", "retry_delay_s").join(report.select("run_id", "last_page"), "run_id")
    decided = feed.landed.select("run_id", "page_offset", "status", "attempts")
    sent = (
        feed.responses.select("response_id", "run_id", "page_offset", "attempt", "http_status")
        .join(runs, "run_id")
        .where((F.col("page_offset") <= F.col("last_page")) & (F.col("attempt") <= F.col("max_retries")))
        .join(decided, ["run_id", "page_offset"])
        .where((F.col("status") == "failed") | (F.col("attempt") <= F.col("attempts")))
    )
    pause = F.when(F.col("http_status").isNull() & (F.col("attempt") < F.col("max_retries")), F.col("retry_delay_s") * F.pow(F.lit(2), F.col("attempt") - 1))
    return sent.select("response_id", "run_id", "page_offset", "attempt", F.coalesce(pause, F.lit(0)).cast("long").alias("wait_s"))
