"""Insert-only merging of extract runs as a restartable Structured Stream.

Logged fetch attempts arrive as files partitioned by ``run_id``. Runs are
applied in ascending order, each as an incremental extract against the history
left by the runs before it.

State lives in files, not in Spark's state store:

* ``history/base`` - the starting history, one row per key;
* ``history/parts`` - the rows each run added. They never share a key with
  earlier history (only unseen keys are added), so the current history is
  simply the union of the base and the parts that the ledger names;
* ``ledger`` - one row each time a run was applied: the attempts it was applied
  from, its outcome and counts, and the history after it.

A run can be logged bit by bit. When attempts of a run arrive after it was
applied, that run and all later ones are applied again, because each of them
builds on the history before it. So the history is the same however the log was
cut into batches. A batch that brings nothing new, such as one replayed after a
restart, changes nothing.

There is no watermark: a late row of any age is accepted if its key is new.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from outagelens.config import code_version, fresh_path, path_exists, work_root
from outagelens.plans import history as H
from outagelens.plans import model as M
from outagelens.plans.build import fingerprint
from outagelens.plans.extract import RAW_COLUMNS, Feed, as_batch, gather, ingest_counts
from outagelens.sources.tables import read_table, table_path

LEDGER_SCHEMA = (
    "step long, run_id long, seen long, status string, reason string, pages long, collected long, dropped long, kept long, "
    "new_rows long, history_rows long, part string, top_batch long, newest date"
)


@dataclass
class StreamResult:
    history: DataFrame
    batches: DataFrame
    met: DataFrame  # see HistoryStream.met


class HistoryStream:
    """Folders and helpers of one history stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.input = f"{self.root}/input"
        self.checkpoint = f"{self.root}/checkpoint"
        self.base = f"{self.root}/history/base"
        self.parts = f"{self.root}/history/parts"
        self.ledger_path = f"{self.root}/ledger"

    # -- state ---------------------------------------------------------
    def ledger(self) -> DataFrame:
        """The valid rows, one per applied run: those that no earlier run was applied after."""
        if not path_exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        try:
            every = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        # One row per applied run: a small table.
        upto = Window.orderBy("run_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return every.withColumn("__last", F.max("step").over(upto)).where("step = __last").drop("__last")

    def history(self) -> DataFrame:
        """Base history plus the parts of every applied run."""
        return self._stored([r["part"] for r in self.ledger().where("part is not null").select("part").collect()])

    def _stored(self, parts: list[str]) -> DataFrame:
        # Only parts the ledger lists: a part written by a run that did not
        # reach the ledger (a crash in between) is written anew on replay.
        return self.spark.read.parquet(self.base, *parts).select(*RAW_COLUMNS)

    def start_from(self, raw: DataFrame) -> None:
        """Write the starting history (deduplicated) unless the stream already has one."""
        if path_exists(self.spark, f"{self.base}/_SUCCESS"):
            return
        obs = M.normalize_observations(raw)
        if "outageType" not in obs.columns:
            obs = obs.withColumn("outageType", F.lit(None).cast("string"))
        H.keep_latest(obs).select(*RAW_COLUMNS).write.mode("overwrite").parquet(self.base)

    def stage(self, responses: DataFrame) -> None:
        """Land fetch attempts as stream input, one folder per run."""
        responses.write.mode("append").partitionBy("run_id").parquet(self.input)

    def stage_new(self, responses: DataFrame) -> None:
        """Land the attempts that the stream hasn't been given yet."""
        if path_exists(self.spark, self.input):
            given = self.spark.read.schema(RESPONSE_SCHEMA).parquet(self.input).select("response_id")
            responses = responses.join(given, "response_id", "left_anti").select(*responses.columns)
            if responses.isEmpty():
                return
        self.stage(responses)

    def met(self) -> DataFrame:
        """Per applied run, the history that it met: the number of its last batch, and its newest day."""
        start, in_order = self._start(), Window.orderBy("run_id")
        # One row per applied run: a small table.
        return self.ledger().select(
            "run_id",
            (F.col("top_batch") - F.col("part").isNotNull().cast("long")).alias("last_batch"),
            F.coalesce(F.lag("newest").over(in_order), F.lit(start["newest"]).cast("date")).alias("newest"),
        )

    # -- one run -------------------------------------------------------
    def _start(self) -> dict:
        """Size, newest batch and newest day of the starting history."""
        base = self.spark.read.parquet(self.base)
        n, batch, newest = base.agg(F.count(F.lit(1)), F.max("batch"), F.max("period")).first()
        return {"history_rows": n, "top_batch": batch or 0, "newest": newest}

    def met_keys(self, feed: Feed, parts: list[str]) -> str:
        """The folder with those keys of the history in base and ``parts`` that the feed brings again.

        No other key can matter to the feed's runs, so the whole history is read once for all of them.
        """
        path = fresh_path(self.spark, "met-keys")
        brought = feed.incoming().select(*M.KEY).distinct()
        self._stored(parts).select(*M.KEY).join(brought, list(M.KEY), "left_semi").write.parquet(path)
        return path

    def apply_run(self, feed: Feed, run: dict, entry: dict, before: dict, stored: list[str]) -> dict:
        """Apply one run to the history that ``before`` describes; its ledger row, now appended.

        ``feed`` holds all that is logged of the run so far, ``entry`` the fields already known. The folders
        ``stored`` have every key of the history that the run may bring again.
        """
        entry = entry | {k: before[k] for k in ("history_rows", "top_batch", "newest")} | {"new_rows": 0, "part": None}
        if entry["status"] == "ok":
            keys = self.spark.read.parquet(*stored).where("period is not null").select(*M.KEY)
            found = gather(feed, run, keys, before["newest"], fresh_path(self.spark, "new-rows"))
            part = f"{self.parts}/{run['run_id']}-{entry['step']}"
            # Size and newest day of the part, measured while it is written.
            seen = Observation()
            new = H.keep_latest(as_batch(found.rows, before["top_batch"] + 1))
            new.observe(seen, F.count(F.lit(1)).alias("n"), F.max("period").alias("p")).write.mode("overwrite").parquet(part)
            if seen.get["n"]:
                days = [d for d in (before["newest"], seen.get["p"]) if d is not None]
                entry |= {"part": part, "new_rows": seen.get["n"], "newest": max(days)}
                entry |= {"history_rows": before["history_rows"] + seen.get["n"], "top_batch": before["top_batch"] + 1}
        row = [tuple(entry[c.split()[0]] for c in LEDGER_SCHEMA.split(", "))]
        self.spark.createDataFrame(row, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.ledger_path)
        return entry

    # -- the stream ----------------------------------------------------
    def run(self, runs: DataFrame, schema: str) -> None:
        """Process every staged file (trigger availableNow) and stop."""
        settings = {r["run_id"]: r.asDict() for r in runs.collect()}

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            logged = self.spark.read.schema(schema).parquet(self.input)
            ledger = {r["run_id"]: r.asDict() for r in self.ledger().collect()}
            # What is logged of each run by now, as one number. Attempts can be staged twice.
            now = logged.select("run_id", "response_id").distinct().groupBy("run_id").agg(F.bit_xor(F.xxhash64("response_id")).alias("seen"))
            seen = {r["run_id"]: r["seen"] for r in now.collect() if r["run_id"] in settings}
            changed = [r for r in seen if r not in ledger or ledger[r]["seen"] != seen[r]]
            if not changed:
                return
            first = min(changed)
            again = sorted(r for r in seen if r >= first)
            kept = [ledger[r] for r in sorted(ledger) if r < first]
            before = kept[-1] if kept else self._start()
            parts = [e["part"] for e in kept if e["part"]]
            step = max([0, *(e["step"] for e in ledger.values())]) + 1
            feed = Feed(logged.where(F.col("run_id").isin(again)), runs.where(F.col("run_id").isin(again))).stored(fresh_path(self.spark, "landed"))
            why = {r["run_id"]: r["why"] for r in feed.failures().where("failed").collect()}
            counts = {r["run_id"]: r.asDict() for r in ingest_counts(feed).collect()}
            stored = [self.met_keys(feed, parts)]
            for run_id in again:
                entry = {k: counts[run_id][k] for k in ("run_id", "pages", "collected", "dropped", "kept")}
                entry |= {"step": step, "seen": seen[run_id]}
                entry |= {"status": "failed" if run_id in why else "ok", "reason": why.get(run_id)}
                before = self.apply_run(feed.for_run(run_id), settings[run_id], entry, before, stored)
                stored += [before["part"]] if before["part"] else []

        query = (
            self.spark.readStream.schema(schema)
            .parquet(self.input)
            .writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def report(self) -> DataFrame:
        """Per applied run: its outcome with the reason of a failure, and what it counted."""
        return self.ledger().select("run_id", "status", "reason", "pages", "collected", "dropped", "kept", "new_rows", "history_rows")

    def batch_counts(self, runs: DataFrame) -> DataFrame:
        """One row per run: status, rows added, history size after it.

        A run without any logged attempt adds nothing and keeps the size of
        the history before it.
        """
        ledger = self.ledger()
        base_rows = self.spark.read.parquet(self.base).count()
        joined = runs.select("run_id").join(ledger, "run_id", "left")
        upto = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # One row per extract run: a small table.
        return joined.select(
            "run_id",
            F.coalesce("status", F.lit("ok")).alias("status"),
            F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows"),
            F.coalesce(
                "history_rows",
                F.lit(base_rows) + F.coalesce(F.sum("new_rows").over(upto), F.lit(0)),
            ).cast("long").alias("history_rows"),
        )


RESPONSE_SCHEMA = (
    "response_id long, run_id long, page_offset long, page_length long, attempt long, "
    "http_status long, error string, body string, received_at timestamp"
)


def run_history_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> StreamResult:
    """Run (or resume) the history stream of a data folder and return its results.

    The stream folder belongs to the feed's path and to the version of the stored
    history it starts from. A second call resumes from the checkpoint and applies
    the runs that were logged in the meantime.
    """
    if root is None:
        start = fingerprint(read_table(spark, data_dir, "outage_obs"))
        key = hashlib.sha1(f"{table_path(data_dir, 'feed_responses')} {start}".encode()).hexdigest()[:16]
        root = f"{work_root(spark)}/streams/{code_version()}/{key}"
    stream = HistoryStream(spark, root)
    runs = read_table(spark, data_dir, "extract_runs")
    stream.start_from(read_table(spark, data_dir, "outage_obs"))
    stream.stage_new(read_table(spark, data_dir, "feed_responses"))
    stream.run(runs, RESPONSE_SCHEMA)
    return StreamResult(stream.history(), stream.batch_counts(runs), stream.met())
