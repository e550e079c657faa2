"""Every value ever reported for an outage day, and the loads between which it held.

Loads are numbered in the order they came. A version of a day starts with its first
report and with each one that differs from the report before it. Only starts are stored, so a
load adds its own rows and changes none: a version ends where the next one of its key starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outagelens.plans.extract import Feed
from outagelens.plans.history import keep_latest
from outagelens.plans.model import KEY
from outagelens.sources.snapshots import TableVersions

VALUES = ("capacity", "outage", "percentOutage")
START_COLUMNS = (*KEY, "version", *VALUES, "load")


def reports(rows: DataFrame) -> DataFrame:
    """What each load says of each key: the row with its greatest ``seq``. Rows without a day are left out.

    Rows are brought together by key, so comparing a key's loads afterwards needs no second shuffle.
    """
    dated = rows.where(F.col("period").isNotNull()).select(*KEY, *VALUES, "load", "seq").repartition(*KEY)
    return keep_latest(dated, (*KEY, "load"), ("seq",)).drop("seq")


def feed_reports(feed: Feed, before: int) -> DataFrame:
    """Reports of the feed's runs, whose loads are numbered after the ``before`` earlier ones. Failed runs report nothing."""
    failed = feed.failures().where("failed").select("run_id")
    rows = feed.incoming().where("facility is not null and generator is not null").join(failed, "run_id", "left_anti")
    return reports(rows.withColumn("load", F.lit(before) + F.col("run_id")))


def version_starts(new: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The versions that ``new`` reports start, given those ``stored`` from earlier loads."""
    rows = new.withColumn("version", F.lit(0).cast("long")).select(*START_COLUMNS)
    if stored is not None:
        touched = stored.join(new.select(*KEY).distinct(), list(KEY), "left_semi")
        rows = rows.unionByName(keep_latest(touched.select(*START_COLUMNS), KEY, ("version",)))
    # One row per load of a key, after the stored one.
    by_load = Window.partitionBy(*KEY).orderBy("load")
    values = F.struct(*VALUES)
    started = rows.withColumn("starts", ~values.eqNullSafe(F.lag(values).over(by_load))).where("starts")
    number = F.max("version").over(by_load) + F.count_if(F.col("version") == 0).over(by_load)
    return started.withColumn("number", number).where("version = 0").drop("version").withColumnRenamed("number", "version").select(*START_COLUMNS)


def revisions(starts: DataFrame) -> DataFrame:
    """All versions, each with the load that started it and the one that ended it (null for the current one)."""
    ended = F.lead("load").over(Window.partitionBy(*KEY).orderBy("version"))
    return starts.select(*KEY, "version", *VALUES, F.col("load").alias("from_load"), ended.alias("to_load"))


class RevisionStore:
    """Stored version starts, extended with each group of loads that arrives."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = TableVersions(spark, root)

    def extend(self, new: DataFrame, note: str = "", loads: dict[str, int] | None = None) -> None:
        """Add the reports of loads that are later than all stored ones, as a part of their own."""
        now, part = self.versions.current(), self.versions.new_part()
        parts = list(now.parts) if now else []
        version_starts(new, self.spark.read.parquet(*parts) if parts else None).write.parquet(part)
        self.versions.publish([*parts, part], note, (now.counts if now else {}) | (loads or {}))

    def restart(self, new: DataFrame, note: str = "") -> None:
        """Begin anew with these reports; readers of the old versions aren't disturbed."""
        self.versions.write(version_starts(new), note)

    def read(self) -> DataFrame:
        return revisions(self.versions.read())


def logged_runs(feed: Feed) -> dict[str, int]:
    """A number per logged run that changes with anything logged of it: one entry per run."""
    page = F.xxhash64("page_offset", "page_length", "status", "attempts", "body")
    return {str(r.run_id): r.mark for r in feed.landed.groupBy("run_id").agg(F.bit_xor(page).alias("mark")).collect()}


def bring_up_to_date(store: RevisionStore, obs: DataFrame, feed: Feed, source: str) -> DataFrame:
    """Revisions of the stored history, named ``source``, and of all logged runs after it.

    Only runs that the store doesn't hold yet are read. It starts anew if the history has changed, a stored
    run was logged differently since, or a run appears before a stored one.
    """
    logged, now = logged_runs(feed), store.versions.current()
    stored = now.counts if now else {}
    held = {r: mark for r, mark in stored.items() if r != "before"}
    missing = [int(r) for r in logged if r not in held]
    later = not held or not missing or min(missing) > max(map(int, held))
    if now is None or now.note != source or not later or any(logged.get(r) != mark for r, mark in held.items()):
        store.restart(reports(obs.withColumn("load", F.col("batch"))), source)
        missing, stored = [int(r) for r in logged], {}
    if missing:
        before = stored.get("before")
        if before is None:
            before = int(obs.agg(F.max("batch")).first()[0] or 0)
        marks = {str(r): logged[str(r)] for r in missing}
        store.extend(feed_reports(feed.only_runs(missing), before), source, marks | {"before": before})
    return store.read()
