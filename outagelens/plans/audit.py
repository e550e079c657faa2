"""What became of every record that the feed delivered to the insert-only merge.

All runs are judged in one plan. That works because a merge never changes a stored key: a key was
known to a run exactly if the batch that stored it came before the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outagelens.functions import parse_period
from outagelens.plans.extract import Feed
from outagelens.plans.model import GEN

PAGE = ("run_id", "page_offset")


def _judged(feed: Feed, history: DataFrame, met: DataFrame) -> DataFrame:
    """Records with ``day``, ``kept`` (the run's feed reaches their page) and ``fresh`` (a new key to the run).

    What holds for a whole run is broadcast, one row per run, so records are shuffled only once: by their key.
    """
    ends = feed.kept_pages.where("is_stop").select("run_id", F.col("page_offset").alias("end"))
    records = feed.records.withColumn("day", parse_period("period")).join(F.broadcast(ends), "run_id", "left")
    records = records.withColumn("kept", F.col("end").isNull() | (F.col("page_offset") <= F.col("end")))
    key = ["day", *GEN]
    stored = history.where(F.col("period").isNotNull()).select(F.col("period").alias("day"), *GEN, F.col("batch").alias("stored_by"))
    first_page = F.min(F.when(F.col("kept"), F.col("page_offset"))).over(Window.partitionBy("run_id", *key))
    # A record without an identifier equals no other.
    identified = F.col("facility").isNotNull() & F.col("generator").isNotNull()
    known = identified & ((F.col("stored_by") <= F.col("last_batch")) | (F.col("first_page") < F.col("page_offset")))
    return (
        records.join(F.broadcast(met.select("run_id", "last_batch")), "run_id", "left")
        .join(stored, key, "left")
        .withColumn("first_page", first_page)
        .withColumn("fresh", F.col("kept") & F.col("day").isNotNull() & ~F.coalesce(known, F.lit(False)))
        .drop("end", "last_batch", "stored_by", "first_page")
    )


def record_outcomes(feed: Feed, history: DataFrame, met: DataFrame, path: str) -> DataFrame:
    """Every record of ``feed`` with its ``outcome``, the first that applies.

    ``after_end``: its page lies after the end of the run's feed. ``run_failed``: the run could not be merged.
    ``after_stop``: paging had stopped at a page with nothing new. ``bad_period``: its period is no day. ``known``: its
    key was stored before the run, or stood on an earlier page. ``over_cap``: the run had its most records.
    ``incomplete``: it lacks a facility or generator. ``repeated``: a later record of the page has its key. Else ``stored``.

    ``history`` is the table after all runs, ``met`` what each run met (``HistoryStream.met``). Judged records
    are stored once under ``path``, because pages are counted before their records are.
    """
    _judged(feed, history, met).write.parquet(path)
    judged = history.sparkSession.read.parquet(path)
    # One row per page from here on, until the records come back.
    pages = judged.where("kept").groupBy(*PAGE).agg(F.max("day").alias("latest"), F.count_if("fresh").alias("added"))
    earlier = Window.partitionBy("run_id").orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
    pages = pages.withColumn("before", F.coalesce(F.sum("added").over(earlier), F.lit(0)))
    stops = (
        pages.join(met, "run_id")
        .join(feed.runs.where("early_stop").select("run_id"), "run_id", "left_semi")
        .where("added = 0 and latest <= newest")
        .groupBy("run_id")
        .agg(F.min("page_offset").alias("stop"))
    )
    rules = feed.runs.select("run_id", "max_records").join(stops, "run_id", "left").join(feed.failures().select("run_id", "failed"), "run_id", "left")
    outcome = (
        F.when(~F.col("kept"), "after_end")
        .when(F.col("failed"), "run_failed")
        .when(F.col("page_offset") >= F.col("stop"), "after_stop")
        .when(F.col("day").isNull(), "bad_period")
        .when(~F.col("fresh"), "known")
    )
    judged = judged.join(F.broadcast(rules), "run_id", "left").withColumn("outcome", outcome)
    columns = [*feed.records.columns, "outcome"]
    # Only new records have to be compared with others of their page, which holds a bounded number of them.
    new = judged.where("outcome is null").join(pages.select(*PAGE, "before"), list(PAGE))
    position = F.col("before") + F.count("*").over(Window.partitionBy(*PAGE).orderBy("pos"))
    over_cap = (F.col("max_records") > 0) & (position > F.col("max_records"))
    last = F.max(F.when(~F.col("over_cap"), F.col("pos"))).over(Window.partitionBy(*PAGE, "day", *GEN))
    outcome = (
        F.when(F.col("over_cap"), "over_cap")
        .when(F.col("facility").isNull() | F.col("generator").isNull(), "incomplete")
        .when(F.col("pos") < F.col("last"), "repeated")
        .otherwise("stored")
    )
    new = new.withColumn("over_cap", F.coalesce(over_cap, F.lit(False))).withColumn("last", last).withColumn("outcome", outcome)
    return judged.where("outcome is not null").select(columns).unionByName(new.select(columns))
