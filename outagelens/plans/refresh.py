"""The refresh job: extract one run, rebuild and publish the model, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outagelens.operators.checks import FeedFailedError, MissingColumnsError, ModelBuildError
from outagelens.plans.build import build_snapshot
from outagelens.plans.extract import Feed, run_full_extract, run_incremental_extract
from outagelens.sources.snapshots import ModelStore, TableVersions

REPORT_SCHEMA = "run_id long, status string, raw_rows long, plant_rows long, date_rows long, outage_rows long"


def refresh_job(
    spark: SparkSession,
    feed: Feed,
    run_id: int,
    current_raw: DataFrame,
    raw_store: TableVersions,
    models: ModelStore,
    allow_partial: bool = False,
) -> DataFrame:
    """Run the extract the run's mode asks for, rebuild the star schema, publish it.

    The build reads the raw table the extract wrote, or the current one if it
    wrote nothing (it rebuilds anyway). A failed extract or build publishes
    nothing, so readers of ``models`` keep the previous model.
    """
    run = feed.runs.where(feed.runs.run_id == run_id).first()
    if run is None:
        raise ValueError(f"unknown run {run_id}")

    def report(status, raw_rows=None, counts=None):
        counts = counts or {}
        row = (run_id, status, raw_rows, counts.get("dim_plant"), counts.get("dim_date"), counts.get("fact_outage"))
        return spark.createDataFrame([row], REPORT_SCHEMA)

    try:
        if run["mode"] == "full":
            result = run_full_extract(spark, feed, run_id, raw_store, allow_partial)
        else:
            result = run_incremental_extract(spark, feed, run_id, raw_store, current_raw, allow_partial)
    except FeedFailedError:
        return report("failed")
    raw = result.table if result.written else current_raw
    raw_rows = raw.count()
    try:
        counts = build_snapshot(spark, raw, models, source=result.written or "")
    except (ModelBuildError, MissingColumnsError):
        return report("failed", raw_rows)
    return report("ok", raw_rows, counts)
