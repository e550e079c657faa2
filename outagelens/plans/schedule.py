"""The extract schedule with a model published after each run that changes the raw table.

Models are built from a repaired copy, so dirty feed rows never stop the outage queries. The raw table stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outagelens.functions import parse_period
from outagelens.operators.checks import MissingColumnsError, ModelBuildError
from outagelens.plans import model as M
from outagelens.plans.build import build_snapshot
from outagelens.plans.history import keep_latest
from outagelens.plans.replay import Replay
from outagelens.plans.view import outage_view
from outagelens.sources.snapshots import ModelStore, TableVersions

LOG_SCHEMA = "run_id long, status string, reason string, quarantined long, events long"


def main_names(obs: DataFrame) -> DataFrame:
    """Per facility, the name on most of its rows; on a tie the smallest as text. Facilities without any name have no row."""
    counted = obs.where(F.col("facilityName").isNotNull()).groupBy("facility", "facilityName").agg(F.count("*").alias("rows"))
    return counted.groupBy("facility").agg(F.min_by("facilityName", F.struct(-F.col("rows"), "facilityName")).alias("facilityName"))


def repaired(raw: DataFrame) -> DataFrame:
    """The latest row of each key that has a day, with one name for all rows of a facility."""
    latest = keep_latest(M.normalize_observations(raw).where(F.col("period").isNotNull()))
    return latest.drop("facilityName").join(main_names(latest), "facility", "left").select(*raw.columns)


class Schedule:
    """What working through the schedule leaves under one folder: models, quarantined rows and a log with a row per run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.models = ModelStore(spark, f"{root}/models")
        self.copies = TableVersions(spark, f"{root}/repaired")
        self.quarantine = TableVersions(spark, f"{root}/quarantine")
        self.logs = TableVersions(spark, f"{root}/log")

    def publish(self, raw: DataFrame, run_id: int) -> tuple[int, int]:
        """Publish a model of ``raw`` as it is after a run; the number of rows set aside and of events."""
        bad = raw.where(parse_period("period").isNull())
        aside = self.spark.read.parquet(self.quarantine.write(bad, f"run {run_id}")).count()
        copy = self.spark.read.parquet(self.copies.write(repaired(raw), f"run {run_id}"))
        counts = build_snapshot(self.spark, copy, self.models, f"run {run_id}", with_view=False)
        self.models.remove_replaced()
        return aside, counts["fact_outage"]

    def work_through(self, replay: Replay) -> None:
        """Publish after each run that wrote the raw table. A run or build that fails is logged, and the last model stays."""
        log = []
        for run in replay.report.orderBy("run_id").collect():  # one row per run
            entry = (run["run_id"], run["status"], run["why"], None, None)
            if run["status"] == "written":
                try:
                    entry = (run["run_id"], "published", None, *self.publish(self.spark.read.parquet(*run["parts"]), run["run_id"]))
                except (ModelBuildError, MissingColumnsError) as error:
                    entry = (run["run_id"], "not built", str(error), None, None)
            log.append(entry)
        self.logs.write(self.spark.createDataFrame(log, LOG_SCHEMA))

    def view(self) -> DataFrame:
        """The outage view of the model published last; no rows if there is none."""
        if self.models.current():
            tables = self.models.read()
        else:
            none = self.spark.createDataFrame([], "period date, facility string, facilityName string, generator string")
            plants = M.dim_plant(none)
            tables = {"dim_plant": plants, "dim_date": M.dim_date(none), "fact_outage": M.fact_outage(none, plants)}
        return outage_view(tables["dim_plant"], tables["dim_date"], tables["fact_outage"])
