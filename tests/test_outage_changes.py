"""Outage events compared between two states of the observations."""

from __future__ import annotations

from pyspark.sql import functions as F

from outagelens.plans.reports import outage_changes
from tests.helpers import frame_rows, shuffles


def test_both_states_are_read_once(spark):
    # Made-up days of one generator; a repeated day and one without a date change nothing.
    def state(*days):
        return spark.createDataFrame([(d, "7", "G") for d in days], "day string, facility string, generator string").withColumn("period", F.to_date("day"))

    changes = outage_changes(state("2023-05-01", "2023-05-01", "2023-05-02", "2023-05-09"), state("2023-05-02", "2023-05-01", "2023-05-03", None, "2023-05-09"))
    assert frame_rows(changes) == [("7", "G", "2023-05-01", "end_moved", "2023-05-03", "2023-05-04")]
    assert len([keys for keys in shuffles(changes) if "period" in keys]) == 1
