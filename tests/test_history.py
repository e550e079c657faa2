"""Reports over the stored history."""

from __future__ import annotations

import datetime as dt

from outagelens.plans.history import key_conflicts
from tests.helpers import frame_rows


def test_only_repeated_keys_are_compared(spark):
    day = dt.date(2025, 1, 1)
    # Made-up rows: a key stored three times, one without a facility stored twice, and one stored once.
    rows = [(day, "1", "A", "g", 5.0, 1.0, 20.0, 1), (day, "1", "A", "g", 5.0, 2.0, 40.0, 2), (day, "1", "A", "g", 5.0, 2.0, 40.0, 2)]
    rows += [(day, None, "A", "g", 5.0, 1.0, 20.0, 1)] * 2 + [(day, "2", "B", "g", 5.0, 1.0, 20.0, 1)]
    obs = spark.createDataFrame(
        rows, "period date, facility string, facilityName string, generator string, capacity double, outage double, percentOutage double, batch long"
    )
    found = key_conflicts(obs)
    assert frame_rows(found) == [("2025-01-01", "1", "g", 3, 2, 2), ("2025-01-01", None, "g", 2, 1, 1)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
