"""The parts of a shuffle grow in number with the stored tables, not in size."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from outagelens import catalog, config
from tests.feedkit import FeedFolder, rec


def _folder(spark, scratch):
    history = [(f"2022-07-{day:02}", "A", "Plant", "1", 5.0, 1.0, 20.0, 1, day) for day in range(1, 31)]
    return FeedFolder().run(12).page(12, 0, 2, [rec("2022-08-14", "B", "6C")]).write(spark, scratch, history=history)


@pytest.mark.parametrize("query", ["query_outages", "table_preview", "new_rows_anti_join", "ignored_corrections"])
def test_a_larger_table_is_shuffled_in_more_parts(spark, scratch, monkeypatch, query):
    folder, session = _folder(spark, scratch), spark.newSession()  # its settings end with the test
    monkeypatch.setitem(config.TASK_BYTES, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 100)
    getattr(catalog, query)(session, folder).collect()
    plan = session.range(9).groupBy(F.col("id") % 3).count()._jdf.queryExecution().executedPlan().toString()
    parts = int(re.search(r"hashpartitioning\(.*, (\d+)\)", plan)[1])
    assert parts >= config.table_bytes(spark, f"{folder}/outage_obs.parquet") // 100 > 10
