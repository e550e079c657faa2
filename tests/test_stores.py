"""Raw and model stores: history reads, raw copies, sink counts, published snapshots."""

from __future__ import annotations

from outagelens import catalog
from outagelens.sources.tables import read_history
from tests.helpers import frame_rows
from tests.test_model import write_raw

KEY = ("period", "facility", "generator")

ROWS = [
    ("2025-01-01", "100", "Plant A", "1"),
    ("2025-01-02", "100", "Plant A", "1"),
    ("2025-01-04", "100", "Plant A", "1"),
    ("2025-01-04", "100", "Plant A", "1"),
    ("2025-01", "200", "Plant B", "7"),
    (" 2025-02-01 ", "200", "Plant B", "7"),
]


def test_history_is_absent_when_missing_or_keyless(spark, scratch):
    assert read_history(spark, f"{scratch}/nothing.parquet", KEY) is None
    spark.createDataFrame([("2025-01-01", "1")], "period string, facility string").write.parquet(
        f"{scratch}/keyless.parquet"
    )
    assert read_history(spark, f"{scratch}/keyless.parquet", KEY) is None


def test_history_scan_normalizes_every_row(spark, scratch):
    write_raw(spark, scratch, ROWS)
    got = catalog.history_scan(spark, scratch)
    assert got.count() == len(ROWS)
    days = sorted(str(r.period) for r in got.select("period").collect())
    assert days == ["2025-01-01", "2025-01-01", "2025-01-02", "2025-01-04", "2025-01-04", "2025-02-01"]


def test_history_scan_without_history_is_empty(spark, scratch):
    assert catalog.history_scan(spark, scratch).count() == 0


def test_raw_sink_round_trips_the_whole_table(spark, scratch):
    write_raw(spark, scratch, ROWS)
    first = catalog.raw_sink(spark, scratch)
    second = catalog.raw_sink(spark, scratch)
    raw = catalog.raw_table(spark, scratch)
    assert first.columns == raw.columns
    assert frame_rows(first) == frame_rows(raw) == frame_rows(second)
    assert first.inputFiles() != second.inputFiles()


def test_model_sink_counts_match_a_scan_of_the_snapshot(spark, scratch):
    write_raw(spark, scratch, ROWS)
    recorded = {r.table: r.rows for r in catalog.model_sink(spark, scratch).collect()}
    scanned = {r.table: r.rows for r in catalog.model_scan(spark, scratch).collect()}
    # Plant A has events 1-2 Jan, 4 Jan and 4 Jan again (a repeated day splits);
    # Plant B has 1 Jan and 1 Feb.
    assert recorded == scanned == {"dim_plant": 2, "dim_date": 4, "fact_outage": 5}


def test_snapshot_publish_lists_the_current_snapshot_first(spark, scratch):
    write_raw(spark, scratch, ROWS[:2])
    catalog.fact_outage(spark, scratch).count()
    write_raw(spark, scratch, ROWS)
    history = catalog.snapshot_publish(spark, scratch).collect()
    assert len(history) == 2
    assert history[0].version > history[1].version
    assert (history[0].fact_outage, history[1].fact_outage) == (5, 1)
    current = catalog.model(spark, scratch)["fact_outage"].inputFiles()[0]
    assert history[0].snapshot.rstrip("/").split("/")[-1] in current


def test_tables_are_read_in_small_tasks(spark, scratch):
    write_raw(spark, scratch, ROWS)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        for given, used in (("128MB", "16777216b"), ("1g", "16777216b"), ("4m", "4m")):
            spark.conf.set(size, given)
            catalog.raw_table(spark, scratch)
            assert spark.conf.get(size) == used
    finally:
        spark.conf.set(size, before)


def test_shuffled_rows_are_read_in_small_tasks(spark, scratch):
    write_raw(spark, scratch, ROWS)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "64MB")
        catalog.raw_table(spark, scratch)
        assert spark.conf.get(size) == "8388608b"
    finally:
        spark.conf.set(size, before)


def test_the_model_is_built_in_small_tasks(spark, scratch):
    write_raw(spark, scratch, ROWS[:3])
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "128MB")
        catalog.model(spark, scratch)
        assert spark.conf.get(size) == "16777216b"
    finally:
        spark.conf.set(size, before)
