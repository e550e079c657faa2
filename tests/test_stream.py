"""The history stream: insert-only merges per run, restart and replay laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from outagelens.plans.extract import Feed
from outagelens.streaming.history_stream import RESPONSE_SCHEMA, HistoryStream, run_history_stream
from tests.feedkit import FeedFolder, rec
from tests.helpers import frame_rows


def _feed(spark, folder):
    f = FeedFolder()
    f.run(1, early_stop=False).run(2, early_stop=False).run(3, early_stop=False)
    f.page(1, 0, 2, [rec("2022-08-14", "B", "6C"), rec("2022-07-30", "A", "11", capacity=9.0)])
    f.page(1, 2, 2, [rec("2022-08-15", "B", "6C")])
    f.page(2, 0, 2, [rec("2022-08-14", "B", "6C", capacity=7.0), rec("2022-08-16", "C", "1")])
    f.page(2, 2, 2, status=401)
    f.page(3, 0, 2, [rec("2022-08-17", "C", "1")])
    history = [("2022-07-30", "A", "Plant", "11", 5.0, 1.0, 100.0, 1, 0)]
    return f.write(spark, folder, history=history)


def test_stream_applies_runs_in_order(spark, scratch):
    folder = _feed(spark, scratch)
    result = run_history_stream(spark, folder, root=f"{scratch}/s1")
    hist = {(r.period.isoformat(), r.facility): r for r in result.history.collect()}
    assert set(hist) == {("2022-07-30", "A"), ("2022-08-14", "B"), ("2022-08-15", "B"), ("2022-08-17", "C")}
    assert hist[("2022-07-30", "A")].capacity == 5.0  # a stored key keeps its values
    assert hist[("2022-08-14", "B")].batch == 2
    counts = [tuple(r) for r in result.batches.orderBy("run_id").collect()]
    assert counts == [(1, "ok", 2, 3), (2, "failed", 0, 3), (3, "ok", 1, 4)]


def test_restart_and_replay_change_nothing(spark, scratch):
    folder = _feed(spark, scratch)
    once = run_history_stream(spark, folder, root=f"{scratch}/once")
    # Same runs arriving in two waves, with a stop in between, then a replay of run 1.
    stream = HistoryStream(spark, f"{scratch}/waves")
    runs = spark.read.parquet(f"{folder}/extract_runs.parquet")
    responses = spark.read.parquet(f"{folder}/feed_responses.parquet")
    stream.start_from(spark.read.parquet(f"{folder}/outage_obs.parquet"))
    stream.stage(responses.where(F.col("run_id") == 1))
    stream.run(runs, RESPONSE_SCHEMA)
    stream.stage(responses.where(F.col("run_id") >= 2))
    stream.run(runs, RESPONSE_SCHEMA)
    stream.stage(responses.where(F.col("run_id") == 1))
    stream.run(runs, RESPONSE_SCHEMA)
    assert frame_rows(stream.history()) == frame_rows(once.history)
    assert frame_rows(stream.batch_counts(runs)) == frame_rows(once.batches)
    # Calling the job again resumes from its checkpoint and finds nothing new.
    again = run_history_stream(spark, folder, root=f"{scratch}/once")
    assert frame_rows(again.history) == frame_rows(once.history)


def test_runs_logged_later_are_applied_by_the_next_call(spark, scratch):
    folder = _feed(spark, scratch)
    path = f"{folder}/feed_responses.parquet"
    every = spark.createDataFrame(spark.read.parquet(path).collect(), RESPONSE_SCHEMA)
    every.where("run_id = 1").write.mode("overwrite").parquet(path)
    assert run_history_stream(spark, folder).history.count() == 3
    every.where("run_id > 1").write.mode("append").parquet(path)
    late = run_history_stream(spark, folder)
    assert late.history.where("facility = 'C'").count() == 1
    assert [r.history_rows for r in late.batches.orderBy("run_id").collect()] == [3, 3, 4]


def test_a_run_logged_in_two_parts_gives_the_same_history(spark, scratch):
    folder = _feed(spark, scratch)
    once = run_history_stream(spark, folder, root=f"{scratch}/once")
    stream = HistoryStream(spark, f"{scratch}/parts")
    runs = spark.read.parquet(f"{folder}/extract_runs.parquet")
    responses = spark.read.parquet(f"{folder}/feed_responses.parquet")
    late = (F.col("run_id") == 1) & (F.col("page_offset") == 2)
    stream.start_from(spark.read.parquet(f"{folder}/outage_obs.parquet"))
    stream.stage(responses.where(~late))
    stream.run(runs, RESPONSE_SCHEMA)
    assert stream.history().where("facility = 'B'").count() == 1
    stream.stage(responses.where(late))  # run 1 is opened again, and the later runs follow
    stream.run(runs, RESPONSE_SCHEMA)
    assert frame_rows(stream.history()) == frame_rows(once.history)
    assert frame_rows(stream.batch_counts(runs)) == frame_rows(once.batches)
    report = [tuple(r) for r in stream.report().orderBy("run_id").collect()]
    assert report == [
        (1, "ok", None, 2, 3, 0, 3, 2, 3),
        (2, "failed", "denied page", 2, 2, 0, 2, 0, 3),
        (3, "ok", None, 1, 1, 0, 1, 1, 4),
    ]


def test_runs_are_compared_with_the_keys_that_they_bring_again(spark, scratch):
    folder = _feed(spark, scratch)
    runs = spark.read.parquet(f"{folder}/extract_runs.parquet")
    stream = HistoryStream(spark, f"{scratch}/met")
    history = [("2022-07-30", "A", "Plant", "11", 5.0, 1.0, 100.0, 1, 0), ("2020-01-01", "Z", "Plant", "9", 5.0, 1.0, 100.0, 1, 1)]
    stream.start_from(spark.createDataFrame(history, spark.read.parquet(f"{folder}/outage_obs.parquet").schema))
    met = spark.read.parquet(stream.met_keys(Feed(spark.read.parquet(f"{folder}/feed_responses.parquet"), runs), []))
    assert frame_rows(met) == [("2022-07-30", "A", "11")]
