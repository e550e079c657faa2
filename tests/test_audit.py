"""What became of each delivered record (all records are made up for the tests)."""

from __future__ import annotations

from outagelens import catalog
from outagelens.plans.audit import _judged
from tests.feedkit import FeedFolder, rec
from tests.helpers import shuffles


def test_every_record_has_its_outcome(spark, scratch):
    old, new = rec("2020-01-05", "3", "X"), rec("2020-01-09", "3", "X")
    f = FeedFolder().run(1, early_stop=False, max_records=3).run(2).run(3).run(4)
    f.page(1, 0, 4, [new, old, rec("never", "3", "X"), new])
    f.page(1, 4, 4, [new, rec("2020-01-08", None, "X"), rec("2020-01-07", "3", "X"), rec("2020-01-06", "3", "X")])
    f.page(1, 8, 4, [old])
    f.page(1, 12, 4, [old])
    f.page(2, 0, 1, [rec("2020-01-06", "3", "X")]).page(2, 1, 1, [new]).page(2, 2, 1, [rec("2020-01-07", "3", "X")])
    f.page(3, 0, 2, [rec("2020-02-01", "3", "X")] * 2).page(3, 2, 2, status=401)
    f.page(4, 0, 2, [rec("2020-02-01", "3", "X")])
    folder = f.write(spark, scratch, history=[("2020-01-05", "3", "Plant", "X", 5.0, 1.0, 20.0, 1, 0)])
    found = {}
    for r in catalog.feed_record_audit(spark, folder).orderBy("run_id", "seq").collect():
        found.setdefault(r.run_id, []).append(r.outcome)
    assert found == {
        1: ["repeated", "known", "bad_period", "stored", "known", "incomplete", "over_cap", "over_cap", "known", "after_end"],
        2: ["stored", "after_stop", "after_stop"],
        3: ["run_failed", "run_failed"],
        4: ["stored"],
    }
    counts = {r.run_id: r.new_rows for r in catalog.stream_batch_counts(spark, folder).collect()}
    assert counts == {run: outcomes.count("stored") for run, outcomes in found.items()}


def test_records_are_shuffled_by_their_key_alone(spark, scratch):
    folder = FeedFolder().run(1).page(1, 0, 2, [rec("2020-01-05", "3", "X")]).write(spark, scratch)
    history = spark.createDataFrame([], "period date, facility string, generator string, batch long")
    met = spark.createDataFrame([], "run_id long, last_batch long, newest date")
    by = shuffles(_judged(catalog.feed(spark, folder), history, met))
    assert [keys for keys in by if keys != "run_id"] == ["day, facility, generator"] * 2  # the records and the history
