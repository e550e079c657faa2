"""Build small logged-feed folders for tests (all content made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

RESPONSES = (
    "response_id long, run_id long, page_offset long, page_length long, attempt long, "
    "http_status long, error string, body string, received_at timestamp"
)
RUNS = "run_id long, started_at timestamp, mode string, max_records long, max_retries long, retry_delay_s long, early_stop boolean"


def body(records) -> str:
    return json.dumps({"response": {"total": None, "data": records}})


def rec(period, facility, generator, name="Plant", **extra):
    out = {"period": period, "facility": facility, "facilityName": name, "generator": generator}
    out.update(extra)
    return out


class FeedFolder:
    """Collects attempts and runs, then writes them as Parquet tables."""

    def __init__(self):
        self.attempts = []
        self.runs = []

    def run(self, run_id, mode="incremental", max_records=0, max_retries=3, early_stop=True):
        self.runs.append((run_id, dt.datetime(2026, 1, run_id), mode, max_records, max_retries, 5, early_stop))
        return self

    def page(self, run_id, offset, length, records=None, status=200, attempt=1, raw_body=None, error=None):
        text = raw_body if raw_body is not None else (body(records) if status == 200 and records is not None else None)
        self.attempts.append(
            (len(self.attempts), run_id, offset, length, attempt, status, error, text, dt.datetime(2026, 1, 1))
        )
        return self

    def write(self, spark, folder, history=None):
        spark.createDataFrame(self.attempts, RESPONSES).write.mode("overwrite").parquet(f"{folder}/feed_responses.parquet")
        spark.createDataFrame(self.runs, RUNS).write.mode("overwrite").parquet(f"{folder}/extract_runs.parquet")
        if history is not None:
            schema = (
                "period string, facility string, facilityName string, generator string, capacity double, "
                "outage double, percentOutage double, batch long, seq long"
            )
            spark.createDataFrame(history, schema).write.mode("overwrite").parquet(f"{folder}/outage_obs.parquet")
        return folder
