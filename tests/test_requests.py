"""The request batch agrees with answering each request on its own."""

from __future__ import annotations

import pytest

from outagelens import catalog
from outagelens.operators.checks import InvalidQueryError
from outagelens.plans import view as V


def _one_by_one(view, req):
    args = dict(
        page=req.page if req.page is not None else 1,
        limit=req.page_limit if req.page_limit is not None else 100,
        facility_id=req.facility_id or None,
        generator=req.generator or None,
        plant_key=req.plant_key,
        plant_name=req.plant_name or None,
        start_date=req.start_date or None,
        end_date=req.end_date or None,
    )
    try:
        page = V.query_outages(view, **args).orderBy("position").collect()
    except InvalidQueryError:
        return ("bad_request", None, None)
    total = V.match_total(view, **{k: v for k, v in args.items() if k not in ("page", "limit")}).first()["total"]
    return ("ok", total, [r.OutageKey for r in page])


def test_batch_matches_single_queries(spark, small_dir, data_root):
    folder = f"{data_root}/sf0.01"
    view = catalog.view(spark, folder)
    requests = spark.read.parquet(f"{folder}/query_requests.parquet").collect()
    batch = {r.request_id: (r.status, r.total, r.outage_keys) for r in catalog.answer_request_batch(spark, folder).collect()}
    assert len(batch) == len(requests)
    for req in requests:
        expected = _one_by_one(view, req)
        got = batch[req.request_id]
        assert (got[0], got[1], list(got[2]) if got[2] is not None else None) == expected, req


def test_invalid_requests_reasons(spark, scratch):
    # Made-up requests, one per check, plus a valid one.
    schema = (
        "request_id long, requested_at timestamp, page long, page_limit long, start_date string, end_date string, "
        "facility_id string, generator string, plant_key long, plant_name string"
    )
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, t, 0, None, None, None, None, None, None, None),
        (2, t, 1, 1001, None, None, None, None, None, None),
        (3, t, None, None, None, None, None, None, 0, None),
        (4, t, None, None, "2024-02-30", None, None, None, None, None),
        (5, t, None, None, "", " 2024-01-01", None, None, None, None),
        (6, t, None, None, None, None, None, None, None, "a(b"),
        (7, t, None, None, "", "", "", "", None, ""),
    ]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/query_requests.parquet")
    got = sorted(tuple(r) for r in catalog.invalid_requests(spark, scratch).collect())
    assert got == [(1, "page"), (2, "limit"), (3, "plant_key"), (4, "start_date"), (5, "end_date"), (6, "plant_name")]
