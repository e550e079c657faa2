"""Lost shares per year and whole-plant outages on small observation tables (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from outagelens.plans import availability as A

SCHEMA = "period date, facility string, generator string, capacity double, outage double, batch long, seq long"


def _observations(spark, rows):
    return spark.createDataFrame([(dt.date.fromisoformat(d) if d else None, f, g, c, o, 1, k) for k, (d, f, g, c, o) in enumerate(rows)], SCHEMA)


def test_years_without_an_outage_lose_nothing(spark):
    obs = _observations(spark, [
        ("2021-12-31", "5", "A", 10.0, 99.0), ("2021-12-31", "5", "A", 10.0, 5.0),  # the later row counts
        ("2022-01-01", "5", "A", None, None), ("2022-01-04", "5", "B", 0.0, 0.0), (None, "6", "C", 1.0, 1.0),
    ])
    rows = A.unavailability_by_year(obs).orderBy("Generator", "Year").collect()
    assert [tuple(r) for r in rows] == [
        ("5", "A", 2021, 1, 1, 0, 10.0, 0.5),
        ("5", "A", 2022, 4, 1, 1, 10.0, 0.0),
        ("5", "B", 2021, 1, 0, 0, 0.0, None),
        ("5", "B", 2022, 4, 1, 0, 0.0, None),
    ]


def test_a_plant_is_out_when_all_its_generators_are(spark):
    days = ["2022-02-27", "2022-02-28", "2022-03-01", "2022-03-03"]
    obs = _observations(spark, [(d, "5", "A", 9.0, 2.0) for d in days] + [(d, "5", "B", 9.0, None) for d in days[1:]] + [("2022-03-03", "6", "1", 9.0, None)])
    assert sorted(tuple(r) for r in A.whole_plant_outages(obs.union(obs)).collect()) == [
        ("5", dt.date(2022, 2, 28), dt.date(2022, 3, 2), 2, 96.0),
        ("5", dt.date(2022, 3, 3), dt.date(2022, 3, 4), 2, 48.0),
        ("6", dt.date(2022, 3, 3), dt.date(2022, 3, 4), 1, None),
    ]


def test_no_observations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert A.unavailability_by_year(empty).count() == 0
    assert A.whole_plant_outages(empty).count() == 0
