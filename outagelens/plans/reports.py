"""Summary reports over the outage model.

Each report aggregates the fact on its own keys first (partial aggregation
combines map-side), and only then joins the much smaller result to a
dimension, so the join never sees one row per event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outagelens.operators.runs import mark_day_starts, runs_from_days
from outagelens.plans.model import GEN
from outagelens.plans.view import VIEW_COLUMNS, parse_day_bound


def _ranked(df: DataFrame, order: list, n: int, out: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank (a top-k, then a window over n rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("long"))


def hours_by_facility(fact: DataFrame, dim_plant: DataFrame) -> DataFrame:
    """Total outage hours per (facility, plant name); groups with a null in either are left out."""
    per_plant = fact.groupBy("PlantKey").agg(F.sum("OutageDurationHours").alias("hours"))
    named = per_plant.join(dim_plant.select("PlantKey", "EIA_FacilityID", "PlantName"), "PlantKey")
    return (
        named.where(F.col("EIA_FacilityID").isNotNull() & F.col("PlantName").isNotNull())
        .groupBy("EIA_FacilityID", "PlantName")
        .agg(F.sum("hours").cast("double").alias("OutageDurationHours"))
    )


def top_facilities(fact: DataFrame, dim_plant: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` facilities with the most outage hours; ties by facility, then name."""
    order = [F.col("OutageDurationHours").desc(), F.col("EIA_FacilityID").asc(), F.col("PlantName").asc()]
    return _ranked(hours_by_facility(fact, dim_plant), order, n).select(
        "position", "EIA_FacilityID", "PlantName", "OutageDurationHours"
    )


def events_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Events per calendar month of their start; events without a date row are left out."""
    per_day = fact.groupBy("DateKey").agg(F.count(F.lit(1)).alias("n"))
    dated = per_day.join(dim_date.select("DateKey", "Year", "Month"), "DateKey")
    return dated.groupBy("Year", "Month").agg(F.sum("n").cast("long").alias("OutageEvents"))


def last_months(fact: DataFrame, dim_date: DataFrame, n: int = 24) -> DataFrame:
    """The ``n`` most recent months with events, numbered oldest first."""
    recent = events_by_month(fact, dim_date).orderBy(F.desc("Year"), F.desc("Month")).limit(n)
    return recent.withColumn(
        "position", F.row_number().over(Window.orderBy("Year", "Month")).cast("long")
    ).select("position", "Year", "Month", "OutageEvents")


def generator_outage_summary(fact: DataFrame, dim_plant: DataFrame) -> DataFrame:
    """Per generator: event count, total and longest hours, first start and last end."""
    per_plant = fact.groupBy("PlantKey").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.sum("OutageDurationHours").cast("double").alias("total_hours"),
        F.max("OutageDurationHours").cast("double").alias("longest_hours"),
        F.min("OutageStartTimestamp").alias("first_start"),
        F.max("OutageEndTimestamp").alias("last_end"),
    )
    return per_plant.join(dim_plant.select("PlantKey", "EIA_FacilityID", "Generator"), "PlantKey", "left").select(
        "PlantKey", "EIA_FacilityID", "Generator", "events", "total_hours", "longest_hours", "first_start", "last_end"
    )


def monthly_facility_hours(fact: DataFrame, dim_plant: DataFrame) -> DataFrame:
    """Events and hours per facility and month of event start (all names of a facility together)."""
    start = F.col("OutageStartTimestamp")
    per_plant_month = fact.groupBy(
        "PlantKey", F.year(start).cast("long").alias("Year"), F.month(start).cast("long").alias("Month")
    ).agg(F.count(F.lit(1)).alias("events"), F.sum("OutageDurationHours").alias("hours"))
    named = per_plant_month.join(dim_plant.select("PlantKey", "EIA_FacilityID"), "PlantKey").where(
        F.col("EIA_FacilityID").isNotNull()
    )
    return named.groupBy("EIA_FacilityID", "Year", "Month").agg(
        F.sum("events").cast("long").alias("events"), F.sum("hours").cast("double").alias("hours")
    )


def outages_active_on_day(view: DataFrame, day: str) -> DataFrame:
    """Events under way on ``day``: started at or before its midnight, ending after it."""
    d = parse_day_bound(day, "day")
    midnight = F.lit(dt.datetime.combine(d, dt.time())).cast("timestamp_ntz")
    return view.where((F.col("OutageStartTimestamp") <= midnight) & (F.col("OutageEndTimestamp") > midnight))


def longest_outages(view: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` longest events; ties by earlier start, then key."""
    order = [F.col("OutageDurationHours").desc(), F.col("OutageStartTimestamp").asc(), F.col("OutageKey").asc()]
    return _ranked(view, order, n).select("position", *VIEW_COLUMNS)


def daily_generators_out(obs: DataFrame) -> DataFrame:
    """Per observed day: raw rows, distinct generators and distinct facilities."""
    dated = obs.where(F.col("period").isNotNull())
    # Two-level counting: rows per (day, facility, generator) first, so each
    # distinct count works on a pre-combined table.
    per_gen = dated.groupBy("period", "facility", "generator").agg(F.count(F.lit(1)).alias("n"))
    return per_gen.groupBy("period").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("generators"),
        F.count_distinct("facility").cast("long").alias("facilities"),
    )


def table_preview(raw: DataFrame, model: dict[str, DataFrame], head: int = 5) -> DataFrame:
    """First ``head`` rows of the raw table and of each modeled table, in key order."""
    if not 1 <= head <= 100:
        raise ValueError(f"head must be within 1..100, got {head}")
    parts = [
        _ranked(raw, [F.col("batch"), F.col("seq")], head).select(
            F.lit("raw").alias("table"), "position", F.col("seq").cast("long").alias("row_key")
        )
    ]
    for table, key in (("dim_plant", "PlantKey"), ("dim_date", "DateKey"), ("fact_outage", "OutageKey")):
        parts.append(
            _ranked(model[table], [F.col(key)], head).select(
                F.lit(table).alias("table"), "position", F.col(key).cast("long").alias("row_key")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lost_energy_by_month(latest: DataFrame) -> DataFrame:
    """Megawatt hours out of service per facility and month, from one row per generator and day.

    Days without a known outage are counted in ``unknown_days`` and add no energy.
    """
    return (
        latest.where(F.col("period").isNotNull())
        .groupBy("facility", F.year("period").cast("long").alias("Year"), F.month("period").cast("long").alias("Month"))
        .agg(
            F.count(F.lit(1)).alias("generator_days"),
            F.count_if(F.col("outage").isNull()).alias("unknown_days"),
            (F.sum("outage") * 24).alias("lost_mwh"),
        )
    )


def outage_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Outage events that differ between two states of the observations.

    An event is a longest run of days on which a generator has a row. Events
    match by generator and first day; the ends are the day after the last one.
    """

    def dated(obs: DataFrame, side: str) -> DataFrame:
        return obs.where(F.col("period").isNotNull()).select(*GEN, "period", F.lit(side).alias("side"))

    # Both states go through one plan, each generator of a state as a group of its own.
    group = [*GEN, "side"]
    days = dated(before, "before").union(dated(after, "after")).distinct().withColumn("rows", F.lit(1).cast("long"))
    events = runs_from_days(mark_day_starts(days, group, "period"), group, "period", repeats=False)
    end = lambda side: F.max(F.when(F.col("side") == side, F.date_add("last_day", 1)))
    change = F.when(F.col("old_end").isNull(), "added").when(F.col("new_end").isNull(), "removed").otherwise("end_moved")
    return (
        events.groupBy(*GEN, "first_day")
        .agg(end("before").alias("old_end"), end("after").alias("new_end"))
        .where(~F.col("old_end").eqNullSafe(F.col("new_end")))
        .select(*GEN, "first_day", change.alias("change"), "old_end", "new_end")
    )
