"""The outage view and the queries that read it: filters, totals, pages."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outagelens.functions import name_matches
from outagelens.operators.checks import InvalidQueryError
from outagelens.operators.sequencing import row_numbers

VIEW_COLUMNS = (
    "OutageKey",
    "EIA_OutageID",
    "PlantKey",
    "EIA_FacilityID",
    "PlantName",
    "Generator",
    "UnitName",
    "DateKey",
    "Date",
    "OutageStartTimestamp",
    "OutageEndTimestamp",
    "OutageDurationHours",
)
def view_order() -> list[Column]:
    """Newest start first; plant and outage keys break ties."""
    return [F.col("OutageStartTimestamp").desc(), F.col("PlantKey").asc(), F.col("OutageKey").asc()]
MAX_LIMIT = 1000
# The stored view (see plans.build.write_view) and its folder column.
VIEW_TABLE = "_view"
VIEW_YEAR = "start_year"


def outage_view(dim_plant: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Each event with its plant and start date; facts without a dimension row keep nulls."""
    view = fact.join(dim_plant, on="PlantKey", how="left").join(
        dim_date.select("DateKey", "Date"), on="DateKey", how="left"
    )
    return view.select(*[c for c in VIEW_COLUMNS if c in view.columns])


def parse_day_bound(value: str | None, name: str) -> dt.date | None:
    """An ISO day parameter; None means no bound, anything else must be a real day."""
    if value is None:
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise InvalidQueryError(f"{name} must be YYYY-MM-DD, got {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise InvalidQueryError(f"{name} is not a real day: {value!r}") from exc


def view_filter(
    facility_id: str | None = None,
    generator: str | None = None,
    plant_key: int | None = None,
    plant_name: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    regex: bool = True,
    year_column: str | None = None,
) -> Column:
    """Conjunction of the filters that are set, as one predicate.

    Identifiers match exactly; the plant key must be at least 1; the name is a
    case-insensitive Java regular expression (or a literal with
    ``regex=False``); the day bounds are inclusive and apply to the event start.
    With ``year_column`` (the start year folder of a stored view) the day
    bounds are also stated on it, so whole year folders are skipped.
    """
    cond = F.lit(True)
    if facility_id:
        cond = cond & (F.col("EIA_FacilityID") == F.lit(facility_id))
    if generator:
        cond = cond & (F.col("Generator") == F.lit(generator))
    if plant_key is not None:
        if plant_key < 1:
            raise InvalidQueryError(f"plant_key must be at least 1, got {plant_key}")
        cond = cond & (F.col("PlantKey") == F.lit(int(plant_key)))
    if plant_name is not None:
        if regex:
            _require_java_pattern(plant_name)
        cond = cond & name_matches(F.col("PlantName"), plant_name, regex=regex)
    lo = parse_day_bound(start_date, "start_date")
    hi = parse_day_bound(end_date, "end_date")
    start = F.col("OutageStartTimestamp")
    if lo is not None:
        cond = cond & (start >= F.lit(dt.datetime.combine(lo, dt.time())).cast("timestamp_ntz"))
        if year_column:
            cond = cond & (F.col(year_column) >= lo.year)
    if hi is not None:
        last = dt.datetime.combine(hi, dt.time.max)
        cond = cond & (start <= F.lit(last).cast("timestamp_ntz"))
        if year_column:
            cond = cond & (F.col(year_column) <= hi.year)
    return cond


def _require_java_pattern(pattern: str) -> None:
    from pyspark.sql import SparkSession

    from outagelens.functions import is_valid_pattern

    spark = SparkSession.getActiveSession()
    ok = spark.range(1).select(is_valid_pattern(F.lit("(?iu)" + pattern)).alias("ok")).first()["ok"]
    if not ok:
        raise InvalidQueryError(f"plant_name is not a valid regular expression: {pattern!r}")


def check_paging(page: int | None, limit: int | None) -> tuple[int, int]:
    page = 1 if page is None else int(page)
    limit = 100 if limit is None else int(limit)
    if page < 1:
        raise InvalidQueryError(f"page must be at least 1, got {page}")
    if not 1 <= limit <= MAX_LIMIT:
        raise InvalidQueryError(f"limit must be within 1..{MAX_LIMIT}, got {limit}")
    return page, limit


def match_total(view: DataFrame, **filters) -> DataFrame:
    """One row: the number of view rows matching the filters."""
    return view.where(view_filter(**filters)).agg(F.count(F.lit(1)).cast("long").alias("total"))


def sorted_page(view: DataFrame, page: int = 1, limit: int = 100, topk_rows: int = 200_000) -> DataFrame:
    """Rows at positions ((page-1)*limit, page*limit] of the newest-first order.

    Early pages are a top-k: each task keeps its best ``page*limit`` rows and
    only those are merged. For deep pages, where that prefix would be large, the events are
    counted per start day first, and only the days that hold the page are read and sorted.
    A stored view's start-year column lets them skip the other years; it isn't returned.
    """
    page, limit = check_paging(page, limit)
    skip, before = min((page - 1) * limit, 2**62), 0  # more rows than any table has
    if skip + limit > topk_rows:
        view, before = _days_of_page(view, skip, limit)
    view = view.drop(VIEW_YEAR)
    top = skip - before + limit
    if top > topk_rows:  # very many events start on one day
        ranked = positions(view)
    else:
        # At most ``top`` rows reach this window.
        ranked = view.orderBy(*view_order()).limit(top)
        ranked = ranked.withColumn("position", F.row_number().over(Window.orderBy(*view_order())).cast("long"))
    here = ranked.where((F.col("position") > skip - before) & (F.col("position") <= top))
    return here.withColumn("position", F.col("position") + F.lit(before).cast("long"))


def _days_of_page(view: DataFrame, skip: int, limit: int) -> tuple[DataFrame, int]:
    """The events of the start days that hold the ``limit`` positions after ``skip``, and how many events are newer than those days."""
    start = F.col("OutageStartTimestamp")
    per_day = view.groupBy(F.to_date(start).alias("day")).agg(F.count("*").alias("events"))
    # One row per calendar day.
    newest_first = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = per_day.withColumn("upto", F.sum("events").over(newest_first)).withColumn("newer", F.col("upto") - F.col("events"))
    held = held.where((F.col("upto") > skip) & (F.col("newer") < skip + limit))
    first, last, newer = held.agg(F.min("day"), F.max("day"), F.min("newer")).first()
    if first is None:  # after the last page
        return view.limit(0), skip
    midnight = lambda day: F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    days = (start >= midnight(first)) & (start < midnight(last + dt.timedelta(days=1)))
    if VIEW_YEAR in view.columns:
        days = days & F.col(VIEW_YEAR).between(first.year, last.year)
    return view.where(days), newer


def positions(view: DataFrame) -> DataFrame:
    """Every view row with its 1-based position in the newest-first order."""
    return row_numbers(view, view_order(), out="position")


def query_outages(view: DataFrame, page: int = 1, limit: int = 100, **filters) -> DataFrame:
    """One page of the filtered, sorted view, each row also carrying the match total.

    The total is one count over the filtered view; the page is computed from
    the same filtered plan.
    """
    page, limit = check_paging(page, limit)
    matches = view.where(view_filter(**filters))
    total = matches.count()
    return sorted_page(matches, page, limit).withColumn("total", F.lit(total).cast("long"))
