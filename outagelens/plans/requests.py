"""Answering a log of outage query requests as one distributed job.

Each request is a filtered, sorted, paged query of the outage view. Instead of
running one Spark query per request, requests are grouped by their filter:

* the plant condition (facility, generator, plant key, name pattern) selects
  plants from the plant dimension (equi-joins on identifiers, literal regular
  expressions for names); the matching plants' events are numbered once per
  condition in the newest-first order (all events when there is no condition);
* the start range of a request is then one contiguous stretch of that
  numbering, located from per-day event counts of its condition.

A request's page is fetched by joining the at most ``limit`` positions it asks
for, so no request ever fans out over more than its page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outagelens.functions import is_valid_pattern, strict_iso_day
from outagelens.operators.sequencing import row_numbers
from outagelens.plans.view import MAX_LIMIT, view_order

PATTERNS_PER_PASS = 64


def _blank_to_null(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def _bad_day(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "") & strict_iso_day(c).isNull()


def rejection_reason(requests: DataFrame) -> Column:
    """The first failed check: page, limit, plant_key, start_date, end_date, plant_name."""
    name = F.col("plant_name")
    bad_name = name.isNotNull() & (name != "") & ~is_valid_pattern(F.concat(F.lit("(?iu)"), name))
    return (
        F.when(F.col("page") < 1, "page")
        .when((F.col("page_limit") < 1) | (F.col("page_limit") > MAX_LIMIT), "limit")
        .when(F.col("plant_key") < 1, "plant_key")
        .when(_bad_day("start_date"), "start_date")
        .when(_bad_day("end_date"), "end_date")
        .when(bad_name, "plant_name")
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests the service must reject, with the first reason."""
    return requests.select("request_id", rejection_reason(requests).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _normalized(requests: DataFrame) -> DataFrame:
    """Valid requests with defaults applied and blank parameters as nulls."""
    valid = requests.where(rejection_reason(requests).isNull())
    out = valid.select(
        "request_id",
        F.coalesce(F.col("page"), F.lit(1)).cast("long").alias("page"),
        F.coalesce(F.col("page_limit"), F.lit(100)).cast("long").alias("lim"),
        _blank_to_null("facility_id").alias("fac"),
        _blank_to_null("generator").alias("gen"),
        F.col("plant_key").cast("long").alias("pk"),
        _blank_to_null("plant_name").alias("pat"),
        strict_iso_day(_blank_to_null("start_date")).alias("lo"),
        strict_iso_day(_blank_to_null("end_date")).alias("hi"),
    )
    return out


def _plant_matches(filters: DataFrame, plants: DataFrame) -> DataFrame:
    """(plant_filter, PlantKey) for filters with a plant condition."""
    p = plants.select("PlantKey", "EIA_FacilityID", "Generator", "PlantName")
    by_fac = filters.where(F.col("fac").isNotNull()).join(p, F.col("fac") == F.col("EIA_FacilityID"))
    by_gen = filters.where(F.col("fac").isNull() & F.col("gen").isNotNull()).join(
        p, F.col("gen") == F.col("Generator")
    )
    by_key = filters.where(F.col("fac").isNull() & F.col("gen").isNull() & F.col("pk").isNotNull()).join(
        p, F.col("pk") == F.col("PlantKey")
    )
    keyed = by_fac.unionByName(by_gen).unionByName(by_key)
    residual = (
        (F.col("gen").isNull() | (F.col("Generator") == F.col("gen")))
        & (F.col("pk").isNull() | (F.col("PlantKey") == F.col("pk")))
        & (F.col("pat").isNull() | F.coalesce(F.rlike(F.col("PlantName"), F.concat(F.lit("(?iu)"), F.col("pat"))), F.lit(False)))
    )
    keyed = keyed.where(residual).select("plant_filter", "PlantKey")
    name_only = filters.where(
        F.col("fac").isNull() & F.col("gen").isNull() & F.col("pk").isNull() & F.col("pat").isNotNull()
    )
    return keyed.unionByName(_pattern_matches(name_only, p))


def _pattern_matches(name_only: DataFrame, plants: DataFrame) -> DataFrame:
    """(plant_filter, PlantKey) for name-only filters.

    The distinct patterns are query parameters; each becomes a literal, so it
    is compiled once per task, and one pass over the plant dimension tests up
    to ``PATTERNS_PER_PASS`` of them, emitting only the matches.
    """
    patterns = sorted(r["pat"] for r in name_only.select("pat").distinct().collect())
    parts = []
    for start in range(0, len(patterns), PATTERNS_PER_PASS):
        chunk = patterns[start:start + PATTERNS_PER_PASS]
        hits = F.array(
            *[F.when(F.coalesce(F.col("PlantName").rlike("(?iu)" + p), F.lit(False)), F.lit(p)) for p in chunk]
        )
        parts.append(
            plants.select("PlantKey", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("pat"))
        )
    if not parts:
        return name_only.select("plant_filter", F.lit(None).cast("long").alias("PlantKey")).where(F.lit(False))
    matched = parts[0]
    for extra in parts[1:]:
        matched = matched.unionByName(extra)
    return name_only.select("plant_filter", "pat").join(matched, "pat").select("plant_filter", "PlantKey")


def answer_requests(requests: DataFrame, view: DataFrame) -> DataFrame:
    """One row per request: status, total matches and the outage keys of its page.

    Requests are grouped by their plant condition alone. Each condition's
    matching events are numbered once in the view order (newest start first);
    since that order leads with the start, a request's start range is one
    contiguous stretch of its condition's numbering, found from per-day counts.
    A request then fetches only the positions of its page.
    """
    # The exact text of the plant condition (null fields omitted) identifies it.
    reqs = _normalized(requests).withColumn("plant_filter", F.to_json(F.struct("fac", "gen", "pk", "pat")))
    filters = reqs.select("plant_filter", "fac", "gen", "pk", "pat").dropDuplicates(["plant_filter"])
    events = view.select("OutageKey", "PlantKey", "OutageStartTimestamp")
    plants = view.select("PlantKey", "EIA_FacilityID", "Generator", "PlantName").dropDuplicates(["PlantKey"])

    has_plant_condition = (
        F.col("fac").isNotNull() | F.col("gen").isNotNull() | F.col("pk").isNotNull() | F.col("pat").isNotNull()
    )
    pairs = _plant_matches(filters.where(has_plant_condition), plants)
    matched = pairs.join(events, "PlantKey").select("plant_filter", "OutageKey", "PlantKey", "OutageStartTimestamp")
    unconditioned = filters.where(~has_plant_condition).select("plant_filter")
    # Requests without a plant condition share one group: the whole fact.
    matched = matched.unionByName(_whole_fact(events, unconditioned))

    numbered = row_numbers(matched, view_order(), partition_by=["plant_filter"], out="position")
    per_day = matched.groupBy("plant_filter", F.to_date("OutageStartTimestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # Per request, at most one row per observed start day of its condition.
    in_range = (F.col("lo").isNull() | (F.col("day") >= F.col("lo"))) & (
        F.col("hi").isNull() | (F.col("day") <= F.col("hi"))
    )
    later = F.col("hi").isNotNull() & (F.col("day") > F.col("hi"))
    stats = (
        reqs.select("request_id", "plant_filter", "lo", "hi")
        .join(per_day, "plant_filter")
        .groupBy("request_id")
        .agg(
            F.coalesce(F.sum(F.when(in_range, F.col("n"))), F.lit(0)).cast("long").alias("total"),
            F.coalesce(F.sum(F.when(later, F.col("n"))), F.lit(0)).cast("long").alias("skip"),
        )
    )
    located = reqs.join(stats, "request_id", "left").fillna(0, ["total", "skip"])
    # No condition has more pages than matches; a larger number could overflow when multiplied.
    page = F.least(F.col("page"), F.col("total") + 1)
    first_pos = F.col("skip") + (page - 1) * F.col("lim") + 1
    last_pos = F.least(F.col("skip") + page * F.col("lim"), F.col("skip") + F.col("total"))
    wanted = located.where(first_pos <= last_pos).select(
        "request_id", "plant_filter", F.explode(F.sequence(first_pos, last_pos)).alias("position")
    )
    pages = wanted.join(numbered.select("plant_filter", "position", "OutageKey"), ["plant_filter", "position"])
    keys = pages.groupBy("request_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("position", "OutageKey"))), lambda s: s["OutageKey"]
        ).alias("outage_keys")
    )
    answered = located.join(keys, "request_id", "left").select(
        "request_id",
        F.lit("ok").alias("status"),
        F.col("total").cast("long").alias("total"),
        F.coalesce(F.col("outage_keys"), F.array().cast("array<long>")).alias("outage_keys"),
    )
    rejected = invalid_requests(requests).select(
        "request_id",
        F.lit("bad_request").alias("status"),
        F.lit(None).cast("long").alias("total"),
        F.lit(None).cast("array<long>").alias("outage_keys"),
    )
    return answered.unionByName(rejected)


def _whole_fact(events: DataFrame, unconditioned: DataFrame) -> DataFrame:
    """All events under the one plant-free filter id, when some request has no plant condition."""
    ids = [r["plant_filter"] for r in unconditioned.collect()]
    if not ids:
        return events.select(
            F.lit(None).cast("string").alias("plant_filter"), "OutageKey", "PlantKey", "OutageStartTimestamp"
        ).where(F.lit(False))
    return events.select(F.lit(ids[0]).alias("plant_filter"), "OutageKey", "PlantKey", "OutageStartTimestamp")
