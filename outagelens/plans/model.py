"""The star schema: plant dimension, date dimension and outage fact.

The fact collapses daily observations into outage events per generator. Keys
are dense (1..n in a fixed sort order) and renumbered on every build; the
natural key ``EIA_OutageID`` is what survives a rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagelens.functions import (
    calendar_attributes,
    date_key,
    duration_hours,
    event_end,
    event_start,
    outage_id,
    parse_period,
    unit_name,
)
from outagelens.operators.checks import ModelBuildError, name_conflicts, require_columns
from outagelens.operators.runs import (
    day_counts,
    mark_day_starts,
    run_totals,
    runs_from_days,
    tag_rows_with_runs,
)
from outagelens.operators.sequencing import row_numbers, running_total

RAW_REQUIRED = ("period", "facility", "facilityName", "generator")
KEY = ("period", "facility", "generator")
PLANT_COLUMNS = ("PlantKey", "EIA_FacilityID", "PlantName", "UnitName", "Generator")
DATE_COLUMNS = ("DateKey", "Date", "Year", "Month", "DayOfWeek", "IsWeekend")
FACT_COLUMNS = (
    "OutageKey",
    "PlantKey",
    "DateKey",
    "OutageStartTimestamp",
    "OutageEndTimestamp",
    "OutageDurationHours",
    "EIA_OutageID",
)
GEN = ("facility", "generator")


def normalize_observations(raw: DataFrame) -> DataFrame:
    """Typed keys: ``period`` as a date (null when unparseable), identifiers as text.

    Other columns pass through unchanged; nulls stay null.
    """
    return raw.withColumns(
        {
            "period": parse_period("period"),
            "facility": F.col("facility").cast("string"),
            "generator": F.col("generator").cast("string"),
        }
    )


def plant_rows(obs: DataFrame) -> DataFrame:
    """Distinct (facility, facilityName, generator) of rows with both identifiers."""
    return (
        obs.where(F.col("facility").isNotNull() & F.col("generator").isNotNull())
        .select("facility", "facilityName", "generator")
        .distinct()
    )


def many_to_one_check(obs: DataFrame) -> DataFrame:
    """Generators that carry more than one plant name (null counts as one name)."""
    return name_conflicts(plant_rows(obs), GEN, "facilityName").select("facility", "generator", "names")


def dim_plant(obs: DataFrame) -> DataFrame:
    """One row per distinct facility, name and generator, numbered in text order.

    ``PlantKey`` runs 1..n by (facility, generator, name) compared as text, a
    null name first, so facilities sort ``'1715' < '204' < '46'``.
    """
    return number_plants(plant_rows(obs))


def number_plants(rows: DataFrame) -> DataFrame:
    """The plant dimension from distinct (facility, facilityName, generator) rows."""
    numbered = row_numbers(
        rows,
        [F.col("facility"), F.col("generator"), F.col("facilityName").asc_nulls_first()],
        out="PlantKey",
    )
    return numbered.select(
        "PlantKey",
        F.col("facility").alias("EIA_FacilityID"),
        F.col("facilityName").alias("PlantName"),
        unit_name("generator").alias("UnitName"),
        F.col("generator").alias("Generator"),
    )


def dim_date(obs: DataFrame) -> DataFrame:
    """One row per observed day with its key and calendar attributes.

    Accepts raw rows or a day table (one row per generator and day).
    """
    days = obs.where(F.col("period").isNotNull()).select(F.col("period").alias("Date")).distinct()
    attrs = calendar_attributes("Date")
    return days.select(date_key("Date").alias("DateKey"), "Date", *[v.alias(k) for k, v in attrs.items()])


def model_input_problems(obs: DataFrame) -> tuple[int, list[tuple]]:
    """Count unparsed periods and list up to 20 generators with two names.

    One job computes both totals; the offending keys are fetched (at most 20)
    only when there are some.
    """
    per_name = obs.groupBy("facility", "generator", "facilityName").agg(
        F.count_if(F.col("period").isNull()).cast("long").alias("bad")
    )
    per_gen = per_name.groupBy("facility", "generator").agg(
        F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("names")
    )
    conflict = (F.col("names") > 1) & F.col("facility").isNotNull() & F.col("generator").isNotNull()
    summary = per_gen.agg(
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"),
        F.count_if(conflict).alias("conflicts"),
    ).first()
    conflicts: list[tuple] = []
    if summary["conflicts"]:
        rows = per_gen.where(conflict).orderBy("facility", "generator").collect()
        conflicts = [(r["facility"], r["generator"], r["names"]) for r in rows]
    return int(summary["bad"]), conflicts


def require_auditable(bad_periods: int, plants: DataFrame) -> None:
    """Fail a build on unparsed periods or on generators with two names.

    ``plants`` are the distinct (facility, facilityName, generator) rows.
    """
    if bad_periods:
        raise ModelBuildError(f"{bad_periods} raw rows have a null or unparseable period")
    conflicts = name_conflicts(plants, GEN, "facilityName")
    found = conflicts.orderBy(*GEN).collect()
    if found:
        shown = ", ".join(f"{r['facility']}/{r['generator']} ({r['names']} names)" for r in found)
        raise ModelBuildError(f"generators with more than one plant name: {shown}")


def require_buildable(obs: DataFrame, periods: bool = True) -> None:
    """Fail when a generator carries two names or (with ``periods``) a period is unparsed."""
    bad, conflicts = model_input_problems(obs)
    if bad and periods:
        raise ModelBuildError(f"{bad} raw rows have a null or unparseable period")
    if conflicts:
        shown = ", ".join(f"{f}/{g} ({n} names)" for f, g, n in conflicts)
        raise ModelBuildError(f"generators with more than one plant name: {shown}")


def key_lookup_join(obs: DataFrame, plants: DataFrame) -> DataFrame:
    """Each keyed observation with the ``PlantKey`` of its (facility, generator)."""
    keys = plants.select(
        F.col("EIA_FacilityID").alias("facility"), F.col("Generator").alias("generator"), "PlantKey"
    )
    keyed = obs.where(F.col("facility").isNotNull() & F.col("generator").isNotNull())
    return keyed.join(keys, on=list(GEN), how="inner").select(*obs.columns, "PlantKey")


def marked_days(obs: DataFrame, dedupe: bool = False) -> DataFrame:
    """Per (facility, generator, day): row count and run bookkeeping (see ``runs``).

    With ``dedupe`` every observed day counts once.
    """
    rows = obs.where(
        F.col("period").isNotNull() & F.col("facility").isNotNull() & F.col("generator").isNotNull()
    )
    days = day_counts(rows, GEN, "period")
    if dedupe:
        days = days.withColumn("rows", F.lit(1).cast("long"))
    return mark_day_starts(days, GEN, "period")



def _plant_keys(plants: DataFrame) -> DataFrame:
    return plants.select(
        "PlantKey", F.col("EIA_FacilityID").alias("facility"), F.col("Generator").alias("generator")
    )


def outage_runs(obs: DataFrame, dedupe: bool = False, chunk: int = 1_000_000) -> DataFrame:
    """Runs per generator: facility, generator, run_id, first_day, last_day."""
    return runs_from_days(marked_days(obs, dedupe), GEN, "period", chunk=chunk)


def fact_from_days(marked: DataFrame, plants: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """Outage events from a marked day table (see :func:`marked_days`).

    ``OutageKey`` numbers events 1..n by (PlantKey, start, end): each plant's
    events get a block of keys starting after the events of all lower plant
    keys, and the run number inside the plant places the event in its block.
    """
    runs = runs_from_days(marked, GEN, "period", chunk=chunk)
    per_plant = run_totals(marked, GEN).join(_plant_keys(plants), on=list(GEN))
    bases = running_total(per_plant, "runs", ["PlantKey"], out="key_base", inclusive=False)
    events = runs.join(bases.select(*GEN, "PlantKey", "key_base"), on=list(GEN))
    start_key = date_key("first_day")
    return events.select(
        (F.col("key_base") + F.col("run_id")).cast("long").alias("OutageKey"),
        "PlantKey",
        start_key.alias("DateKey"),
        event_start("first_day").alias("OutageStartTimestamp"),
        event_end("last_day").alias("OutageEndTimestamp"),
        duration_hours("first_day", "last_day").alias("OutageDurationHours"),
        outage_id("facility", "generator", start_key).alias("EIA_OutageID"),
    )


def fact_outage(obs: DataFrame, plants: DataFrame, dedupe: bool = False, chunk: int = 1_000_000) -> DataFrame:
    """Outage events: one row per run of consecutive observed days of a generator.

    With ``dedupe`` every (day, generator) counts once, so repeated rows never
    split an event.
    """
    return fact_from_days(marked_days(obs, dedupe), plants, chunk=chunk)


def gap_flag(obs: DataFrame, plants: DataFrame) -> DataFrame:
    """Per (PlantKey, day): its row count and how many of those rows start an event."""
    marked = marked_days(obs, dedupe=False)
    return marked.join(_plant_keys(plants), on=list(GEN)).select(
        "PlantKey", "period", F.col("rows").cast("long").alias("rows"), "starts"
    )


def run_id(obs: DataFrame, plants: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """Every observation row tagged with the number of the event containing it."""
    tags = tag_rows_with_runs(marked_days(obs, dedupe=False), GEN, "period", chunk=chunk)
    return tags.join(_plant_keys(plants), on=list(GEN)).select("PlantKey", "period", "run_id")


def collapse_runs(obs: DataFrame, plants: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """One row per (PlantKey, run_id) with its first day, last day and length."""
    runs = outage_runs(obs, chunk=chunk)
    return runs.join(_plant_keys(plants), on=list(GEN)).select(
        "PlantKey",
        "run_id",
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") + 1).cast("long").alias("days"),
    )


def checked_raw(raw: DataFrame) -> DataFrame:
    """The raw table, failing early when a required column is missing."""
    return require_columns(raw, RAW_REQUIRED, "raw observation table")
