"""How much of what plants could have produced was lost: per generator and year, and while whole plants stood still.

Both reports read the observations as they are stored and count each generator's day once,
by its latest row. Rows without a day are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outagelens.plans.history import keep_latest
from outagelens.plans.model import GEN, KEY


def _latest(obs: DataFrame, *measures: str) -> DataFrame:
    return keep_latest(obs.where(F.col("period").isNotNull()).select(*KEY, *measures, "batch", "seq"))


def covered_years(obs: DataFrame) -> list[tuple[int, int]]:
    """Every year with an observation, and its days between the first and the last observation of all: one pair per calendar year."""
    years = obs.where(F.col("period").isNotNull()).groupBy(F.year("period").alias("year")).agg(F.min("period").alias("first"), F.max("period").alias("last"))
    # One row per calendar year: a small table.
    span = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    start = F.greatest(F.min("first").over(span), F.make_date("year", F.lit(1), F.lit(1)))
    end = F.least(F.max("last").over(span), F.make_date("year", F.lit(12), F.lit(31)))
    return [(r.year, r.days) for r in years.select("year", (F.datediff(end, start) + 1).alias("days")).orderBy("year").collect()]


def unavailability_by_year(obs: DataFrame) -> DataFrame:
    """Per generator and observed year, the share of its possible energy that outages cost.

    A generator has a row for each year in which any has one. Days with an unknown outage count
    neither as lost nor as possible. The capacity is the latest one known, whatever its year. The
    share is null where the capacity is unknown or zero, or where no day is left.
    """
    known_capacity = F.max(F.when(F.col("capacity").isNotNull(), F.struct("period", "capacity")))
    per_year = (
        _latest(obs, "capacity", "outage")
        .groupBy(*GEN, F.year("period").alias("year"))
        .agg(
            F.count("*").alias("outage_days"),
            F.count_if(F.col("outage").isNull()).alias("unknown_days"),
            F.sum("outage").alias("lost"),
            known_capacity.alias("capacity"),
        )
    )
    # One entry per calendar year, so that years without a row need no join.
    generators = per_year.groupBy(*GEN).agg(
        F.max("capacity").getField("capacity").alias("capacity_mw"),
        F.map_from_entries(F.collect_list(F.struct("year", F.struct("outage_days", "unknown_days", "lost")))).alias("seen"),
    )
    years = [F.struct(F.lit(y).alias("year"), F.lit(d).cast("long").alias("days")) for y, d in covered_years(obs)]
    calendar = F.array(*years).cast("array<struct<year: int, days: bigint>>")
    rows = generators.select("*", F.inline(calendar)).withColumn("here", F.try_element_at("seen", F.col("year")))
    unknown = F.coalesce("here.unknown_days", F.lit(0)).cast("long")
    possible = F.nullif(F.col("capacity_mw") * (F.col("days") - unknown), F.lit(0.0))
    return rows.select(
        *GEN,
        F.col("year").cast("long").alias("Year"),
        "days",
        F.coalesce("here.outage_days", F.lit(0)).cast("long").alias("outage_days"),
        unknown.alias("unknown_days"),
        "capacity_mw",
        (F.coalesce("here.lost", F.lit(0.0)) / possible).alias("lost_share"),
    )


def whole_plant_outages(obs: DataFrame) -> DataFrame:
    """Longest runs of days on which every generator of a facility was out, and the energy lost in them.

    A facility's generators are all that it ever had a row for. ``end_day`` is the day after the
    last one. Unknown outages add no energy; it is null if none is known.
    """
    generators = obs.where(F.col("period").isNotNull()).select(*GEN).distinct().groupBy("facility").agg(F.count("*").alias("generators"))
    days = _latest(obs, "outage").groupBy("facility", "period").agg(F.count("*").alias("out"), F.sum("outage").alias("mw"))
    all_out = days.join(generators, "facility").where(F.col("out") == F.col("generators"))
    # At most one row per calendar day of a facility. Days in a row lie equally far from their position.
    position = F.row_number().over(Window.partitionBy("facility").orderBy("period"))
    return (
        all_out.withColumn("run", F.date_sub("period", position))
        .groupBy("facility", "generators", "run")
        .agg(F.min("period").alias("start_day"), F.date_add(F.max("period"), 1).alias("end_day"), (F.sum("mw") * 24).alias("lost_mwh"))
        .select("facility", "start_day", "end_day", "generators", "lost_mwh")
    )
