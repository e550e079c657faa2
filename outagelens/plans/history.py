"""Analytics over the stored raw observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outagelens.plans.model import KEY

MEASURES = ("facilityName", "capacity", "outage", "percentOutage")


def history_key_set(obs: DataFrame) -> DataFrame:
    """Distinct observation keys of rows whose period parsed."""
    return obs.where(F.col("period").isNotNull()).select(*KEY).distinct()


def high_water_mark(obs: DataFrame) -> DataFrame:
    """One row: the newest parsed period (null when none parses)."""
    return obs.agg(F.max("period").alias("max_period"))


def keep_latest(obs: DataFrame, key=KEY, order=("batch", "seq")) -> DataFrame:
    """One row per key: the one with the greatest ``order`` values.

    A ``max_by`` aggregation, which combines map-side, so a key stored many
    times never gathers all its copies in one task. Null keys group together.
    """
    columns = [c for c in obs.columns]
    others = [c for c in columns if c not in key]
    kept = obs.groupBy(*key).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("__row")
    )
    return kept.select(*[F.col(c) if c in key else F.col(f"__row.{c}").alias(c) for c in columns])


def key_conflicts(obs: DataFrame) -> DataFrame:
    """Keys stored more than once, with how many distinct versions and batches they have.

    Keys are counted first, because few are stored twice: only their rows are compared.
    """
    dated = obs.where(F.col("period").isNotNull()).select(*KEY, *MEASURES, "batch")
    twice = dated.groupBy(*KEY).count().where("count > 1").select(*[F.col(c).alias(f"__{c}") for c in KEY])
    same_key = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in KEY]
    return (
        dated.join(twice, same_key, "left_semi")
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_distinct(F.struct(*MEASURES)).cast("long").alias("versions"),
            F.count_distinct("batch").cast("long").alias("batches"),
        )
    )


def late_rows(obs: DataFrame) -> DataFrame:
    """Per batch: rows, rows dated on or before the newest day of earlier batches, and that day.

    Rows whose period did not parse count nowhere, but their batch is listed.
    """
    per_day = obs.groupBy("batch", "period").agg(F.count(F.lit(1)).alias("n"))
    per_batch = per_day.groupBy("batch").agg(F.max("period").alias("newest"))
    # One row per stored load: a small table ordered by batch.
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_batch.select("batch", F.max("newest").over(earlier).alias("newest_before"))
    dated = F.col("period").isNotNull()
    return (
        per_day.join(bounds, "batch")
        .groupBy("batch", "newest_before")
        .agg(
            F.coalesce(F.sum(F.when(dated, F.col("n"))), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(
                F.sum(F.when(F.col("period") <= F.col("newest_before"), F.col("n"))), F.lit(0)
            ).cast("long").alias("late"),
        )
        .select("batch", "rows", "late", "newest_before")
    )


def facility_name_variants(obs: DataFrame) -> DataFrame:
    """Facilities whose rows carry more than one distinct non-null name."""
    return (
        obs.where(F.col("facility").isNotNull())
        .groupBy("facility")
        .agg(
            F.count_distinct("facilityName").cast("long").alias("names"),
            F.count_distinct("generator").cast("long").alias("generators"),
        )
        .where(F.col("names") > 1)
    )
