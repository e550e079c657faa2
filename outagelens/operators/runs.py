"""Runs of consecutive days (gaps and islands), computed from day counts.

Rows are ordered by day within a group; a row starts a new run when it is the
first of the group or its day is not exactly one after the previous row's day,
so a repeated day (gap 0) always starts a run. Everything that matters follows
from how many rows each (group, day) has, so the rows are first counted per
day. That aggregation combines map-side, which keeps a group with millions of
repeated rows from landing in one task; the windows below then see at most one
row per calendar day of a group.

For a day ``d`` with ``c`` rows:

* ``starts(d) = c - 1 + [d - 1 not observed]`` runs begin on ``d``;
* all but the last of them are one-day runs ``[d, d]``;
* the last one continues through the following days until (and including)
  the next day that begins runs, or the end of the stretch of consecutive days.

Runs are numbered 1, 2, ... per group in (first day, last day) order, which is
the order the row-by-row definition produces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outagelens.operators.sequencing import expand_ranges


def day_counts(
    rows: DataFrame, groups: Sequence[str], day: str, out: str = "rows", weight: str | None = None
) -> DataFrame:
    """Row count per (group, day); with ``weight``, the sum of that count column."""
    total = F.sum(weight) if weight else F.count(F.lit(1))
    return rows.groupBy(*groups, day).agg(total.cast("long").alias(out))


def mark_day_starts(days: DataFrame, groups: Sequence[str], day: str, count: str = "rows") -> DataFrame:
    """Add run bookkeeping to a (group, day, count) table.

    Adds ``island_start`` (the previous day is not observed), ``starts`` (runs
    beginning on the day), ``before`` (runs begun on earlier days), ``segment``
    (index of the latest day that begins runs) and ``continues`` (the next
    observed day is the following calendar day).
    """
    w = Window.partitionBy(*groups).orderBy(day)
    prev = F.lag(day).over(w)
    nxt = F.lead(day).over(w)
    marked = days.withColumns(
        {
            "island_start": prev.isNull() | (F.datediff(F.col(day), prev) != 1),
            "continues": F.coalesce(F.datediff(nxt, F.col(day)) == 1, F.lit(False)),
        }
    ).withColumn("starts", (F.col(count) - 1 + F.col("island_start").cast("long")).cast("long"))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    return marked.withColumns(
        {
            "before": F.coalesce(F.sum("starts").over(earlier), F.lit(0)).cast("long"),
            "segment": F.sum((F.col("starts") > 0).cast("long")).over(upto),
        }
    )


def runs_from_days(marked: DataFrame, groups: Sequence[str], day: str, chunk: int = 1_000_000, repeats: bool = True) -> DataFrame:
    """One row per run: ``groups``, ``run_id``, ``first_day``, ``last_day``.

    The multi-day run of each segment comes from one aggregation over the
    segment; the one-day runs of repeated days are expanded from their count.
    Where every day counts once there are none: without ``repeats`` the days aren't read again for them.
    """
    segments = marked.groupBy(*groups, "segment").agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("__last"),
        F.max_by("continues", day).alias("__ext"),
        F.min_by(F.col("before") + F.col("starts"), day).alias("run_id"),
    )
    long_runs = segments.select(
        *groups,
        "run_id",
        "first_day",
        F.date_add(F.col("__last"), F.col("__ext").cast("int")).alias("last_day"),
    )
    if not repeats:
        return long_runs
    repeated = marked.where(F.col("starts") > 1).select(
        *groups,
        F.col(day).alias("first_day"),
        (F.col("before") + 1).alias("__first_id"),
        (F.col("starts") - 1).alias("__n"),
    )
    one_day = expand_ranges(repeated, "__first_id", "__n", "run_id", chunk=chunk).select(
        *groups, "run_id", "first_day", F.col("first_day").alias("last_day")
    )
    return long_runs.unionByName(one_day)


def tag_rows_with_runs(marked: DataFrame, groups: Sequence[str], day: str, count: str = "rows", chunk: int = 1_000_000) -> DataFrame:
    """One row per original row: ``groups``, ``day`` and the ``run_id`` containing it.

    The ``c`` rows of a day lie in ``c`` consecutive runs; the first row of a
    day that continues a stretch belongs to the run already under way.
    """
    src = marked.select(
        *groups,
        day,
        (F.col("before") + F.col("island_start").cast("long")).alias("__first_id"),
        F.col(count).alias("__n"),
    )
    return expand_ranges(src, "__first_id", "__n", "run_id", chunk=chunk).select(*groups, day, "run_id")


def run_totals(marked: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Number of runs per group."""
    return marked.groupBy(*groups).agg(F.sum("starts").cast("long").alias("runs"))
