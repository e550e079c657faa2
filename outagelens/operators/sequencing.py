"""Dense numbering and running totals without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. Instead the rows
are range-partitioned on the ordering (so a hot group is spread over several
slices), numbered inside each slice, and shifted by the sizes of the slices
before them. Only a table of per-slice sizes, at most one row per group and
slice, is combined across slices.

The sliced rows are checkpointed once: the slice sizes and the shifted rows
must come from the same slicing, and range bounds are sampled anew by every
exchange that computes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outagelens.config import shuffle_partitions

_SLICE = "__seq_slice"
_LOCAL = "__seq_local"
_BEFORE = "__seq_before"


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _null_safe_on(left: str, right: str, names: Sequence[str]) -> Column:
    """Join condition on equally named columns of two aliased frames, nulls equal."""
    conds = [F.col(f"{left}.{n}").eqNullSafe(F.col(f"{right}.{n}")) for n in names]
    return reduce(lambda a, b: a & b, conds)


def row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    out: str = "row_number",
    slices: int | None = None,
) -> DataFrame:
    """1-based position of each row in ``order_by`` order within ``partition_by``.

    Equal to ``row_number()`` over the same window, but no group has to fit in
    one task. Ties in ``order_by`` are numbered in an arbitrary order, as with
    ``row_number()``.
    """
    n = slices or shuffle_partitions(df.sparkSession)
    parts = list(partition_by)
    keys = _as_cols(parts) + _as_cols(order_by)
    # After the range exchange each slice holds one contiguous stretch of the
    # order; sorting inside it and reading the per-partition row counter of
    # monotonically_increasing_id gives the position inside the slice.
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__seq_mid", F.monotonically_increasing_id())
        .withColumn(_SLICE, F.shiftright("__seq_mid", 33))
        .withColumn(_LOCAL, F.col("__seq_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("__seq_mid")
        .checkpoint()
    )
    sizes = tagged.groupBy(*parts, _SLICE).agg(
        F.count(F.lit(1)).alias("__seq_n"), F.min(_LOCAL).alias("__seq_first")
    )
    w = Window.partitionBy(*parts).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn(_BEFORE, F.coalesce(F.sum("__seq_n").over(w), F.lit(0))).drop("__seq_n")
    if not parts:
        # At most one row per slice: small by construction.
        joined = tagged.join(F.broadcast(offsets), on=[_SLICE])
    else:
        joined = (
            tagged.alias("t")
            .join(offsets.alias("o"), _null_safe_on("t", "o", [*parts, _SLICE]))
            .select("t.*", F.col(f"o.{_BEFORE}"), F.col("o.__seq_first"))
        )
    return joined.withColumn(out, (F.col(_BEFORE) + F.col(_LOCAL) - F.col("__seq_first") + 1).cast("long")).drop(
        _SLICE, _LOCAL, _BEFORE, "__seq_first"
    )


def running_total(
    df: DataFrame,
    value: str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    out: str = "running_total",
    inclusive: bool = True,
    slices: int | None = None,
) -> DataFrame:
    """Running sum of ``value`` in ``order_by`` order within ``partition_by``.

    ``inclusive=False`` gives the sum over the rows strictly before each row.
    Same slicing scheme as :func:`row_numbers`; the order must be total within
    a group (ties would be summed in an arbitrary order).
    """
    n = slices or shuffle_partitions(df.sparkSession)
    parts = list(partition_by)
    keys = _as_cols(parts) + _as_cols(order_by)
    tagged = df.repartitionByRange(n, *keys).withColumn(_SLICE, F.spark_partition_id()).checkpoint()
    frame = Window.partitionBy(_SLICE, *parts).orderBy(*_as_cols(order_by)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = tagged.withColumn(_LOCAL, F.sum(value).over(frame))
    totals = tagged.groupBy(*parts, _SLICE).agg(F.sum(value).alias("__seq_slice_total"))
    w = Window.partitionBy(*parts).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn(_BEFORE, F.coalesce(F.sum("__seq_slice_total").over(w), F.lit(0))).drop(
        "__seq_slice_total"
    )
    if not parts:
        # At most one row per slice: small by construction.
        joined = local.join(F.broadcast(offsets), on=[_SLICE])
    else:
        joined = (
            local.alias("t")
            .join(offsets.alias("o"), _null_safe_on("t", "o", [*parts, _SLICE]))
            .select("t.*", F.col(f"o.{_BEFORE}"))
        )
    total = F.col(_BEFORE) + F.col(_LOCAL)
    if not inclusive:
        total = total - F.col(value)
    return joined.withColumn(out, total).drop(_SLICE, _LOCAL, _BEFORE)


def expand_ranges(
    df: DataFrame,
    first: str,
    count: str,
    out: str,
    chunk: int = 1_000_000,
) -> DataFrame:
    """One output row per integer in ``[first, first + count)`` of each input row.

    A row asking for more than ``chunk`` values is first cut into chunks that a
    hash repartition spreads over tasks, so one very large range (a day sent a
    million times) is not expanded by a single task.
    """
    big = df.where(F.col(count) > chunk)
    small = df.where((F.col(count) > 0) & (F.col(count) <= chunk))
    small_out = small.withColumn(
        out, F.explode(F.sequence(F.col(first), F.col(first) + F.col(count) - 1))
    )
    chunked = big.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((F.col(count) - 1) / chunk).cast("long")))
    )
    chunked = chunked.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("__chunk")))
    lo = F.col(first) + F.col("__chunk") * chunk
    hi = F.least(F.col(first) + F.col(count), lo + chunk) - 1
    big_out = chunked.withColumn(out, F.explode(F.sequence(lo, hi))).drop("__chunk")
    return small_out.unionByName(big_out)
