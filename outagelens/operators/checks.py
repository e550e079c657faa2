"""Data checks that stop a build before it publishes anything."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """The input lacks required columns."""


class ModelBuildError(ValueError):
    """The raw table cannot be modelled (bad periods or conflicting names)."""


class FeedFailedError(RuntimeError):
    """An extract hit a denied page or stopped on a failed page."""


class InvalidQueryError(ValueError):
    """A query parameter is out of range or malformed."""


def require_columns(df: DataFrame, required: Sequence[str], what: str = "table") -> DataFrame:
    """Return ``df`` unchanged, or fail naming the missing columns in sorted order."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def name_conflicts(plants: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """Keys carrying more than one distinct name (null counting as one name).

    ``plants`` must already be distinct on ``key + [name]``.
    """
    return plants.groupBy(*key).agg(F.count(F.lit(1)).alias("names")).where(F.col("names") > 1)
