"""Display and natural-key identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_name(generator: Column | str) -> Column:
    """``'Unit '`` followed by the generator label."""
    g = F.col(generator) if isinstance(generator, str) else generator
    return F.concat(F.lit("Unit "), g)


def outage_id(facility: Column | str, generator: Column | str, day_key: Column | str) -> Column:
    """Natural event key ``facility-generator-YYYYMMDD``; it survives key renumbering."""
    parts = [F.col(c) if isinstance(c, str) else c for c in (facility, generator, day_key)]
    return F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2].cast("string"))
