"""Day parsing and calendar expressions, all JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted period text: a full ISO day, or a year and month (meaning the 1st),
# with optional surrounding white space.
_PERIOD_SHAPE = r"^\s*[0-9]{4}-[0-9]{2}(-[0-9]{2})?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_period(c: Column | str) -> Column:
    """Text period to a date; anything that is not a real day gives null.

    ``'YYYY-MM-DD'`` must name a real day, ``'YYYY-MM'`` means the first of the
    month, surrounding white space is ignored. Spark's cast alone is laxer (it
    accepts ``'2025'`` or ``'2025-1-3'``), so the shape is checked first; on
    text of that shape the cast is exact and much cheaper than a formatted
    parse.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(_PERIOD_SHAPE), text.try_cast("date"))


def strict_iso_day(c: Column | str) -> Column:
    """``'YYYY-MM-DD'`` naming a real day, with no other text, else null."""
    text = _col(c)
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def date_key(c: Column | str) -> Column:
    """Day to the integer ``YYYYMMDD``."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def calendar_attributes(c: Column | str) -> dict[str, Column]:
    """Year, month, full English day name and the Saturday-or-Sunday flag."""
    d = _col(c)
    return {
        "Year": F.year(d).cast("long"),
        "Month": F.month(d).cast("long"),
        "DayOfWeek": F.date_format(d, "EEEE"),
        "IsWeekend": F.weekday(d) >= 5,
    }


def event_start(first_day: Column | str) -> Column:
    """Midnight of the first day of an event."""
    return _col(first_day).cast("timestamp_ntz")


def event_end(last_day: Column | str) -> Column:
    """Midnight after the last day of an event (exclusive end)."""
    return F.date_add(_col(last_day), 1).cast("timestamp_ntz")


def duration_hours(first_day: Column | str, last_day: Column | str) -> Column:
    """Hours from the start to the exclusive end: 24 per day spanned."""
    return ((F.datediff(_col(last_day), _col(first_day)) + 1) * 24).cast("double")
