"""Column expressions: period parsing, calendar keys, identifiers, patterns."""

from outagelens.functions.periods import (
    calendar_attributes,
    date_key,
    duration_hours,
    event_end,
    event_start,
    parse_period,
    strict_iso_day,
)
from outagelens.functions.identifiers import outage_id, unit_name
from outagelens.functions.patterns import is_valid_pattern, name_matches

__all__ = [
    "calendar_attributes",
    "date_key",
    "duration_hours",
    "event_end",
    "event_start",
    "is_valid_pattern",
    "name_matches",
    "outage_id",
    "parse_period",
    "strict_iso_day",
    "unit_name",
]
