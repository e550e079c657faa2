"""Plant-name matching with Java regular expressions, evaluated on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_pattern(pattern: Column) -> Column:
    """True when the text compiles as a Java regular expression.

    ``try_reflect`` calls ``Pattern.compile`` on the executors and yields null
    instead of failing, so a whole column of user patterns is checked at once.
    """
    return F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def name_matches(name: Column, pattern: str, regex: bool = True) -> Column:
    """Case-insensitive, unanchored match of a literal pattern against a name.

    Regular expressions use Java syntax with Unicode case folding. With
    ``regex=False`` the pattern is a plain substring, case ignored. A null name
    never matches.
    """
    if regex:
        return F.coalesce(name.rlike("(?iu)" + pattern), F.lit(False))
    return F.coalesce(F.contains(F.lower(name), F.lower(F.lit(pattern))), F.lit(False))
