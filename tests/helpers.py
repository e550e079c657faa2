"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
import re


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(records) -> list[tuple]:
    """Rows as sorted, comparable tuples (order-insensitive multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in records), key=_key)


def frame_rows(df) -> list[tuple]:
    return rows(df.collect())


def shuffles(df) -> list[str]:
    """What each hash shuffle of the plan distributes rows by. Joins aren't turned into broadcasts because test tables are small."""
    conf, name = df.sparkSession.conf, "spark.sql.autoBroadcastJoinThreshold"
    before = conf.get(name)
    conf.set(name, "-1")
    try:
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set(name, before)
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)]
