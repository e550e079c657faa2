"""Outage analytics on Spark.

Daily generator-outage observations arrive from a paged feed, are merged
insert-only into a raw history, collapsed into outage events, published as a
star schema (plants, dates, outages) and answered through filtered, paged and
summary queries. Everything is expressed with DataFrames so that Catalyst and
AQE plan the work; Python only builds plans.
"""

__all__ = ["config", "functions", "operators", "sources", "plans", "streaming", "catalog"]
