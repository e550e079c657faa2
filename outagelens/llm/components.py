"""Connected components of a link table, by joins and grouped minima alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagelens.llm.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node``, ``component``.

    Alternates two steps until nothing changes: every node hands the smallest
    node it knows to its larger neighbours, then to its smaller ones. A node
    with millions of links is only ever grouped by a partial minimum or joined,
    so it never has to fit in one task. Self-links, nulls and repeats are
    ignored; nodes without links do not appear.
    """
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where((F.col("u") != F.col("v")) & F.col(a).isNotNull() & F.col(b).isNotNull())
        .distinct()
    )
    edges = stored(edges, "components")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(smaller.union(least).distinct(), "components")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free digest: equal for equal link sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007), F.bit_xor(F.xxhash64("u", "v"))).first())
