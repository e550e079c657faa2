"""Judge URLs by listed hosts and path prefixes, with a blocked Bloom filter before the exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outagelens.llm.bloom import BloomFilter

def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.``, path without a last ``/``, and the query; the same for all spellings of one address."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]+)", 1)
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/$", ""), query)


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow", blocked: DataFrame | None = None
) -> DataFrame:
    """The longest listed rule that fits each URL, and its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains where the URL's path starts with the rule's. Each URL is looked up
    as every listed key it could match: its host and parent domains, each with the
    beginnings of its path that are as long as some rule's. A blocked Bloom filter of the
    listed keys drops nearly all of them; an exact join removes the false hits.
    URLs that no rule fits are blocked where ``blocked``, a table with ``url``, lists the same
    canonical URL, and get ``default`` otherwise. Of rules with equal keys, the smallest verdict
    counts. A null or malformed URL has an empty host and path and fits no rule, unless an
    empty host is listed. Returns ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` per
    row of ``pages``.
    """
    listed = rules.where("host is not null").select(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"), F.concat_ws("\n", "host", F.coalesce("path", F.lit(""))).alias("key"),
        F.length(F.coalesce("path", F.lit(""))).alias("size"), "verdict",
    )
    listed = listed.groupBy("key", "rule", "size").agg(F.min("verdict").alias("verdict"))
    # Path lengths are few: no URL is longer than some thousand characters.
    n, sizes = listed.agg(F.count("*"), F.sort_array(F.collect_set("size"))).first()
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), canonical_url(F.col(url_col)).alias("address"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(s) for s in sizes]).cast("array<int>"), lambda s: s <= F.length("path"))
    starts = F.transform(lengths, lambda s: F.substring(F.col("path"), F.lit(1), s))
    keys = F.flatten(F.transform(parents, lambda h: F.transform(starts, lambda p: F.concat(h, F.lit("\n"), p))))
    tried = urls.select("host", "path").distinct().select("host", "path", F.explode(keys).alias("key"))
    possible, _ = BloomFilter(listed, "key", n).split(tried, "key")
    longest = F.max(F.struct(F.length("rule"), F.col("rule"), F.col("verdict"))).alias("best")
    fits = possible.join(listed, "key").groupBy("host", "path").agg(longest)
    judged = urls.join(fits, ["host", "path"], "left").withColumn("listed", F.lit(False))
    if blocked is not None:
        bad = blocked.where("url is not null").select(canonical_url(F.col("url")).alias("address")).distinct()
        maybe, clean = BloomFilter(bad, "address").split(judged, "address")
        judged = clean.unionByName(maybe.drop("listed").join(bad.withColumn("listed", F.lit(True)), "address", "left"))
    verdict = F.coalesce("best.verdict", F.when(F.col("listed"), "block"), F.lit(default))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), verdict.alias("verdict"))
