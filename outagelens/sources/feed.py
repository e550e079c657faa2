"""The paged outage feed: logged fetch attempts to landed pages to records.

A run fetches pages ``(offset, length)`` of a newest-first feed; every HTTP
attempt is logged. Landing picks, per page, the attempt that decides it (the
first success, or a denial before any success) so a body is stored once and a
rerun reads it instead of fetching again. Records are then unnested from the
``response.data`` list of each landed body, keeping their arrival position.
The feed ends at the first page that failed, was denied, is unreadable, empty
or short; later pages are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outagelens.functions import parse_period

RECORD_FIELDS = (
    ("period", "string"),
    ("facility", "string"),
    ("facilityName", "string"),
    ("generator", "string"),
    ("capacity", "double"),
    ("outage", "double"),
    ("percentOutage", "double"),
    ("outageType", "string"),
)
# Fields read as strings keep a JSON number as its digits (8 -> '8'), and measures sent as text aren't lost.
RECORD_SCHEMA = "struct<" + ", ".join(f"{n}: string" for n, _ in RECORD_FIELDS) + ">"
BODY_SCHEMA = f"struct<page: struct<response: struct<data: array<{RECORD_SCHEMA}>>>, end: long>"
RECORD_COLUMNS = ("run_id", "page_offset", "pos", "seq") + tuple(n for n, _ in RECORD_FIELDS)
STOP_REASONS = ("denied", "failed", "unreadable", "empty", "short")


def land_pages(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """One landed page per (run, offset): status, counted attempts and the body.

    Attempts beyond the run's ``max_retries`` are ignored. A 401/403 before any
    200 makes the page ``denied``; else the first 200 makes it ``ok`` with that
    body unchanged; else it is ``failed``. ``attempts`` counts up to the
    deciding attempt (all counted ones when failed). Only the status and body
    are kept: nothing of the request, so no credential reaches storage.
    """
    limits = runs.select("run_id", "max_retries")
    counted = F.col("attempt") <= F.col("max_retries")
    status = F.col("http_status")
    denied_at = F.min(F.when(counted & status.isin(401, 403), F.col("attempt")))
    ok_at = F.min(F.when(counted & (status == 200), F.col("attempt")))
    pages = (
        responses.join(limits, "run_id")
        .groupBy("run_id", "page_offset")
        .agg(
            F.max("page_length").alias("page_length"),
            denied_at.alias("__denied"),
            ok_at.alias("__ok"),
            F.count_if(counted).alias("__counted"),
            F.min_by("body", F.when(counted & (status == 200), F.col("attempt"))).alias("__body"),
        )
    )
    is_denied = F.col("__denied").isNotNull() & (F.col("__ok").isNull() | (F.col("__denied") < F.col("__ok")))
    is_ok = ~is_denied & F.col("__ok").isNotNull()
    return pages.select(
        "run_id",
        "page_offset",
        "page_length",
        F.when(is_denied, "denied").when(is_ok, "ok").otherwise("failed").alias("status"),
        F.when(is_denied, F.col("__denied"))
        .when(is_ok, F.col("__ok"))
        .otherwise(F.col("__counted"))
        .cast("long")
        .alias("attempts"),
        F.when(is_ok, F.col("__body")).alias("body"),
    )


def parse_bodies(landed: DataFrame) -> DataFrame:
    """Landed pages with ``data``: the parsed ``response.data`` list, null when unreadable.

    A body is read as a field with its own hash in another one after it. Text after the body's end
    breaks the whole, so the hash isn't found there, and the page is unreadable. Pages that
    are parsed already stay as they are.
    """
    if "data" in landed.columns:
        return landed
    end = F.xxhash64("body")
    parsed = F.from_json(F.concat(F.lit('{"page": '), "body", F.lit(', "end": '), end.cast("string"), F.lit("}")), BODY_SCHEMA)
    data = parsed.getField("page").getField("response").getField("data")
    return landed.withColumn("data", F.when(parsed.getField("end") == end, data))


def unnest_records(parsed: DataFrame) -> DataFrame:
    """One row per element of ``response.data`` of every ``ok`` page, in list order.

    ``pos`` is the 0-based index in the list and ``seq = page_offset + pos``.
    """
    ok = parsed.where(F.col("status") == "ok")
    exploded = ok.select("run_id", "page_offset", F.posexplode("data").alias("pos", "rec"))
    return exploded.select(
        "run_id",
        "page_offset",
        F.col("pos").cast("long").alias("pos"),
        (F.col("page_offset") + F.col("pos")).cast("long").alias("seq"),
        *[F.col(f"rec.{n}").try_cast(t).alias(n) for n, t in RECORD_FIELDS],
    )


def page_stops(parsed: DataFrame) -> DataFrame:
    """Per landed page: its record count and why it stops the feed (null for a full page)."""
    size = F.when((F.col("status") == "ok") & F.col("data").isNotNull(), F.size("data")).otherwise(0)
    reason = (
        F.when(F.col("status") == "denied", "denied")
        .when(F.col("status") == "failed", "failed")
        .when(F.col("data").isNull(), "unreadable")
        .when(F.size("data") == 0, "empty")
        .when(F.size("data") < F.col("page_length"), "short")
    )
    return parsed.select(
        "run_id", "page_offset", "page_length", "status", size.cast("long").alias("records"), reason.alias("reason")
    )


def cut_pages(stops: DataFrame) -> DataFrame:
    """Pages at or before each run's first stopping page (every page when none stops)."""
    first_stop = stops.where(F.col("reason").isNotNull()).groupBy("run_id").agg(
        F.min("page_offset").alias("__stop")
    )
    return (
        stops.join(first_stop, "run_id", "left")
        .where(F.col("__stop").isNull() | (F.col("page_offset") <= F.col("__stop")))
        .withColumn("is_stop", F.coalesce(F.col("page_offset") == F.col("__stop"), F.lit(False)))
        .drop("__stop")
    )


def kept_records(records: DataFrame, kept_pages: DataFrame) -> DataFrame:
    """Records of the pages a cutoff keeps."""
    return records.join(kept_pages.select("run_id", "page_offset"), ["run_id", "page_offset"], "left_semi")


def arrival_ranks(records: DataFrame, kept_pages: DataFrame) -> DataFrame:
    """Kept records with ``rank``: 1-based arrival position within the run.

    The rank is the number of records on earlier kept pages (summed over the page
    table, one row per page) plus the position in the page.
    """
    earlier = Window.partitionBy("run_id").orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
    before = kept_pages.select("run_id", "page_offset", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("__before"))
    return (
        records.join(before, ["run_id", "page_offset"])
        .withColumn("rank", (F.col("__before") + F.col("pos") + 1).cast("long"))
        .drop("__before")
    )


def cap_records(ranked: DataFrame, runs: DataFrame) -> DataFrame:
    """Records within each run's ``max_records`` (0 keeps all)."""
    caps = runs.select("run_id", "max_records")
    return (
        ranked.join(caps, "run_id")
        .where((F.col("max_records") <= 0) | (F.col("rank") <= F.col("max_records")))
        .drop("max_records")
    )


def complete(records: DataFrame) -> Column:
    """A record has all required fields (empty strings count as present)."""
    return F.col("period").isNotNull() & F.col("facility").isNotNull() & F.col("generator").isNotNull()


def drop_incomplete(records: DataFrame) -> DataFrame:
    return records.where(complete(records))


def incomplete_counts(records: DataFrame) -> DataFrame:
    """Per run: records dropped for a missing required field."""
    return records.groupBy("run_id").agg(F.count_if(~complete(records)).cast("long").alias("dropped"))


def with_parsed_period(records: DataFrame) -> DataFrame:
    """Records with ``period`` parsed to a date (null when it does not parse)."""
    return records.withColumn("period", parse_period("period"))


def unparsed_counts(records: DataFrame) -> DataFrame:
    """Per run: records whose period does not parse."""
    return records.groupBy("run_id").agg(
        F.count_if(parse_period("period").isNull()).cast("long").alias("dropped")
    )


def run_failures(kept_pages: DataFrame) -> DataFrame:
    """Per run: whether an extract must fail (a kept denied page, or a failed stop page)."""
    bad = (F.col("status") == "denied") | (F.col("is_stop") & (F.col("status") == "failed"))
    return kept_pages.groupBy("run_id").agg(
        F.max(bad).alias("failed"),
        F.max(F.when(F.col("status") == "denied", "denied page").when(bad, "failed stop page")).alias("why"),
    )


def field_profile(parsed: DataFrame) -> DataFrame:
    """Per (run, field name): records having it, having it non-null, having it as a number."""
    maps = parsed.where((F.col("status") == "ok") & (F.size("data") > 0)).select(
        "run_id",
        F.from_json("body", "response struct<data: array<map<string, variant>>>")
        .getField("response")
        .getField("data")
        .alias("recs"),
    )
    fields = maps.select("run_id", F.explode("recs").alias("rec")).select(
        "run_id", F.explode("rec").alias("field", "value")
    )
    numeric = F.schema_of_variant("value").rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    return fields.groupBy("run_id", "field").agg(
        F.count(F.lit(1)).cast("long").alias("present"),
        F.count_if(~F.is_variant_null("value")).cast("long").alias("non_null"),
        F.count_if(numeric).cast("long").alias("numbers"),
    )


def run_health(responses: DataFrame, runs: DataFrame, landed: DataFrame, records: DataFrame) -> DataFrame:
    """Per run: pages, attempts, network and server errors, page outcomes, records."""
    attempts = responses.groupBy("run_id").agg(
        F.count_distinct("page_offset").cast("long").alias("pages"),
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count_if(F.col("http_status").isNull()).cast("long").alias("network_errors"),
        F.count_if(F.col("http_status").between(500, 599)).cast("long").alias("server_errors"),
    )
    parsed = parse_bodies(landed)
    outcomes = parsed.groupBy("run_id").agg(
        F.count_if(F.col("status") == "ok").cast("long").alias("ok_pages"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failed_pages"),
        F.count_if(F.col("status") == "denied").cast("long").alias("denied_pages"),
        F.count_if((F.col("status") == "ok") & F.col("data").isNull()).cast("long").alias("unreadable_pages"),
    )
    per_run_records = records.groupBy("run_id").agg(F.count(F.lit(1)).cast("long").alias("records"))
    cols = ["pages", "attempts", "network_errors", "server_errors", "ok_pages", "failed_pages",
            "denied_pages", "unreadable_pages", "records"]
    out = (
        runs.select("run_id")
        .join(attempts, "run_id", "left")
        .join(outcomes, "run_id", "left")
        .join(per_run_records, "run_id", "left")
    )
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
