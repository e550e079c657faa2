"""The stored landing table: each page of the feed decided and parsed once, for all jobs that read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outagelens.plans.build import fingerprint
from outagelens.sources.feed import land_pages, parse_bodies
from outagelens.sources.snapshots import TableVersions


def landed_feed(spark: SparkSession, responses: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """Landed pages with their parsed records (``data``), read from the store under ``root``.

    The store grows with the log: only runs whose attempts or retry limit changed are landed
    anew, each in a folder of its own. The other runs' folders pass to the new version.
    While the files of both tables are unchanged, nothing is read but the store's manifest.
    """
    store = TableVersions(spark, root)
    files, version = f"{fingerprint(responses)} {fingerprint(runs)}", store.current()
    parsed = parse_bodies(land_pages(responses, runs))
    if version is None or version.note != files:
        logged = responses.join(runs.select("run_id", "max_retries"), "run_id").groupBy("run_id", "max_retries")
        digests = logged.agg(F.bit_xor(F.xxhash64(*responses.columns, "max_retries")).alias("digest")).collect()  # one row per run
        now = {str(r.run_id): r.digest for r in digests}
        before = version.counts if version else {}
        changed = [r for r in now if before.get(r) != now[r]]
        kept = [p for p in version.parts if p.rsplit("=", 1)[1] in now.keys() - set(changed)] if version else []
        part = store.new_part()
        if changed:
            parsed.where(F.col("run_id").isin([int(r) for r in changed])).withColumn("run", F.col("run_id")).write.partitionBy("run").parquet(part)
        store.publish([*kept, *(f"{part}/run={r}" for r in changed)], files, now)
        version = store.current()
    if not version.parts:
        return spark.createDataFrame([], parsed.schema)
    return spark.read.schema(parsed.schema).parquet(*version.parts)
