"""Generator keys that survive every refresh, so saved links keep meaning the same generator.

A key is given once and never changed, removed or reused, also when a generator leaves the raw
table. The dense keys of the plant dimension are numbered anew by each build instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from outagelens.operators.sequencing import row_numbers
from outagelens.plans.model import GEN
from outagelens.plans.replay import Replay
from outagelens.sources.snapshots import TableVersions

KEY_SCHEMA = "PlantKey long, facility string, generator string, first_run_id long"


class PlantKeyStore:
    """The keys given so far. Giving more writes only those."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = TableVersions(spark, root)

    def read(self) -> DataFrame:
        now = self.versions.current()
        return self.spark.read.schema(KEY_SCHEMA).parquet(*now.parts) if now else self.spark.createDataFrame([], KEY_SCHEMA)

    def assign(self, rows: DataFrame, run_id: int) -> None:
        """Number the generators of ``rows`` that have no key yet after all others, in order of facility and generator as text."""
        now, part, given = self.versions.current(), self.versions.new_part(), Observation()
        taken = now.counts["keys"] if now else 0
        named = rows.select(*[F.col(c).cast("string").alias(c) for c in GEN]).where("facility is not null and generator is not null")
        numbered = row_numbers(named.distinct().join(self.read(), list(GEN), "left_anti"), list(GEN), out="position")
        keys = numbered.select((F.lit(taken) + F.col("position")).cast("long").alias("PlantKey"), *GEN, F.lit(run_id).cast("long").alias("first_run_id"))
        keys.observe(given, F.count(F.lit(1)).alias("keys")).write.parquet(part)
        if given.get["keys"]:
            self.versions.publish([*(now.parts if now else ()), part], f"run {run_id}", {"keys": taken + given.get["keys"]})


def keys_after_runs(store: PlantKeyStore, replay: Replay) -> DataFrame:
    """Every key ever given when each run that wrote the raw table gives keys; ``active`` if the last table has the generator.

    Folders that a table shares with the one before it hold no generator without a key, so they aren't read again.
    """
    read: set[str] = set()
    if store.versions.current() is None:
        for run in replay.written_runs():
            new = [p for p in run["parts"] if p not in read]
            store.assign(store.spark.read.parquet(*new), run["run_id"])
            read.update(new)
    keys, table = store.read(), replay.table
    present = keys.select(*GEN).limit(0) if table is None else table.select(*GEN).distinct()
    return keys.join(present.withColumn("active", F.lit(True)), list(GEN), "left").select(
        "PlantKey",
        F.col("facility").alias("EIA_FacilityID"),
        F.col("generator").alias("Generator"),
        "first_run_id",
        F.coalesce("active", F.lit(False)).alias("active"),
    )
