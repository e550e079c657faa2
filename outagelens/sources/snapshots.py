"""Versioned model snapshots with an atomic publish.

A build writes its three tables into a fresh snapshot folder, audits them, and
only then appends one row to the store's manifest. Readers resolve the
manifest once and read all three tables from the snapshot it names, so they
never see a half-written model and a failed build changes nothing they read.
Old snapshots stay readable until their writer removes them. All I/O goes through Spark, so the store works
on any file system the cluster can write.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from outagelens.config import path_exists

MODEL_TABLES = ("dim_plant", "dim_date", "fact_outage")


class ModelStore:
    """Snapshots of the star schema under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[str] = []  # snapshots begun by this object that still exist
        self._published: list[str] = []

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def new_snapshot_path(self) -> str:
        self._made.append(f"{self.root}/snapshots/{time.time_ns()}-{uuid.uuid4().hex[:8]}")
        return self._made[-1]

    def discard(self, snapshot: str) -> None:
        """Remove a snapshot that this object began; any other stays."""
        for made in [m for m in self._made if m == snapshot]:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(made)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            self._made.remove(made)

    def remove_replaced(self) -> None:
        """Remove the models that this object published, up to the one that the current model replaced.

        That one stays until the next is published, so readers that opened it can finish.
        """
        while len(self._published) > 2:
            self.discard(self._published.pop(0))

    def publish(self, snapshot: str, counts: dict[str, int], source: str = "") -> None:
        """Make ``snapshot`` the current model (one appended manifest row)."""
        row = [(time.time_ns(), snapshot, source, *[int(counts[t]) for t in MODEL_TABLES])]
        schema = "version long, snapshot string, source string, dim_plant long, dim_date long, fact_outage long"
        self.spark.createDataFrame(row, schema).coalesce(1).write.mode("append").parquet(self.manifest_path)
        self._published.append(snapshot)

    def current(self) -> dict | None:
        """The newest manifest row, or None when nothing was published."""
        if not path_exists(self.spark, self.manifest_path):
            return None
        try:
            manifest = self.spark.read.parquet(self.manifest_path)
        except AnalysisException:
            return None
        rows = manifest.orderBy(F.desc("version")).limit(1).collect()
        return rows[0].asDict() if rows else None

    def read(self, snapshot: str | None = None, extra: tuple[str, ...] = ()) -> dict[str, DataFrame]:
        """The three tables of one snapshot (the current one by default).

        ``extra`` names build intermediates to include, such as ``_days``.
        """
        if snapshot is None:
            entry = self.current()
            if entry is None:
                raise FileNotFoundError(f"no published model under {self.root}")
            snapshot = entry["snapshot"]
        return {t: self.spark.read.parquet(f"{snapshot}/{t}") for t in (*MODEL_TABLES, *extra)}


@dataclass(frozen=True)
class Version:
    """One version of a table: the folders that hold its rows, and what was noted when it was written."""

    version: int
    parts: tuple[str, ...]
    note: str
    counts: dict[str, int]


class TableVersions:
    """A table kept as immutable versions plus a manifest naming the current one.

    A version is a list of folders. It can share them with earlier versions, so
    adding rows writes only those rows. Writing never touches what a reader
    reads, so a job may read the current version and write the next one in the
    same plan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_part(self) -> str:
        """An unused folder; what is written there belongs to no version until it is published."""
        return f"{self.root}/parts/{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def publish(self, parts: Sequence[str], note: str = "", counts: dict[str, int] | None = None) -> None:
        """Make the rows of these folders the current version (one appended manifest row)."""
        row = [(time.time_ns(), list(parts), note, counts or {})]
        schema = "version long, parts array<string>, note string, counts map<string, long>"
        self.spark.createDataFrame(row, schema).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")

    def write(self, df: DataFrame, note: str = "", counts: dict[str, int] | None = None) -> str:
        """Write ``df`` as a version of its own; the folder that holds it."""
        path = self.new_part()
        df.write.parquet(path)
        self.publish([path], note, counts)
        return path

    def current(self) -> Version | None:
        """The newest version, or None when nothing was written."""
        if not path_exists(self.spark, f"{self.root}/manifest"):
            return None
        try:
            manifest = self.spark.read.parquet(f"{self.root}/manifest")
        except AnalysisException:
            return None
        rows = manifest.orderBy(F.desc("version")).limit(1).collect()
        return Version(rows[0].version, tuple(rows[0].parts), rows[0].note, dict(rows[0].counts)) if rows else None

    def read(self) -> DataFrame | None:
        version = self.current()
        return self.spark.read.parquet(*version.parts) if version else None
