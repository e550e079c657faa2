"""Build and publish the star schema from a raw observation table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from outagelens.config import code_version, limit_tasks, work_root
from outagelens.operators.checks import MissingColumnsError, ModelBuildError
from outagelens.plans import model as M
from outagelens.plans.view import VIEW_TABLE, VIEW_YEAR, outage_view
from outagelens.sources.snapshots import MODEL_TABLES, ModelStore


def build_snapshot(spark: SparkSession, raw: DataFrame, store: ModelStore, source: str = "", with_view: bool = True) -> dict[str, int]:
    """Write, audit and publish a new model snapshot; return the table row counts.

    Two passes over the raw table, each reading only the columns it needs:

    1. distinct (facility, name, generator) rows, counting unparsed periods
       on the side (an observed metric of the same scan);
    2. after the audit, rows per (generator, day) with run bookkeeping, written
       once as ``_days``; the date dimension and the fact are derived from it.

    The audit fails the build, publishing nothing, on unparsed periods or a
    generator with two names; the previous snapshot then stays current. Without
    ``with_view`` the joined view isn't stored beside the tables.
    """
    obs = M.normalize_observations(M.checked_raw(raw))
    snapshot = store.new_snapshot_path()
    try:
        bad = Observation("raw_audit")
        audited = obs.observe(bad, F.count_if(F.col("period").isNull()).alias("bad_periods"))
        M.plant_rows(audited).write.parquet(f"{snapshot}/_plants")
        plant_rows = spark.read.parquet(f"{snapshot}/_plants")
        M.require_auditable(bad.get.get("bad_periods", 0), plant_rows)
        M.number_plants(plant_rows).write.parquet(f"{snapshot}/dim_plant")
        plants = spark.read.parquet(f"{snapshot}/dim_plant")
        M.marked_days(obs).write.parquet(f"{snapshot}/_days")
        days = spark.read.parquet(f"{snapshot}/_days")
        M.dim_date(days).write.parquet(f"{snapshot}/dim_date")
        M.fact_from_days(days, plants).write.parquet(f"{snapshot}/fact_outage")
        if with_view:
            write_view(spark, snapshot)
        counts = {t: spark.read.parquet(f"{snapshot}/{t}").count() for t in MODEL_TABLES}
    except Exception:
        store.discard(snapshot)
        raise
    store.publish(snapshot, counts, source)
    return counts


def write_view(spark: SparkSession, snapshot: str) -> None:
    """Write the joined outage view next to the model, laid out for filtering.

    Queries filter on plant identifiers and on the start day. Folders per start
    year let a day range skip whole years; inside a year, files are sorted by
    facility, generator and plant, so Parquet row-group statistics let an
    identifier filter skip most of the file.
    """
    tables = {t: spark.read.parquet(f"{snapshot}/{t}") for t in MODEL_TABLES}
    view = outage_view(tables["dim_plant"], tables["dim_date"], tables["fact_outage"]).withColumn(
        VIEW_YEAR, F.year("OutageStartTimestamp")
    )
    order = [VIEW_YEAR, "EIA_FacilityID", "Generator", "PlantKey", "OutageStartTimestamp"]
    (
        view.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.partitionBy(VIEW_YEAR)
        .parquet(f"{snapshot}/{VIEW_TABLE}")
    )


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The build report: one row per written table with its row count."""
    return spark.createDataFrame([(t, int(counts[t])) for t in MODEL_TABLES], "table string, rows long")


def fingerprint(raw: DataFrame) -> str:
    """A digest of a table's files: names, sizes and modification times."""
    jvm, conf, parts = raw.sparkSession._jvm, raw.sparkSession._jsc.hadoopConfiguration(), []
    for f in sorted(raw.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        parts.append(f"{f}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()


def store_for(spark: SparkSession, raw_path: str) -> ModelStore:
    """The model store kept for one raw table location."""
    name = hashlib.sha1(raw_path.encode()).hexdigest()[:16]
    return ModelStore(spark, f"{work_root(spark)}/models/{code_version()}/{name}")


_FAILED_BUILDS: dict[tuple[str, str], Exception] = {}


def published_model(spark: SparkSession, raw_path: str) -> dict[str, DataFrame]:
    """The current model of a raw table, building and publishing it when stale.

    A snapshot is reused while the raw table's files (names, sizes, times) are
    unchanged; otherwise a new one is built first. Readers get all three
    tables of one snapshot.
    """
    limit_tasks(spark, raw_path)
    raw = spark.read.parquet(raw_path)
    source = fingerprint(raw)
    store = store_for(spark, raw_path)
    entry = store.current()
    if entry is None or entry["source"] != source:
        failed = _FAILED_BUILDS.get((store.root, source))
        if failed is not None:
            # The same raw files already failed their audit in this process.
            raise failed
        try:
            build_snapshot(spark, raw, store, source=source)
        except (ModelBuildError, MissingColumnsError) as exc:
            _FAILED_BUILDS[(store.root, source)] = exc
            raise
        entry = store.current()
    return store.read(entry["snapshot"], extra=("_days", VIEW_TABLE))
