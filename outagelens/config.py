"""Session settings and the shared work folder.

Intermediate tables (landed pages, history versions, model snapshots, stream
checkpoints) live under the folder the cluster names in ``spark.checkpoint.dir``.
It is read from the session; only a local session without one gets a private
temporary folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}
_OVERRIDES: dict[int, str] = {}

# Settings this library is tuned for. AQE re-plans joins from runtime sizes
# (broadcasting only sides measured below the threshold) and splits skewed
# shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "outagelens") -> SparkSession:
    """A local session with the recommended settings, for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without either gets a fresh temporary folder, registered as its
    checkpoint folder; a cluster session without one is an error, because a
    machine-local folder is not visible to executors.
    """
    if id(spark.sparkContext) in _OVERRIDES:
        return _OVERRIDES[id(spark.sparkContext)]
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="outagelens-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def use_work_subfolder(spark: SparkSession, name: str) -> str:
    """Keep this session's intermediate tables in ``<work root>/<name>``.

    Lets one job (a timing run, say) start without state left by earlier
    runs while staying inside the shared folder.
    """
    root = f"{work_root(spark)}/{name}"
    _OVERRIDES[id(spark.sparkContext)] = root
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that Spark reads it from."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def code_version() -> str:
    """A digest of this library's source: stored results built by other code are not reused."""
    import hashlib
    import pathlib

    digest = hashlib.sha1()
    package = pathlib.Path(__file__).parent
    for path in sorted(package.rglob("*.py")):
        digest.update(path.relative_to(package).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder name under the work root for one run's output."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"


# What a task reads of files and of shuffled data. Observations take some 10 bytes each there but over 100 in
# memory, so tasks of Spark's default size would need gigabytes to group them.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": 16 << 20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20}
SHUFFLE_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def limit_tasks(spark: SparkSession, path: str) -> None:
    """Make the session work on the table at ``path`` in small tasks, whatever its size; smaller settings stay.

    Spark can merge the parts of a shuffle but not cut them, so their number has to grow with the table.
    """
    for name, most in TASK_BYTES.items():
        size = re.fullmatch(r"(\d+)([kmgtp]?)b?", spark.conf.get(name).lower())
        if not size or int(size[1]) << 10 * " kmgtp".index(size[2] or " ") > most:
            spark.conf.set(name, f"{most}b")
    parts = table_bytes(spark, path) // TASK_BYTES["spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    if parts > int(spark.conf.get(SHUFFLE_PARTS, None) or shuffle_partitions(spark)):
        spark.conf.set(SHUFFLE_PARTS, str(parts))


def table_bytes(spark: SparkSession, path: str) -> int:
    """The size of the files under ``path``; 0 if there is nothing."""
    if not path_exists(spark, path):
        return 0
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(target).getLength()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
