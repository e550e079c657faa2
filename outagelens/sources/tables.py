"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outagelens.config import limit_tasks


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, ``<data_dir>/<name>.parquet``."""
    path = table_path(data_dir, name)
    limit_tasks(spark, path)
    return spark.read.parquet(path)


def read_history(spark: SparkSession, path: str, key: tuple[str, ...]) -> DataFrame | None:
    """Earlier raw data at ``path``, or None when there is none to build on.

    A missing or unreadable table, or one without every ``key`` column, means
    no history: the next extract then starts from scratch.
    """
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    limit_tasks(spark, path)
    try:
        df = spark.read.parquet(path)
        columns = df.columns
    except (PySparkException, Py4JJavaError):  # missing, or its files are no Parquet
        return None
    if any(c not in columns for c in key):
        return None
    return df
