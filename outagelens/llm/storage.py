"""Tables that cut lineage: written once to the shared work folder, then read back."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from outagelens.config import fresh_path


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    Later steps restart from these files when an executor is lost, and read
    only the columns that they use.
    """
    path = fresh_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Bytes and rows that go to a Python worker at a time. Texts can be long, so Spark's defaults could fill its memory.
BATCH_BYTES = 4 << 20
BATCH_ROWS = 1000


def limit_batches(spark: SparkSession) -> None:
    """Make the session send rows to Python in small batches; smaller settings stay."""
    for key, most in (("maxBytesPerBatch", BATCH_BYTES), ("maxRecordsPerBatch", BATCH_ROWS)):
        name = f"spark.sql.execution.arrow.{key}"
        now = spark.conf.get(name, None)
        now = int(re.sub(r"\D", "", now)) if now and re.fullmatch(r"\d+b?", now, re.I) else 0
        if not 0 < now <= most:
            spark.conf.set(name, str(most))


def tidy(run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``run``, a function for ``mapInPandas``, that gives its memory back to the system when a task ends.

    Python workers live on between tasks and would hold what they once took, beside all that later steps need.
    """

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from run(batches)
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # part of glibc only
        if trim:
            trim(0)

    return task
