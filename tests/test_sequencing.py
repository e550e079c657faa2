"""Dense numbering, running totals and range expansion against brute force."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from outagelens.operators.sequencing import expand_ranges, row_numbers, running_total


def test_row_numbers_equal_a_global_window(spark):
    rng = random.Random(7)
    # Made-up rows: one hot group holding most of them, a null group, ties in the second key.
    data = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, x long, id long")
    ours = row_numbers(df, [F.col("x"), F.col("id").desc()], partition_by=["g"], out="rn", slices=5)
    truth = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(F.col("x"), F.col("id").desc())))
    assert sorted(ours.select("id", "rn").collect()) == sorted(truth.select("id", "rn").collect())


def test_row_numbers_without_groups(spark):
    df = spark.range(0, 2500).withColumn("k", (F.col("id") * 7919) % 2500)
    ours = row_numbers(df, ["k"], out="rn", slices=7).where(F.col("rn") != F.col("k") + 1)
    assert ours.count() == 0


def test_running_total_matches_window(spark):
    rng = random.Random(3)
    data = [(rng.choice(["r1", "r2", "r3"]), i, rng.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(data, "run string, off long, n long")
    ours = running_total(df, "n", ["off"], ["run"], out="before", inclusive=False, slices=6)
    w = Window.partitionBy("run").orderBy("off").rowsBetween(Window.unboundedPreceding, -1)
    truth = df.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)))
    assert sorted(ours.select("run", "off", "before").collect()) == sorted(truth.select("run", "off", "before").collect())


def test_expand_ranges_splits_large_counts(spark):
    df = spark.createDataFrame([("a", 10, 3), ("b", 100, 25), ("c", 5, 0)], "k string, first long, n long")
    out = expand_ranges(df, "first", "n", "v", chunk=4)
    got = sorted((r["k"], r["v"]) for r in out.collect())
    assert got == sorted([("a", v) for v in range(10, 13)] + [("b", v) for v in range(100, 125)])
