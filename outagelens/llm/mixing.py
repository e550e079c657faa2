"""Mix sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outagelens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Sources take these weights in turn, in the order of their names, null last.
WEIGHTS = (3.0, 1.0, 2.0)
#: The mix has this share of all words.
BUDGET = 1.5
#: No source is repeated more often than this.
MOST_REPEATS = 2.0
#: Documents are drawn in strata of about this many.
STRATUM = 512


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, most: float = MOST_REPEATS
) -> DataFrame:
    """Words that each source gives: its weight's share of the budget, at most ``most`` times its size.

    ``sizes`` has one row per ``source`` with ``source_size``. What a source can't
    give is shared among the others by weight, until none is above its limit. Each
    turn settles at least one source; only sums reach the driver. Returns
    ``source``, ``source_size``, ``n_docs``, ``target``.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    table = stored(sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))), "sources")
    limit = F.col("source_size") * F.lit(float(most))
    total = float(table.agg(F.sum("source_size")).first()[0] or 0) * budget
    share, full = 0.0, F.lit(False)
    while True:
        capped, open_weight = table.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        new = (total - (capped or 0.0)) / open_weight if open_weight else share
        if new <= share:
            break
        share = new
        full = F.col("weight") * F.lit(share) >= limit
    return table.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * F.lit(share))).drop("weight")


def mix_sources(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET,
    most: float = MOST_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document: columns ``size``, ``source_size``, ``target``, ``copies`` are added.

    A source's rate is its target over its size. Each document is taken
    floor(rate) times, and once more with the rate's fraction as probability. The
    draws follow from ids, sizes and ``seed``, so reruns agree. Draws of a
    stratum of similar documents share one random start and are spaced evenly by
    size, which brings the words taken near the target even in small sources. So a
    new document can change the draws of others in its stratum.
    Documents without words keep their row; their copies carry no words. A null
    source is a source of its own; repeated rows are drawn one by one. Columns of
    ``docs`` with the names above are replaced; an empty table gives an empty one.
    """
    names = ("size", "source_size", "target", "copies")
    rows = docs.drop(*[n for n in names if n != source_col]).withColumn("size", size)
    sizes = rows.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size"), F.count("*").alias("__n"))
    targets = source_targets(sizes, weights, budget, most).withColumnRenamed("source", "__source")
    joined = rows.join(targets, F.col(source_col).eqNullSafe(F.col("__source"))).drop("__source")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    salt = F.xxhash64(id_col, F.lit(seed))
    joined = joined.withColumn("__rate", rate).withColumn("__stratum", F.pmod(salt, F.ceil(F.col("__n") / STRATUM)))
    uniform = F.pmod(F.xxhash64(source_col, "__stratum", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    nth = F.row_number().over(Window.partitionBy(source_col, "__stratum").orderBy("size", salt))
    fraction = F.col("__rate") - F.floor("__rate")
    extra = F.floor(nth * fraction + uniform) - F.floor((nth - 1) * fraction + uniform)
    return joined.withColumn("copies", (F.floor("__rate") + extra).cast("int")).drop("__n", "__rate", "__stratum")


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken."""
    return mixed.where("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("__copy")
