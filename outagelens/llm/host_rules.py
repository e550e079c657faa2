"""Quality rules for documents, with a verdict on each host from its documents' failures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outagelens.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
#: Percent of the words that repeated windows may cover.
MOST_REPEATED = 30
#: A host is dropped where its shrunk failure rate is so many times that of all hosts, and at least the second figure.
TIMES_WORSE = 3.0
LEAST_FAILING = 0.2


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once although ``use`` repeats it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of eight words that the text has twice or more."""
    last = F.size(words) - WINDOW_WORDS

    def covered(keys: Column) -> Column:
        placed = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def mark(p: Column) -> Column:
            twin = lambda j, k: F.coalesce(F.get(p, j)["k"] == k, F.lit(False))
            return F.array_sort(
                F.transform(F.filter(F.transform(p, lambda x, j: F.when(twin(j - 1, x["k"]) | twin(j + 1, x["k"]), x["i"])), lambda i: i.isNotNull()), lambda i: i)
            )

        # Each repeated window adds the words that the one before it doesn't reach.
        state = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("at"))
        step = lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW_WORDS), i - s["at"])).alias("n"), i.alias("at"))
        return F.aggregate(_with(placed, mark), state, step, lambda s: s["n"])

    keys = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))
    some = _with(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(covered(k)))
    return F.when(last < 1, 0).otherwise(some)


def text_statistics(text: Column) -> Column:
    """Struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    counts = _with(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("r")))
    repeats = _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return _with(
        counts,
        lambda c: F.struct(
            c["n"].cast("long").alias("n_words"),
            F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            repeats.cast("long").alias("n_dup_lines"),
            c["r"].cast("long").alias("n_repeat_words"),
        ),
    )


def judge_by_host(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    times_worse: float = TIMES_WORSE, least_failing: float = LEAST_FAILING,
) -> DataFrame:
    """Text statistics, rule failures and a verdict for each document.

    A document fails with fewer than 20 words, or where repeated runs of eight words
    cover over 30% of them. Failures are counted per host. A host's rate is shrunk toward
    the rate of all hosts by a beta prior fitted to the hosts' rates, so that a few bad
    documents don't condemn a small host. Documents of hosts whose shrunk rate is ``times_worse`` times
    the rate of all hosts, and ``least_failing`` at least, are dropped as well. Null texts are empty and fail; a null host is a
    host of its own. Returns one row per row of ``docs``: ``id_col``, the statistics,
    ``base_failed``, ``host_rate``, ``kept``.
    """
    read = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), text_statistics(F.col(text_col)).alias("s")).select("id", "host", "s.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = stored(read.withColumn("base_failed", failed), "statistics")
    hosts = rows.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("f"))
    # Method of moments: the spread of rates beyond what counting alone gives sets the prior's weight.
    total, bad, count, squares, sizes = hosts.agg(
        F.sum("n"), F.sum("f"), F.count("*"), F.sum(F.col("f") * F.col("f") / F.col("n")), F.sum(F.col("n").cast("double") * F.col("n"))
    ).first()
    mean = (bad or 0) / total if total else 0.0
    noise = mean * (1 - mean)
    excess = ((squares or 0.0) - (total or 0) * mean * mean) - (count - 1) * noise
    between = excess / max(total - sizes / total, 1) if total else 0.0
    strength = min(max(noise / between - 1, 1.0), 1e6) if between > 0 else 1e6
    rate = (F.col("f") + mean * strength) / (F.col("n") + strength)
    verdicts = hosts.select(F.col("host").alias("__host"), rate.alias("host_rate"))
    joined = rows.join(verdicts, F.col("host").eqNullSafe(F.col("__host")))
    return joined.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_rate",
        (~F.col("base_failed") & (F.col("host_rate") < max(times_worse * mean, least_failing))).alias("kept"),
    )
