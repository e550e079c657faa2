"""Blocked Bloom filters made of plain columns, to tell early which rows a join can't match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A filter has at most so many blocks of eight 64-bit words (10 MB), so it can always be broadcast.
#: More keys let more misses through to the exact join; results stay the same.
MOST_BLOCKS = 1 << 17
KEYS_PER_BLOCK = 32
_WORDS = 8


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """One bit in each of a block's words, from separate parts of a second hash of the key."""
    h = F.xxhash64(key, F.lit(7))
    part = lambda k: F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")
    return [F.call_function("shiftleft", F.lit(1).cast("long"), part(k)) for k in range(_WORDS)]


class BloomFilter:
    """A filter over the values of one column, built with a grouped OR of bits."""

    def __init__(self, keys: DataFrame, key: str, count: int | None = None):
        count = keys.count() if count is None else count
        self.blocks = max(1, min(MOST_BLOCKS, -(-count // KEYS_PER_BLOCK)))
        marked = keys.select(_block(F.col(key), self.blocks).alias("__block"), *[b.alias(f"__w{k}") for k, b in enumerate(_bits(F.col(key)))])
        words = [F.bit_or(f"__w{k}").alias(f"__w{k}") for k in range(_WORDS)]
        self.table = F.broadcast(marked.groupBy("__block").agg(*words))

    def mark(self, rows: DataFrame, key: str, out: str) -> DataFrame:
        """``rows`` with ``out``: false only where the filter's keys surely lack the row's key."""
        inside = F.lit(True)
        for k, bit in enumerate(_bits(F.col(key))):
            inside = inside & (F.col(f"__w{k}").bitwiseAND(bit) != 0)
        joined = rows.withColumn("__block", _block(F.col(key), self.blocks)).join(self.table, "__block", "left")
        return joined.select(*rows.columns, F.coalesce(inside, F.lit(False)).alias(out))

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """The rows whose key may be among the filter's, and those whose key surely isn't."""
        marked = self.mark(rows, key, "__maybe")
        return marked.where("__maybe").drop("__maybe"), marked.where("not __maybe").drop("__maybe")
