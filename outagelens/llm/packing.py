"""Pack tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagelens.llm.storage import limit_batches, stored, tidy
from outagelens.llm.tokens import WordEncoder
from outagelens.operators.sequencing import row_numbers

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2

_PLAN = ("length", "first_rank", "last_rank", "copies", "sequence", "place")


def _pieces(definition, id_col: str, capacity: int, end_id: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = WordEncoder(definition.value)  # goes with the task: workers live on
        for batch in batches:
            rows = []
            for doc, ids in zip(batch[id_col], encode(batch["text"].tolist()), strict=True):
                ids = np.append(ids, end_id).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                raw = memoryview(ids.tobytes())
                rows += [
                    (doc, k, a, b - a, zlib.crc32(raw[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
                ]
            yield pd.DataFrame(rows, columns=[id_col, "piece", "start", "length", "ids_crc32"])

    return run


def token_pieces(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT
) -> DataFrame:
    """Each document's tokens and an end token, cut only where they exceed ``capacity``.

    ``tokenizer`` is the definition (JSON) of a byte-level tokenizer. A long
    document's first piece is the shorter one. Columns: ``id_col``, ``piece`` (from 0), ``start``
    (tokens before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers). A null or empty text is the end token alone. Repeated rows give
    repeated pieces; other columns are left out.
    """
    limit_batches(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)  # one file of a few MB
    texts = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias("text"))
    schema = f"`{id_col}` long, piece int, start long, length long, ids_crc32 long"
    return texts.mapInPandas(tidy(_pieces(definition, id_col, capacity, end_id)), schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, from the number of pieces of each length alone.

    Pieces over a third of the capacity are large. Each in turn, longest first, takes the
    longest large partner that still fits, and no more than one. Smaller pieces then fill the
    tightest gap that holds them, longest first, opening a sequence only if none does.
    Sequences that are filled alike are handled as one group, so the work depends on the number
    of lengths, not of pieces. Rows: length, first and last rank among the pieces of that length,
    pieces of it per sequence, number of the first sequence, offset of the first piece there.
    """
    left = {k: n for k, n in counts.items() if n}
    groups: list[tuple[int, int, int]] = []  # gap, sequences, first sequence; sorted by gap
    ranks = dict.fromkeys(left, 0)
    plan, sequences = [], 0

    def place(length: int, bins: int, copies: int, first: int, offset: int) -> None:
        plan.append((length, ranks[length], ranks[length] + bins * copies - 1, copies, first, offset))
        ranks[length] += bins * copies
        left[length] -= bins * copies

    large = sorted(k for k in left if 3 * k > capacity)
    while large:
        one = large[-1]
        fits = [k for k in large[: np.searchsorted(large, capacity - one, side="right")] if k != one or left[one] > 1]
        if fits:
            two = fits[-1]
            bins = left[one] // 2 if one == two else min(left[one], left[two])
            place(one, bins, 1, sequences, 0)
            place(two, bins, 1, sequences, one)
            insort(groups, (capacity - one - two, bins, sequences))
        else:
            bins = left[one]
            place(one, bins, 1, sequences, 0)
            insort(groups, (capacity - one, bins, sequences))
        sequences += bins
        large = [k for k in large if left[k]]
    for length in sorted((k for k in left if left[k]), reverse=True):
        while left[length]:
            at = bisect_left(groups, (length,))
            if at == len(groups):
                per = capacity // length
                bins = max(1, left[length] // per)
                groups.append((capacity, bins, sequences))
                sequences += bins
            gap, bins, first = groups.pop(at)
            copies = gap // length
            full = min(bins, left[length] // copies)
            if not full:
                copies, full = left[length], 1
            place(length, full, copies, first, capacity - gap)
            insort(groups, (gap - copies * length, full, first))
            if bins > full:
                insort(groups, (gap, bins - full, first + full))
    return plan


def pack_pieces(pieces: DataFrame, id_col: str = "doc_id", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a sequence and a place in it: ``sequence_id`` and ``offset`` are added.

    ``pieces`` has ``id_col``, ``piece`` and ``length``, which is 1 to ``capacity``; other columns
    pass. Only the number of pieces of each length, at most ``capacity`` numbers, goes to
    the driver. The plan made there says which ranks of a length share a sequence; the pieces are
    ranked and placed where they are. Repeated pieces are placed one by one.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {int(r[0]): r[1] for r in pieces.groupBy("length").count().collect()}
    planned = np.array(plan_sequences(counts, capacity), np.int64).reshape(-1, 6)
    # A few rows per length at most, whatever the number of pieces. As an Arrow table they need no Python workers.
    plan = F.broadcast(spark.createDataFrame(pa.table(dict(zip(_PLAN, planned.T, strict=True)))))
    ranked = row_numbers(pieces, order_by=[id_col, "piece"], partition_by=["length"], out="__rank").withColumn("__rank", F.col("__rank") - 1)
    inside = F.col("__rank") - F.col("first_rank")
    return (
        ranked.join(plan.withColumnRenamed("length", "__length"), (F.col("length") == F.col("__length")) & F.col("__rank").between(F.col("first_rank"), F.col("last_rank")))
        .withColumn("sequence_id", F.col("sequence") + F.floor(inside / F.col("copies")))
        .withColumn("offset", F.col("place") + (inside % F.col("copies")) * F.col("length"))
        .select(*pieces.columns, F.col("sequence_id").cast("long"), F.col("offset").cast("long"))
    )
