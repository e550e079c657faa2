"""Near-duplicate documents by DartMinHash signatures, banded joining and exact comparison.

Documents are compared as weighted sets: the elements are runs of five words,
the weight of a run is how often it occurs, and the similarity of two documents
is their weighted Jaccard similarity. Two documents are linked at 0.8 or more;
a group is everything that links connect.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagelens.llm.bloom import BloomFilter
from outagelens.llm.components import connected_components
from outagelens.llm.storage import limit_batches, stored, tidy
from outagelens.llm.word_hashes import hashed_words, mix, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 18 bands of 5 coordinates find a pair of similarity 0.8 with probability 0.9992.
BANDS = 18
ROWS = 5
#: Most documents whose shingles one task compares with each other at a time.
BLOCK_DOCS = 512
#: Most shingles of them in all, but for single documents that have more. They take about 50 bytes each.
BLOCK_CELLS = 1 << 21

_STEP = np.uint64(0x9E3779B97F4A7C15)


def weight_cells(elements: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each element's weight region into cells of weight one.

    The c-th occurrence of an element in a document is cell (element, c), so
    two documents share exactly as many cells as the overlap of their weights.
    """
    order = np.argsort(elements, kind="stable")  # owners ascend already: equal pairs become neighbours
    e, o = elements[order], owner[order]
    new = np.ones(len(e), bool)
    new[1:] = (e[1:] != e[:-1]) | (o[1:] != o[:-1])
    at = np.arange(len(e))
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(e + _STEP * nth.astype(np.uint64)), o


def dart_signatures(cells: np.ndarray, owner: np.ndarray, owners: int, size: int) -> np.ndarray:
    """``size`` coordinates for each of ``owners`` weighted sets.

    Darts fall on every unit cell as a Poisson process over their rank, drawn
    from hashes of the cell, so equal cells of different documents receive equal
    darts. A document looks only at darts up to a rank that grows with the
    inverse of its weight: a few per coordinate, however long the text. Each dart
    belongs to one coordinate, which keeps the dart of lowest rank. Documents with
    an empty coordinate throw again, twice as far.
    """
    best = np.full(owners * size, -np.inf)  # how far below its document's reach the lowest dart lies
    value = np.zeros(owners * size, np.uint64)
    weight = np.bincount(owner, minlength=owners)
    reach = size * (np.log(size) + 2) / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        seed, slot, limit = cells, owner * size, reach[owner]
        if not todo.all():
            again = np.flatnonzero(todo[owner])
            seed, slot, limit = seed[again], slot[again], limit[again]
        while len(seed):
            seed = mix(seed + _STEP)
            # The upper 40 bits give the distance to the next dart, the lower 24 its coordinate.
            limit = limit + np.log(((seed >> np.uint64(24)).astype(float) + 0.5) * 2.0**-40)
            near = np.flatnonzero(limit >= 0)
            seed, slot, limit = seed.take(near), slot.take(near), limit.take(near)
            at = slot + ((seed & np.uint64(0xFFFFFF)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
            np.maximum.at(best, at, limit)
            first = np.flatnonzero(best.take(at) == limit)
            value[at.take(first)] = seed.take(first)
        todo &= np.isinf(best.reshape(owners, size)).any(axis=1)
        best.reshape(owners, size)[todo] = -np.inf
        reach = reach * 2
    return value.reshape(owners, size)


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per document and band, equal only where all coordinates of the band are."""
    keys = np.repeat(np.arange(bands, dtype=np.uint64)[None, :], len(signatures), axis=0)
    for r in range(rows):
        keys = mix(keys * _STEP + signatures[:, r::rows][:, :bands])
    return keys.view(np.int64)


def _sign(id_col: str, text_col: str, bands: int, rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch[id_col].to_numpy()
            for words in hashed_words(batch[text_col].tolist()):
                n = len(words.data)
                some = np.flatnonzero(words.count)
                if not len(some):
                    continue
                cells, owner = weight_cells(*windows(words, SHINGLE_WORDS))
                keys = band_keys(dart_signatures(cells, owner, n, bands * rows), bands, rows)
                yield pd.DataFrame(
                    {
                        "id": ids[words.first + some],
                        "digest": [hashlib.blake2b(words.data[k], digest_size=16).digest() for k in some],
                        "bands": [keys[k] for k in some],
                    }
                )

    return run


def _shingle(text_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words in hashed_words(batch[text_col].tolist()):
                part = batch.iloc[words.first : words.first + len(words.data)].drop(columns=text_col)
                cells, owner = weight_cells(*windows(words, SHINGLE_WORDS))
                order = np.argsort(owner, kind="stable")
                pieces = np.split((cells[order] >> np.uint64(32)).astype("<u4"), np.cumsum(np.bincount(owner, minlength=len(part)))[:-1])
                yield part.assign(cells=[p.tobytes() for p in pieces], size=[len(p) for p in pieces])

    return run


def similar(sets: list[np.ndarray], least: float) -> np.ndarray:
    """Boolean matrix of the pairs of sets whose Jaccard similarity is ``least`` or more."""
    size = np.array([len(s) for s in sets], float)
    element, owner = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.int32), size.astype(int))
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    del order
    column = np.cumsum(np.r_[True, element[1:] != element[:-1]], dtype=np.int32) - 1
    shared = np.bincount(column)[column] > 1  # the rest meets no other set
    column, owner = column[shared], owner[shared]
    column = np.cumsum(np.r_[True, column[1:] != column[:-1]]) - 1 if len(column) else column
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [lo, lo + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - lo] = 1
        common += part @ part.T
    return common >= least * (size[:, None] + size[None, :] - common) - 1e-6


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric boolean matrix, the first node that its links reach."""
    n = len(linked)
    root = np.arange(n)
    while True:
        new = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1))
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _link_block(least: float):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id", kind="stable")
        root = spanning_links(similar([np.frombuffer(c, "<u4") for c in block["cells"]], least))
        ids = block["id"].to_numpy()
        tied = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[tied], "b": ids[root[tied]]})

    return run


@dataclass(frozen=True)
class Banding:
    bands: int = BANDS
    rows: int = ROWS


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, banding: Banding = Banding()
) -> DataFrame:
    """Group the documents that are copies or near copies of each other.

    Returns ``id_col``, ``group_id`` (smallest id of the group), ``kept`` (true
    for that document alone) for every row of ``docs``. Null, empty and blank
    texts have nothing to compare: each is a group of its own. Texts under five
    words count as one run. Repeated rows are copies, and share an id; further
    columns are ignored. An empty table gives an empty result.

    1. One pass over the texts gives signatures. Equal texts are represented by
       their smallest id from here on.
    2. Representatives that share a band are candidates. Each is tied to the
       smallest member of the bucket, never to all others.
    3. The candidates that ties connect are compared exactly, in blocks of bounded
       size, and only with texts whose length allows the similarity. A block
       returns a spanning forest of its links, not its pairs.
    """
    limit_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(
        source.mapInPandas(tidy(_sign("id", "text", banding.bands, banding.rows)), "id long, digest binary, bands array<long>"),
        "signatures",
    )
    copies = signed.groupBy("digest").agg(F.min("id").alias("first"))
    same = signed.select("id", "digest").join(copies, "digest").select("id", "first")

    keys = signed.join(copies.select(F.col("first").alias("id")), "id", "left_semi").select("id", F.explode("bands").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("z")).where("b < z").select("key", "b")
    ties = keys.join(leaders, "key").select(F.col("id").alias("a"), "b")
    candidates = stored(connected_components(ties), "candidates")

    links = _verified_links(source, candidates, similarity)
    groups = connected_components(links)
    named = (
        same.join(groups, F.col("first") == F.col("node"), "left")
        .groupBy("id")
        .agg(F.min(F.coalesce("component", "first")).alias("group_id"))
    )
    out = docs.select(F.col(id_col).alias("id")).join(named, "id", "left")
    group = F.coalesce("group_id", "id")
    return out.select(F.col("id").alias(id_col), group.alias("group_id"), (group == F.col("id")).alias("kept"))


def _verified_links(source: DataFrame, candidates: DataFrame, similarity: float) -> DataFrame:
    """Links of the required similarity inside each candidate component, as spanning forests."""
    # Most texts have no candidates. The filter keeps them out of the join's shuffle.
    possible, _ = BloomFilter(candidates, "node").split(source, "id")
    texts = possible.join(candidates.withColumnRenamed("node", "id"), "id").dropDuplicates(["id"])
    sets = stored(texts.mapInPandas(tidy(_shingle("text")), "id long, component long, cells binary, size int"), "shingles")
    # Lengths in steps of a tenth of the allowed ratio: similar texts are at most ten steps apart.
    steps = 10
    band = F.floor(F.log(F.col("size").cast("double")) / float(-np.log(similarity) / steps)).cast("int")
    # How many blocks the documents of a group fill, by their number or by their shingles.
    filled = F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("size") / BLOCK_CELLS).alias("filled")
    large = sets.groupBy("component").agg(filled).where("filled > 1").select("component", F.lit(1).alias("large"))
    sets = sets.join(large, "component", "left").withColumn("band", F.when(F.col("large") == 1, band).otherwise(-1))
    counts = sets.where("large = 1").groupBy("component", "band").agg(filled)
    # Small components are one block. Large ones are cut by length, then by hash, into
    # half blocks; all half blocks of matching lengths meet in pairs.
    parts = counts.withColumn("parts", F.ceil(F.col("filled") * 2).cast("int")).drop("filled")
    cut = sets.join(parts, ["component", "band"], "left").withColumn(
        "part", F.when(F.col("large") == 1, F.pmod(F.xxhash64("id"), F.col("parts"))).otherwise(0).cast("int")
    )
    halves = parts.select("component", "band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    x, y = halves.alias("x"), halves.alias("y")
    place = lambda t: F.struct(f"{t}.band", f"{t}.part")
    pairs = x.join(
        y, (F.col("x.component") == F.col("y.component")) & (place("x") <= place("y")) & (F.col("y.band") - F.col("x.band") <= steps + 1)
    ).select("x.component", place("x").alias("p"), place("y").alias("q"))
    meets = pairs.select("component", F.explode(F.array_distinct(F.array("p", "q"))).alias("place"), "p", "q").select(
        "component", "place.band", "place.part", F.struct("p", "q").alias("pair")
    )
    blocks = cut.join(meets, ["component", "band", "part"], "left").select("id", "cells", "component", "pair")
    return blocks.groupBy("component", "pair").applyInPandas(_link_block(similarity), "a long, b long")
