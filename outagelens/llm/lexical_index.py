"""Ranked text search over an index of K2-treaps.

An index holds one tree for each block of documents. The tree divides the grid of
terms and documents into quarters again and again and keeps, for every quarter
that isn't empty, the largest impact of a term on a document in it. A quarter with
a single entry is not divided further. A search follows the rows of all terms of a
query down the tree at once: the sum of their largest impacts bounds the score of a
range of documents, and ranges are opened in the order of their bounds until no
open one can hold a better document.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outagelens.config import fresh_path
from outagelens.llm.storage import limit_batches, stored
from outagelens.llm.terms import find_terms, text_bytes

#: A block of the index ends with the batch that brings it to so many terms. A longer document is a block of its own.
BLOCK_TERMS = 2_000_000
#: Blocks in one file of the index, which bounds what a task holds while it reads.
BLOCKS_PER_FILE = 4
#: Different terms of queries that a task holds at a time. More queries are answered in several passes over the index.
QUERY_TERMS = 1_000_000
#: Ranges of documents opened at a time.
OPENED = 64
#: Documents with the best scores of each query are first sought in so many parts.
PARTS = 64

BLOCK_SCHEMA = (
    "docs binary, terms binary, holders binary, height int, best binary, kids binary, rows binary, cols binary"
)


@dataclass
class Grid:
    """A K2-treap: nodes level by level from the root, those of a level in the order of their quarters."""

    height: int
    best: np.ndarray  # largest impact in the node
    kids: np.ndarray  # which of its four quarters aren't empty; 0 for a single entry
    rows: np.ndarray  # row and column of single entries, in the order of their nodes
    cols: np.ndarray

    @classmethod
    def over(cls, row: np.ndarray, col: np.ndarray, impact: np.ndarray) -> Grid:
        """The tree of entries given by row, column and impact; no two share a place."""
        height = int(max(row.max(), col.max())).bit_length()
        place = _spread(row) << np.uint64(1) | _spread(col)
        order = np.argsort(place)
        place, row, col, impact = place[order], row[order], col[order], impact[order]
        best, kids, rows, cols = [], [], [], []
        for level in range(height + 1):
            code = place >> np.uint64(2 * (height - level))
            begin = np.flatnonzero(np.append(True, code[1:] != code[:-1])) if len(code) else np.zeros(0, np.int64)
            if level:  # tell the nodes above which quarters they have
                quarter = np.uint8(1) << (code[begin] & np.uint64(3)).astype(np.uint8)
                above = code[begin] >> np.uint64(2)
                heads = np.flatnonzero(np.append(True, above[1:] != above[:-1])) if len(above) else begin
                kids[-1][kids[-1] == 255] = np.bitwise_or.reduceat(quarter, heads) if len(heads) else quarter
            if not len(code):
                break
            size = np.diff(np.append(begin, len(code)))
            best.append(np.maximum.reduceat(impact, begin))
            kids.append(np.where(size > 1, 255, 0).astype(np.uint8))
            rows.append(row[begin[size == 1]])
            cols.append(col[begin[size == 1]])
            rest = np.repeat(size > 1, size)
            place, row, col, impact = place[rest], row[rest], col[rest], impact[rest]
        return cls(height, *(np.concatenate(x) for x in (best, kids, rows, cols)))


def _spread(x: np.ndarray) -> np.ndarray:
    """The low 32 bits of each number with a zero bit before each."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


_BITS = np.array([k.bit_count() for k in range(256)], np.int64)


class Searcher:
    """A grid ready for searches; ``docs`` are the ids of its columns in ascending order."""

    def __init__(self, grid: Grid, docs: np.ndarray):
        self.height, self.docs = grid.height, docs
        # A node more stands for "nothing here".
        self.best = np.append(grid.best, np.int32(0))
        self.kids = np.append(grid.kids, np.uint8(0))
        self.first = (1 + np.cumsum(_BITS[self.kids]) - _BITS[self.kids]).astype(np.int32)
        single = np.flatnonzero(grid.kids == 0)
        self.row, self.col = np.full((2, len(self.kids)), -1, np.int32)
        self.row[single], self.col[single] = grid.rows, grid.cols

    def search(self, rows: np.ndarray, weights: np.ndarray, found: Best) -> None:
        """Offer ``found`` every document that may be among the best for the weighted rows."""
        nothing = len(self.best) - 1
        root = np.zeros(len(rows), np.int64)
        if not self.kids[0]:
            root[self.row[0] != rows] = nothing
        queue = [(-int(weights @ self.best[root]), 0, 0, root)]
        while queue and self._open(queue[0], found):
            taken = [heapq.heappop(queue) for _ in range(min(OPENED, len(queue)))]
            taken = [x for x in taken if self._open(x, found)]
            low, level = (np.array([x[k] for x in taken], np.int64) for k in (1, 2))
            nodes = np.stack([x[3] for x in taken])
            ended = ~self.kids[nodes].any(axis=1)
            if ended.any():
                self._score(nodes[ended], weights, found)
            low, level, nodes = low[~ended], level[~ended], nodes[~ended]
            if not len(low):
                continue
            shift = (self.height - 1 - level)[:, None]
            lower_half = rows >> shift & 1
            kids, first, col = self.kids[nodes], self.first[nodes], self.col[nodes] >> shift & 1
            for half in (0, 1):
                quarter = lower_half * 2 + half
                below = np.where(kids >> quarter & 1, first + _BITS[kids & (1 << quarter) - 1], nothing)
                below = np.where((kids == 0) & (col == half), nodes, below)
                below[(self.kids[below] == 0) & (self.row[below] != rows)] = nothing
                bound = self.best[below] @ weights
                start = low + (half << shift[:, 0])
                for k in np.flatnonzero(bound > 0).tolist():
                    entry = (-int(bound[k]), int(start[k]), int(level[k]) + 1, below[k])
                    if self._open(entry, found):
                        heapq.heappush(queue, entry)

    def _open(self, entry: tuple, found: Best) -> bool:
        """Whether a range may hold one of the best documents; of equal scores the smaller id wins."""
        return found.admits(-entry[0], self.docs[entry[1]])

    def _score(self, nodes: np.ndarray, weights: np.ndarray, found: Best) -> None:
        """Scores of documents in ranges where each term has one entry at most."""
        which, term = np.nonzero(nodes < len(self.best) - 1)
        node = nodes[which, term]
        cols, at = np.unique(self.col[node], return_inverse=True)
        scores = np.zeros(len(cols), np.int64)
        np.add.at(scores, at, weights[term] * self.best[node])
        found.add(scores, self.docs[cols])


class Best:
    """The ``k`` documents with the highest scores so far, equal ones by ascending id."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.docs = np.zeros((2, 0), np.int64)

    def admits(self, score: int, doc: int) -> bool:
        full = len(self.scores) == self.k
        return score > 0 and not (full and (score < self.scores[-1] or score == self.scores[-1] and doc > self.docs[-1]))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.append(self.scores, scores[scores > 0]), np.append(self.docs, docs[scores > 0])
        order = np.lexsort((docs, -scores))[: self.k]
        self.scores, self.docs = scores[order], docs[order]


@dataclass(frozen=True)
class LexicalIndex:
    """Blocks of documents, the number of documents with terms, and of all their terms."""

    blocks: DataFrame
    documents: int
    terms: int


def _numbers(scalar: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(scalar.as_buffer(), kind)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LexicalIndex:
    """Index every term of every text, and store the index in the session's work folder.

    Ids must be whole numbers. Rows without an id, and null or empty texts, aren't found
    by any search and count nowhere. Rows that share an id are documents of their own.
    A term that occurs ``tf`` times in a document of ``n`` terms has the impact
    ``10^9 tf div (1000 tf + 12 m)``, where ``m`` grows from 75 with the document's length
    and is 100 at the average length.
    """
    limit_batches(docs.sparkSession)
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = find_terms(*text_bytes(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array([len(np.unique(terms.text))]), pa.array([len(terms.text)])], ["documents", "terms"])

    sums = docs.select(text_col).mapInArrow(count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    documents, total = (int(x or 0) for x in sums)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = n = 0
        for batch in batches:
            terms = find_terms(*text_bytes(batch.column(1)))
            held.append((batch.column(0).to_numpy(), terms.hash, terms.text + n))
            size, n = size + len(terms.hash), n + batch.num_rows
            if size >= BLOCK_TERMS:
                yield from _block(held, documents, total)
                held, size, n = [], 0, 0
        yield from _block(held, documents, total)

    path = fresh_path(docs.sparkSession, "lexical-index")
    blocks = docs.mapInArrow(build, BLOCK_SCHEMA)
    blocks.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).option("compression", "zstd").parquet(path)
    return LexicalIndex(docs.sparkSession.read.schema(BLOCK_SCHEMA).parquet(path), documents, total)


def _block(held: list[tuple], documents: int, total: int) -> Iterator[pa.RecordBatch]:
    """One row of the index; none for texts without terms."""
    if not sum(len(h) for _, h, _ in held):
        return
    ids, hashes, text = (np.concatenate(x) for x in zip(*held, strict=True))
    by_id = np.argsort(ids, kind="stable")
    column = np.empty(len(ids), np.int64)
    column[by_id] = np.arange(len(ids))
    vocabulary, row = np.unique(hashes, return_inverse=True)
    length = np.bincount(column[text], minlength=len(ids))
    place, times = np.unique(row * len(ids) + column[text], return_counts=True)
    row, column = np.divmod(place, len(ids))
    norm = 100 - 25 + 25 * length * documents // total
    impact = 1_000_000_000 * times // (1000 * times + 12 * norm[column])
    grid = Grid.over(row, column, impact.astype(np.int32))
    values = [ids[by_id].astype(np.int64), vocabulary, np.bincount(row).astype(np.int32), grid.height]
    values += [grid.best, grid.kids, grid.rows.astype(np.int32), grid.cols.astype(np.int32)]
    values = [pa.array([v], pa.int32()) if isinstance(v, int) else pa.array([v.tobytes()], pa.binary()) for v in values]
    yield pa.RecordBatch.from_arrays(values, BLOCK_SCHEMA.replace(" binary", "").replace(" int", "").split(", "))


@dataclass
class _Queries:
    """Queries with the weights of their terms."""

    ids: pa.Array
    begins: np.ndarray  # where each query's terms begin, and the end
    terms: np.ndarray
    weights: np.ndarray


def _weighted(index: LexicalIndex, wanted: DataFrame) -> _Queries:
    """Collect the terms of some queries, and count the documents that hold each of them."""
    rows = wanted.toArrow().combine_chunks()
    query = rows["query"].combine_chunks()
    code = query.dictionary_encode(null_encoding="encode").indices.to_numpy()
    order = np.argsort(code, kind="stable")
    terms, times = rows["term"].to_numpy()[order].view(np.uint64), rows["times"].to_numpy()[order]
    vocabulary = np.unique(terms)

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for there, docs in zip(batch.column(0), batch.column(1), strict=True):
                there = _numbers(there, np.uint64)
                at = np.minimum(np.searchsorted(there, vocabulary), len(there) - 1)
                total += np.where(there[at] == vocabulary, _numbers(docs, np.int32)[at], 0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "documents"])

    counted = index.blocks.select("terms", "holders").mapInArrow(holders, "term long, documents long")
    frequency = np.zeros(len(vocabulary), np.int64)
    for r in counted.groupBy("term").agg(F.sum("documents").alias("documents")).collect():  # one row per query term at most
        frequency[r.term] = r.documents
    weight = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * f + 1))) for f in frequency.tolist()], np.int64)
    begins = np.flatnonzero(np.diff(code[order], prepend=-1))
    return _Queries(query.take(pa.array(order[begins])), np.append(begins, len(terms)), terms, weight[np.searchsorted(vocabulary, terms)] * times)


def search(index: LexicalIndex, queries: DataFrame, k: int = 20, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each query: its id, ``rank``, ``doc_id`` and ``score``.

    A document's score sums, over the query's terms with their repeats, the term's impact
    times its weight ``floor(1000 ln((2 N + 2) / (2 df + 1)))``. Documents with a score
    of 0 are left out; equal scores rank by ascending id. Rows of ``queries`` that share an
    id are one query, also those without an id. Queries without terms have no rows.
    """
    limit_batches(queries.sparkSession)
    kind = queries.schema[id_col].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = find_terms(*text_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(terms.text)), pa.array(terms.hash.view(np.int64))], ["query", "term"])

    wanted = queries.select(id_col, text_col).mapInArrow(split, f"query {kind}, term long")
    wanted = stored(wanted.groupBy("query", "term").agg(F.count("*").alias("times")), "query-terms")
    passes = -(-wanted.count() // QUERY_TERMS)
    hits = None
    for k_pass in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == k_pass)
        found = _search_blocks(index, _weighted(index, part), k, kind)
        hits = found if hits is None else hits.union(found)
    if hits is None:
        hits = queries.sparkSession.createDataFrame([], f"query {kind}, doc_id long, score long")
    near = _top(hits, k, "query", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    return _top(near.drop("rank"), k, "query").select(F.col("query").alias(id_col), "rank", "doc_id", "score")


def _top(hits: DataFrame, k: int, *keys) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_blocks(index: LexicalIndex, queries: _Queries, k: int, kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in range(len(queries.ids))]  # carried from block to block, so later ones end sooner
        for batch in batches:
            for block in range(batch.num_rows):
                docs, terms, height, *grid = (batch.column(c)[block] for c in (0, 1, 3, 4, 5, 6, 7))
                grid = Grid(height.as_py(), *(_numbers(x, t) for x, t in zip(grid, (np.int32, np.uint8, np.int32, np.int32), strict=True)))
                searcher, there = Searcher(grid, _numbers(docs, np.int64)), _numbers(terms, np.uint64)
                row = np.minimum(np.searchsorted(there, queries.terms), len(there) - 1)
                held = there[row] == queries.terms
                for q, found in enumerate(best):
                    own = np.arange(queries.begins[q], queries.begins[q + 1])
                    own = own[held[own] & (queries.weights[own] > 0)]
                    if len(own):
                        searcher.search(row[own], queries.weights[own], found)
        size = [len(b.docs) for b in best]
        ids = queries.ids.take(pa.array(np.repeat(np.arange(len(best)), size)))
        values = [np.concatenate([*x, np.zeros(0, np.int64)]) for x in ([b.docs for b in best], [b.scores for b in best])]
        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, values)], ["query", "doc_id", "score"])

    return index.blocks.mapInArrow(run, f"query {kind}, doc_id long, score long")
