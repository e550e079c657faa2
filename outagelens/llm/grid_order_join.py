"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one label are sorted by the cells of a grid, whose sides are the
largest distance of a link, along the directions in which vectors differ most.
The order is cut into blocks. Blocks that lie too far apart can't hold a link and
never meet; the others are halved again and again in the task that joins them,
leaving out distant halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outagelens.config import shuffle_partitions
from outagelens.llm.components import connected_components
from outagelens.llm.storage import limit_batches, stored

COSINE = 0.93
#: Vectors of one block.
BLOCK_ROWS = 512
#: Vectors that the grid's directions are fitted on. They steer the speed, not the result.
FIT_ROWS = 4096
DIRECTIONS = 4
_LEAF = 64


def _usable(vector: Column) -> Column:
    """Not null or empty, all components finite, and not all zero."""
    v = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _unit(vectors: list) -> np.ndarray:
    m = np.stack([np.asarray(v, float) for v in vectors])
    m = m / np.abs(m).max(axis=1, keepdims=True)
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def fit_directions(vectors: DataFrame, rows: int = FIT_ROWS, count: int = DIRECTIONS) -> dict[int, np.ndarray]:
    """Leading principal directions of a bounded sample, for each length of vector."""
    sample = vectors.select("v").orderBy(F.xxhash64("v")).limit(rows).toPandas()["v"]
    found = {}
    for size in {len(v) for v in sample}:
        m = _unit([v for v in sample if len(v) == size])
        m = m - m.mean(axis=0)
        found[size] = np.linalg.eigh(m.T @ m)[1][:, ::-1][:, :count]
    return found


def _coordinates(unit: np.ndarray, directions: dict[int, np.ndarray]) -> np.ndarray:
    """Position along the directions, and what is left over: distances here never exceed the true ones."""
    axes = directions.get(unit.shape[1], np.zeros((unit.shape[1], 1)))
    along = unit @ axes
    rest = np.sqrt(np.maximum(1 - (along * along).sum(axis=1), 0))
    return np.column_stack([along, np.zeros((len(unit), max(0, DIRECTIONS - along.shape[1]))), rest])


def _cells(directions, side: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                at = _coordinates(_unit(part["v"].tolist()), directions)
                cell = np.floor(at / side).astype(int)
                yield part.assign(size=size, cell=list(cell))

    return run


def _blocks(directions, rows: int):
    def emit(part: pd.DataFrame) -> pd.DataFrame:
        unit = _unit(part["v"].tolist())
        at = _coordinates(unit, directions)
        first = part.iloc[0]
        return pd.DataFrame(
            {
                "label": [first["label"]],
                "size": [first["size"]],
                "block": [first["id"]],
                "low": [at.min(axis=0)],
                "high": [at.max(axis=0)],
                "ids": [part["id"].to_numpy()],
                "copies": [part["n"].to_numpy()],
                "unit": [unit.tobytes()],
            }
        )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: pd.DataFrame | None = None
        for batch in batches:
            batch = batch if waiting is None else pd.concat([waiting, batch])
            kind = batch[["label", "size"]].to_numpy()
            cuts = [0, *(np.flatnonzero((kind[1:] != kind[:-1]).any(axis=1)) + 1), len(batch)]
            waiting = None
            for a, b in zip(cuts, cuts[1:], strict=False):
                for lo in range(a, b, rows):
                    part = batch.iloc[lo : min(lo + rows, b)]
                    if b == len(batch) and len(part) < rows:
                        waiting = part
                    else:
                        yield emit(part)
        if waiting is not None and len(waiting):
            yield emit(waiting)

    return run


def _interval_links(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked vectors, found by joining halves of both intervals that can be near enough."""
    stack = [(0, len(a), 0, len(b))]
    reach = 2 - 2 * cosine + 1e-9
    while stack:
        a0, a1, b0, b1 = stack.pop()
        x, y = at_a[a0:a1], at_b[b0:b1]
        apart = np.maximum(0, np.maximum(y.min(axis=0) - x.max(axis=0), x.min(axis=0) - y.max(axis=0)))
        if (apart * apart).sum() > reach:
            continue
        if a1 - a0 <= _LEAF and b1 - b0 <= _LEAF:
            i, j = np.nonzero(a[a0:a1] @ b[b0:b1].T >= cosine)
            yield i + a0, j + b0
        elif a1 - a0 >= b1 - b0:
            half = (a0 + a1) // 2
            stack += [(a0, half, b0, b1), (half, a1, b0, b1)]
        else:
            half = (b0 + b1) // 2
            stack += [(a0, a1, b0, half), (a0, a1, half, b1)]


def _join_blocks(directions, cosine: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                same = r.a_block == r.b_block
                a, b = (np.frombuffer(u, float).reshape(-1, int(r.size)) for u in (r.a_unit, r.b_unit))
                found = list(_interval_links(a, b, _coordinates(a, directions), _coordinates(b, directions), cosine))
                i, j = (np.concatenate([f[k] for f in found] or [np.zeros(0, int)]) for k in (0, 1))
                if same:
                    i, j = i[i != j], j[i != j]
                if not len(i):
                    continue
                ids = np.concatenate([r.a_ids, r.b_ids])
                other = j if same else j + len(a)
                links = np.bincount(i, np.asarray(r.b_copies)[j], minlength=len(ids))
                if not same:
                    links += np.bincount(other, np.asarray(r.a_copies)[i], minlength=len(ids))
                root = np.arange(len(ids))
                while True:  # the smallest position that links reach
                    new = root.copy()
                    np.minimum.at(new, i, root[other])
                    np.minimum.at(new, other, root[i])
                    new = new[new]
                    if (new == root).all():
                        break
                    root = new
                k = np.flatnonzero(links)
                yield pd.DataFrame({"id": ids[k], "root": ids[root[k]], "links": links[k].astype(np.int64)})

    return run


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = COSINE
) -> DataFrame:
    """Links of every vector to others of its label with a cosine of ``cosine`` or more.

    Returns for each row ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id that links reach, itself included) and ``kept``
    (whether that is its own). Vectors that are null, empty, zero or hold a null or
    a value that isn't finite link with nothing, nor do vectors without a label or of
    different lengths. Equal vectors are compared once and counted as often as they
    occur. Blocks return counts and a spanning forest, never their pairs.
    """
    limit_batches(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    usable = rows.where(F.col("label").isNotNull() & _usable(F.col("v")))
    marked = usable.select("*", F.xxhash64("v").alias("h1"), F.xxhash64(F.lit(1), "v").alias("h2"))
    distinct = stored(
        marked.groupBy("label", "h1", "h2").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.any_value("v").alias("v")), "vectors"
    )
    directions = fit_directions(distinct)
    side = float(np.sqrt(2 - 2 * cosine))
    label = f"label {dict(distinct.dtypes)['label']}"
    celled = distinct.select("label", "id", "n", "v").mapInPandas(
        _cells(directions, side), f"{label}, id long, n long, v {dict(distinct.dtypes)['v']}, size int, cell array<int>"
    )
    order = ["label", "size", "cell", "id"]
    blocks = stored(
        celled.repartitionByRange(shuffle_partitions(rows.sparkSession), *order)
        .sortWithinPartitions(*order)
        .mapInPandas(
            _blocks(directions, BLOCK_ROWS),
            f"{label}, size int, block long, low array<double>, high array<double>, ids array<long>, copies array<long>, unit binary",
        ),
        "blocks",
    )
    boxes = blocks.select("label", "size", "block", "low", "high")
    a, b = boxes.alias("a"), boxes.alias("b")
    apart = F.zip_with(
        F.zip_with("a.low", "b.high", lambda x, y: x - y), F.zip_with("b.low", "a.high", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0))
    )
    near = F.aggregate(apart, F.lit(0.0), lambda s, x: s + x * x) <= side * side + 1e-9
    pairs = a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.size") == F.col("b.size")) & (F.col("a.block") <= F.col("b.block")) & near)
    pairs = pairs.select("a.size", F.col("a.block").alias("a_block"), F.col("b.block").alias("b_block"))
    load = lambda t: blocks.select(F.col("block").alias(f"{t}_block"), *[F.col(c).alias(f"{t}_{c}") for c in ("ids", "copies", "unit")])
    met = pairs.join(load("a"), "a_block").join(load("b"), "b_block")
    found = stored(met.mapInPandas(_join_blocks(directions, cosine), "id long, root long, links long"), "links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "root")
    named = (
        distinct.select("label", "h1", "h2", "id", "n")
        .join(counts, "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select("label", "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = marked.join(named, ["label", "h1", "h2"]).select("id", "n_links", "component_id")
    out = rows.select("id").join(linked, "id", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
