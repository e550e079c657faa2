"""Text quality by histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from outagelens.llm.storage import limit_batches, tidy
from outagelens.llm.word_hashes import Words, hashed_words

#: Labelled documents that the trees are fitted on, chosen by a hash of their id.
FIT_DOCS = 20_000
BINS = 64
_KINDS = {
    "letters": bytes([*range(65, 91), *range(97, 123), *range(128, 256)]),
    "capitals": bytes(range(65, 91)),
    "digits": b"0123456789",
    "stops": b".,;:",
    "marks": b"!?",
    "symbols": b"#*$%&|<>@^~_=+\\/{}[]",
    "breaks": b"\n",
}
_KIND = np.zeros((len(_KINDS), 256), np.int32)
for _row, _bytes in enumerate(_KINDS.values()):
    _KIND[_row, list(_bytes)] = 1
STATISTICS = ("log_words", "word_length", *(f"{k}_share" for k in _KINDS), "distinct_words", "top_word", "same_as_next", "odd_words", "line_words")


def statistics(words: Words) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of the block; all zero for a text without words."""
    n = len(words.data)
    counts = np.stack([_KIND @ np.bincount(np.frombuffer(d, np.uint8), minlength=256) if d else np.zeros(len(_KINDS)) for d in words.data])
    size = np.maximum([len(d) for d in words.data], 1)
    total = np.maximum(words.count, 1)
    order = np.argsort(words.hash, kind="stable")
    h, t = words.hash[order], words.text[order]
    new = np.flatnonzero(np.r_[True, (h[1:] != h[:-1]) | (t[1:] != t[:-1])]) if len(h) else np.zeros(0, int)
    top = np.zeros(n)
    np.maximum.at(top, t[new], np.diff(np.r_[new, len(h)]))
    same = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    long = (words.end - words.start) > 18
    return np.column_stack(
        [
            np.log1p(words.count),
            np.bincount(words.text, words.end - words.start, minlength=n) / total,
            counts / size[:, None],
            np.bincount(t[new], minlength=n) / total,
            top / total,
            np.bincount(words.text[1:][same], minlength=n) / total,
            np.bincount(words.text[long], minlength=n) / total,
            words.count / (counts[:, -1] + 1),
        ]
    ) * (words.count > 0)[:, None]


@dataclass(frozen=True)
class Trees:
    """Boosted trees of equal depth, flattened: node k has the children 2k+1 and 2k+2."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1, for all rows at once."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, shrink: float = 1.0) -> Trees:
    """Fit by gradients of the log loss, summed in histograms of ``BINS`` quantile bins per statistic."""
    if not len(y) or y.min() == y.max():
        p = (y.sum() + 1) / (len(y) + 2)
        return Trees(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)), float(np.log(p / (1 - p))))
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(edges[:, j], x[:, j]) for j in range(x.shape[1])], axis=1)
    base = float(np.log(y.mean() / (1 - y.mean())))
    total, inner, width = np.full(len(y), base), 2**depth - 1, x.shape[1]
    out = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    for k in range(trees):
        p = 1 / (1 + np.exp(-total))
        g, h = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            cell = (((node - first) * width)[:, None] + np.arange(width)) * BINS + bins
            gs, hs = (np.bincount(cell.ravel(), np.repeat(v, width), minlength=n * width * BINS).reshape(n, width, BINS).cumsum(axis=2) for v in (g, h))
            ga, ha = gs[:, :, -1:], hs[:, :, -1:]
            gain = gs**2 / (hs + shrink) + (ga - gs) ** 2 / (ha - hs + shrink) - ga**2 / (ha + shrink)
            gain[(hs < 1) | (ha - hs < 1)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(n, -1).argmax(axis=1)
            split = gain.reshape(n, -1)[np.arange(n), best] > 1e-9
            feature, cut = best // BINS, best % BINS
            out.feature[k, first : first + n] = np.where(split, feature, 0)
            out.threshold[k, first : first + n] = np.where(split, edges[np.minimum(cut, BINS - 2), feature], np.inf)
            at = node - first
            node = 2 * node + 1 + (split[at] & (bins[np.arange(len(y)), feature[at]] > cut[at]))
        leaf = node - inner
        out.leaf[k] = rate * np.bincount(leaf, g, minlength=inner + 1) / (np.bincount(leaf, h, minlength=inner + 1) + shrink)
        total += out.leaf[k][leaf]
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, rows: int, id_col: str = "doc_id") -> DataFrame:
    """Up to ``rows`` documents with a label, chosen by a hash of their id: columns ``text``, ``y``."""
    limit_batches(docs.sparkSession)
    chosen = (
        labels.select(F.col(id_col).alias("__id"), label.cast("double").alias("y"))
        .where("y is not null")
        .dropDuplicates(["__id"])
        .orderBy(F.xxhash64("__id"), "__id")
        .limit(rows)
    )
    # At most ``rows`` pairs of numbers.
    return docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id"))


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for words in hashed_words(batch["text"].tolist()):
            part = batch.iloc[words.first : words.first + len(words.data)]
            yield pd.DataFrame({"id": part["id"].to_numpy(), "y": part["y"].to_numpy(), "x": list(statistics(words))})


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = FIT_DOCS) -> Trees:
    """Fit trees on up to ``rows`` labelled documents; without labels, every score is one half."""
    sample = labelled_sample(docs, labels, F.col(label_col), rows, id_col).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), "y")
    found = sample.mapInPandas(tidy(_measure), "id long, y double, x array<double>").toPandas().sort_values("id", kind="stable")
    x = np.stack(found["x"].tolist()) if len(found) else np.zeros((0, len(STATISTICS)))
    return fit_trees(x, found["y"].to_numpy(float))


def quality_score(trees: Trees, text: Column) -> Column:
    """Probability from 0 to 1 that a text is good; null and blank texts are scored as texts without words."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [trees.score(statistics(words)) for words in hashed_words(texts.tolist())]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)
