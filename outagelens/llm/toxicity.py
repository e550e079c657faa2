"""Toxicity by logistic regression over hashed word n-grams and skip-grams, fitted by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from outagelens.llm.boosted_trees import labelled_sample
from outagelens.llm.word_hashes import Words, hashed_words, mix

#: Labelled documents that the weights are fitted on, chosen by a hash of their id.
FIT_DOCS = 12_000
#: Hashed features.
BUCKETS = 1 << 20
PASSES = 4
#: Words that agree in so many leading bytes share a feature, so that rare inflected forms count too.
STEM_BYTES = 7
#: Toxic documents are few; each counts as so many others.
TOXIC_WEIGHT = 2.0


def gram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words, their stems, word pairs, and pairs with one word between; and the text of each."""
    h, t = words.hash, words.text
    step = np.uint64(0x9E3779B97F4A7C15)
    grams, owner = [h, mix(words.stem + step)], [t, t]
    for gap in (1, 2):
        same = t[gap:] == t[:-gap]
        grams.append(mix(h[:-gap][same] * step + h[gap:][same] + np.uint64(gap)))
        owner.append(t[gap:][same])
    return (np.concatenate(grams) % np.uint64(BUCKETS)).astype(np.int32), np.concatenate(owner)


@dataclass(frozen=True)
class SparseWeights:
    """The buckets whose weight isn't zero, and the intercept."""

    bucket: np.ndarray
    weight: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        full = np.zeros(BUCKETS, np.float32)
        full[self.bucket] = self.weight
        return full


def fit_ftrl(
    docs: list[np.ndarray], y: np.ndarray, passes: int = PASSES, alpha: float = 3.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.1
) -> SparseWeights:
    """One update per document and pass. Each bucket has its own learning rate, which falls with its past gradients;
    the L1 term holds buckets at zero until their gradients agree."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    p = (y.sum() + 1) / (len(y) + 2)
    bias, bias_n = float(np.log(p / (1 - p))), 1.0

    def weights(k: np.ndarray) -> np.ndarray:
        zk = z[k]
        return np.where(np.abs(zk) <= l1, 0.0, -(zk - np.sign(zk) * l1) / ((beta + np.sqrt(n[k])) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(passes):
        for d in order.permutation(len(docs)):
            k = docs[d]
            w = weights(k)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - y[d]
            g *= TOXIC_WEIGHT if y[d] else 1.0
            root = np.sqrt(n[k])
            n[k] += g * g
            z[k] += g - (np.sqrt(n[k]) - root) / alpha * w
            bias_n += g * g
            bias -= 0.1 * g / np.sqrt(bias_n)
    k = np.flatnonzero(np.abs(z) > l1)
    return SparseWeights(k.astype(np.int32), weights(k).astype(np.float32), bias)


def _grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for words in hashed_words(batch["text"].tolist(), stem=STEM_BYTES):
            part = batch.iloc[words.first : words.first + len(words.data)]
            bucket, owner = gram_buckets(words)
            pairs = np.unique(owner.astype(np.int64) * BUCKETS + bucket)
            cuts = np.searchsorted(pairs, np.arange(1, len(part)) * BUCKETS)
            grams = [g.astype("<i4").tobytes() for g in np.split(pairs % BUCKETS, cuts)]
            yield pd.DataFrame({"id": part["id"].to_numpy(), "y": part["y"].to_numpy(), "grams": grams})


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = FIT_DOCS) -> SparseWeights:
    """Fit weights on up to ``rows`` labelled documents; without labels, every score is one half."""
    sample = labelled_sample(docs, labels, F.col(label_col), rows, id_col).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), "y")
    found = sample.mapInPandas(_grams, "id long, y double, grams binary").toPandas().sort_values("id", kind="stable")
    return fit_ftrl([np.frombuffer(g, "<i4") for g in found["grams"]], found["y"].to_numpy(float))


def toxicity_score(weights: SparseWeights, text: Column) -> Column:
    """Probability from 0 to 1 that a text is toxic; a text without words gets the intercept's."""

    @pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = weights.dense()
        for batch in texts:
            parts = []
            for words in hashed_words(batch.tolist(), stem=STEM_BYTES):
                bucket, owner = gram_buckets(words)
                live = np.flatnonzero(dense[bucket])
                pairs = np.unique(owner[live].astype(np.int64) * BUCKETS + bucket[live])
                total = np.bincount(pairs // BUCKETS, dense[pairs % BUCKETS], minlength=len(words.data)) + weights.bias
                parts.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)
