"""Ranked search against scores of all documents, on texts made up here."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np

from outagelens.llm import lexical_index
from outagelens.llm.lexical_index import Best, Grid, Searcher, build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def by_scoring_all(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    held = [(d, collections.Counter(terms(t))) for d, t in docs if d is not None and terms(t)]
    n, total = len(held), sum(c.total() for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    wanted = collections.defaultdict(list)
    for q, text in queries:
        wanted[q] += terms(text)
    out = set()
    for q, words in wanted.items():
        scores = []
        for d, c in held:
            m = 75 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in words)
            scores += [(-score, d)] * (score > 0)
        out |= {(q, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_grid_finds_the_best_columns():
    rng = np.random.default_rng(1)
    for _ in range(60):
        height, width = rng.integers(1, 60, 2)
        place = rng.choice(height * width, rng.integers(1, height * width + 1), replace=False)
        impact = rng.integers(1, 6, len(place)).astype(np.int32)
        full = np.zeros((height, width), int)
        full.ravel()[place] = impact
        docs = np.sort(rng.integers(0, 200, width))
        rows, best = rng.choice(height, rng.integers(1, height + 1), replace=False), Best(5)
        weights = rng.integers(1, 4, len(rows))
        Searcher(Grid.over(*np.divmod(place, width), impact), docs).search(rows, weights, best)
        want = sorted((-s, d) for s, d in zip((weights @ full[rows]).tolist(), docs.tolist(), strict=True) if s)[:5]
        assert list(zip((-best.scores).tolist(), best.docs.tolist(), strict=True)) == want


def test_ranks_equal_those_of_scoring_all_documents(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(200)] + ["É", "漢", "it", "A"]
    text = lambda most: " ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(len(vocabulary))], k=rng.randint(0, most)))
    docs = [(k, text(60)) for k in range(500)]
    docs += [(500 + k, docs[7][1]) for k in range(300)]  # many copies: ties
    docs += [(900, None), (901, ""), (902, "..."), (None, "w1 w2"), (903, "w150 " * 50_000), (7, docs[9][1]), (7, docs[9][1])]
    queries = [(k % 30, text(12)) for k in range(35)] + [(None, "w3 w3"), (None, "É"), (98, None), (99, "unknown"), (97, docs[7][1] * 2)]
    monkeypatch.setattr(lexical_index, "QUERY_TERMS", 100)  # several passes
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int").repartition(5)
    index = build_index(table)
    got = search(index, spark.createDataFrame(queries, "item_id int, text string"), k=20).collect()
    assert {tuple(r) for r in got} == by_scoring_all(docs, queries, 20) and len(got) == len({(r.item_id, r.rank) for r in got})


def test_nothing_to_search_or_to_find(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    item = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(build_index(none), item).count() == 0
    assert search(build_index(spark.createDataFrame([(1, "a")], none.schema)), item.where("false")).count() == 0
