"""Licence notices in texts, by an exact set-similarity join with notice templates.

Texts are cut into blocks (sentences). A block matches a template when it holds
at least a given share of the template's different terms, in any order. The
terms of all templates are ordered by how many blocks of the whole corpus hold
them, rarest first. A match must then share one of a template's first few terms
(prefix filter), be large enough (length filter), and have enough terms left
after the shared ones (positional filter), so few pairs are counted exactly and
none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagelens.llm.storage import limit_batches
from outagelens.llm.terms import Terms, find_terms, hash_text, text_bytes

#: Labels and the phrases that give them wherever their words stand one after another.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

#: Labels and the notices that give them when a sentence holds nearly all their words.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "You may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

#: Share of a template's different terms that a block must hold. Notices of up to nine terms must be complete.
CONTAINMENT = 0.9
#: Templates are sent to every task, so their number of terms is limited.
MOST_TEMPLATE_TERMS = 1_000_000


@dataclass
class _Templates:
    """Templates as ranks of their terms in the common order, and what the join needs of them."""

    vocabulary: np.ndarray  # hashes of all template terms, sorted
    rank: np.ndarray  # of each of them
    label: list[str]
    terms: np.ndarray  # ranks of all templates' terms, template after template, each in order
    first: np.ndarray  # where each template's terms begin
    size: np.ndarray
    need: np.ndarray  # terms that a block must share

    @classmethod
    def ordered(cls, templates: Sequence[tuple[str, str]], containment: float, frequency: dict[int, int]) -> _Templates:
        sets = [np.unique(hash_text(text)) for _, text in templates]
        vocabulary = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]))
        if sum(map(len, sets)) > MOST_TEMPLATE_TERMS:
            raise ValueError(f"templates have more than {MOST_TEMPLATE_TERMS} terms in all")
        rank = np.empty(len(vocabulary), np.int64)
        rank[np.lexsort((vocabulary, [frequency.get(h, 0) for h in vocabulary.tolist()]))] = np.arange(len(vocabulary))
        ranks = [np.sort(rank[np.searchsorted(vocabulary, s)]) for s in sets]
        size = np.array([len(s) for s in sets], np.int64)
        need = np.maximum(1, np.ceil(containment * size - 1e-9)).astype(np.int64)
        return cls(vocabulary, rank, [label for label, _ in templates], np.concatenate([*ranks, np.zeros(0, np.int64)]), np.cumsum(size) - size, size, need)


def _blocks(data: np.ndarray, terms: Terms) -> np.ndarray:
    """The block of each term: blocks end with a text, a blank line, or a full stop, ``!`` or ``?`` before white space."""
    if not len(terms.hash):
        return terms.text
    space = np.isin(data, np.frombuffer(b" \t\n\r\v\f", np.uint8))
    stops = np.flatnonzero(np.isin(data[:-1], np.frombuffer(b".!?", np.uint8)) & space[1:])
    lines = np.flatnonzero(data == ord("\n"))
    between = lambda marks: np.searchsorted(marks, terms.start[1:]) - np.searchsorted(marks, terms.end[:-1])
    new = (np.diff(terms.text) > 0) | (between(stops) > 0) | (between(lines) > 1)
    return np.append(0, np.cumsum(new))


def _template_terms(vocabulary: np.ndarray, terms: Terms, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and vocabulary positions of the terms that any template has; the rest can't add to an overlap."""
    at = np.minimum(np.searchsorted(vocabulary, terms.hash), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == terms.hash) if len(vocabulary) else np.zeros(0, np.int64)
    return block[known], at[known]


def _matches(block: np.ndarray, rank: np.ndarray, known: _Templates) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every (block, template) pair with enough shared terms, and how many."""
    width = len(known.vocabulary)
    pairs = np.unique(block * width + rank)
    block, rank = np.divmod(pairs, max(width, 1))
    begins = np.flatnonzero(np.diff(block, prepend=-1))
    size = np.diff(np.append(begins, len(block)))
    place = np.arange(len(block)) - np.repeat(begins, size)
    size = np.repeat(size, size)
    # Prefixes: a match shares one of a template's first (size - need + 1) terms.
    prefix = np.concatenate([known.first[t] + np.arange(known.size[t] - known.need[t] + 1) for t in range(len(known.size))] or [begins[:0]])
    template = np.searchsorted(known.first, prefix, side="right") - 1
    order = np.argsort(known.terms[prefix], kind="stable")
    prefix, template = prefix[order], template[order]
    low, high = (np.searchsorted(known.terms[prefix], rank, side=s) for s in ("left", "right"))
    each = np.repeat(np.arange(len(rank)), high - low)
    hit = np.arange(len(each)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[each]
    t, i, j = template[hit], prefix[hit] - known.first[template[hit]], place[each]
    long_enough = size[each] - j >= known.need[t]
    each, t, i, j = each[long_enough], t[long_enough], i[long_enough], j[long_enough]
    # The last shared prefix term of each pair bounds what the pair can still share.
    order = np.lexsort((i, t, block[each]))
    each, t, i, j = each[order], t[order], i[order], j[order]
    last = np.flatnonzero(np.append((np.diff(block[each]) != 0) | (np.diff(t) != 0), True)) if len(each) else each
    shared = np.diff(last, prepend=-1)
    rest = np.minimum(known.size[t[last]] - i[last], size[each[last]] - j[last]) - 1
    last = last[shared + rest >= known.need[t[last]]]
    b, t = block[each[last]], t[last]
    # What is left is counted exactly.
    n = known.size[t]
    at = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + np.repeat(known.first[t], n)
    wanted = np.repeat(b, n) * width + known.terms[at]
    there = pairs[np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)] == wanted if len(pairs) else wanted == -1
    overlap = np.add.reduceat(there.astype(np.int64), np.cumsum(n) - n) if len(n) else n
    enough = overlap >= known.need[t]
    return b[enough], t[enough], overlap[enough]


def _places(terms: Terms, phrase: str) -> np.ndarray:
    """Terms at which a phrase's words begin to stand one after another."""
    words = hash_text(phrase)
    n = len(terms.hash) - len(words) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    found = terms.text[:n] == terms.text[len(words) - 1 :]
    for k, w in enumerate(words):
        found &= terms.hash[k : k + n] == w
    return np.flatnonzero(found)


def _joined(n: int, text: np.ndarray, labels: list[str]) -> list[str]:
    sets: dict[int, set[str]] = {}
    for t, label in zip(text.tolist(), labels, strict=True):
        sets.setdefault(t, set()).add(label)
    return [",".join(sorted(sets[k])) if k in sets else "" for k in range(n)]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    containment: float = CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence labels of every text, one row per row of ``docs``; other columns are left out.

    ``n_words`` counts the text's terms and ``n_base`` the places of all phrases;
    ``first_word`` and ``last_word`` are the smallest and largest start of a phrase,
    counted in terms from 0, or null. ``base_labels`` come from phrases, ``labels`` from
    phrases and templates, sorted and joined by commas. ``score`` is the largest share
    of a matched template that one block holds: 1 where a phrase stands, 0 without labels.
    A null or empty text has no terms. Repeated rows and null ids are kept as they are.
    """
    limit_batches(docs.sparkSession)
    known = _Templates.ordered(templates, containment, {})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.vocabulary), np.int64)
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            terms = find_terms(data, bounds)
            block, at = _template_terms(known.vocabulary, terms, _blocks(data, terms))
            total += np.bincount(np.unique(block * len(total) + at) % max(len(total), 1), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "blocks"])

    counted = docs.select(text_col).mapInArrow(count, "term long, blocks long").groupBy("term").agg(F.sum("blocks").alias("blocks"))
    frequency = {int(known.vocabulary[r.term]): r.blocks for r in counted.collect()}  # at most one row per template term
    ranked = _Templates.ordered(templates, containment, frequency)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            n = batch.num_rows
            terms = find_terms(data, bounds)
            words = np.bincount(terms.text, minlength=n)
            places = [_places(terms, phrase) for _, phrase in phrases]
            names = [label for (label, _), p in zip(phrases, places, strict=True) for _ in p]
            places = np.concatenate([*places, np.zeros(0, np.int64)])
            text = terms.text[places]
            word = places - (np.cumsum(words) - words)[text]
            first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            np.minimum.at(first, text, word)
            np.maximum.at(last, text, word)
            block = _blocks(data, terms)
            held, at = _template_terms(ranked.vocabulary, terms, block)
            b, t, overlap = _matches(held, ranked.rank[at], ranked)
            matched = terms.text[np.searchsorted(block, b)]
            score = np.where(last >= 0, 1.0, 0.0)
            np.maximum.at(score, matched, overlap / ranked.size[t])
            out = {
                "id": batch.column(0),
                "n_words": pa.array(words),
                "n_base": pa.array(np.bincount(text, minlength=n)),
                "first_word": pa.array(first, mask=last < 0),
                "last_word": pa.array(last, mask=last < 0),
                "base_labels": pa.array(_joined(n, text, names), pa.string()),
                "labels": pa.array(_joined(n, np.append(text, matched), names + [ranked.label[k] for k in t]), pa.string()),
                "score": pa.array(score),
            }
            yield pa.RecordBatch.from_arrays(list(out.values()), list(out))

    kind = docs.schema[id_col].dataType.simpleString()
    columns = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(id_col, text_col).mapInArrow(scan, f"id {kind}, {columns}").withColumnRenamed("id", id_col)
