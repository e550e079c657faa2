"""Remove passages that an earlier document, or an earlier part of the same one, already has.

Whole lines are hashed, and so are the phrases they are cut into: a passage that
was pasted into the middle of a line is found as well. Cuts depend only on the
words around them, so a passage is cut alike wherever it stands. Phrases are
compared in pairs of neighbours, so that short ones from different places don't
add up to a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagelens.llm.bloom import BloomFilter
from outagelens.llm.storage import limit_batches, stored, tidy
from outagelens.llm.word_hashes import Words, hashed_words, mix

#: Repeated pairs of units are removed where at least so many words of them stand in a row.
MIN_WORDS = 25
#: A whole line that is repeated is removed from so many words on; shorter ones are mostly list items and labels.
LINE_WORDS = 3
#: A phrase has at most so many words.
PHRASE_WORDS = 12

_PART = "id long, digest long, start int, end int, words int, line boolean"


def _line_starts(words: Words) -> np.ndarray:
    """For each word, whether a line or text begins with it."""
    buf = np.frombuffer(b"\n".join([*words.data, b""]), np.uint8)
    begins = np.cumsum([0] + [len(d) + 1 for d in words.data])[:-1]
    line = np.cumsum(buf == 10)[np.minimum(begins[words.text] + words.start, len(buf) - 1)]
    return np.r_[True, line[1:] != line[:-1]]


def _digests(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Digests of the stretches of words that begin at ``first``: sums of the words' hashes, each turned by its place."""
    place = np.arange(len(h)) - np.repeat(first, np.diff(np.r_[first, len(h)]))
    return mix(np.add.reduceat(mix(h + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first))


def units(words: Words, lines: np.ndarray, longest: int = PHRASE_WORDS) -> np.ndarray:
    """First word of each unit.

    A unit starts at each line and at the word whose hash is the smallest of some
    ``longest`` consecutive words.
    """
    h, cut = words.hash, lines.copy()
    if len(h) >= longest:
        order = mix(h + np.uint64(1))
        view = np.lib.stride_tricks.sliding_window_view(order, longest)
        inside = np.flatnonzero(words.text[: len(view)] == words.text[longest - 1 :])
        cut[inside + view[inside].argmin(axis=1)] = True
    return np.flatnonzero(cut)


def _cut(least: int):
    """Pairs of neighbouring units of all texts, and lines that are too short to be removed as a run of pairs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for words in hashed_words(batch["text"].tolist()):
                n = len(words.hash)
                if not n:
                    continue
                starts = _line_starts(words)
                first, line = units(words, starts), np.flatnonzero(starts)
                after, line_after = np.r_[first[1:], n], np.r_[line[1:], n]
                size = line_after - line
                short = (size >= LINE_WORDS) & (size < least)
                pair = np.flatnonzero(words.text[first[:-1]] == words.text[first[1:]])
                unit = _digests(words.hash, first)
                digest = np.r_[mix(unit[pair] * np.uint64(3) + unit[pair + 1]), mix(_digests(words.hash, line)[short] + np.uint64(1))]
                start, after = np.r_[first[pair], line[short]], np.r_[after[pair + 1], line_after[short]]
                yield pd.DataFrame(
                    {
                        "id": ids[words.first + words.text[start]],
                        "digest": digest.view(np.int64),
                        "start": words.start[start],
                        "end": words.end[after - 1],
                        "words": after - start,
                        "line": np.arange(len(start)) >= len(pair),
                    }
                )

    return run


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, overlapping ones as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _removed_spans(raw: bytes, repeats: list[tuple], least: int) -> list[tuple[int, int]]:
    """Byte spans of repeated lines, and of runs of repeated pairs with ``least`` words or more; pairs in a row overlap."""
    runs = _joined([(start, end) for start, end, _, line in repeats if not line])
    return _joined([(start, end) for start, end, _, line in repeats if line] + [(start, end) for start, end in runs if len(raw[start:end].split()) >= least])


def _clean(least: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, removed = [], []
            for text, repeats in zip(batch["text"], batch["__repeats"], strict=True):
                raw = b"" if repeats is None else text.encode("utf-8", "replace")
                spans = [] if repeats is None else _removed_spans(raw, [tuple(r.values()) if isinstance(r, dict) else tuple(r) for r in repeats], least)
                if not spans:
                    texts.append(text)
                    removed.append([])
                    continue
                kept, at, chars, found = [], 0, 0, []
                for start, end in spans:
                    before, gone = raw[at:start].decode(), raw[start:end].decode()
                    kept.append(before)
                    found.append({"start": chars + len(before), "end": chars + len(before) + len(gone)})
                    chars += len(before) + len(gone)
                    at = end
                texts.append("".join([*kept, raw[at:].decode()]))
                removed.append(found)
            yield batch.drop(columns=["__repeats"]).assign(text=texts, removed=removed)

    return run


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` without the passages that occur earlier, plus the spans removed.

    The first occurrence, by ``id_col`` and then by place in the text, stays; later
    ones go where a whole line of ``LINE_WORDS`` words or more is repeated, or at least
    ``min_words`` words in a row. Case, trailing
    punctuation and the kind of white space don't matter. Returns the columns of
    ``docs`` and ``removed``, a list of (start, end) character offsets into the
    original text. Null, empty and blank texts come back as they are. Of repeated
    rows with one id, the text stays in all, as they are one document. A column
    that is called ``removed`` already is replaced.
    """
    limit_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    cut = stored(source.mapInPandas(tidy(_cut(min_words)), _PART), "parts")
    place = F.struct("id", "start")
    first = cut.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("digest", "first")
    repeats = (
        cut.join(first, "digest")
        .where((F.col("id") != F.col("first.id")) | (F.col("start") != F.col("first.start")))
        .groupBy("id")
        .agg(F.collect_set(F.struct("start", "end", "words", "line")).alias("repeats"))
        .where(F.exists("repeats", lambda u: u.line) | (F.aggregate("repeats", F.lit(0), lambda n, u: n + u.words) >= min_words))
    )
    repeats = stored(repeats.withColumnsRenamed({"id": "__id", "repeats": "__repeats"}), "repeats")
    rows = docs.drop("removed").withColumnRenamed(text_col, "text")
    touched, clean = BloomFilter(repeats, "__id").split(rows.withColumn("__key", F.col(id_col).cast("long")), "__key")
    joined = touched.join(repeats, F.col("__key") == F.col("__id"), "left").drop("__id", "__key")
    spans = "array<struct<start:int,end:int>>"
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + f", removed {spans}"
    out = joined.mapInPandas(tidy(_clean(min_words)), schema).union(clean.drop("__key").withColumn("removed", F.array().cast(spans)))
    return out.withColumnRenamed("text", text_col)
