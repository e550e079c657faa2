"""The terms of Arrow texts as 64-bit hashes, found with whole-array numpy steps.

A term is a run of ASCII letters, digits and non-ASCII characters; ASCII case
doesn't count. Arrow keeps a batch's texts as one stretch of bytes, which is
read in place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from outagelens.llm.word_hashes import mix

#: Bytes hashed at a time, which bounds the memory. A longer term is hashed whole.
CHUNK = 1 << 18


def _byte_values() -> np.ndarray:
    """A random-looking value for each byte that belongs to terms, and 0 for the others."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[[b for b in range(128) if not chr(b).isalnum()]] = 0
    return values


_VALUE = _byte_values()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts in a row, and where each text begins, followed by the end; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Terms:
    """Terms in text order."""

    hash: np.ndarray
    text: np.ndarray  # per term, the position of its text
    start: np.ndarray  # byte offsets in the texts laid end to end
    end: np.ndarray


def find_terms(data: np.ndarray, bounds: np.ndarray) -> Terms:
    """The terms of texts given as :func:`text_bytes` returns them."""
    found = []
    at = 0
    while at < len(data):
        end = min(at + CHUNK, len(data))
        while end < len(data) and _VALUE[data[end]]:  # up to the end of the term there
            rest = np.flatnonzero(_VALUE[data[end : end + 4096]] == 0)
            end = end + int(rest[0]) if len(rest) else min(end + 4096, len(data))
        found.append(_hash_chunk(data[at:end], bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)] - at, at))
        at = end
    hashes, start, end = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64))
    return Terms(hashes, np.searchsorted(bounds, start, side="right") - 1, start, end)


def _hash_chunk(data: np.ndarray, begins: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    value = _VALUE[data]
    inside = value != 0
    joined = inside & np.append(False, inside[:-1])  # continues the term that the byte before it belongs to
    joined[begins] = False
    starts = np.flatnonzero(inside & ~joined)
    if not len(starts):
        return value[:0], starts, starts
    ends = np.flatnonzero(inside & ~np.append(joined[1:], False)) + 1
    length = ends - starts
    powers = np.full(int(length.max()), 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    value = value[inside]
    first = np.cumsum(length) - length
    value *= powers[np.arange(len(value)) - np.repeat(first, length)]
    return mix(np.add.reduceat(value, first)), starts + at, ends + at


def hash_text(text: str) -> np.ndarray:
    """Hashes of one text's terms."""
    return find_terms(*text_bytes(pa.array([text]))).hash
