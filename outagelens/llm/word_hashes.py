"""64-bit hashes of all words in a batch of texts, computed with whole-array numpy steps.

Words are runs of characters other than ASCII white space. The hash of a word
is a polynomial over its bytes, taken as the difference of two running totals,
so no Python code runs per word. ASCII case and trailing ASCII punctuation do
not change a word's hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Texts are hashed in blocks of about this many bytes, which bounds the memory.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _byte_values() -> np.ndarray:
    values = _EXACT.copy()
    values[65:91] = values[97:123]
    values[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0
    return values


_VALUE = _byte_values()
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * BLOCK_BYTES:
            _POWERS[base] = have
    return have[:n]


@dataclass
class Words:
    """The words of some texts, in text order."""

    first: int  # position of the first text of the block in the batch
    data: list[bytes]  # the texts as UTF-8
    text: np.ndarray  # per word, the position of its text in the block
    start: np.ndarray  # byte offsets of the word in its text
    end: np.ndarray
    hash: np.ndarray
    count: np.ndarray  # words per text
    stem: np.ndarray  # per word, the hash of its first bytes; empty unless asked for


def hashed_words(texts: Sequence[str | None], exact: bool = False, stem: int = 0) -> Iterator[Words]:
    """Hash the words of all texts, one :class:`Words` per block of texts; null counts as empty.

    ``exact`` keeps words apart that differ in case or trailing punctuation. ``stem``
    asks for hashes of so many leading bytes of each word as well.
    """
    values = _EXACT if exact else _VALUE
    block: list[bytes] = []
    size = first = 0
    for k, t in enumerate(texts):
        raw = (t or "").encode("utf-8", "replace")
        if block and size + len(raw) > BLOCK_BYTES:
            yield _hash_block(first, block, values, stem)
            block, size, first = [], 0, k
        block.append(raw)
        size += len(raw) + 1
    if block:
        yield _hash_block(first, block, values, stem)


def _hash_block(first: int, data: list[bytes], values: np.ndarray, stem: int) -> Words:
    buf = np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)
    begins = np.cumsum([1] + [len(d) + 1 for d in data])[:-1]
    space = _SPACE[buf]
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    total = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(values[buf] * _powers(_BASE, len(buf)), out=total[1:])
    back = _powers(_INVERSE, len(buf))[start]
    h = mix((total[end] - total[start]) * back)
    stems = mix((total[np.minimum(end, start + stem)] - total[start]) * back) if stem else h[:0]
    text = np.searchsorted(begins, start, side="right") - 1
    return Words(first, data, text, start - begins[text], end - begins[text], h, np.bincount(text, minlength=len(data)), stems)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with the position of their text.

    A text of fewer words has one run: all its words. A text without words has none.
    """
    gap = size - 1
    padded = np.zeros(len(words.hash) + gap * (len(words.data) + 1), np.uint64)
    at = np.arange(len(words.hash)) + gap * words.text
    padded[at] = words.hash
    order = at - at[np.searchsorted(words.text, words.text)] if len(at) else at
    n = words.count[words.text]
    keep = (order <= n - size) | (order == 0)
    out = np.zeros(int(keep.sum()), np.uint64)
    for k in range(size):
        out = out * np.uint64(0x2545F4914F6CDD1D) + padded[at[keep] + k]
    return mix(out), words.text[keep]
