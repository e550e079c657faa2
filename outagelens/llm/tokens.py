"""Token ids of texts, with a memory of the words already encoded."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from outagelens.llm.word_hashes import Words, hashed_words, mix

#: How byte-level tokenizers of this family cut a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Slots of the table of known words (a power of two). It starts afresh when half full.
SLOTS = 1 << 20

_ODD_SPACE = re.compile(r"[^\S \n]")
#: Bytes that begin white space outside ASCII, or are control characters that count as such.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[0, 0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def _byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    ``definition`` is the tokenizer's JSON. Its merges run in ``tiktoken``, which
    gives the same ids faster. Such tokenizers join a single space to the word
    after it and keep line breaks apart, so the ids of a text are those of its
    words in turn. Texts with other white space or with a special token are given
    to the tokenizer whole.
    """

    def __init__(self, definition: str):
        self._definition, self._tokenizer = definition, None
        parsed = json.loads(definition)
        added = {t["content"] for t in parsed["added_tokens"]}
        self._marks = [m.encode() for m in added]
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in t): i for t, i in parsed["model"]["vocab"].items() if t not in added}
        self._merges = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._break = ranks[b"\n"]
        self._forget()

    def _encode_whole(self, text: str) -> np.ndarray:
        if self._tokenizer is None:  # few workers need it
            self._tokenizer = Tokenizer.from_str(self._definition)
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _forget(self) -> None:
        self._key = np.zeros(SLOTS, np.uint64)
        self._entry = np.zeros(SLOTS, np.int32)
        self._at, self._length = np.zeros((2, SLOTS // 2 + 1), np.int32)
        self._ids = np.zeros(1 << 16, np.uint32)
        self._known = self._used = 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Entry of each key, or -1."""
        slot = (keys & np.uint64(SLOTS - 1)).astype(np.int64)
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        while len(open_):
            there = self._key[slot[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self._entry[slot[open_[hit]]]
            open_ = open_[~hit & (there != 0)]
            slot[open_] = (slot[open_] + 1) % SLOTS
        return found

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        """Encode new words, all in one text with a word on each line, and remember them."""
        if self._known + len(keys) > SLOTS // 2:
            self._forget()
        ids = np.array(self._merges.encode_ordinary(b"\n".join(words).decode("utf-8", "replace")), np.uint32)
        ends = np.r_[np.flatnonzero(ids == self._break), len(ids)]
        if self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(len(ids), len(self._ids)), np.uint32)])
        self._ids[self._used : self._used + len(ids)] = ids
        entry = np.arange(self._known, self._known + len(keys))
        starts = np.r_[0, ends[:-1] + 1]
        self._at[entry], self._length[entry] = self._used + starts, ends - starts
        self._known, self._used = self._known + len(keys), self._used + len(ids)
        slot = (keys & np.uint64(SLOTS - 1)).astype(np.int64)
        while len(keys):
            free = self._key[slot] == 0
            self._key[slot[free]] = keys[free]
            placed = self._key[slot] == keys
            self._entry[slot[placed]] = entry[placed]
            keys, entry, slot = keys[~placed], entry[~placed], (slot[~placed] + 1) % SLOTS

    def _whole(self, words: Words, buf: np.ndarray) -> set[int]:
        """Texts whose words can't be encoded one by one."""
        gap = np.r_[words.start[:1], words.start[1:] - words.end[:-1]]
        same = np.r_[False, words.text[1:] == words.text[:-1]]
        odd = set(words.text[np.where(same, gap != 1, words.start != 0)].tolist())
        last = np.r_[words.text[1:] != words.text[:-1], True] if len(words.text) else np.zeros(0, bool)
        size = np.array([len(d) for d in words.data])
        odd |= set(words.text[last & (words.end != size[words.text])].tolist())
        odd |= set(np.flatnonzero((words.count == 0) & (size > 0)).tolist())
        maybe = np.flatnonzero(_MAYBE_SPACE[buf])
        if len(maybe):
            for t in np.unique(np.searchsorted(np.cumsum(size + 1), maybe, side="right")).tolist():
                if b"\0" in words.data[t] or _ODD_SPACE.search(words.data[t].decode()):
                    odd.add(t)
        return odd | {t for t, d in enumerate(words.data) if any(m in d for m in self._marks)}

    def __call__(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order; none for null."""
        for words in hashed_words(texts, exact=True):
            yield from self._block(words)

    def _block(self, words: Words) -> Iterator[np.ndarray]:
        joined = b"\n".join([*words.data, b""])
        buf = np.frombuffer(joined, np.uint8)
        begins = np.cumsum([0] + [len(d) + 1 for d in words.data])
        start, end = begins[words.text] + words.start, begins[words.text] + words.end
        whole = self._whole(words, buf)
        # A word's separator is part of it: a space, a line break, or nothing at the start of a text.
        broken = (buf[start - 1] == 10) & (words.start > 0)
        spaced = (buf[start - 1] == 32) & (words.start > 0)
        other = ~broken & ~spaced & (words.start > 0)
        whole |= set(words.text[other].tolist())
        keys = mix(words.hash + spaced) | np.uint64(1)
        entry = self._find(keys)
        new = np.flatnonzero(entry < 0)
        if len(new):
            unique, first = np.unique(keys[new], return_index=True)
            at = new[first]
            self._learn(unique, [joined[a:b] for a, b in zip((start - spaced)[at].tolist(), end[at].tolist(), strict=True)])
            entry = self._find(keys)
            if (entry < 0).any():  # the table started afresh
                rest = np.flatnonzero(entry < 0)
                unique, first = np.unique(keys[rest], return_index=True)
                at = rest[first]
                self._learn(unique, [joined[a:b] for a, b in zip((start - spaced)[at].tolist(), end[at].tolist(), strict=True)])
                entry = self._find(keys)
        length = self._length[entry].astype(np.int64) + broken
        ends = np.cumsum(length)
        skip = np.repeat(self._at[entry] - (ends - length) - broken, length)
        ids = self._ids[skip + np.arange(len(skip))]
        ids[(ends - length)[broken]] = self._break
        bounds = np.r_[0, ends][np.r_[0, np.cumsum(words.count)]]
        for t in range(len(words.data)):
            if t in whole:
                yield self._encode_whole(words.data[t].decode())
            else:
                yield ids[bounds[t] : bounds[t + 1]]
