"""Whole Arrow columns of text scanned with NumPy: words, lines and slice hashes.

Everything here works on the UTF-8 bytes of a run of texts at once, so a task
spends no Python time per word. Words are runs of anything but ASCII white
space; hashes are polynomial prefix hashes modulo 2**64, which give the hash of
any slice in constant time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
# Bytes of text worked on at once; a longer text makes a slice of its own. The arrays of a scan take
# about a hundred times as much memory, and smaller slices stay in the processor's cache.
SLICE_BYTES = 1 << 20

_SPACES = bytes(SPACE_BYTES)
_SPACE = re.compile(b"[" + _SPACES + b"]")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), SPACE_BYTES)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _power(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``; kept for the next call."""
    if len(_powers[base]) < size:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used on its own."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class PrefixHash:
    """Hashes of all slices of a byte buffer, from one pass over it."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _power(_BASE, len(data) + 1)[:-1], out=self.sums[1:])
        self._inverse = _power(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal slices have equal hashes, wherever they start."""
        return mix((self.sums[ends] - self.sums[starts]) * self._inverse[starts])


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, part)`` for runs of texts of about ``most_bytes`` together; null becomes empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, texts.slice(row, end - row)
        row = end


def passages(text: str, words: int, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``text`` in parts of about ``most_bytes``, each of one text; neighbours share all but one of ``words`` words.

    So every run of ``words`` words lies whole in a part, and a text of any length
    is scanned in little memory.
    """
    data, at, size = text.encode().rstrip(_SPACES), 0, most_bytes
    while gap := _SPACE.search(data, at + size):
        head, *shared = data[at : gap.start()].rsplit(None, words - 1)
        if len(shared) < words - 1 or not head.strip():  # too few words for their length
            size *= 2
            continue
        yield pa.array([data[at : gap.start()].decode()], pa.large_string())
        at, size = at + len(head), most_bytes
    yield pa.array([data[at:].decode()], pa.large_string())


class Scan:
    """Byte and word positions of a run of texts.

    ``offsets`` bounds each text in ``data``; ``starts`` and ``ends`` bound each
    word; ``first`` bounds each text's words in those two. ``parts`` says of each
    byte value whether it ends a word; by default, white space does.
    """

    def __init__(self, texts: pa.Array, parts: np.ndarray = _IS_SPACE):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.in_word = ~parts[self.data]
        edges = np.zeros(len(self.data) + 1, bool)
        edges[self.offsets] = True
        before = np.concatenate([[False], self.in_word])
        after = np.concatenate([self.in_word, [False]])
        self.starts = np.flatnonzero(after & (~before | edges))
        self.ends = np.flatnonzero(before & (~after | edges))
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = PrefixHash(self.data)

    @property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.first)

    def per_text(self, flags: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
        """Sum of ``flags`` (one per byte, or per item of ``bounds``) within each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[self.offsets if bounds is None else bounds])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they lie in one text.

        The result has one entry per word.
        """
        words = self.hashes.of(self.starts, self.ends)
        padded = np.concatenate([words, np.zeros(size, np.uint64)])
        joined = np.zeros(len(words), np.uint64)
        for step in range(size):
            joined = joined * np.uint64(_BASE) + padded[step : step + len(words)]
        text_end = np.repeat(self.first[1:], self.word_counts)
        return mix(joined), np.arange(len(words)) + size <= text_end


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether an equal one stands before it."""
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = equal
    shared[order[1:]] = equal
    shared[order[:-1]] |= equal
    return shared, later
