"""Words, lines and rolling hashes of many texts at once, as numpy arrays.

Python loops over words cost microseconds each; a corpus has billions of them.
A ``TextBlock`` therefore looks at the UTF-8 bytes of some hundred texts as one
array and finds word borders and 64-bit hashes with whole-array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd, so that it has an inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
#: Word borders: space, tab, newline, vertical tab, form feed, carriage return.
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(of: int, n: int) -> np.ndarray:
    """of**0 .. of**(n-1) modulo 2^64, kept and grown as longer texts come."""
    have = _powers.get(of)
    if have is None or len(have) < n:
        x = np.full(1 << max(n - 1, 1).bit_length(), of, dtype=np.uint64)
        x[0] = 1
        have = _powers[of] = np.multiply.accumulate(x)
    return have[:n]


class TextBlock:
    """Some whole texts: ``data`` holds their bytes, ``offsets`` where each begins."""

    def __init__(self, texts: pa.Array, letters: np.ndarray | None = None):
        """``letters`` replaces every byte by its entry, such as capitals by small letters."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        self.data = whole[ends[0] : ends[-1]]
        if letters is not None:
            self.data = letters[self.data]
        self.offsets = ends - ends[0]
        self.n = len(texts)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~_SPACE[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word; no word crosses two texts."""
        inside = self.in_word
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = self.offsets[:-1][np.diff(self.offsets) > 0]
        starts[filled] = inside[filled]
        last = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        ends[last] = inside[last]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    @cached_property
    def first_word(self) -> np.ndarray:
        """Index of each text's first word; one entry more closes the last text."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def word_text(self) -> np.ndarray:
        """For every word, the text it belongs to."""
        return np.repeat(np.arange(self.n), np.diff(self.first_word))

    @cached_property
    def _prefix(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _power(_BASE, len(self.data)), out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes give equal hashes anywhere."""
        inverse = _power(_INVERSE, len(self.data) + 1)
        return mix((self._prefix[ends] - self._prefix[starts]) * inverse[starts])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of k words in a text: index of its first word, and its hash."""
        h = self.word_hashes
        if len(h) < k:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.zeros(len(h) - k + 1, np.uint64)
        for i in range(k):
            total *= np.uint64(_BASE)
            total += h[i : len(h) - k + 1 + i]
        whole = self.word_text[: len(total)] == self.word_text[k - 1 :]
        at = np.flatnonzero(whole)
        return at, mix(total[at])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every newline-separated line."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        ends = np.concatenate([breaks, self.offsets[1:]])
        text_of = np.searchsorted(self.offsets, breaks, "right") - 1
        owner = np.concatenate([np.arange(self.n), text_of])
        # within a text, starts and ends both ascend and pair up one to one
        order = np.lexsort((starts, owner))
        closing = np.concatenate([text_of, np.arange(self.n)])
        return starts[order], ends[np.lexsort((ends, closing))], owner[order]


def repeats(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Within each text: entries whose key an earlier entry has, and whose key any other has."""
    own = mix(keys + mix(texts.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return later, shared


def blocks(
    texts: pa.Array, max_bytes: int = 1 << 19, letters: np.ndarray | None = None
) -> Iterator[tuple[int, int, TextBlock]]:
    """Cut a column into runs of rows of about max_bytes; a longer text stands alone.

    Yields first row, end row and their block.  Small blocks keep the temporary
    arrays, eight bytes and more per byte of text, within the processor's cache.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
        yield at, end, TextBlock(texts[at:end], letters)
        at = end
