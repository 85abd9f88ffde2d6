"""Vectorised word scanning of Arrow string columns.

Words are maximal runs of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  None of these bytes occurs inside a multi-byte
UTF-8 character, so words can be found and hashed on the raw buffers, without
building a Python string for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text scanned at a time; a longer text is scanned alone.
CHUNK_BYTES = 2 << 20

_BREAKS = np.zeros(256, bool)
_BREAKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Breaks for :func:`text_chunks` that leave letters, digits and non-ASCII characters in words.
PUNCTUATION_BREAKS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20_240_601).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=1)
def _standard_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, CHUNK_BYTES + 1), _powers(_BASE_INVERSE, CHUNK_BYTES + 1)


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= CHUNK_BYTES:
        return _standard_powers()
    return _powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1)


def sequence_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[first:last]``, the same wherever the run stands."""
    powers, inverse = _powers_for(len(values))
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=running[1:])
    return mix((running[last] - running[first]) * inverse[first])


class TextChunk:
    """Consecutive texts of a batch: their bytes, and where words and lines lie.

    ``offsets`` has one more entry than there are texts.  Word arrays run over
    the words of all texts in order; ``word_bounds[i]:word_bounds[i + 1]`` are
    those of text ``i``.
    """

    def __init__(self, first_row: int, data: np.ndarray, offsets: np.ndarray,
                 breaks: np.ndarray = _BREAKS):
        self.first_row, self.data, self.offsets, self.breaks = first_row, data, offsets, breaks

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def in_word(self) -> np.ndarray:
        """Which bytes belong to words."""
        return ~self.breaks[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word, as byte positions in ``data``."""
        inside = self.in_word
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        before[edges] = False
        after[edges - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    @cached_property
    def word_bounds(self) -> np.ndarray:
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def _running(self) -> np.ndarray:
        powers, _ = _powers_for(len(self.data))
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers[:len(self.data)], out=out[1:])
        return out

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's bytes, the same wherever the span lies."""
        _, inverse = _powers_for(len(self.data))
        return mix((self._running[ends] - self._running[starts]) * inverse[starts])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(*self.words)

    def window_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (in the word arrays) and hashes of all windows of ``size`` words."""
        h, bounds = self.word_hashes, self.word_bounds
        n = len(h) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * np.uint64(_BASE) + h[i:i + n]
        last_start = np.repeat(bounds[1:] - size, np.diff(bounds))[:n]
        at = np.flatnonzero(np.arange(n) <= last_start)
        return at, mix(total[at])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text index, start and end of every line that holds a word."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.unique(np.concatenate([self.offsets[:-1], breaks + 1]))
        starts = starts[starts < len(self.data)]
        ends = np.append(starts, len(self.data))[1:]
        ends = ends - (self.data[ends - 1] == 0x0A)
        filled = np.searchsorted(self.words[0], starts) < np.searchsorted(self.words[0], ends)
        starts, ends = starts[filled], ends[filled]
        return np.searchsorted(self.offsets, starts, side="right") - 1, starts, ends


def text_chunks(column: pa.Array, lower: bool = False, breaks: np.ndarray = _BREAKS) -> Iterator[TextChunk]:
    """Cut a string column into chunks of about :data:`CHUNK_BYTES`; null counts as empty.

    ``lower`` turns the letters A-Z into a-z first; ``breaks`` flags the bytes
    that end a word.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, where, held = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(held, np.uint8) if held is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = data[offsets[first]:offsets[last]]
        yield TextChunk(first, _LOWER[part] if lower else part, offsets[first:last + 1] - offsets[first],
                        breaks)
        first = last


def text_slices(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column as Python strings, about ``size`` bytes at a time; null as empty.

    Yields the first row of each slice and its texts.
    """
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + size, side="right")), first + 1)
        yield first, [t or "" for t in column.slice(first, last - first).to_pylist()]
        first = last
