"""Words and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

Operators that look at every word of a corpus use these inside Arrow UDFs, so
that no Python object is made for a word. Hashes have 64 bits; two different
words or word runs are taken as equal only if all 64 agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Words are runs of bytes for which the table holds True.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Bytes with A-Z as a-z; bytes of other letters stay.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; the table only grows."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class RunHashes:
    """Hashes of any run of a sequence, from running sums."""

    def __init__(self, values: np.ndarray) -> None:
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(_BASE, len(values)), out=self.sums[1:], dtype=np.uint64)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each run start..end (exclusive); equal runs have equal hashes."""
        shift = _power_table(_BASE_INVERSE, len(self.sums))
        return mixed((self.sums[ends] - self.sums[starts]) * shift[starts])


def blocks(texts: pa.Array, most_bytes: int = 150_000) -> Iterator[pa.Array]:
    """Consecutive slices of about ``most_bytes``, so that work arrays stay small.

    A longer text makes a slice of its own. Nulls become empty texts.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = _offsets(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield texts.slice(start, stop - start)
        start = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a slice from ``blocks`` and the offset at which each text begins, with the end."""
    offsets = _offsets(texts)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """Word borders of all texts of a slice.

    ``starts`` and ``ends`` are byte positions, ``first`` is the index of each
    text's first word, with the total at the end.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE) -> None:
        in_word = np.zeros(len(data) + 1, dtype=bool)
        in_word[:-1] = inside[data]
        begins = in_word.copy()
        begins[1:] &= ~in_word[:-1]
        stops = in_word.copy()
        stops[:-1] &= ~in_word[1:]
        borders = offsets[1:-1]
        begins[borders] = in_word[borders]
        before = borders[borders > 0] - 1
        stops[before] = in_word[before]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed random number for each byte, the input of ``RunHashes``."""
    return _BYTE_CODES[data]
