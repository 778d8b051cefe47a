"""Whole Arrow columns of text as flat byte arrays, for numpy code inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; one longer text is still taken whole.
SLICE_BYTES = 1 << 19

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CODES = np.random.Generator(np.random.PCG64(20090101)).integers(1, 2**63, 256, dtype=np.uint64)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offsets between them; null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each part holds about ``limit`` bytes of text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(lengths)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class Words:
    """The words of many texts: runs of bytes other than space, tab, LF, VT, FF and CR.

    ``hashes`` are 64-bit values of the words (A-Z counted as a-z when
    ``lower``), ``starts`` and ``ends`` their places in the bytes, and ``first``
    the number of the first word of each text, with the total at the end.
    """

    _powers = np.ones(1, dtype=np.uint64)
    _inverse = np.ones(1, dtype=np.uint64)

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> None:
        inside = ~_SPACES[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = inside[edges]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        last = edges[edges > 0] - 1
        stops[last] = inside[last]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = self._hash(data, lower)

    def _hash(self, data: np.ndarray, lower: bool) -> np.ndarray:
        """Sums of code times power over each word, shifted so that its place does not matter."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        self._grow(len(data))
        codes = _CODES[_LOWER] if lower else _CODES
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * Words._powers[: len(data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * Words._inverse[self.starts])

    @staticmethod
    def _grow(size: int) -> None:
        if len(Words._powers) >= size:
            return
        size = 1 << (size - 1).bit_length()
        step = np.full(size, _BASE)
        step[0] = 1
        Words._powers = np.cumprod(step)
        step[1:] = np.uint64(pow(int(_BASE), -1, 2**64))
        Words._inverse = np.cumprod(step)
