"""Texts as flat byte arrays, so that numpy works on a whole Arrow batch at once.

A word is a run of bytes other than space and 0x09-0x0D, as everywhere in this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text bytes worked on at a time; a longer text is worked on alone.
SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and the offsets between them (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    cuts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or cuts[0] == cuts[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[cuts[0]:cuts[-1]], cuts - cuts[0]


def text_slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``limit`` text bytes, or a single longer row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(frame: DataFrame, build: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              text: str = "text") -> DataFrame:
    """``build`` applied to bounded slices of the rows, in Arrow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                yield build(part)

    return frame.mapInArrow(run, schema)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every bit dependent on every other (the splitmix64 finish)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = table = np.cumprod(steps, dtype=np.uint64)
    return table[:length]


class SpanHashes:
    """64-bit hashes of any spans of a sequence, equal for equal spans (polynomial prefix sums modulo 2^64)."""

    def __init__(self, codes: np.ndarray) -> None:
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power_table(_BASE, len(codes)), out=self._sums[1:])
        self._undo = _power_table(pow(_BASE, -1, 1 << 64), len(codes) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = (self._sums[ends] - self._sums[starts]) * self._undo[starts]
        return mixed(spans + (ends - starts).astype(np.uint64))


class Words:
    """The words of many texts: byte ``starts`` and ``ends``, and ``cuts``, each text's first word number."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = text_bytes(texts)
        solid = ~SPACE[self.data]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        last = solid.copy()
        last[:-1] &= ~solid[1:]
        bounds = self.offsets[(self.offsets > 0) & (self.offsets < len(solid))]
        first[bounds] = solid[bounds]
        last[bounds - 1] = solid[bounds - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.cuts = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.cuts)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return SpanHashes(_BYTE_CODES[self.data])(self.starts, self.ends)

    def window_starts(self, size: int) -> np.ndarray:
        """Word numbers at which ``size`` words of one text begin."""
        left = np.repeat(self.cuts[1:], self.counts) - np.arange(len(self.starts))
        return np.flatnonzero(left >= size)
