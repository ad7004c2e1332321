"""Whole texts as UTF-8 bytes in numpy: words, lines and hashes of any span.

A batch of rows becomes blocks of a few megabytes, each one long byte array with the limits
of its rows, so that every step runs over many texts at once.  A text longer than a block
gets a block of its own; memory then follows the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i below n."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 1))
        _powers[:] = []
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers[0][:n], _powers[1][:n]


class Block:
    """Some rows of a batch: ``data`` holds their bytes, row i has data[limits[i]:limits[i + 1]]."""

    def __init__(self, data: np.ndarray, limits: np.ndarray):
        self.data, self.limits = data, limits
        self.n = len(limits) - 1

    @cached_property
    def prefix(self) -> np.ndarray:
        up, _ = powers(len(self.data) + 1)
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=out[1:])
        return out

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span of bytes; equal bytes give equal hashes."""
        _, down = powers(len(self.data) + 1)
        return mix((self.prefix[ends] - self.prefix[starts]) * down[starts])

    def sums(self, values: np.ndarray, limits: np.ndarray | None = None) -> np.ndarray:
        """Totals of ``values`` for each row, by default of one value a byte."""
        limits = self.limits if limits is None else limits
        out = np.zeros(len(limits) - 1, np.int64)
        full = np.flatnonzero(limits[1:] > limits[:-1])
        if len(full):
            out[full] = np.add.reduceat(values, limits[full], dtype=np.int64)
        return out

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of words (runs without ASCII white space) and each row's limits among them."""
        solid = ~IS_SPACE[self.data]
        edge = np.zeros(len(solid) + 1, bool)
        edge[self.limits] = True
        starts = solid.copy()
        starts[1:] &= ~solid[:-1] | edge[1:-1]
        ends = solid.copy()
        ends[:-1] &= ~solid[1:] | edge[1:-1]
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.limits)

    @cached_property
    def word_rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(self.n), np.diff(self.words[2]))

    def shingles(self, size: int, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every run of ``size`` words within a row."""
        limits = self.words[2]
        last = np.repeat(limits[1:] - size, np.diff(limits))
        first = np.flatnonzero(np.arange(len(last)) <= last)
        out = np.zeros(max(0, len(word_hashes) - size + 1), np.uint64)
        for i in range(size):
            out *= np.uint64(BASE)
            out += word_hashes[i : i + len(out)]
        return first, mix(out[first])


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Block]]:
    """First row, end row and bytes of each block of a text column; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    limits = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(limits, limits[at] + block_bytes, "right")) - 1)
        yield at, end, Block(data[limits[at] : limits[end]], limits[at : end + 1] - limits[at])
        at = end


def map_blocks(df: DataFrame, text: str, keep: list[str], fields: str,
               fn: Callable[[Block], tuple[np.ndarray | None, list]]) -> DataFrame:
    """Run ``fn`` over all texts; it returns the row of each result (None: one for each row) and
    the columns named by the schema text ``fields``.  Columns in ``keep`` are passed on."""
    kept = df.select(*keep).schema
    added = StructType.fromDDL(fields)
    schema = StructType(kept.fields + added.fields)
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, block in blocks(batch.column(len(keep))):
                rows, columns = fn(block)
                old = [c.slice(at, end - at) for c in batch.columns[: len(keep)]]
                if rows is not None:
                    old = [c.take(pa.array(rows)) for c in old]
                new = [c if isinstance(c, pa.Array) else pa.array(c, t.type)
                       for c, t in zip(columns, list(types)[len(keep):], strict=True)]
                yield pa.RecordBatch.from_arrays(old + new, names=types.names)

    return df.select(*keep, text).mapInArrow(run, schema)
