"""Vectorised word, line and shingle arithmetic over Arrow string columns.

Spark hands tasks whole Arrow batches; this module views the UTF-8 bytes of a
batch as one numpy array, so that finding words or hashing every five-word window
costs a few nanoseconds a byte instead of a Python call per word.  Words are
maximal runs of anything but ASCII white space (``[^\\x20\\x09-\\x0D]+``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SHINGLE_WORDS = 5
SHORT_BYTES = 16

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD1B54A32D192ED03)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}
_GROW = 1 << 18


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below size, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        grown = np.full(-(-size // _GROW) * _GROW, base, dtype=np.uint64)
        grown[0] = 1
        table = _powers[base] = np.cumprod(grown, dtype=np.uint64)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class TextBlock:
    """The texts of some rows as one byte array; null texts count as empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        if lower:
            self.data = _LOWER[self.data]
        self.offsets = offsets - offsets[0]
        self.rows = len(column)
        self._sums: np.ndarray | None = None
        filled = ~_WHITE[self.data]
        self.filled = filled
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        before = np.empty_like(filled)
        before[1:] = filled[:-1]
        before[edges] = False
        after = np.empty_like(filled)
        after[:-1] = filled[1:]
        after[self.offsets[1:][np.diff(self.offsets) > 0] - 1] = False
        self.starts = np.flatnonzero(filled & ~before)
        self.ends = np.flatnonzero(filled & ~after) + 1
        self.word_row = self.row_of(self.starts)
        self.n_words = np.bincount(self.word_row, minlength=self.rows).astype(np.int64)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row that each byte position belongs to."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """True bytes of the mask per row."""
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes in [start, end) for each pair.

        Longer spans get a cryptographic digest: sums of powers modulo 2 ** 64 are
        equal for some long texts of a regular pattern.
        """
        if self._sums is None:
            powers = _power_table(_BASE, len(self.data) + 1)[:len(self.data)]
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers, out=self._sums[1:])
        back = _power_table(_INVERSE, len(self.data) + 1)
        h = mix((self._sums[ends] - self._sums[starts]) * back[starts])
        long = np.flatnonzero(ends - starts > SHORT_BYTES)
        if len(long):
            raw = memoryview(np.ascontiguousarray(self.data))
            pairs = zip(starts[long].tolist(), ends[long].tolist())
            h[long] = np.frombuffer(b"".join(hashlib.blake2b(raw[a:b], digest_size=8).digest() for a, b in pairs), np.uint64)
        return h

    def word_hashes(self) -> np.ndarray:
        return self.spans(self.starts, self.ends)

    def shingles(self, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, hash) of every window of width words within one row."""
        words = self.word_hashes()
        first = np.arange(max(0, len(words) - width + 1))
        first = first[self.word_row[first] == self.word_row[first + width - 1]]
        h = np.zeros(len(first), dtype=np.uint64)
        for k in range(width):
            h = h * _STEP + words[first + k]
        return first, mix(h)

    def shingle_sets(self, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """(row, hash), sorted and distinct: each row's set of word windows.

        A row with fewer words than the width has its whole sequence as one
        member; a row without words has none.
        """
        first, h = self.shingles(width)
        rows = self.word_row[first]
        h = h.copy()
        cuts = np.searchsorted(rows, np.arange(self.rows + 1))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            h[a:b].sort()
        short = np.flatnonzero((self.n_words > 0) & (self.n_words < width))
        if len(short):
            begin = np.concatenate(([0], np.cumsum(self.n_words)))
            words, whole = self.word_hashes(), np.zeros(len(short), dtype=np.uint64)
            for k in range(width):
                more = self.n_words[short] > k
                whole[more] = whole[more] * _STEP + words[begin[short[more]] + k]
            rows = np.concatenate((rows, short))
            h = np.concatenate((h, mix(whole + self.n_words[short].astype(np.uint64))))
            order = np.argsort(rows, kind="stable")
            rows, h = rows[order], h[order]
        new = np.ones(len(h), dtype=bool)
        new[1:] = (h[1:] != h[:-1]) | (rows[1:] != rows[:-1])
        return rows[new], h[new]


def slices(batch: pa.RecordBatch, text: str = "text", max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about max_bytes of text, which bounds the arrays built from each piece."""
    sizes = pc.binary_length(batch.column(batch.schema.get_field_index(text))).fill_null(0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def map_text(
    rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType,
) -> DataFrame:
    """``rows.mapInArrow(run, schema)`` with batches of about 4 MB, unless the session sets its own size.

    Spark's own limit of 64 MB holds several times that in each task, on both sides of the pipe to Python.
    """
    conf, key = rows.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key, None) is None:
        conf.set(key, "4m")
    return rows.mapInArrow(run, schema)
