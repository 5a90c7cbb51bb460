"""Find stretches of a text that repeat with a period, such as a model or a template stuck in a loop.

A run of period q and at least two periods holds a whole aligned block of every
length up to about q / 2.  For each power of two, blocks of that length are
compared with the window that follows at all distances at once: the squared
differences of word numbers are summed by a convolution, in exact modular
arithmetic, and a zero marks the block's next occurrence.  Its distance is the
seed of a run, which is then extended both ways, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.text_blocks import TextBlock, map_text, slices

# A prime with 2 ** 30 dividing prime - 1, so transforms can be as long as any text, and a generator.
PRIME, GENERATOR = 3 * 2 ** 30 + 1, 5
_P = np.uint64(PRIME)
_roots: dict[tuple[int, bool], np.ndarray] = {}
RUNS = "array<struct<start: long, length: long, period: long>>"


def _powers(half: int, inverse: bool) -> np.ndarray:
    """The first half powers of a root of unity of order 2 * half."""
    if (half, inverse) not in _roots:
        root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
        root = pow(root, -1, PRIME) if inverse else root
        table = np.ones(1, np.uint64)
        while len(table) < half:
            table = np.concatenate((table, table * np.uint64(pow(root, len(table), PRIME)) % _P))
        _roots[half, inverse] = table
    return _roots[half, inverse]


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, its values left in bit-reversed order."""
    count, half = rows.shape[0], rows.shape[1] // 2
    while half:
        pair = rows.reshape(count, -1, 2, half)
        a, b = pair[:, :, 0], pair[:, :, 1]
        rows = np.stack(((a + b) % _P, (a + _P - b) % _P * _powers(half, False) % _P), axis=2)
        half //= 2
    return rows.reshape(count, -1)


def restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    count, size, half = rows.shape[0], rows.shape[1], 1
    while half < size:
        pair = rows.reshape(count, -1, 2, half)
        a, b = pair[:, :, 0], pair[:, :, 1] * _powers(half, True) % _P
        rows = np.stack(((a + b) % _P, (a + _P - b) % _P), axis=2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % _P


def mismatch(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Summed squared differences, modulo the prime, of each block from its window at every offset."""
    size, length = blocks.shape[1], windows.shape[1]
    padded = np.zeros((2, len(blocks), 1 << (length - 1).bit_length()), np.uint64)
    padded[0, :, :size], padded[1, :, :length] = blocks[:, ::-1], windows
    product = restore(transform(padded[0]) * transform(padded[1]) % _P)[:, size - 1:length]
    squares = np.zeros((len(windows), length + 1), np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % _P).sum(axis=1, dtype=np.uint64)[:, None]
    return (own + squares[:, size:] - squares[:, :-size] + np.uint64(2) * (_P - product)) % _P


def word_numbers(block: TextBlock) -> np.ndarray:
    """A number from 1 for each word, equal for equal words only."""
    sizes = np.concatenate(([0], np.cumsum(block.ends - block.starts)))
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(block.starts), [None, pa.py_buffer(sizes), pa.py_buffer(block.data[block.filled])])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1


def _next_pair(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """How far on in its row each word and its successor come together again; the number of words if never."""
    reach = np.full(len(words), len(words))
    pairs = words[:-1] * (words.max(initial=0) + 1) + words[1:]
    order = np.argsort(pairs, kind="stable")
    a, b = order[:-1], order[1:]
    same = (pairs[a] == pairs[b]) & (row[a] == row[b])
    reach[a[same]] = (b - a)[same]
    return reach


def _seeds(words: np.ndarray, ends: np.ndarray, reach: np.ndarray, known: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) of each aligned block of ``size`` words that occurs again in the window for this size.

    ``ends`` is where the row of each word ends, ``known`` how far a run of a period
    up to ``size`` goes on from it.  Inside such a run further occurrences only repeat its period.
    """
    low, high = (1, 6) if size == 2 else (2 * size - 1, 4 * size - 2)
    at = np.arange(0, len(words) - size + 1, size)
    # A word pair that doesn't come again within reach rules out the whole block.
    alone = np.concatenate(([0], np.cumsum(reach > high)))
    at = at[(alone[at + size - 1] == alone[at]) & (at + size + low <= ends[at])]
    at = at[known[at] < np.minimum(at + high + size, ends[at])]
    places, distances = [], []
    step = max(1, (1 << 18) // size)
    for some in (at[i:i + step] for i in range(0, len(at), step)):
        window = some[:, None] + np.arange(low, high + size)
        inside = window < ends[some][:, None]
        text = np.where(inside, words[np.minimum(window, len(words) - 1)], 0).astype(np.uint64)
        n, d = np.nonzero(mismatch(words[some[:, None] + np.arange(size)].astype(np.uint64), text) == 0)
        new = some[n] + d + low + size > known[some[n]]
        places.append(some[n][new])
        distances.append(d[new] + low)
    return (np.concatenate(places), np.concatenate(distances)) if places else (at, at)


def runs_of(words: np.ndarray, row: np.ndarray, offsets: np.ndarray, min_length: int) -> np.ndarray:
    """(first word, length, smallest period) of every run, by place; rows are given by their first words."""
    ends, reach = offsets[row + 1], _next_pair(words, row)
    found = np.zeros((0, 3), np.int64)
    size, longest = 2, int(np.diff(offsets).max(initial=0))
    while size == 2 or 2 * (2 * size - 1) <= longest:
        known = np.zeros(len(words) + 1, np.int64)
        short = found[found[:, 2] <= size]
        np.maximum.at(known, short[:, 0], short[:, 0] + short[:, 1])
        place, distance = _seeds(words, ends, reach, np.maximum.accumulate(known), size)
        order = np.lexsort((place, distance, row[place]))
        place, distance = place[order], distance[order]
        new = np.flatnonzero((np.diff(row[place], prepend=-1) != 0) | (np.diff(distance, prepend=0) != 0))
        for a, b in zip(new.tolist(), np.append(new[1:], len(place)).tolist()):
            first, q = int(offsets[row[place[a]]]), int(distance[a])
            text = words[first:offsets[row[place[a]] + 1]]
            breaks = np.concatenate(([-1], np.flatnonzero(text[:-q] != text[q:]), [len(text) - q]))
            after = np.unique(np.searchsorted(breaks, place[a:b] - first))
            start = breaks[after - 1] + 1
            length = breaks[after] - start + q
            long = length >= max(min_length, 2 * q)
            found = np.concatenate((found, np.column_stack((start + first, length, np.full(len(start), q)))[long]))
        size *= 2
    # The same stretch also repeats with every multiple of its period; the smallest comes first.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    same = (np.diff(found[:, 0], prepend=-1) == 0) & (np.diff(found[:, 1], prepend=-1) == 0)
    found = found[~same]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _join_words(block: TextBlock, keep: np.ndarray) -> pa.Array:
    """Each row's chosen words with one space between them."""
    row, start, end = block.word_row[keep], block.starts[keep], block.ends[keep]
    more = np.append(row[1:] == row[:-1], False)[:len(row)]  # a space follows
    sizes = end - start + more
    stops = np.cumsum(sizes)
    text = block.data[np.minimum(np.arange(sizes.sum()) + np.repeat(start - stops + sizes, sizes), len(block.data) - 1)]
    text[stops[more] - 1] = 32
    offsets = np.concatenate(([0], stops))[np.searchsorted(row, np.arange(block.rows + 1))]
    return pa.LargeStringArray.from_buffers(block.rows, pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 12) -> DataFrame:
    """Per input row: its id, its ``runs`` (start, length, period; in words) and the text ``collapsed`` to one period of each.

    A run is a stretch of at least ``min_length`` words (5 or more) and two periods that no
    neighbouring word continues; the period is its smallest.  Runs are listed by start,
    then period.  A word after the first period of any run is dropped, and the others
    are joined by one space.  Null and empty texts have no runs and collapse to an
    empty text; repeated rows are read one by one; other columns are ignored.
    """
    if min_length < 5:
        raise ValueError("min_length must be at least 5")
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text_col):
                block = TextBlock(piece.column(1))
                offsets = np.concatenate(([0], np.cumsum(block.n_words)))
                found = runs_of(word_numbers(block), block.word_row, offsets, min_length)
                gone = np.zeros(len(block.starts) + 1, np.int64)
                np.add.at(gone, found[:, 0] + found[:, 2], 1)
                np.add.at(gone, found[:, 0] + found[:, 1], -1)
                row = block.word_row[found[:, 0]]
                spans = pa.StructArray.from_arrays([pa.array(c) for c in (found[:, 0] - offsets[row], found[:, 1], found[:, 2])],
                                                   names=["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(block.rows + 1)), pa.int32()), spans)
                yield pa.RecordBatch.from_arrays([piece.column(0), lists, _join_words(block, np.cumsum(gone)[:-1] == 0)],
                                                 names=[id_col, "runs", "collapsed"])

    return map_text(docs.select(id_col, text_col), run, f"`{id_col}` {kind}, runs {RUNS}, collapsed string")
