"""Remove passages that an earlier document already holds, byte by byte, by refining buckets of equal beginnings.

As when a suffix array is built by bucket refinement, text positions start in
buckets of equal q-grams, and a bucket splits by the bucket ids found at later
offsets: 8 bytes give 16, 16 give 32, 32 give a whole passage of 50.  A bucket id is
a digest of the bytes it stands for, so tasks name a bucket alike without talking.
Only positions whose bucket spans several documents are refined further:

1. Each 50-byte window belongs to the smallest 20-gram id inside it, and
   neighbouring windows with the same one form a run, so few runs need comparing.
2. Runs meet by q-gram.  One that an earlier document holds unchanged is settled.
3. Where different runs share a q-gram, their windows are refined to full length and
   meet once more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.text_blocks import map_text, mix, slices
from meterflow.session import stored

PASSAGE, GRAM = 50, 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = "bucket int, ids binary, sizes binary, grams binary, keys binary, known_ids binary, known binary"
_FOUND = "id long, shared array<long>, open array<long>"


def refine(ids: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Ids of the deeper buckets that positions fall in, from their own bucket and the one at a later offset."""
    return mix(ids * _SPREAD + later)


class Runs:
    """The texts of some rows with the runs of windows that share their smallest q-gram."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        n = max(0, len(self.data) - PASSAGE + 1)
        words = np.ndarray(len(self.data), "<u8", np.concatenate((self.data, np.zeros(8, np.uint8))), strides=(1,))
        first = mix(words + np.uint64(1))
        self.depth16 = refine(first[:-8], first[8:])
        low = refine(self.depth16[:-(GRAM - 16)], self.depth16[GRAM - 16:])
        span, width = 1, PASSAGE - GRAM + 1
        while span < width:
            step = min(span, width - span)
            low = np.minimum(low[:-step], low[step:])
            span += step
        low = low[:n]
        new = np.ones(n, bool)
        new[1:] = low[1:] != low[:-1]
        ends = self.offsets[1:]
        cuts = np.concatenate((self.offsets[:-1], ends - PASSAGE + 1))
        new[cuts[(cuts >= 0) & (cuts < n)]] = True
        starts = np.flatnonzero(new)
        stops = np.append(starts[1:], n)[:len(starts)]
        # Periodic text can keep one q-gram for long; pieces of one width keep every byte inside the digest.
        pieces = -(-(stops - starts) // width)
        if len(pieces) and pieces.max() > 1:
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts, last = np.repeat(starts, pieces) + nth * width, np.repeat(stops, pieces)
            stops = np.minimum(starts + width, last)
        row = np.searchsorted(self.offsets, starts, side="right") - 1
        inside = starts + PASSAGE <= self.offsets[row + 1]
        self.starts, self.stops, self.row = starts[inside], stops[inside], row[inside]
        self.grams = low[self.starts]
        sizes = (self.stops - self.starts).astype(np.uint64)
        self.keys = refine(refine(self.passages(self.starts), self.passages(self.stops - 1)), sizes)

    def passages(self, at: np.ndarray) -> np.ndarray:
        """Bucket ids at full passage length."""
        d = self.depth16
        return refine(refine(d[at], d[at + 16]), refine(d[at + 18], d[at + 34]))

    def windows(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, row) of every window of the given runs."""
        sizes = self.stops[runs] - self.starts[runs]
        nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.repeat(self.starts[runs], sizes) + nth, np.repeat(self.row[runs], sizes)


def among(row: np.ndarray, value: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each row's value is in that row's list."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    listed = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).view(np.uint64)
    if not len(listed) or not len(value):
        return np.zeros(len(value), bool)
    names, code = np.unique(listed, return_inverse=True)
    at = np.minimum(np.searchsorted(names, value), len(names) - 1)
    wanted = np.repeat(np.arange(len(lists)), sizes) * len(names) + code
    return np.isin(row * len(names) + at, wanted) & (names[at] == value)


def _first(ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, head): rows sorted by key and id without repeats, and the place of each one's smallest id."""
    order = np.lexsort((ids, keys))
    i, k = ids[order], keys[order]
    new = np.ones(len(k), bool)
    new[1:] = (k[1:] != k[:-1]) | (i[1:] != i[:-1])
    order, k = order[new], k[new]
    lead = np.ones(len(k), bool)
    lead[1:] = k[1:] != k[:-1]
    return order, np.flatnonzero(lead)[np.cumsum(lead) - 1] if len(k) else order


def _blocks(ids: np.ndarray, grams: np.ndarray | None, keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket: for every key its smallest id, and for the other ids the keys already known as shared."""
    order, head = _first(ids, keys)
    leads = head == np.arange(len(head))
    by = keys if grams is None else grams
    bucket = (mix(by ^ _SPREAD) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    parts = []
    for some in (order[leads], order[~leads]):
        some = some[np.lexsort((ids[some], bucket[some]))]
        parts.append((some, np.searchsorted(bucket[some], np.arange(buckets + 1, dtype=np.uint64))))
    rows = []
    (sent, a), (known, b) = parts
    for n in range(buckets):
        s, k = sent[a[n]:a[n + 1]], known[b[n]:b[n + 1]]
        if len(s) + len(k):
            names, sizes = np.unique(ids[s], return_counts=True)
            # Five bytes of the q-gram's id are enough beside the bucket: they only choose what is compared.
            short = b"" if grams is None else grams[s].view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
            rows.append((n, names.tobytes(), sizes.astype(np.uint32).tobytes(), short, keys[s].tobytes(),
                         ids[k].tobytes(), keys[k].tobytes()))
    kinds = [pa.int32(), *[pa.binary()] * 6]
    names = ["bucket", "ids", "sizes", "grams", "keys", "known_ids", "known"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, kinds)], names=names)


def _lists(ids: np.ndarray, keys: np.ndarray, shared: np.ndarray) -> pa.Table:
    """One row per id with its shared keys and its open ones."""
    order = np.lexsort((~shared, ids))
    ids, keys, shared = ids[order], keys[order].view(np.int64), shared[order]
    names, begin = np.unique(ids, return_index=True)
    ends = np.append(begin[1:], len(ids))
    count = np.concatenate(([0], np.cumsum(shared)))
    split = count[ends] - count[begin]
    columns = []
    for flag, sizes in ((shared, split), (~shared, ends - begin - split)):
        columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(keys[flag])))
    return pa.table([pa.array(names), *columns], names=["id", "shared", "open"])


def _meet(blocks: pa.Table) -> pa.Table:
    """Compare one bucket's keys: shared ones have an earlier document, open ones only a q-gram in common with another."""
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(blocks.column(name).to_pylist()), kind)

    ids, keys = np.repeat(joined("ids", np.int64), joined("sizes", np.uint32)), joined("keys", np.uint64)
    short = joined("grams", np.uint8).reshape(-1, 5)
    order, head = _first(ids, keys)
    shared = head != np.arange(len(head))
    opened = np.zeros(len(order), bool)
    if len(short):
        grams = np.zeros((len(short), 8), np.uint8)
        grams[:, :5] = short
        lead = order[~shared]
        _, group, size = np.unique(grams.view(np.uint64).ravel()[lead], return_inverse=True, return_counts=True)
        opened[~shared] = size[group] > 1
    some = shared | opened
    known, hidden = joined("known_ids", np.int64), joined("known", np.uint64)
    return _lists(np.concatenate((ids[order][some], known)), np.concatenate((keys[order][some], hidden)),
                  np.concatenate((shared[some], np.ones(len(known), bool))))


def _compare(
    docs: DataFrame, pick: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | None, np.ndarray]], buckets: int,
    chunk: int = 32 << 20,
) -> DataFrame:
    """Bring equal keys of all documents together; per id the keys that are shared and those still open.

    Each task sends a key once for about ``chunk`` bytes of text, with its smallest id,
    so a passage that half of the documents hold is no larger than any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            ids, grams, keys = zip(*held)
            return _blocks(np.concatenate(ids), None if grams[0] is None else np.concatenate(grams), np.concatenate(keys), buckets)

        for batch in batches:
            for piece in slices(batch):
                held.append(pick(piece))
                size += piece.column(1).nbytes
                if size >= chunk:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    found = map_text(docs, run, _BLOCK).groupBy("bucket").applyInArrow(_meet, _FOUND)
    return found.groupBy("id").agg(F.flatten(F.collect_list("shared")).alias("shared"), F.flatten(F.collect_list("open")).alias("open"))


def _runs(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    runs = Runs(piece.column(1))
    return piece.column(0).to_numpy()[runs.row], runs.grams, runs.keys


def _open_windows(piece: pa.RecordBatch) -> tuple[np.ndarray, None, np.ndarray]:
    runs = Runs(piece.column(1))
    at, row = runs.windows(np.flatnonzero(among(runs.row, runs.keys, piece.column(2))))
    return piece.column(0).to_numpy()[row], None, runs.passages(at)


def _cut(piece: pa.RecordBatch) -> list[pa.Array]:
    """The removed spans and the remaining bytes of each row."""
    runs = Runs(piece.column(1))
    whole, part = (among(runs.row, runs.keys, piece.column(c)) for c in (2, 3))
    at, row = runs.windows(np.flatnonzero(part & ~whole))
    at = at[among(row, runs.passages(at), piece.column(4))]
    step = np.zeros(len(runs.data) + 1, np.int64)
    np.add.at(step, np.concatenate((runs.starts[whole], at)), 1)
    np.add.at(step, np.concatenate((runs.stops[whole] - 1, at)) + PASSAGE, -1)
    gone = np.cumsum(step)[:-1] > 0
    edge = np.zeros(len(gone) + 1, bool)
    edge[1:-1] = gone[1:] != gone[:-1]
    edge[runs.offsets] = True
    begin = np.flatnonzero(edge[:-1])
    end = np.append(begin[1:], len(gone))[:len(begin)]
    begin, end = begin[gone[begin]], end[gone[begin]]
    of = np.searchsorted(runs.offsets, begin, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(begin - runs.offsets[of]), pa.array(end - begin)], names=["start", "length"])
    ends = np.searchsorted(of, np.arange(len(piece) + 1))
    left = np.concatenate(([0], np.cumsum(~gone)))[runs.offsets]
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(piece), [None, pa.py_buffer(left), pa.py_buffer(runs.data[~gone])])
    return [pa.array(np.diff(runs.offsets)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans), kept.cast(pa.binary())]


def cut_shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = 64 << 20) -> DataFrame:
    """Per input row: its id, n_bytes, the removed ``spans`` (start, length; in bytes) and the remaining bytes ``kept``.

    A byte goes if a 50-byte string that covers it also starts in a document with a
    smaller id, judged on the texts as they came in; matches never cross documents.
    Ids are integers.  Null texts count as empty, and texts below 50 bytes stay whole.
    Rows that repeat an id count as one document and don't shorten each other.  A row
    without an id has no place in the order: it stays whole and shortens nothing.
    Other columns are ignored.  ``bucket_bytes`` is the text whose runs meet in one
    group, so the number of groups grows with the corpus.
    """
    conf = docs.sparkSession.conf
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(conf.get("spark.sql.shuffle.partitions")), size // bucket_bytes)
    named = texts.filter("id is not null")  # joined twice by id, from one shuffle of the texts
    runs = stored(_compare(named, _runs, buckets), "shared-runs")
    half = named.join(runs.filter("size(open) > 0").select("id", "open"), "id").select("id", "text", "open")
    windows = _compare(half, _open_windows, buckets).select("id", F.col("shared").alias("windows"))
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                yield pa.RecordBatch.from_arrays([piece.column(0), *_cut(piece)], names=["id", "n_bytes", "spans", "kept"])

    marked = named.join(runs, "id", "left").join(windows, "id", "left").select("id", "text", "shared", "open", "windows")
    unnamed = texts.filter("id is null").selectExpr("id", "text", *[f"cast(null as array<bigint>) {c}" for c in ("shared", "open", "windows")])
    cut = map_text(marked.union(unnamed), run,
                   "id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary")
    return cut.select(F.col("id").cast(kind).alias(id_col), "n_bytes", "spans", "kept")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    cut = cut_shared_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
