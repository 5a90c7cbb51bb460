"""Pack tokenised documents into fixed-length training sequences with minimum bin slack."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.text_blocks import TextBlock, map_text, slices
from meterflow.llm.token_ids import word_encoder
from meterflow.session import stored


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Copies of each length whose sum is as close to room as any choice gets, without exceeding it.

    Subset sums are the set bits of one integer, shifted once per power of two of
    a length's copies.  Longer lengths come first, and the search ends as soon as
    the room can be filled exactly, which keeps short lengths for later bins.
    """
    sums, steps, within = 1, [], (1 << room + 1) - 1
    for length in sorted((x for x in counts if 0 < x <= room and counts[x]), reverse=True):
        steps.append((length, sums))
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            sums |= sums << take * length & within
            left, take = left - take, take * 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        copies = 0
        while not before >> total - copies * length & 1:
            copies += 1
        if copies:
            chosen[length], total = copies, total - copies * length
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(repetitions, copies of each length) of the bins that hold all pieces.

    Each bin takes the longest piece left and the fullest feasible combination
    beside it.  The combination is repeated until one of its lengths runs out,
    so the plan depends on the lengths, never on the number of pieces.
    """
    left, plan = {x: n for x, n in counts.items() if n}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[x] // n for x, n in chosen.items())
        plan.append((times, chosen))
        for x, n in chosen.items():
            left[x] -= times * n
            if not left[x]:
                del left[x]
    return plan


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str = "doc_id", end_id: int = 0) -> DataFrame:
    """Tokenise every text, append end_id, and cut only what exceeds the capacity."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, max_bytes=1 << 20):
                ids, sizes = encoder.encode_block(TextBlock(part.column(1)))
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                sizes = sizes + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                at = (np.cumsum(sizes) - sizes)[row] + start
                crc = [zlib.crc32(ids[a:a + n]) for a, n in zip(at.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     pa.array(crc, pa.int64())], names=[id_col, "piece", "start", "length", "ids_crc32"])

    return map_text(
        docs.select(id_col, "text"), run, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces that have a length of 1 to capacity.

    The driver sees one count per length and plans the bins from them.  Pieces
    are then numbered within their length, in as many shares as there are shuffle
    partitions so that a frequent length isn't one task, and looked up in the plan.
    """
    spark = pieces.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = pieces.columns
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64(*columns), F.lit(shares)))
    sizes = pieces.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    rows, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for times, chosen in plan_bins(counts, capacity):
        offset = 0
        for length, copies in chosen.items():
            rows.append((length, used[length], used[length] + times * copies, copies, sequence, offset))
            used[length] += times * copies
            offset += length * copies
        sequence += times
    plan = spark.createDataFrame(rows, "length long, lo long, hi long, copies long, sequence long, offset long")
    order = Window.partitionBy("length", "share").orderBy(*columns)
    return (
        pieces.withColumn("place", F.row_number().over(order) - 1).join(first, ["length", "share"])
        .withColumn("place", F.col("place") + F.col("first"))
        .join(F.broadcast(plan), "length")  # a few rows per length, at most capacity lengths
        .filter("place >= lo and place < hi")
        .select(*columns, F.expr("sequence + (place - lo) div copies").alias("sequence_id"),
                F.expr("offset + (place - lo) % copies * length").alias("offset"))
    )


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """One row per piece of a document with its place in a training sequence.

    ``docs`` has the id and ``text``; other columns are ignored.  A null or empty
    text is the end id alone.  Only documents longer than the capacity are cut.
    Repeated rows are packed once each.  The pieces, a few numbers each, are
    written to the shared checkpoint folder so that texts are tokenised once.
    """
    return place(stored(cut_pieces(docs, tokenizer, capacity, id_col), "pieces"), capacity)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer)
