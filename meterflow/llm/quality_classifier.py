"""Quality scores from two classifiers that teach each other: one reads the text, one the record around it."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.logistic import held_out, newton_step, newton_sums, sigmoid, summed
from meterflow.llm.quality_rules import CLASSES, base_counts, class_counts
from meterflow.llm.text_blocks import TextBlock, map_text, slices
from meterflow.session import stored

SOURCE_BUCKETS, LANG_BUCKETS = 32, 8


def text_view(block: TextBlock) -> np.ndarray:
    """Shares of character classes, repetition, symbols and word lengths of each row."""
    chars, base = class_counts(block), base_counts(block)
    total, words = np.maximum(chars.sum(axis=1), 1), np.maximum(base["n_words"], 1)
    sizes = block.ends - block.starts
    spread = np.bincount(block.word_row, weights=sizes.astype(float) ** 2, minlength=block.rows) / words
    short = np.bincount(block.word_row, weights=sizes <= 3, minlength=block.rows) / words
    symbols, again = base["n_symbols"] / words, base["n_repeat_words"] / words
    return np.column_stack((chars / total[:, None], again, np.sqrt(again), symbols, np.sqrt(symbols), base["word_chars"] / words,
                            np.sqrt(spread), short, base["n_words"] == 0))


def record_view(block: TextBlock, source: list[str | None], lang: list[str | None]) -> np.ndarray:
    """What the record tells without reading: source, language, size and layout."""
    cells = np.zeros((block.rows, SOURCE_BUCKETS + LANG_BUCKETS))
    rows = np.arange(block.rows)
    cells[rows, [zlib.crc32((x or "").encode()) % SOURCE_BUCKETS for x in source]] = 1
    cells[rows, [SOURCE_BUCKETS + zlib.crc32((x or "").encode()) % LANG_BUCKETS for x in lang]] = 1
    size, lines = np.diff(block.offsets), block.count(block.data == 10) + 1
    return np.column_stack((cells, np.log1p(size), np.log(lines), np.log1p(size / lines)))


TEXT, RECORD = CLASSES + 8, SOURCE_BUCKETS + LANG_BUCKETS + 3
# Places of the two views in a stored row of features.
VIEWS = (slice(0, TEXT), slice(TEXT, TEXT + RECORD))


def unpack(column: pa.Array, mean: np.ndarray, scale: np.ndarray) -> list[np.ndarray]:
    """Both views of some stored rows, standardised, each with a column of ones."""
    x = np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)
    x = (x - mean) / scale
    return [np.column_stack((x[:, view], np.ones(len(x)))) for view in VIEWS]


def co_train(rows: DataFrame, rounds: int, sure: float, trust: float) -> Callable[[pa.Array], np.ndarray] | None:
    """A function from stored features to scores, learned from ``rows`` (x, y, aside); None without labels of both kinds.

    In each round a view learns from the labels and from the unlabelled rows whose
    log odds the other view puts beyond ``sure``.  Spark adds up the slopes and curvatures
    of labels and guesses apart; the driver weighs the guesses of a kind to ``trust``
    times the labels of that kind at most, so they can't drown them, and solves.
    Labelled rows kept ``aside`` then teach how to weigh the two views.
    """
    size = TEXT + RECORD

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        x = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.float32).reshape(-1, size).astype(float)
        y = batch.column(1).to_numpy()
        aside = batch.column(2).to_numpy(zero_copy_only=False)
        kinds = [np.sum((y == k) & ~aside) for k in (0, 1)]
        return np.concatenate(([len(x), *kinds], x.sum(axis=0), (x * x).sum(axis=0)))

    totals = summed(rows, spread, 3 + 2 * size)
    n, *labels = totals[:3].tolist()
    if not all(labels):
        return None
    mean = totals[3:3 + size] / n
    scale = np.sqrt(np.maximum(totals[3 + size:] / n - mean ** 2, 0)) + 1e-6
    widths = [TEXT + 1, RECORD + 1]
    weights = [np.zeros(w) for w in widths]
    teachers = None
    for turn in range(rounds + 1):
        for _ in range(8 if turn == 0 else 3):
            def slopes(batch: pa.RecordBatch) -> np.ndarray:
                views = unpack(batch.column(0), mean, scale)
                y, aside = batch.column(1).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
                parts = []
                for mine, other in ((0, 1), (1, 0)):
                    guess = views[other] @ teachers[other] if teachers else np.zeros(len(y))
                    for chosen, truth in ((~aside & (y >= 0), None), ((y < 0) & (guess < -sure), 0), ((y < 0) & (guess > sure), 1)):
                        slope, curve = newton_sums(views[mine][chosen], y[chosen] if truth is None else truth, weights[mine])
                        parts += [[chosen.sum()], slope, curve.ravel()]
                return np.concatenate(parts)

            found, at = summed(rows, slopes, sum(3 * (1 + w + w * w) for w in widths)), 0
            for mine, w in enumerate(widths):
                slope, curve = np.zeros(w), np.zeros((w, w))
                for kind in (None, 0, 1):
                    count, part = found[at], found[at + 1:at + 1 + w + w * w]
                    share = 1.0 if kind is None else min(1.0, trust * labels[kind] / max(count, 1))
                    slope += share * part[:w]
                    curve += share * part[w:].reshape(w, w)
                    at += 1 + w + w * w
                weights[mine] = newton_step(weights[mine], slope, curve, longest=1.0)
        teachers = list(weights)

    def logits(column: pa.Array) -> np.ndarray:
        both = [np.clip(v @ w, -30, 30) for v, w in zip(unpack(column, mean, scale), weights)]
        return np.column_stack((*both, np.ones(len(column))))

    blend = np.array([0.5, 0.5, 0.0])
    for _ in range(8):
        def weigh(batch: pa.RecordBatch) -> np.ndarray:
            chosen = batch.column(2).to_numpy(zero_copy_only=False)
            slope, curve = newton_sums(logits(batch.column(0))[chosen], batch.column(1).to_numpy()[chosen], blend)
            return np.concatenate((slope, curve.ravel()))

        found = summed(rows, weigh, 12)
        blend = newton_step(blend, found[:3], found[3:].reshape(3, 3), longest=1.0)
    return lambda column: sigmoid(logits(column) @ blend)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", rounds: int = 4, sure: float = 2.0, trust: float = 0.5,
                  threshold: float = 0.5) -> DataFrame:
    """One row per document: its id, held_out, score (0 to 1, higher is better) and kept.

    ``docs`` has the id, ``text``, ``source`` and ``lang``; ``labels`` the id and ``quality`` (0/1).
    Each whole text is read once, into a stored row of features.  The classifiers
    learn from all labelled and all unlabelled documents outside the held-out
    quarter (see :func:`co_train`).  Nulls count as empty.  Repeated documents are
    scored one by one; of labels that disagree the lower one counts.  Without labels
    of both kinds every document scores 1.
    """
    columns = [F.col(id_col), F.col("text"), F.col("source").cast("string"), F.col("lang").cast("string")]
    kind = docs.schema[id_col].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                block = TextBlock(piece.column(1))
                record = record_view(block, piece.column(2).to_pylist(), piece.column(3).to_pylist())
                x = np.column_stack((text_view(block), record)).astype(np.float32)
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array([row.tobytes() for row in x], pa.binary())], names=["id", "x"])

    rows = stored(map_text(docs.select(*columns), measure, f"id {kind}, x binary"), "quality-features")
    known = labels.filter("quality is not null").groupBy(F.col(id_col).alias("id")).agg(F.min("quality").cast("int").alias("y"))
    # A quarter of the labelled documents, by a hash of the id, weighs the two views against each other.
    aside = F.col("y").isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(4)) == 0)
    learning = rows.filter(~held_out(F.col("id"))).join(known, "id", "left").select("x", F.coalesce("y", F.lit(-1)).alias("y"), aside.alias("aside"))
    model = co_train(stored(learning, "quality-labels"), rounds, sure, trust)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                p = model(batch.column(1)) if model else np.ones(batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p)], names=["id", "score"])

    return (
        rows.mapInArrow(score, f"id {kind}, score double")
        .select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= threshold).alias("kept"))
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality."""
    return score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
