"""Label the language of every word with a linear-chain conditional random field, and of a text by its words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.logistic import held_out
from meterflow.llm.text_blocks import TextBlock, map_text, mix, slices

BUCKETS = 1 << 16
UNKNOWN = "und"


def word_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(feature buckets of each distinct word, index of the distinct word of each word).

    Features are the word itself, its first and last two and three bytes, and
    three inner trigrams; each kind has its own hash.
    """
    h = block.word_hashes()
    _, where, inverse = np.unique(h, return_index=True, return_inverse=True)
    a, b = block.starts[where], block.ends[where]
    spans = [(a, b), (a, np.minimum(a + 2, b)), (a, np.minimum(a + 3, b)), (np.maximum(b - 2, a), b), (np.maximum(b - 3, a), b)]
    spans += [(np.minimum(a + k, b), np.minimum(a + k + 3, b)) for k in (1, 3, 5)]
    found = [mix(block.spans(x, y) + np.uint64(i)) % np.uint64(BUCKETS) for i, (x, y) in enumerate(spans)]
    return np.column_stack(found).astype(np.int64), inverse


@dataclass
class Chain:
    """Weights of the field: per feature and label, and per pair of neighbouring labels."""

    labels: list[str]
    emit: np.ndarray
    move: np.ndarray

    def states(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(forward, backward, weight) of every word, each scaled per word; scores are those of all words in a row.

        Each step handles one word of every sequence that is still running, so the
        Python work grows with the longest text, not with the number of words.
        """
        order = np.argsort(-lengths, kind="stable")
        first, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
        running = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
        weight = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
        move = np.exp(self.move - self.move.max())
        forward, backward = np.empty_like(weight), np.ones_like(weight)
        for t, n in enumerate(running.tolist()):
            at = first[:n] + t
            state = weight[at] * (forward[at - 1] @ move if t else 1)
            forward[at] = state / state.sum(axis=1, keepdims=True)
        for t in range(len(running) - 2, -1, -1):
            at = first[:running[t + 1]] + t
            state = (weight[at + 1] * backward[at + 1]) @ move.T
            backward[at] = state / state.sum(axis=1, keepdims=True)
        return forward, backward, weight

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The probability of each label for each word."""
        forward, backward, _ = self.states(scores, lengths)
        out = forward * backward
        return out / out.sum(axis=1, keepdims=True)

    def slopes(self, scores: np.ndarray, truth: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slope of the log likelihood by each word's scores, and by the transitions: true less expected numbers."""
        forward, backward, weight = self.states(scores, lengths)
        p = forward * backward
        wrong = np.eye(len(self.labels))[truth] - p / p.sum(axis=1, keepdims=True)
        follows = np.ones(len(truth), bool)
        follows[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
        after = np.flatnonzero(follows)
        before = after - 1
        # A pair's probability: the way up to the first word, the transition, then the second word and all after it.
        move = np.exp(self.move - self.move.max())
        ahead = weight[after] * backward[after]
        total = np.sum((forward[before] @ move) * ahead, axis=1, keepdims=True)
        pairs = np.zeros_like(self.move)
        np.add.at(pairs, (truth[before], truth[after]), 1)
        return wrong, pairs - (forward[before] / total).T @ ahead * move

    def fit(self, features: np.ndarray, truth: np.ndarray, length: int, rounds: int = 12, rate: float = 0.3) -> None:
        """Maximum likelihood by adaptive gradient steps on sequences of equal length."""
        emitted, moved = np.full(self.emit.shape, 1e-6, np.float32), np.full(self.move.shape, 1e-6)
        batch = 64 * length
        for _ in range(rounds):
            for a in range(0, len(truth), batch):
                f, y = features[a:a + batch], truth[a:a + batch]
                wrong, step = self.slopes(self.emit[f].sum(axis=1), y, np.full(len(y) // length, length))
                # Only the weights of features that occur in the batch change.
                order = np.argsort(f.ravel(), kind="stable")
                used, starts = np.unique(f.ravel()[order], return_index=True)
                slope = np.add.reduceat(wrong[order // f.shape[1]], starts)
                emitted[used] += slope ** 2
                self.emit[used] += rate * slope / np.sqrt(emitted[used])
                moved += step ** 2
                self.move += rate * step / np.sqrt(moved)


def learn_chain(docs: DataFrame, id_col: str, per_language: int, characters: int, length: int = 32) -> Chain:
    """Fit the field on code-switched sequences cut from a bounded sample of labelled texts.

    Every language with a labelled text is learned.  Up to ``per_language`` documents of each
    give ``characters`` characters each, from a place that depends on the id.
    Stretches of 4 to 16 words alternate between languages, which teaches the
    field how often the language changes and how it shows.
    """
    known = docs.filter(F.col("lang").isNotNull() & ~held_out(F.col(id_col))).select(id_col, F.col("lang").cast("string").alias("lang"))
    some = Window.partitionBy("lang").orderBy(F.xxhash64(id_col), id_col)
    chosen = known.withColumn("place", F.row_number().over(some)).filter(F.col("place") <= per_language)
    begin = F.pmod(F.xxhash64(id_col), F.greatest(F.length("text") - characters, F.lit(1))) + 1
    texts = (
        docs.select(id_col, "text").join(F.broadcast(chosen.select(id_col, "lang")), id_col)
        .select("lang", F.substring("text", begin.cast("int"), F.lit(characters)).alias("text")).orderBy("lang", F.xxhash64("text")).toArrow()
    )
    names = sorted(set(texts.column("lang").to_pylist()))
    chain = Chain(names, np.zeros((BUCKETS, len(names)), np.float32), np.zeros((len(names), len(names))))
    if not names or not texts.num_rows:
        return chain
    block = TextBlock(pc.utf8_lower(texts.column("text").combine_chunks()))
    features, inverse = word_features(block)
    label = np.searchsorted(names, texts.column("lang").to_pylist())[block.word_row]
    rng = np.random.default_rng(7)
    words, left = [], {i: np.flatnonzero(label == i) for i in range(len(names))}
    while left:
        i = rng.choice(sorted(left))
        n = int(rng.integers(4, 17))
        words.append(left[i][:n])
        left[i] = left[i][n:]
        if not len(left[i]):
            del left[i]
    order = np.concatenate(words)
    order = order[:len(order) // length * length]
    if len(order):
        chain.fit(features[inverse[order]], label[order], length)
    return chain


def identify(docs: DataFrame, id_col: str = "doc_id", per_language: int = 300, characters: int = 1000) -> DataFrame:
    """One row per document: its id, held_out, lang_pred and score (the mean probability of that language over the words).

    ``docs`` has the id, ``text`` and ``lang``; ``lang`` is used for learning only, outside
    the held-out quarter, from at most ``per_language`` rows of each language and ``characters``
    characters of each.  Whole texts are labelled; repeated rows one by one; of equally
    probable languages the first by name is given.  A null text, or one without a letter, is ``und`` with
    score 0, and so is every text when no language is known.
    """
    chain = learn_chain(docs, id_col, per_language, characters)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                text = piece.column(1)
                block = TextBlock(pc.utf8_lower(text))
                lettered = pc.match_substring_regex(text, r"\pL").fill_null(False).to_numpy(zero_copy_only=False) & bool(chain.labels)
                share = np.zeros((block.rows, max(1, len(chain.labels))))
                if chain.labels and len(block.starts):
                    features, inverse = word_features(block)
                    p = chain.marginals(chain.emit[features].sum(axis=1)[inverse], block.n_words)
                    share = np.column_stack([np.bincount(block.word_row, weights=w, minlength=block.rows) for w in p.T])
                    share /= np.maximum(block.n_words, 1)[:, None]
                best = share.argmax(axis=1)
                names = np.where(lettered, np.array(chain.labels or [UNKNOWN], dtype=object)[best], UNKNOWN)
                score = np.where(lettered, np.clip(share.max(axis=1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(names, pa.string()), pa.array(score)],
                                                 names=[id_col, "lang_pred", "score"])

    return (
        map_text(docs.select(id_col, "text"), run, f"`{id_col}` {kind}, lang_pred string, score double")
        .select(id_col, held_out(F.col(id_col)).alias("held_out"), "lang_pred", "score")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language."""
    return identify(spark.read.parquet(f"{tables_dir}/documents.parquet"))
