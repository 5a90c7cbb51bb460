"""Document quality rules: repetition and length counts, then distance from the corpus's own languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.text_blocks import SHINGLE_WORDS, TextBlock, map_text, mix, slices
from meterflow.session import stored

# Classes of a byte that starts a character: lower case, upper case, digit, white
# space, sentence punctuation, other ASCII, beyond ASCII; 7 continues a character.
_CLASS = np.full(256, 5, dtype=np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[[32, *range(9, 14)]] = 3
_CLASS[list(b".,;:!?'\"()-")] = 4
_CLASS[128:192], _CLASS[192:] = 7, 6
CLASSES = 7
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Limits:
    """Thresholds: divergences are Jensen-Shannon distances in bits, 0 to 1.

    With ``min_reference_words`` words a language's own distributions are exact to
    a few thousandths of a bit.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    guard_words: int = 20
    class_divergence: float = 0.06
    class_noise: float = 1.5
    word_divergence: float = 0.14
    word_noise: float = 6.0
    common_words: int = 50
    min_reference_words: int = 5_000


def base_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """The counts of the base rules for each row of a block."""
    inside = block.filled & ((block.data & 0xC0) != 0x80)
    first, h = block.shingles()
    rows = block.word_row[first]
    keys = mix(h + rows.astype(np.uint64))
    repeated = np.isin(keys, _repeated(keys))
    cover = np.zeros(len(block.starts) + SHINGLE_WORDS, dtype=np.int64)
    np.add.at(cover, first[repeated], 1)
    np.add.at(cover, first[repeated] + SHINGLE_WORDS, -1)
    covered = np.cumsum(cover)[:len(block.starts)] > 0

    breaks = np.unique(np.concatenate((block.offsets[:-1], np.flatnonzero(block.data == 10) + 1)))
    breaks = breaks[breaks < len(block.data)]
    ends = np.append(breaks[1:], len(block.data))
    line_row = block.row_of(breaks)
    ends = np.where((ends > breaks) & (block.data[ends - 1] == 10), ends - 1, ends)  # without its line break
    with_word = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, breaks)
    lines = mix(block.spans(breaks, ends) + line_row.astype(np.uint64))[with_word]
    _, where, count = np.unique(lines, return_index=True, return_counts=True)
    again = np.bincount(line_row[with_word][where], weights=count - 1, minlength=block.rows)
    return {
        "n_words": block.n_words,
        "word_chars": block.count(inside),
        "n_symbols": block.count(_SYMBOL[block.data]),
        "n_dup_lines": again.astype(np.int64),
        "n_repeat_words": np.bincount(block.word_row[covered], minlength=block.rows).astype(np.int64),
    }


def _repeated(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return np.unique(keys[1:][keys[1:] == keys[:-1]])


def class_counts(block: TextBlock) -> np.ndarray:
    """Characters per class (columns) of each row."""
    kind = _CLASS[block.data]
    at = np.flatnonzero(kind < CLASSES)
    cells = block.row_of(at) * CLASSES + kind[at]
    return np.bincount(cells, minlength=block.rows * CLASSES).reshape(block.rows, CLASSES)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon divergence in bits of each row of counts p from the distribution q."""
    p = p / np.maximum(p.sum(axis=1, keepdims=True), 1)
    m = (p + q) / 2

    def relative(a: np.ndarray) -> np.ndarray:
        a = np.broadcast_to(a, m.shape)
        return np.sum(a * np.log2(np.where(a > 0, a, 1) / np.where(a > 0, m, 1)), axis=1)

    return (relative(p) + relative(q)) / 2


@dataclass(frozen=True)
class References:
    """Per language the distribution over character classes and over common words.

    ``words`` has for each language the places of its common words in the
    vocabulary, with all others in the last place, and their shares.
    """

    languages: list[str]
    classes: np.ndarray
    words: list[tuple[np.ndarray, np.ndarray]]
    vocabulary: np.ndarray

    def word_counts(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, place, occurrences) of the words in each row, by their place in the vocabulary."""
        width = len(self.vocabulary) + 1
        h = block.word_hashes()
        at = np.searchsorted(self.vocabulary, h)
        at = np.where(np.append(self.vocabulary, 0)[at] == h, at, width - 1)
        cells, n = np.unique(block.word_row.astype(np.int64) * width + at, return_counts=True)
        return cells // width, cells % width, n

    def nearest(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Class and word divergence from the language that is closest in sum."""
        if not self.languages:
            return np.zeros(block.rows), np.zeros(block.rows)
        chars, (row, place, n) = class_counts(block), self.word_counts(block)
        p = n / np.bincount(row, weights=n, minlength=block.rows)[row]
        best = np.full((2, block.rows), np.inf)
        for classes, (places, shares) in zip(self.classes, self.words):
            q = np.zeros(len(self.vocabulary) + 1)
            q[places] = shares
            q = q[place]
            m = (p + q) / 2
            both = p * np.log2(p / m) + q * np.log2(np.where(q > 0, q, 1) / m)
            # A word that the row lacks adds its whole share.
            by_word = (1 + np.bincount(row, weights=both - q, minlength=block.rows)) / 2
            found = np.stack((divergence(chars, classes), by_word))
            best = np.where(found.sum(axis=0) < best.sum(axis=0), found, best)
        return best[0], best[1]


def _counted(block: TextBlock, langs: np.ndarray) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per language the characters of each class, and its distinct words with their numbers."""
    chars, h, out = class_counts(block), block.word_hashes(), {}
    for lang in np.unique(langs):
        mine = langs == lang
        out[str(lang)] = (chars[mine].sum(axis=0), *np.unique(h[mine[block.word_row]], return_counts=True))
    return out


def learn_references(docs: DataFrame, limits: Limits = Limits(), chunk: int = 32 << 20) -> References:
    """Distributions of every language with ``min_reference_words`` words over all documents.

    Every word is counted in full, so the references are the same however the rows
    are dealt out.  A task adds up the words of ``chunk`` bytes of text before it sends
    them.  The driver receives the ``common_words`` most frequent words of each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                chars, words, n = zip(*parts)
                words, place = np.unique(np.concatenate(words), return_inverse=True)
                n = np.bincount(place, weights=np.concatenate(n), minlength=len(words)).astype(np.int64)
                keys = np.concatenate((np.arange(CLASSES), [0], words.view(np.int64)))
                kinds = np.repeat([0, 1, 2], [CLASSES, 1, len(words)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]).take(pa.array(np.zeros(len(keys), np.int32))), pa.array(kinds, pa.int32()), pa.array(keys),
                     pa.array(np.concatenate((sum(chars), [n.sum()], n)), pa.int64())], names=["lang", "kind", "key", "n"])

        for batch in batches:
            for piece in slices(batch):
                langs = piece.column(1).fill_null("").to_numpy(zero_copy_only=False)
                for lang, counts in _counted(TextBlock(piece.column(0)), langs).items():
                    held.setdefault(lang, []).append(counts)
                size += piece.column(0).nbytes
                if size >= chunk:
                    yield from flush()
                    held, size = {}, 0
        yield from flush()

    counts = stored(
        map_text(docs.select("text", F.col("lang").cast("string").alias("lang")), count, "lang string, kind int, key long, n long")
        .groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")), "language-counts")
    large = counts.filter((F.col("kind") == 1) & (F.col("n") >= max(1, limits.min_reference_words))).select("lang")
    # On its own, this limit is applied within each task before its words are sent on.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))
    common = counts.filter("kind = 2").withColumn("place", place).filter(F.col("place") <= limits.common_words).drop("place")
    found = counts.filter("kind < 2").union(common).join(large, "lang", "left_semi").orderBy(F.desc("kind"), "lang", "key").collect()
    known = {r.lang: r.n for r in found if r.kind == 1}
    vocabulary = np.unique(np.array([r.key for r in found if r.kind == 2], np.int64).view(np.uint64))
    classes, common = {x: np.zeros(CLASSES) for x in known}, {x: [] for x in known}
    for r in found:
        if r.kind == 0:
            classes[r.lang][r.key] = r.n
        elif r.kind == 2:
            common[r.lang].append((r.key, r.n))
    words = []
    for lang, total in known.items():
        keys, n = np.array(common[lang], np.int64).reshape(-1, 2).T
        n = np.append(n, max(0, total - n.sum()))
        words.append((np.append(np.searchsorted(vocabulary, keys.copy().view(np.uint64)), len(vocabulary)), n / n.sum()))
    shares = np.array([classes[x] / classes[x].sum() for x in known]).reshape(-1, CLASSES)
    return References(list(known), shares, words, vocabulary)


def judge(texts: pa.Array, langs: pa.Array, references: References, limits: Limits) -> dict[str, np.ndarray]:
    """Base counts, divergences and the verdict for each text."""
    block = TextBlock(texts)
    known = pc.is_in(langs.cast(pa.string()).fill_null(""), value_set=pa.array(references.languages, pa.string()))
    out = base_counts(block)
    n = out["n_words"]
    out["base_failed"] = (n < limits.min_words) | (100 * out["n_repeat_words"] > limits.max_repeat_percent * n)
    out["class_divergence"], out["word_divergence"] = references.nearest(block)
    per_word = 1 / np.maximum(n, 1)
    far = (out["class_divergence"] > limits.class_divergence + limits.class_noise * per_word) | (
        out["word_divergence"] > limits.word_divergence + limits.word_noise * per_word)
    out["kept"] = ~out["base_failed"] & ~(far & (n >= limits.guard_words) & known.to_numpy(zero_copy_only=False))
    return out


COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
           "class_divergence double, word_divergence double, kept boolean")


def apply_rules(docs: DataFrame, id_col: str = "doc_id", limits: Limits = Limits()) -> DataFrame:
    """One row per document with its counts, divergences and verdict.

    ``docs`` has the id, ``text`` and ``lang``; other columns are ignored.  A text
    fails with fewer than ``min_words`` words or when more than
    ``max_repeat_percent`` of them lie in repeated five-word windows.  A longer
    one also fails when its characters or its common words are distributed unlike
    those of every language of the corpus; below ``guard_words`` words there is too
    little text to tell, and the allowance shrinks with the length.  A language with
    fewer than ``min_reference_words`` words in all documents can't be told from
    noise, so its documents pass this part.  Null
    and empty texts have no words and fail; repeated rows are judged one by one.
    """
    references = learn_references(docs, limits)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                out = judge(piece.column(1), piece.column(2), references, limits)
                yield pa.RecordBatch.from_arrays([piece.column(0), *map(pa.array, out.values())], names=[id_col, *out])

    return map_text(docs.select(id_col, "text", F.col("lang").cast("string")), run, f"`{id_col}` {kind}, {COLUMNS}")


def drop_rejected(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs``, all columns included, that the rules keep."""
    references = learn_references(docs, limits)
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                yield piece.filter(pa.array(judge(piece.column(text), piece.column(lang), references, limits)["kept"]))

    return map_text(docs, run, docs.schema)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality counts and verdict."""
    return apply_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"))
