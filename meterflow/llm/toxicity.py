"""Toxicity scores from an abuse lexicon matched with spelling errors and weighed by context."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.logistic import Logistic, held_out, sigmoid
from meterflow.llm.text_blocks import TextBlock, map_text, slices

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
# Bytes of the letter that each byte begins.
_BYTES = np.ones(256, dtype=np.int64)
_BYTES[192:224], _BYTES[224:240], _BYTES[240:] = 2, 3, 4
THRESHOLD = 0.3


def learn_lexicon(rows: DataFrame, support: int = 4, odds: float = 8.0) -> dict[str, float]:
    """Every word that marks toxic texts, with its log odds, from a bounded sample of rows of ``text`` and ``toxic`` (0/1).

    A word counts once for each different word before it, so that copies of a
    text weigh as much as one.
    """
    words = F.split(F.lower("text"), r"[^0-9a-z\x{80}-\x{10FFFF}]+")
    pairs = (
        rows.select("toxic", F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), words).alias("before"), words.alias("word"))).alias("p"))
        .select("toxic", "p.before", "p.word").filter("length(word) > 2").distinct()
    )
    counts = pairs.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    total = pairs.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).first()
    if not total.t or not total.c:
        return {}
    score = F.log((F.col("t") + 0.5) / (F.col("c") + 0.5) * (total.c / total.t))
    best = (counts.withColumn("score", score).filter((F.col("t") >= support) & (F.col("score") >= np.log(odds)))
            .orderBy(F.desc(F.col("score")), "word"))
    return {r.word: r.score for r in best.collect()}


def _code(letter: str) -> int:
    """A letter's UTF-8 bytes as one number."""
    return int.from_bytes(letter.encode(), "little")


@dataclass(frozen=True)
class Automaton:
    """A table that follows all words of a block at once: the lexicon trie with up to one error.

    ``letters`` are the codes of the letters that occur in terms; ``step[state, place of the
    letter + 1]`` is the next state, with 0 for any other letter.  ``term`` is the matched
    term of a state or -1, and ``fuzzy`` whether the match needed an edit.
    """

    step: np.ndarray
    letters: np.ndarray
    term: np.ndarray
    fuzzy: np.ndarray
    longest: int


def build_automaton(terms: list[str], fuzzy_from: int = 5) -> Automaton:
    """Intersect the Levenshtein automata of the terms with their trie.

    A state is the set of trie nodes, each with the errors spent, that the letters
    read so far can lead to.  One letter may be missing, added or replaced, or two
    neighbours swapped: then the node names the letter that must still follow.
    Terms shorter than ``fuzzy_from`` letters match exactly.
    """
    children: list[dict[int, int]] = [{}]
    final: dict[int, int] = {}
    reach = [0]  # longest term below a node
    for i, word in enumerate(terms):
        node = 0
        reach[0] = max(reach[0], len(word))
        for b in map(_code, word):
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
                reach.append(0)
            node = children[node][b]
            reach[node] = max(reach[node], len(word))
        final[node] = i
    used = sorted({b for c in children for b in c})
    Place = tuple[int, int, int | None]

    def closed(found: set[Place]) -> frozenset[Place]:
        """With skipped letters, and without nodes that are also reached free of errors."""
        more = {(c, 1, None) for n, e, _ in found if e == 0 for c in children[n].values()}
        return frozenset(x for x in found | more if x[1] == 0 or ((x[0], 0, None) not in found or x[2]) and reach[x[0]] >= fuzzy_from)

    start = closed({(0, 0, None)})
    index, queue, table = {frozenset(): 0, start: 1}, [start], [[0] * (len(used) + 1)]
    for state in queue:
        row = []
        for b in [-1, *used]:
            after: set[Place] = set()
            for n, e, needed in state:
                if needed is not None:
                    if b == needed:
                        after.add((n, 1, None))
                    continue
                if b in children[n]:
                    after.add((children[n][b], e, None))
                if e == 0:
                    after.add((n, 1, None))
                    after.update((c, 1, None) for c in children[n].values())
                    after.update((children[c][b], 1, a) for a, c in children[n].items() if a != b and b in children[c])
            target = closed(after)
            if target not in index:
                index[target] = len(index)
                queue.append(target)
            row.append(index[target])
        table.append(row)
    term, fuzzy = np.full(len(index), -1), np.zeros(len(index), dtype=bool)
    for state, i in index.items():
        ends = sorted((e, final[n]) for n, e, needed in state if needed is None and n in final and (e == 0 or len(terms[final[n]]) >= fuzzy_from))
        if ends:
            fuzzy[i], term[i] = bool(ends[0][0]), ends[0][1]
    return Automaton(np.array(table), np.array(used, np.int64), term, fuzzy, max((len(t.encode()) for t in terms), default=0) + 4)


def find_terms(block: TextBlock, automaton: Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(byte position, term, whether misspelled) of every match in a lower-cased block; words are runs of letters and digits."""
    inside = _LETTER[block.data]
    edge = block.offsets[:-1][np.diff(block.offsets) > 0]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edge] = inside[edge]
    starts = np.flatnonzero(opens)
    closes = np.flatnonzero(~inside)
    ends = np.append(closes, len(inside))[np.searchsorted(closes, starts)]
    ends = np.minimum(ends, np.append(starts[1:], len(inside)))
    short = ends - starts <= automaton.longest
    starts, ends = starts[short], ends[short]
    place = np.zeros(256, np.int64)
    plain = automaton.letters[automaton.letters < 128]
    place[plain] = np.searchsorted(automaton.letters, plain) + 1
    state, live, at = np.ones(len(starts), dtype=np.int64), np.arange(len(starts)), starts.copy()
    while len(live):
        here = at[live]
        first = block.data[here]
        letter, size = place[first], _BYTES[first]
        wide = np.flatnonzero(size > 1)
        if len(wide):
            code = first[wide].astype(np.int64)
            for k in range(1, 4):
                more = size[wide] > k
                code[more] |= block.data[np.minimum(here[wide[more]] + k, len(block.data) - 1)].astype(np.int64) << 8 * k
            found = np.searchsorted(automaton.letters, code)
            letter[wide] = np.where(np.append(automaton.letters, -1)[found] == code, found + 1, 0)
        state[live] = automaton.step[state[live], letter]
        at[live] += size
        live = live[(at[live] < ends[live]) & (state[live] > 0)]
    hit = np.flatnonzero((automaton.term[state] >= 0) & (at >= ends))
    return starts[hit], automaton.term[state[hit]], automaton.fuzzy[state[hit]]


def quoted(block: TextBlock, at: np.ndarray) -> np.ndarray:
    """Whether each position stands between quotation marks on its line."""
    marks = np.flatnonzero(block.data == 34)
    lines = np.unique(np.concatenate((block.offsets, np.flatnonzero(block.data == 10) + 1)))
    line = np.searchsorted(lines, at, side="right")
    before = np.searchsorted(marks, at) - np.searchsorted(marks, lines[line - 1])
    after = np.searchsorted(marks, np.append(lines, len(block.data))[line]) - np.searchsorted(marks, at)
    return (before % 2 == 1) & (after > 0)


def evidence(block: TextBlock, automaton: Automaton, weights: np.ndarray, window: int = 200) -> np.ndarray:
    """Per row: plain, misspelled and quoted evidence, evidence close to other evidence, and its density."""
    at, term, fuzzy = find_terms(block, automaton)
    row, weight, quote = block.row_of(at), weights[term], quoted(block, at)
    near = np.zeros(len(at), dtype=bool)
    close = (np.diff(at) <= window) & (np.diff(row) == 0)
    near[1:] |= close
    near[:-1] |= close
    columns = [np.bincount(row, weights=weight * mask, minlength=block.rows)
               for mask in (~fuzzy & ~quote, fuzzy & ~quote, quote, near & ~quote)]
    density = (columns[0] + columns[1]) / np.maximum(block.n_words, 20)
    return np.column_stack((*np.log1p(columns), density))


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", sample: int = 20_000) -> DataFrame:
    """One row per document: its id, held_out, score (0 to 1) and predicted (score of at least THRESHOLD).

    ``labels`` has the id and ``toxic``.  The lexicon and the weights of the context
    are learned from at most ``sample`` labelled documents outside the held-out
    quarter, chosen by a hash of the id; whole texts are scored, and nothing but
    the text enters a score.  Null and empty texts get the score of a text without
    any match.  Repeated documents are scored one by one; of labels that disagree the
    higher one counts.  Without labels of both kinds every score is 0.
    """
    chosen = (
        labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col(id_col))).groupBy(id_col).agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64(id_col), id_col).limit(sample)
    )
    learning = docs.select(id_col, "text").join(F.broadcast(chosen), id_col)
    lexicon = learn_lexicon(learning)
    automaton, weights = build_automaton(list(lexicon)), np.array([*lexicon.values(), 0.0])

    def features(piece: pa.RecordBatch) -> np.ndarray:
        return evidence(TextBlock(pc.utf8_lower(piece.column(1))), automaton, weights)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                yield pa.RecordBatch.from_arrays([piece.column(2), pa.array(list(features(piece)))], names=["toxic", "x"])

    seen = map_text(learning, measure, "toxic int, x array<double>").toArrow().to_pydict() if lexicon else {"toxic": []}
    model = Logistic(np.array(seen["x"]), np.array(seen["toxic"])) if seen["toxic"] else None
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                p = sigmoid(model.logit(features(piece))) if model else np.zeros(piece.num_rows)
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(p)], names=[id_col, "score"])

    return (
        map_text(docs.select(id_col, "text"), score, f"`{id_col}` {kind}, score double")
        .select(id_col, held_out(F.col(id_col)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
