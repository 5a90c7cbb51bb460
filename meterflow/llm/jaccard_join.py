"""Exact self-join of documents on the Jaccard similarity of their five-word shingles, as a metric-space join.

Sets within similarity ``t`` of each other are close in the metric of symmetric
differences, d(x, y) = |x| + |y| - 2 |x & y|.  Pivots are the single shingles, and a
pivot's Voronoi region holds the documents that contain it.  A document lies
equally far from all its own pivots, so it is copied into the regions near the
boundary: with pivot set p taken from x, the triangle inequality d(x, y) >=
|d(x, p) - d(y, p)| rules out every y that misses p once p has more than
(1 - t) |x| members.  The first (1 - t) |x| + 1 shingles in any order common to all
documents are therefore enough, and rare shingles come first in that order, which
keeps regions small.

The regions are then joined in two passes.  The first compares each region's most central
document with the others; the documents found within reach of it form a cell and need no
comparison with each other to be in one group.  The second compares what remains across
cells, inside windows: from the set sizes, the number of shared pivots, and how many members two sets can
still share before and after the pivot where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.text_blocks import TextBlock, map_text, mix, slices
from meterflow.operators.joins import broadcast_if_small
from meterflow.session import stored

SLOTS = 1 << 18
_SLOT = np.uint64(SLOTS - 1)


def frequency_levels(docs: DataFrame) -> np.ndarray:
    """A coarse frequency class for each of SLOTS groups of shingles, counted over all documents.

    0 is usual; frequent passages get higher classes.  The classes only order the
    shingles, so groups that mix rare and frequent ones cost time, not results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for piece in slices(batch, max_bytes=1 << 20):
                h = TextBlock(piece.column(0), lower=True).shingles()[1]
                total += np.bincount((h & _SLOT).astype(np.int64), minlength=SLOTS)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(total[slot])], names=["slot", "n"])

    rows = map_text(docs.select("text"), count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(SLOTS)
    n[rows.column("slot").to_numpy()] = rows.column("n").to_numpy()
    often = n / max(n.mean(), 1)
    return np.where(often > 1.5, np.minimum(63, 1 + 4 * np.log2(np.maximum(often, 1))), 0).astype(np.uint64)


def profiles(docs: DataFrame, percent: int) -> DataFrame:
    """(id, node, n, lead): a signature of the row's shingle set, its size, and its leading shingles.

    Rows with equal sets share a node; only the first of them with an id in a block
    of rows carries the leading shingles.
    """
    levels = frequency_levels(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, max_bytes=1 << 20):
                block = TextBlock(piece.column(1), lower=True)
                rows, h = block.shingle_sets()
                node, n = signatures(block.rows, rows, h)
                order = levels[(h & _SLOT).astype(np.int64)] << np.uint64(58) | h >> np.uint64(6)
                cuts = np.concatenate(([0], np.cumsum(n)))
                lead = n - -(-percent * n // 100) + (n > 0)
                again = np.ones(len(n), dtype=bool)
                named = np.flatnonzero(piece.column(0).is_valid().to_numpy(zero_copy_only=False))
                again[named[np.unique(node[named], return_index=True)[1]]] = False
                lead[again] = 0
                keys = [np.sort(order[a:b])[:k] for a, b, k in zip(cuts[:-1].tolist(), cuts[1:].tolist(), lead.tolist())]
                ends = np.concatenate(([0], np.cumsum(lead))).astype(np.int32)
                flat = np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(node.view(np.int64)), pa.array(n),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names=["id", "node", "n", "lead"])

    return map_text(docs, run, f"id {docs.schema['id'].dataType.simpleString()}, node long, n long, lead array<long>")


def signatures(count: int, rows: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(signature, size) of each row's set from its sorted (row, hash) members."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(h ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64)))
    cuts = np.searchsorted(rows, np.arange(count + 1))
    return mix(sums[cuts[1:]] - sums[cuts[:-1]]), np.diff(cuts)


def similar(pairs: DataFrame, docs: DataFrame, percent: int, broadcast_ids: int = 2_000_000) -> DataFrame:
    """The (a, b) pairs of ids whose texts reach the similarity, compared in full.

    Only the texts in question are shuffled: their ids are broadcast if they are
    at most ``broadcast_ids``, and joined otherwise.
    """
    pairs = stored(pairs.select("a", "b").distinct(), "candidate-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    if ids.limit(broadcast_ids + 1).count() <= broadcast_ids:
        ids = F.broadcast(ids)
    texts = docs.join(ids, "id", "left_semi")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text_a", 1 << 20):
                (ra, ha), (rb, hb) = (TextBlock(piece.column(i), lower=True).shingle_sets() for i in (2, 3))
                both = np.isin(mix(ha + ra.astype(np.uint64)), mix(hb + rb.astype(np.uint64)))
                na, nb, shared = (np.bincount(r, minlength=piece.num_rows) for r in (ra, rb, ra[both]))
                near = pa.array((100 * shared >= percent * (na + nb - shared)) & (shared > 0))
                yield piece.select([0, 1]).filter(near)

    kind = docs.schema["id"].dataType.simpleString()
    paired = (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )
    return map_text(paired, compare, f"a {kind}, b {kind}").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked id: the smallest id it can reach.

    Each round points every id and its larger neighbours at the smallest id next to
    it, then does the same among the smaller neighbours, until nothing changes; the
    number of rounds grows with the logarithm of the longest path.
    """

    def least(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))

    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(least(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = large.join(least(large), "u")
        small = near.select("u", F.col("m").alias("v")).union(near.select(F.col("v").alias("u"), F.col("m").alias("v")))
        after = stored(small.filter("u != v").distinct(), "links")
        # Done when every id points at one id that points at nothing.
        roots = after.select(F.col("v").alias("u")).distinct()
        if after.groupBy("u").count().filter("count > 1").isEmpty() and after.join(roots, "u", "left_semi").isEmpty():
            return after.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                roots.select("u", F.col("u").alias("component")))
        edges = after


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Per input row: its id, n_shingles and component_id, the smallest id reachable by links.

    Two documents link when their sets of five-word shingles (ASCII lower case)
    share at least ``percent`` of their union.  A text with fewer words is one
    shingle; a text without words links with nothing.  A row without an id takes
    no part and has no component; repeated ids count as one document with every
    text they carry.  Other columns of the input are ignored.  Shingles are compared
    by 64-bit hashes; intermediate tables go to the shared checkpoint folder.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(profiles(docs, percent), "shingle-profiles")
    named = rows.filter("n > 0 and id is not null")
    names = named.groupBy("node").agg(F.min("id").alias("id"))

    region = Window.partitionBy("key").orderBy("node")
    members = (
        named.select("node", "n", F.posexplode("lead").alias("pos", "key"))
        .select("key", "node", "n", "pos", F.first("node").over(region).alias("first"), F.lead("node").over(region).alias("next"))
        .filter("(next is null or next != node) and (node != first or next is not null)").select("key", "node", "n", "pos")
    )
    members = stored(members, "regions")  # of two or more different sets

    def window(shared: str, a: str, b: str, part: int = 1) -> str:
        """Whether sets of these sizes that share so many leading shingles can be similar enough."""
        need = f"ceil({percent} * ({a} + {b}) / {100 + percent})"
        rest = f"(ceil({percent} * greatest({a}, {b}) / 100) - 1)"
        return (f"{shared} * {part} >= {need} - {rest} and 100 * least({a}, {b}) >= {percent} * greatest({a}, {b})")

    def by_id(pairs: DataFrame) -> DataFrame:
        return (pairs.join(names.select(F.col("node").alias("x"), F.col("id").alias("a")), "x")
                .join(names.select(F.col("node").alias("y"), F.col("id").alias("b")), "y"))

    # The pivot of a region is the member that shares most of its leading shingles: the original among its altered
    # copies.  A pair may meet under other pivots too, so a quarter of the shared shingles is enough to try it here.
    central = members.groupBy("node").agg((F.count(F.lit(1)) / F.first("n")).alias("share"))
    pivots = members.join(central, "node").groupBy("key").agg(F.max(F.struct("share", "node", "n")).alias("pivot"))
    cells = (
        members.join(pivots, "key").filter("node != pivot.node").groupBy(F.col("node").alias("x"), F.col("pivot.node").alias("y"))
        .agg(F.count(F.lit(1)).alias("shared"), F.first("n").alias("n"), F.first("pivot.n").alias("m"))
        .filter(window("shared", "n", "m", 4))
    )
    links = stored(similar(by_id(cells), docs, percent), "links")
    groups = components(links)

    cell = names.join(groups, "id", "left").select("node", F.coalesce("component", "id").alias("cell"))
    # Leading shingles that two sets share lie in a region of several sets: how many a set has before and after this one.
    # Behind the lead that ends first, the sets can share what the larger one has there, whatever regions that is in.
    own = Window.partitionBy("node")
    placed = members.join(cell, "node").select(
        "*", (F.row_number().over(own.orderBy("pos")) - 1).alias("before"), F.count(F.lit(1)).over(own).alias("open"),
    ).withColumn("after", F.expr("open - before - 1")).withColumn("left", F.expr("n - pos - 1")).drop("open", "pos")
    largest = (
        placed.groupBy("key", "cell").agg(F.count(F.lit(1)).alias("size"))
        .groupBy("key").agg(F.max_by("cell", F.struct("size", "cell")).alias("main"), F.count(F.lit(1)).alias("cells"))
        .filter("cells > 1").select("key", "main")
    )
    unsettled = stored(placed.join(largest, "key"), "unsettled-regions")
    outside = unsettled.filter("cell != main").selectExpr("key", "node x", "n nx", "cell cx", "before bx", "after ax", "left lx")
    behind = f"least(least(ax, ay) + ceil({percent} * greatest(nx, ny) / 100) - 1, lx, ly)"
    across = (
        outside.join(unsettled.selectExpr("key", "main", "node y", "n ny", "cell cy", "before by", "after ay", "left ly"), "key")
        .filter(f"cx != cy and (cy = main or x < y) and 100 * least(nx, ny) >= {percent} * greatest(nx, ny)")
        .filter(f"{100 + percent} * (least(bx, by) + 1 + {behind}) >= {percent} * (nx + ny)")
        .groupBy(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
        .agg(F.count(F.lit(1)).alias("shared"), F.max(F.greatest("nx", "ny")).alias("n"), F.min(F.least("nx", "ny")).alias("m"))
        .filter(window("shared", "n", "m"))
    )
    more = stored(similar(by_id(across), docs, percent), "links")
    if not more.isEmpty():
        groups = components(links.union(more))
    component = names.join(groups, "id", "left").select("node", F.coalesce("component", "id").alias("component"))
    return (
        rows.select("id", "n", F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col("node")).alias("node"))
        .join(component, "node", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns included, with one row left of each group of near copies, that with the smallest id.

    Where ids repeat or are missing, each row is named by its id and its text, so no
    text goes because of another one under its id.
    """
    ids = docs.groupBy(F.col(id_col).alias("id")).count()
    if ids.filter("count > 1 or id is null").isEmpty():
        named, key = docs, F.col(id_col)
    else:
        key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
        named = docs.select(key.alias(id_col), text_col)
    groups = near_groups(named, id_col, text_col)
    dropped = stored(groups.filter(F.col("component_id") != F.col(id_col)).select(F.col(id_col).alias("__id")).distinct(), "near-copies")
    return docs.join(broadcast_if_small(dropped), key == F.col("__id"), "left_anti")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
