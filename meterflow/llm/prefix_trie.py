"""Merge conversations that begin alike into a trie, and measure what sharing their beginnings saves.

Equal conversations are counted first, so a conversation held by half of all ids is
one row.  The distinct ones are dealt out in ranges of their turn ids.  Each range
is a padded matrix of turn ids: rows are sorted, a row starts a node of some depth
where it differs from the row above in any turn up to there, and every figure of a
depth is one reduction over the rows between two starts.  A range only shares
nodes with its neighbours along its first and last row; those are added up
afterwards, less what both sides counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.joins import broadcast_if_small
from meterflow.session import stored

TURN_BYTES = 16
IDS_PER_PART = 1 << 16
NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = ("depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
         "parent_conv_id long, key binary, parent_key binary")
_EDGE = "shard int, piece int, first binary, last binary, words array<long>"


def conversation_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Per conversation: conv_id, the digests of its turns in order as ``path``, and the words of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), digest.alias("id"), words.alias("words")).alias("t"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id"), allowMissingColumns=True)
    return (
        rows.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
        .select("conv_id", F.unhex(F.array_join("t.id", "")).alias("path"), F.col("t.words").alias("words"))
    )


def _equal_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted parts of each path's conversation ids into one digest, part by part."""
    names = ["path", "words", "n", "conv_id", "ends"]
    path, rows = None, []

    def close() -> list:
        return [path, words, n, least, ends.hexdigest()]

    for batch in batches:
        for p, ids, w, count, first in zip(*(c.to_pylist() for c in batch.columns)):
            if p != path:
                if path is not None:
                    rows.append(close())
                path, words, n, least, ends = p, w, 0, first, hashlib.sha256()
            ends.update(((b"," if n else b"") + ids.encode()))
            n += count
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
            rows = []
    if path is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in close()], names=names)


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Each path once: how many conversations follow it, their smallest id and the digest of all their ids.

    The ids are listed in parts of a bounded range, then read part by part, so no
    row ever holds all ids of a common conversation.
    """
    part = F.floor(F.col("conv_id") / IDS_PER_PART)
    parts = paths.groupBy("path", part.alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"), F.first("words").alias("words"),
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    return (
        parts.repartition("path").sortWithinPartitions("path", "part").select("path", "ids", "words", "n", "conv_id")
        .mapInArrow(_equal_paths, "path binary, words array<long>, n long, conv_id long, ends string")
    )


def _keys(path: bytes, depth: int) -> list[bytes]:
    """A name for each node along a path, from the root to the given depth."""
    h, names = hashlib.blake2b(digest_size=TURN_BYTES), []
    for d in range(depth + 1):
        names.append(h.digest())
        h.update(path[d * TURN_BYTES:(d + 1) * TURN_BYTES])
    return names


def nodes(paths: list[bytes], words: list[list[int]], n: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The nodes of distinct paths, deepest figures included; those on the first and last path carry a key."""
    length = np.array([len(p) // TURN_BYTES for p in paths])
    width = int(length.max())
    ids_of = np.zeros((len(paths), 2 * width), np.uint64)
    ids_of[np.arange(2 * width) < 2 * length[:, None]] = np.frombuffer(b"".join(paths), ">u8")
    order = np.lexsort(ids_of.T[::-1]) if width else np.arange(len(paths))
    weight = np.zeros((len(paths), width + 1), np.int64)
    weight[:, 1:][np.arange(width) < length[:, None]] = np.concatenate(words)
    ids_of, weight, length, n, ids, ends = ids_of[order], weight[order], length[order], n[order], ids[order], ends[order]

    differs = np.ones((len(paths) + 1, width + 1), bool)
    differs[1:-1, 0] = False
    turn = (ids_of[1:] != ids_of[:-1]).reshape(len(paths) - 1, width, 2).any(axis=2)
    differs[1:-1, 1:] = np.logical_or.accumulate(turn, axis=1)
    begins = differs[:-1] & (np.arange(width + 1) <= length[:, None])
    leaf = differs[np.arange(1, len(paths) + 1), length]
    # Summed over a node's rows: words of all its conversations from its depth on, less each node's words once.
    spent = np.cumsum(weight[:, ::-1], axis=1)[:, ::-1] * n[:, None]
    stored_once = np.cumsum((weight * begins)[:, ::-1], axis=1)[:, ::-1]

    outer = [_keys(paths[order[i]], int(length[i])) for i in (0, -1)]
    found, least = [], None
    for d in range(width + 1):
        starts = np.flatnonzero(differs[:-1, d])
        stops = np.append(starts[1:], len(paths))
        some = length[starts] >= d
        total = np.minimum.reduceat(ids, starts)
        kids = np.add.reduceat(begins[:, d + 1].astype(np.int64), starts) if d < width else np.zeros(len(starts), np.int64)
        key, parent_key = np.full((2, len(starts)), None, object)
        for at, names in ((0, outer[0]), (-1, outer[1])):
            if d < len(names):
                key[at] = names[d]
        if d:
            parent = np.searchsorted(above, starts, side="right") - 1
            parent_key = above_key[parent]
        found.append([x[some] for x in (
            np.full(len(starts), d), total, np.add.reduceat(n, starts), kids, np.add.reduceat(leaf.astype(np.int64), starts),
            np.add.reduceat(spent[:, d] - stored_once[:, d], starts), np.where(length[starts] == d, ends[starts], None),
            least[parent] if d else np.full(len(starts), -1), key, parent_key)])
        above, above_key, least = starts, key, total
    return dict(zip((c.split()[0] for c in _NODE.split(", ")), map(np.concatenate, zip(*found))))


def _table(found: dict[str, np.ndarray]) -> list[pa.Array]:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    columns = [pa.array(found[name], kinds[kind]) for name, kind in (c.split() for c in _NODE.split(", "))]
    root = pa.array(found["depth"] == 0)
    columns[7] = pa.compute.if_else(root, None, columns[7])
    return columns


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring pieces both counted along the beginning that their touching paths share."""
    for batch in batches:
        for before, first, words in zip(*(c.to_pylist() for c in batch.columns)):
            a, b = (np.frombuffer(x, f"V{TURN_BYTES}") for x in (before, first))
            size = min(len(a), len(b))
            common = int(np.append(np.flatnonzero(a[:size] != b[:size]), size)[0])
            twice = np.concatenate(([0], np.array(words[:common], np.int64)))
            depth, none = np.arange(common + 1), np.full(common + 1, None, object)
            yield pa.RecordBatch.from_arrays(_table({
                "depth": depth, "conv_id": none, "n_convs": np.zeros(common + 1, np.int64), "n_children": -(depth < common).astype(np.int64),
                "n_leaves": np.full(common + 1, -int(common == len(a))), "saved_tokens": np.cumsum(twice[::-1])[::-1], "ends_sha256": none,
                "parent_conv_id": none, "key": np.array(_keys(first, common), object), "parent_key": none,
            }), names=[c.split()[0] for c in _NODE.split(", ")])


def build_trie(turns: DataFrame, members: DataFrame | None = None, cells: int = 1 << 21) -> DataFrame:
    """Per distinct beginning of a conversation one node, the beginning without turns included.

    ``turns`` has conv_id (an integer), turn, role and text; a conversation's turns are taken in
    the order of turn, null first, ties by role and text digest.  Null roles and texts count as
    empty.  ``members`` may add conversations without turns by conv_id.  Rows without a
    conv_id are left out, an empty table has no nodes, other columns are ignored.

    A node has the smallest conv_id that begins so (``conv_id``), its ``depth`` in turns, the
    conv_id of its parent, ``n_convs``, ``n_children``, ``n_leaves`` below or at it and
    ``saved_tokens``: the words not stored again if all conversations below it share their
    nodes.  ``ends_sha256`` is the digest of the ids that end there, ascending and joined by
    commas; a list might not fit into a row.  ``cells`` bounds the padded matrix of a piece.
    """
    order = ["path", "words", "n", "conv_id", "ends"]
    ranged = distinct_paths(conversation_paths(turns, members)).repartitionByRange("path").sortWithinPartitions("path")
    columns = [c.split()[0] for c in f"{_NODE}, {_EDGE.replace('array<long>', '')}".split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, widest, piece = [], 0, 0

        def close() -> pa.RecordBatch:
            paths, words, n, ids, ends, shard = zip(*held)
            found = _table(nodes(list(paths), list(words), np.array(n), np.array(ids), np.array(ends, object)))
            edge = [[shard[0]], [piece], [paths[0]], [paths[-1]], [words[0]]]
            kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
            # One more row than there are nodes tells how the piece begins and ends.
            arrays = [pa.concat_arrays([c, pa.nulls(1, c.type)]) for c in found]
            arrays += [pa.concat_arrays([pa.nulls(len(found[0]), k), pa.array(e, k)]) for e, k in zip(edge, kinds)]
            return pa.RecordBatch.from_arrays(arrays, names=columns)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                wide = max(widest, len(row[0]) // TURN_BYTES + 1)
                if held and wide * (len(held) + 1) > cells:
                    yield close()
                    held, piece, wide = [], piece + 1, len(row[0]) // TURN_BYTES + 1
                held.append(row)
                widest = wide
        if held:
            yield close()

    found = stored(ranged.select(*order, F.spark_partition_id().alias("shard")).mapInArrow(run, f"{_NODE}, {_EDGE}"), "trie-nodes")
    edges = found.filter("shard is not null").select(
        F.lag("last").over(Window.orderBy("shard", "piece")).alias("before"), "first", "words").filter("before is not null")
    plain = found.filter("shard is null").drop("shard", "piece", "first", "last", "words")
    outer = plain.filter("key is not null").unionByName(edges.mapInArrow(_corrections, _NODE)).groupBy("key").agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
        F.max("ends_sha256").alias("ends_sha256"), F.max("parent_key").alias("parent_key"))
    outer = stored(outer, "trie-edges")
    parents = broadcast_if_small(outer.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("outer_conv_id")))
    return (
        plain.filter("key is null").drop("key").unionByName(outer.drop("key"), allowMissingColumns=True)
        .join(parents, "parent_key", "left")
        .select("conv_id", "depth", F.coalesce("outer_conv_id", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
                "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
    )
