"""The trie of conversation beginnings against plain dictionaries; all turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from meterflow.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string"


def expected(talks):
    members, kids = defaultdict(list), defaultdict(set)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                kids[turns[:d - 1]].add(turns[:d])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        again = (len(ids) - 1) * len(node[-1][1].split()) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += again
            leaves[node[:d]] += node not in kids
    return sorted(
        ((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(kids.get(node, ())), leaves[node], saved[node],
          hashlib.sha256(",".join(map(str, sorted(c for c in ids if talks[c] == node))).encode()).hexdigest())
         for node, ids in members.items()), key=repr)


@pytest.mark.parametrize("cells", [1, 9, 1 << 20])
def test_random_conversations(spark, cells):
    rng = random.Random(cells)
    talks = {70_000 * c - 500_000: tuple((rng.choice("ab"), rng.choice(["hello", "so  it is", ""])) for _ in range(rng.choice((0, 1, 2, 3, 12))))
             for c in range(200)}
    talks |= {c: (("a", "hello"), ("b", "hello")) for c in range(1, 300)}  # one conversation that many ids share
    rows = [(c, t, role or None, text or None, "z") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    members = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = build_trie(spark.createDataFrame(rows, SCHEMA), members, cells=cells).collect()
    assert sorted(map(tuple, found), key=repr) == expected(talks)


def test_odd_rows(spark):
    rows = [(None, 1, "a", "lost", ""), (1, None, None, None, ""), (1, 0, "a", "x y", ""), (2, 5, "", "", None), (2, 5, "", "", None)]
    found = build_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=repr) == expected({1: (("", ""), ("a", "x y")), 2: (("", ""), ("", ""))})
    assert build_trie(spark.createDataFrame([], SCHEMA)).collect() == []
