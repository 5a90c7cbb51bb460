"""Periodic runs against a search over every period; all texts are made up."""

import random

import numpy as np
import pytest

from meterflow.llm.periodic_runs import find_runs, mismatch


def runs_of(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i > start and i - start + q >= max(least, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def expected(text):
    words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    runs = runs_of(words)
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    rng = random.Random(2)
    yield from [None, "", " \n\t", "one", "la " * 12, "la " * 11, "a b " * 3000, "x" * 5000, "p q\tr\n" * 7 + "s " + "p q r " * 7]
    for _ in range(150):
        letters, n = rng.choice((1, 2, 3, 40)), rng.randint(1, 120)
        words = [f"w{rng.randrange(letters)}" for _ in range(n)]
        at, period = rng.randrange(n), rng.randint(1, n)
        yield " ".join(words[i] if i < at else words[min(n - 1, at + (i - at) % period)] for i in range(n))


def test_runs_and_collapsed_texts(spark):
    rows = [(i % 140, t, "y") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()), key=repr)
    assert found == sorted(((i, *expected(t)) for i, t, _ in rows), key=repr)


def test_no_rows_and_short_limit(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert find_runs(docs).collect() == []
    with pytest.raises(ValueError):
        find_runs(docs, min_length=4)


def test_squared_differences_are_exact():
    rng = np.random.default_rng(4)
    blocks, windows = rng.integers(0, 1 << 20, (5, 8), np.uint64), rng.integers(0, 1 << 20, (5, 23), np.uint64)
    windows[2, 4:12] = blocks[2]
    plain = [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, t[d:d + 8])) % (3 * 2 ** 30 + 1) for d in range(16)] for p, t in zip(blocks, windows)]
    assert mismatch(blocks, windows).tolist() == plain and plain[2][4] == 0
