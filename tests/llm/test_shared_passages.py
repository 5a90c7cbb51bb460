"""Removal of passages that earlier documents hold, against a plain search; all texts are made up."""

import random

import pytest

from meterflow.llm.shared_passages import cut_shared_passages

SCHEMA = "doc_id long, text string, id string, shared int"


def expected(rows):
    """Per row: spans and remaining bytes, by looking up every 50-byte string in all documents."""
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    first = {}
    for i, text in texts:
        for p in range(len(text) - 49 if i is not None else 0):
            part = text[p:p + 50]
            first[part] = min(first.get(part, i), i)
    out = []
    for i, text in texts:
        gone = bytearray(len(text))
        for p in range(len(text) - 49 if i is not None else 0):
            if first[text[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        begins = [p for p in range(len(gone)) if gone[p] and (p == 0 or not gone[p - 1])]
        spans = [(p, (gone + b"\0").index(0, p) - p) for p in begins]
        out.append((i, len(text), spans, bytes(c for c, g in zip(text, gone) if not g)))
    return sorted(out, key=repr)


def found(spark, rows, **options):
    cut = cut_shared_passages(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), **options).collect()
    return sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in cut), key=repr)


QUOTE = "this sentence of well over fifty bytes is quoted in many places, word by word."
ROWS = [
    (None, QUOTE), (1, QUOTE + " one"), (2, None), (3, ""), (4, "x " + QUOTE), (4, "y " + QUOTE), (5, "a" * 400), (6, "b" + "a" * 300 + "c"),
    (7, QUOTE[:49]), (8, QUOTE[3:53] + "é" + QUOTE[20:75]), (9, (QUOTE + "\n") * 40), (-3, "ab" * 60), (10, "ba" * 40), (11, "é" * 30), (12, "é" * 25),
]


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_odd_rows(spark, broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        assert found(spark, ROWS) == expected(ROWS)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_random_quotes(spark):
    rng = random.Random(5)
    source = ["".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(4)] + ["na" * 150]
    rows = []
    for i in range(120):
        parts = []
        for _ in range(rng.randint(0, 4)):
            text, at = rng.choice(source), rng.randrange(250)
            parts += [text[at:at + rng.randint(1, 120)], "".join(rng.choice("xyz") for _ in range(rng.randint(0, 30)))]
        rows.append((rng.randint(0, 90), "".join(parts)))
    assert found(spark, rows, bucket_bytes=500) == expected(rows)


def test_no_rows(spark):
    assert found(spark, []) == []
