"""A small corpus through all stages of the pipeline; all texts and credentials are made up."""

import numpy as np

import corpus_pipeline
from meterflow.llm.exact_dedup import drop_copies
from meterflow.llm.jaccard_join import drop_near_copies, near_groups

WORDS = "the of and river stone light carries morning across quiet fields toward old harbor where boats wait".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, base string, linked int"


def prose(seed, n=80):
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{'' if i < 6 else j % 37}" for i, j in zip(rng.integers(0, len(WORDS), n), rng.integers(0, 999, n)))


def corpus():
    a, b, c, d = (prose(i) for i in range(4))
    texts = [(1, a), (2, a.replace(" ", "\n", 5)), (2, b), (2, b), (3, b + " more words"), (None, c), (4, c), (5, d + " password=abcdef99"),
             (5, d + " password=abcdef99 too"), (6, "too short"), (7, None), (8, "again and again " * 20), (None, prose(9))]
    return [(i, t, "en", "web", t and len(t), f"b{n}", n) for n, (i, t) in enumerate(texts)]


def test_every_stage(spark, scratch):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, scratch).collect(), SCHEMA)
        left.append(sorted(r.linked for r in docs.collect()))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "base", "linked"]
    quality, exact, near, secrets = left
    assert quality == [0, 1, 2, 3, 4, 5, 6, 7, 8, 12]  # short, empty and looping texts go
    # Text a stays with id 1, text b under the repeated id 2 once, text c with the id it has.
    assert exact in ([0, 2, 4, 6, 7, 8, 12], [0, 3, 4, 6, 7, 8, 12])
    assert near in ([0, 2, 6, 7, 12], [0, 3, 6, 7, 12], [0, 2, 6, 8, 12], [0, 3, 6, 8, 12]) and secrets == near
    rows = {r.linked: r for r in docs.collect()}
    kept = rows.get(7) or rows[8]
    assert "[secret]" in kept.text and "abcdef99" not in kept.text and kept.n_chars == len(kept.text) and kept.base == f"b{kept.linked}"
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.count() == len(near) and packed.select("sequence_id").distinct().count() == 1


def test_copies_are_dropped_by_row(spark):
    rows = [(1, "x  y"), (2, "x y"), (2, "unique text one"), (3, "z"), (3, "z"), (None, "x y"), (None, "only here"), (None, "only here")]
    got = drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == [(1, "x  y"), (2, "unique text one"), (3, "z"), (None, "only here")]


def test_near_copies_beside_a_row_without_an_id(spark):
    text = prose(1)
    docs = spark.createDataFrame([(None, text), (1, text), (2, text + " more")], "doc_id long, text string").coalesce(1)
    assert {(r.doc_id, r.component_id) for r in near_groups(docs).collect()} == {(None, None), (1, 1), (2, 1)}
    rows = [(1, text), (2, text + " more"), (2, prose(2)), (None, prose(3))]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([rows[0], rows[2], rows[3]], key=repr)
