"""The conditional random field against full enumeration, and many made-up languages."""

from itertools import product

import numpy as np
import pytest

from meterflow.llm.language_id import Chain, identify


def likelihood(chain, scores, truth):
    """Log likelihood of one sequence, by adding up every labelling."""
    def score(labels):
        return sum(s[i] for s, i in zip(scores, labels)) + sum(chain.move[a, b] for a, b in zip(labels, labels[1:]))

    return score(truth) - np.log(sum(np.exp(score(x)) for x in product(range(len(chain.labels)), repeat=len(truth))))


@pytest.mark.parametrize("lengths", [[4], [1, 3], [5, 0, 2]])
def test_slopes_equal_full_enumeration(lengths):
    rng = np.random.default_rng(len(lengths))
    chain = Chain(list("abc"), np.zeros((1, 3)), rng.normal(size=(3, 3)))
    n = sum(lengths)
    scores, truth = rng.normal(size=(n, 3)), rng.integers(0, 3, n)
    cuts = np.cumsum([0, *lengths])

    def total():
        return sum(likelihood(chain, scores[a:b], truth[a:b].tolist()) for a, b in zip(cuts, cuts[1:]) if b > a)

    by_score, by_move = chain.slopes(scores, truth, np.array(lengths))
    for values, slopes in ((scores, by_score), (chain.move, by_move)):
        for at in np.ndindex(values.shape):
            values[at] += 1e-5
            high = total()
            values[at] -= 2e-5
            assert (high - total()) / 2e-5 == pytest.approx(slopes[at], abs=1e-6)
            values[at] += 1e-5


def test_seventy_languages_are_all_learned(spark):
    rng = np.random.default_rng(3)
    tongues = {f"l{i:02}": ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 5)) for _ in range(30)] for i in range(70)}
    rows = [(i * 70 + k, " ".join(rng.choice(words, 25)), lang) for i in range(12) for k, (lang, words) in enumerate(tongues.items())]
    rows += [(9000, None, "l00"), (9001, "12 !", None), (0, rows[0][1], "l00")]
    found = identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(found) == len(rows)
    truth = {r[0]: r[2] for r in rows}
    held = [r for r in found if r.held_out and r.doc_id < 9000]
    assert {r.lang_pred for r in found} == {*tongues, "und"} and all(r.lang_pred == truth[r.doc_id] for r in held)
