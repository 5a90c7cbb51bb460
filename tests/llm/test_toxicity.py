"""Misspelled terms against plain edit distance; terms and words are made up or mild."""

import random

import pyarrow as pa

from meterflow.llm.text_blocks import TextBlock
from meterflow.llm.toxicity import build_automaton, find_terms, score_documents


def one_edit(a, b):
    """Whether two words differ by one letter missing, added or replaced, or two neighbours swapped."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) < len(b):
        return a[i:] == b[i + 1:]
    return a[i + 1:] == b[i + 1:] or (a[i:i + 2] == b[i:i + 2][::-1] and a[i + 2:] == b[i + 2:])


def test_matches_equal_edit_distance():
    rng = random.Random(4)
    terms = ["idiot", "crétin", "dolt", "blockhead", "дурак", "idols", "块块块块块"]
    words = ["idoit", "cretin", "crétni", "dotl", "dolt", "дрyак", "дурка", "idiots", "块块块块", "idot", "x", "é"]
    for _ in range(4000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 2)):
            at, letter = rng.randrange(len(word)), rng.choice("diotéдк块a")
            word[at:at + rng.randint(0, 2)] = rng.choice(([], [letter], [*reversed(word[at:at + 2])], [letter, word[at]]))
            word = word or ["a"]
        words.append("".join(word))
    block = TextBlock(pa.array([" ".join(words[:50]), None, *words[50:]]))
    at, _, fuzzy = find_terms(block, build_automaton(terms))
    found = {}
    for a, f in zip(at.tolist(), fuzzy.tolist()):
        row = int(block.row_of(a))
        text = bytes(block.data[a:block.offsets[row + 1]]).decode()
        found.setdefault(text.split(" ")[0], set()).add(f)
    expected = {}
    for word in words:
        if word in terms:
            expected[word] = {False}
        elif any(len(t) >= 5 and one_edit(word, t) for t in terms):
            expected[word] = {True}
    assert found == expected and {"idoit", "cretin", "дурка"} <= set(found)


def test_unseen_misspellings_are_scored(spark):
    """Only the right spellings occur in texts to learn from, and more terms than a short list holds."""
    rng = random.Random(1)
    insults = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(4)) for _ in range(300)]
    fillers = [f"word{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(4800):
        words = rng.choices(fillers, k=20)
        if i % 2:
            words[5], words[9] = insults[i // 2 % 300], insults[i // 2 % 300]
        rows.append((i, " ".join(words)))
        labels += [(i, i % 2), (i, 0)]  # repeated labels that disagree
    missing = [(10_000 + i, f"word1 {w[1] + w[0] + w[2:]} word2 {w[:-1]} word3") for i, w in enumerate(insults)]
    rows += [*missing, (20_000, None), (20_001, "word1 word2")]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    score = {r.doc_id: r.predicted for r in found}
    held = {r.doc_id for r in found if r.held_out}
    learned = [10_000 + k for k in range(300) if sum(i // 2 % 300 == k and i not in held for i in range(1, 4800, 2)) > 3]
    assert len(learned) > 200 and all(score[i] for i in learned) and not score[20_000] and not score[20_001]
