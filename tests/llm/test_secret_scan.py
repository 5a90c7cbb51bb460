"""Secret spans against a plain search with Python's regular expressions; all credentials are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from meterflow.llm.secret_scan import BASE, KINDS, ROLES, WEAK, blank_out, find_secrets

SCOPE = 200


def all_matches(text):
    found = []
    for kind, (pattern, group, least) in {**BASE, **WEAK}.items():
        found += [(m.start(), KINDS.index(kind), m.end()) for m in re.finditer(pattern, text or "") if len(m.group(group)) >= least]
    return found


def expected(text):
    """(base, linked): every weak part is compared with every other part."""
    parts, linked = all_matches(text), set()
    for a in parts:
        role = ROLES[KINDS[a[1]]]
        for b in parts:
            apart = max(a[0] - b[2], b[0] - a[2])
            fits = ROLES[KINDS[b[1]]] == ("identifier" if role == "secret" else "secret")
            if a[1] >= len(BASE) and fits and apart <= SCOPE and (apart >= 0 or role == "endpoint"):
                linked.add(a)
    return sorted(p for p in parts if p[1] < len(BASE)), sorted(linked)


def blanked(text, spans):
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def made_up_texts():
    rng = random.Random(6)
    letters = "ABCDEFabcdef0123456789"

    def word(n):
        return "".join(rng.choice(letters) for _ in range(n))

    makers = [lambda: f"user={word(4)}", lambda: f"Password : '{word(rng.randint(3, 9))}'", lambda: "AKIA" + word(18).upper(), lambda: word(40),
              lambda: word(30).lower(), lambda: f"db://host/{word(3)}?token={word(8)}", lambda: "x" + "é " * rng.randint(1, 150),
              lambda: "https://h.example/" + "a/" * 300 + f"?secret={word(9)}&" + "b" * 500]
    yield from [None, "", "nothing here", "db://host.example/?token=abcdef123456", "token=abc " * 700]
    for _ in range(120):
        yield " ".join(rng.choice(makers)() for _ in range(rng.randint(1, 9)))


def test_spans_equal_a_plain_search(spark):
    texts = list(made_up_texts())
    rows = [(None if i % 10 == 0 else i // 2, t, "x") for i, t in enumerate(texts)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, bucket string"))
    found = found.withColumn("clean", blank_out(F.col("text"), F.array_sort(F.concat("base", "linked")))).collect()
    got = sorted(((r.doc_id, r.text, [tuple(s) for s in r.base], [tuple(s) for s in r.linked], r.clean) for r in found), key=repr)
    want = []
    for i, text, _ in rows:
        base, linked = expected(text)
        want.append((i, text, base, linked, text and blanked(text, sorted(base + linked))))
    assert got == sorted(want, key=repr)
    assert sum(bool(r[3]) for r in got) > 20


@pytest.mark.parametrize("n", [127, 128, 129, 20_000])
def test_long_lists_of_matches(spark, n):
    text = "é password=abcdef0" * n
    r = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).withColumn("clean", blank_out(F.col("text"), F.col("base"))).first()
    assert [tuple(s) for s in r.base] == sorted(all_matches(text)) and len(r.base) == n
    assert r.clean == blanked(text, sorted(all_matches(text)))
