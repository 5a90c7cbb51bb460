"""Tool call linking on made-up calls."""

import random

import pytest

from meterflow.llm.tool_calls import CYCLE, levels, link_calls

CALLS = "conv_id long, call_id string, turn long, name string, arguments string"


def test_calls_are_linked_ordered_and_checked(spark):
    calls = [(1, "a", 1, "f", '{"b": 1, "a": {"z":1,"y":[1, 2.50]}}')] * 2 + [
        (1, "b", 2, "f", '{"b": "$c"}'), (1, "c", 3, "f", '{"b":"$a","q":1}'), (1, "d", 4, "f", '{"b":"$e"}'),
        (1, "e", 5, "f", '{"b":"$d"}'), (2, "a", 1, "g", "{}"), (2, "h", 2, "f", "[]"), (2, "i", 3, "f", '{"b": "x"}'), (None, None, None, None, None)]
    results = [(1, "a", '{"ok": true}'), (1, "z", "text")]
    schemas = [("f", "b", "integer", True), ("f", "a", "object", False)]
    got = link_calls(spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string"),
                     spark.createDataFrame(results, "conv_id long, call_id string, content string"),
                     spark.createDataFrame(schemas, "name string, field string, type string, required boolean")).collect()
    rows = {(r.conv_id, r.call_id): r for r in got}
    assert len(got) == len(rows) == 10
    assert rows[1, "a"].message == '{"arguments":{"a":{"y":[1,2.5],"z":1},"b":1},"id":"a","name":"f","result":{"ok":true}}'
    assert [rows[1, c].level for c in "acbde"] == [0, 1, 2, None, None]  # d and e wait for each other
    assert rows[1, "a"].linked and not rows[1, "b"].linked and rows[1, "z"].problems == ["no call"]
    assert rows[1, "c"].problems == ["unknown q"] and rows[2, "a"].problems == ["unknown tool"]
    assert rows[2, "i"].problems == ["not integer: b"] and rows[2, "h"].problems == ["arguments are no JSON object"]


def test_results_without_an_id_stay_apart(spark):
    calls = spark.createDataFrame([(1, "a", 1, "f", "{}")], "conv_id long, call_id string, turn long, name string, arguments string")
    results = [(1, None, "x"), (1, None, "x"), (1, None, "y"), (None, None, "x"), (None, None, "z"), (None, "a", "v"), (None, "a", "w")]
    got = link_calls(calls, spark.createDataFrame(results, "conv_id long, call_id string, content string"),
                     spark.createDataFrame([], "name string, field string, type string, required boolean")).collect()
    texts = sorted(r.message.split('"result":"')[1][0] for r in got if r.problems == ["no call"])
    assert len(got) == 7 and texts == ["v", "w", "x", "x", "y", "z"] and not any(r.linked for r in got)


def longest_chains(needs):
    """Each call's level by repeated relaxation; a call whose level still rises after as many steps as there are calls waits in a circle."""
    level = dict.fromkeys(needs, 0)
    for step in range(2 * len(needs) + 1):
        for call, others in needs.items():
            level[call] = max([level[call]] + [level[o] + 1 for o in others if o in needs])
    return {call: x if x < len(needs) else CYCLE for call, x in level.items()}


@pytest.mark.parametrize("backward", [0, 0.02])
def test_levels_equal_the_longest_chains(spark, backward):
    rng = random.Random(7)
    want, calls = {}, []
    for conv in range(40):  # made-up references: few or many, some to unknown calls, some in circles
        n = rng.randrange(1, 25)
        needs = {f"c{i}": {f"c{rng.randrange(max(0, i - 4) - 1, i)}" for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))} for i in range(n)}
        for call in needs:
            if rng.random() < backward:
                needs[call].add(f"c{rng.randrange(n)}")
        want |= {(conv, call): x for call, x in longest_chains(needs).items()}
        calls += [(conv, call, 0, "f", str(["$" + o for o in sorted(others)]).replace("'", '"')) for call, others in needs.items()]
    got = {(r.conv_id, r.call_id): r.level for r in levels(spark.createDataFrame(calls, CALLS)).collect()}
    assert {call: got.get(call, 0) for call in want} == want and set(got) <= set(want)


def test_a_long_chain_and_a_long_circle(spark):
    chain = [(1, f"c{i}", i, "f", f'["$c{i - 1}"]') for i in range(300)]
    circle = [(2, f"c{i}", i, "f", f'["$c{(i - 1) % 45}"]') for i in range(45)] + [(2, "behind", 50, "f", '["$c3"]')]
    got = levels(spark.createDataFrame(chain + circle, CALLS)).collect()
    assert {r.call_id: r.level for r in got if r.conv_id == 1} == {f"c{i}": i for i in range(300)}
    assert {r.level for r in got if r.conv_id == 2} == {CYCLE} and len(got) == 346


def test_empty_tables(spark):
    none = spark.createDataFrame([], CALLS)
    assert link_calls(none, spark.createDataFrame([], "conv_id long, call_id string, content string"),
                      spark.createDataFrame([], "name string, field string, type string, required boolean")).collect() == []
