"""The tree of openings against a plain one."""

import random
import re
from hashlib import sha256

import pytest

from panelstat.llm import prefixes


def plain_tree(convs: dict[int, list[tuple]]) -> set[tuple]:
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children, leaves, saved = {p: 0 for p in members}, {p: 0 for p in members}, {p: 0 for p in members}
    for p in members:
        if p:
            children[p[:-1]] += 1
    for p, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += children[p] == 0
            saved[p[:depth]] += (len(own) - 1) * words
    ends = lambda p: sha256(",".join(str(c) for c in sorted(members[p]) if len(convs[c]) == len(p)).encode()).hexdigest()
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], ends(p)) for p, m in members.items()}


def made_up(seed: int) -> dict[int, list[tuple]]:
    draw = random.Random(seed)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["hi", "two words", "", "a\tb  c"]))
    convs = {k: [turn() for _ in range(draw.choice([0, 1, 2, 3, 7]))] for k in range(60)}
    long = [turn() for _ in range(45)]
    convs |= {100 + k: long[: draw.randint(30, 45)] + [turn()] * draw.randint(0, 2) for k in range(12)}
    return convs | {200 + k: long[:3] for k in range(15)}


@pytest.mark.parametrize("seed", range(4))
def test_tree_equals_plain_one(spark, seed):
    convs = made_up(seed)
    rows = [(c, k, r or None, t or None, "own") for c, turns in convs.items() for k, (r, t) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nowhere", "own")], "conv_id long, turn int, role string, text string, depth string")
    found = prefixes.prefix_tree(turns, spark.createDataFrame([(c,) for c in convs], "conv_id long")).collect()
    assert {tuple(r) for r in found} == plain_tree(convs) and len(found) == len({tuple(r) for r in found})


def test_repeated_and_unnumbered_turns(spark):
    rows = [(1, None, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, "user", "b")]
    found = prefixes.prefix_tree(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    b, a = ("user", "b"), ("user", "a")
    assert {tuple(r) for r in found.collect()} == plain_tree({1: [b, a, a], 2: [b]})


def test_conversations_without_turns_and_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert not prefixes.prefix_tree(none).collect()
    found = prefixes.prefix_tree(none, spark.createDataFrame([(4,), (3,)], "conv_id long"))
    assert {tuple(r) for r in found.collect()} == plain_tree({3: [], 4: []})
