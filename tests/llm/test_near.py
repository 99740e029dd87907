"""Near-duplicate classes and links against a comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from panelstat.llm import near
from panelstat.llm.near import keep_one_of_each, near_duplicates

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = tuple(WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))
    return {words[i : i + 5] for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    sets = {i: runs(t) for i, t in rows}
    links = {i: set() for i, _ in rows}
    ids = [i for i, s in sets.items() if s]
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            common = len(sets[a] & sets[b])
            if common and common >= 0.8 * (len(sets[a]) + len(sets[b]) - common):
                links[a].add(b)
                links[b].add(a)
    top = {i: i for i in links}
    for start in sorted(links):
        todo = [start] if top[start] == start else []
        while todo:
            for other in links[todo.pop()]:
                if top[other] > start:
                    top[other] = start
                    todo.append(other)
    return {i: (top[i], len(links[i])) for i in links}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def made_up():
    """Word salad with copies, small edits, a passage that many share and a large group of alike texts."""
    rng = random.Random(5)
    say = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    rows = [None, "", "?!", "one two", "One, two!", "one two three"]
    shared = say(40)
    for _ in range(120):
        base = say(rng.randint(30, 200))
        rows += [" ".join(base)] * rng.choice([1, 1, 2, 5]) + [edited(rng, base, rng.randint(1, 5)) for _ in range(rng.randint(0, 2))]
        rows.append(" ".join(shared + say(60)))
    group = say(300)
    rows += [edited(rng, group, 3) for _ in range(150)]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("tile", [256, 20])
def test_links_and_classes_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near, "TILE", tile)
    rows = made_up()
    want = all_pairs(rows)
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found.keys() == want.keys()
    # Pairs at the very threshold may be missed now and then; nothing else may differ.
    assert sum(found[i][1] for i in found) >= 0.998 * sum(want[i][1] for i in want)
    assert all(found[i][1] <= want[i][1] for i in found)
    assert sum(found[i][0] == want[i][0] for i in found) >= 0.995 * len(found)


def test_one_of_each_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, 1), (1, text + " x", 2), (None, text, 3), (2, None, 4), (9, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.label for r in kept.collect()) == [2, 3, 4, 5]
    assert keep_one_of_each(docs.limit(0)).count() == 0
    assert near_duplicates(docs.withColumn("picks", F.lit("own"))).count() == 5
