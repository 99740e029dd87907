"""Benchmark overlaps against a brute-force search of every window."""

import random
import re

import pytest
from pyspark.sql import functions as F

from panelstat.llm.decontaminate import find_overlaps, is_contaminated, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items):
    words, hit, found, longest = words_of(text), set(), set(), 0
    for item, body in items:
        own = words_of(body)
        size = min(13, len(own))
        for i in range(len(own) - size + 1) if own else ():
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit |= set(range(j, j + size))
                    found |= {item} - {None}
                    n = size
                    while i + n < len(own) and j + n < len(words) and own[i + n] == words[j + n]:
                        n += 1
                    longest = max(longest, n)
    return len(words), len(hit), sorted(found), longest


def made_up(seed):
    """Random word salad; documents quote items in whole, in part and across their ends."""
    rng = random.Random(seed)
    say = lambda n, k: " ".join(rng.choice(["Äpfel", "the", "a", "x9", "Of", "wor"][:k]) + rng.choice(["", ",", "\n", "!"]) for _ in range(n))
    items = [(str(i), say(rng.randint(14, 40), 6)) for i in range(6)] + [("7", "one two"), ("8", ""), ("9", None), (None, say(15, 6)), ("7", "one two")]
    docs = [None, "", "one", "two one two", "one, TWO", say(300, 2)]
    for _ in range(25):
        quote = (rng.choice(items)[1] or "").split(" ")
        a = rng.randint(0, 5)
        docs.append(" ".join([say(rng.randint(0, 60), 6), *quote[a : a + rng.randint(5, 40)], say(rng.randint(0, 9), 6)]))
    return items, docs + docs[-2:]


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_overlaps_match_brute_force(spark, block_bytes):
    items, docs = made_up(3)
    table = spark.createDataFrame([(i, d, "kept") for i, d in enumerate(docs)], "doc_id long, text string, spans string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = find_overlaps(table, bench, ["doc_id", "spans"], block_bytes=block_bytes).collect()
    assert len(found) == len(docs)
    for row in found:
        assert (row.n_words, row.n_hit, sorted(row["items"]), row.longest) == brute_force(docs[row.doc_id], items), row


def test_removal_keeps_columns_and_clean_rows(spark):
    items, docs = made_up(4)
    table = spark.createDataFrame([(i, d, 1.5) for i, d in enumerate(docs)], "doc_id long, text string, n_words double")
    bench = spark.createDataFrame(items, "item_id string, text string")
    left = remove_contaminated(table, bench)
    assert left.columns == table.columns
    clean = {i for i, d in enumerate(docs) if not (x := brute_force(d, items))[1] or 20 * x[1] < x[0]}
    assert {r.doc_id for r in left.collect()} == clean
    assert remove_contaminated(table.limit(0), bench).count() == 0
    assert remove_contaminated(table, bench.limit(0)).count() == len(docs)
    assert find_overlaps(table, bench).where(is_contaminated()).count() == len(docs) - len(clean)
    assert find_overlaps(table, bench).select(F.sum("n_hit")).first()[0] > 0
