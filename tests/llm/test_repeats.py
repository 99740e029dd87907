"""Repeats against a plain search for equal windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from panelstat.llm import repeats


def covered_bytes(bodies: list[bytes], least: int) -> list[set[int]]:
    """Bytes of each text that lie in a window which starts at two places or more."""
    places = {}
    for k, body in enumerate(bodies):
        for i in range(len(body) - least + 1):
            places.setdefault(body[i : i + least], []).append((k, i))
    found = [set() for _ in bodies]
    for starts in places.values():
        for k, i in starts if len(starts) > 1 else ():
            found[k].update(range(i, i + least))
    return found


def random_bodies(seed: int) -> list[bytes]:
    draw = random.Random(seed)
    letters = draw.choice([b"a", b"ab", b"abcdefgh"])
    parts = [bytes(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(3)]
    return [b"".join(draw.choice(parts)[draw.randint(0, 9) :] for _ in range(draw.randint(0, 4))) for _ in range(draw.randint(1, 6))]


@pytest.mark.parametrize("seed", range(60))
def test_maximal_repeats_cover_what_is_repeated(seed, monkeypatch):
    monkeypatch.setattr(repeats, "LEAST", 20)
    bodies = random_bodies(seed)
    bounds = np.append(0, np.cumsum([len(b) for b in bodies])).astype(np.int64)
    place, length, group = repeats.maximal_repeats(np.frombuffer(b"".join(bodies), np.uint8), bounds)
    found = [set() for _ in bodies]
    for at, size in zip(place, length):
        k = int(np.searchsorted(bounds, at, "right")) - 1
        found[k].update(range(at - bounds[k], at - bounds[k] + size))
    assert found == covered_bytes(bodies, 20)
    text = b"".join(bodies)
    for number in set(group):
        assert len({text[a : a + n] for a, n, g in zip(place, length, group) if g == number}) == 1


@pytest.mark.parametrize("gram", [8, 14, 20])
@pytest.mark.parametrize("seed", range(20))
def test_pieces_bring_equal_windows_together(seed, gram, monkeypatch):
    monkeypatch.setattr(repeats, "LEAST", 20)
    monkeypatch.setattr(repeats, "SLICE", 32)
    bodies = random_bodies(seed)
    row, at, size, key, _, many = repeats.cut_pieces(pa.array([b.decode() for b in bodies]), gram)
    assert (size - 19).sum() == sum(max(0, len(b) - 19) for b in bodies)
    found = [set() for _ in bodies]
    for k in range(len(row)):
        if many[k] or (key == key[k]).sum() > 1:
            found[row[k]].update(range(at[k], at[k] + size[k]))
    assert all(want <= have for want, have in zip(covered_bytes(bodies, 20), found))


@pytest.mark.parametrize("group", [repeats.GROUP, 1])
def test_documents_lose_exactly_their_repeats(spark, group, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", group)
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(7))
    shared = " ".join(word() for _ in range(40))
    texts = [None, "", "short", "x" * 900, shared, shared[100:] + word(), "ж" * 150]
    texts += [f"{word()} {shared} {' '.join(word() for _ in range(30))}" for _ in range(12)]
    texts += [" ".join(word() for _ in range(60))] * 2 + [" ".join(word() for _ in range(90))]
    keys = [None if k == 5 else k // 2 for k in range(len(texts))]
    docs = spark.createDataFrame([(k, t, "own", i) for i, (k, t) in enumerate(zip(keys, texts))], "doc_id long, text string, spans string, at int")
    found = {r["at"]: r for r in repeats.remove_repeats(docs).withColumn("n", repeats.covered("spans")).collect()}
    bodies = [(t or "").encode() for t in texts]
    for i, (body, gone) in enumerate(zip(bodies, covered_bytes(bodies, repeats.LEAST))):
        assert bytes(found[i]["kept"]) == bytes(b for k, b in enumerate(body) if k not in gone)
        assert found[i]["n"] == len(gone) and found[i]["text"] == texts[i]


def test_empty_table(spark):
    assert not repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect()
