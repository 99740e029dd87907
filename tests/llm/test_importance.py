"""Importance weights and the draw against a plain version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from panelstat.llm import importance


def features(text: str | None) -> list[int]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return [zlib.crc32(run.encode()) % 10000 for run in runs]


def plain(docs: list[tuple], bench: list[str], percent: int) -> dict:
    corpus, target = Counter(), Counter()
    for _, text in docs:
        corpus.update(features(text))
    for text in bench:
        target.update(features(text))
    all_s, all_t = sum(corpus.values()), sum(target.values())
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (all_s + 10000) / ((corpus[b] + 1) * (all_t + 10000))))
    rows, long = {}, []
    for key, text in docs:
        found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = [len(found), weight, score, None]
        if len(found) >= 39:
            long.append((-score, key))
    for rank, (_, key) in enumerate(sorted(long)[: len(long) * percent // 100], 1):
        rows[key][3] = rank
    return rows


def made_up(n: int) -> list[tuple]:
    draw = random.Random(11)
    words = ["Alpha", "beta", "ÉTÉ", "7", "日本", "x-y", "the", "Of"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(0, 60))) for _ in range(n)]
    return list(enumerate([None, "", "?!", "word", "the " * 3000, *texts, texts[0]]))


@pytest.mark.parametrize("piece", [importance.SLICE, 50])
def test_draw_equals_plain_version(spark, piece, monkeypatch):
    monkeypatch.setattr(importance, "SLICE", piece)
    docs, bench = made_up(150), ["the beta 7 x y", None, "été ÉTÉ of the"]
    frame = spark.createDataFrame([(k, t, "own") for k, t in docs], "doc_id long, text string, rank string")
    target = spark.createDataFrame([(t,) for t in bench], "text string")
    gains = importance.bucket_gains(importance.corpus_counts(target), importance.corpus_counts(frame))
    out = importance.draw_documents(importance.weigh_documents(frame, gains), 25)
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in out.collect()} == plain(docs, bench, 25)


def test_slices_keep_runs_over_their_ends(monkeypatch):
    text = " ".join(str(k * 37) for k in range(400)).encode()
    whole = importance.bucket_counts(text)
    monkeypatch.setattr(importance, "SLICE", 11)
    assert (importance.bucket_counts(text) == whole).all() and whole.sum() == 799


def test_bit_planes_sum_exactly():
    draw = np.random.default_rng(2)
    counts = draw.integers(0, 5000, (7, importance.BUCKETS)) * (draw.random((7, importance.BUCKETS)) < 0.1)
    for gains in (draw.integers(-9000, 9000, importance.BUCKETS), np.zeros(importance.BUCKETS, np.int64), np.full(importance.BUCKETS, -1)):
        assert (importance.summed_gains(counts, gains) == counts @ gains).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    gains = importance.bucket_gains(importance.corpus_counts(none), importance.corpus_counts(none))
    assert not gains.any() and not importance.draw_documents(importance.weigh_documents(none, gains), 25).collect()
