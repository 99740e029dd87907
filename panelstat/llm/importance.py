"""Training documents drawn by how much they resemble target texts.

Features are all runs of one and two words, dealt by checksum into ``BUCKETS``. A bucket's
gain says how much more of the target's features than of the corpus's are in it; a
document's weight is the mean gain of its features, rounded down. Drawing the documents
with the highest sums of weight and Gumbel noise is drawing without replacement in
proportion to the exponential of the weight.

Weights are exact sums over bit planes: the bits of one place of a document's counts are
one plane of ``BUCKETS`` bits, those of the gains (in two's complement) another; the bits
that both have, times the powers of two of their places, add up to the sum of gains.

Each task counts its documents on its own and passes on one number for each bucket. Only
these numbers and the gains go through the driver. Words are runs of ASCII letters (A-Z as
a-z), digits and non-ASCII characters. A null text, or one without words, has no features
and weight 0. A document without id draws the noise of the empty id. Repeated documents
count as often as they occur; ties of the score go to the smaller id. Empty tables give
gains of 0 and empty results. Texts of any length are read in slices.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstat.llm.arrow import add_columns, limit_batches
from panelstat.operators.panel import global_rank
from panelstat.session import work_dir

BUCKETS = 10_000
#: Gains are natural logarithms in this many parts.
SCALE = 1000
#: Bytes of text whose words are held at a time, and documents whose planes are.
SLICE, ROWS = 1 << 20, 64

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def bucket_counts(text: bytes) -> np.ndarray:
    """How many features of the text fall into each bucket."""
    text, counts = text.lower(), np.zeros(BUCKETS, np.int64)
    at, last = 0, None
    while at < len(text):
        end = at + SLICE
        cut = _WORD.match(text, end)
        end = cut.end() if cut else end
        words = _WORD.findall(text, at, end)
        sums = [crc32(word) for word in words]
        before = sums[:-1] if last is None else [last, *sums[:-1]]
        pairs = [crc32(b" " + word, sum_) for sum_, word in zip(before, words[1:] if last is None else words)]
        counts += np.bincount(np.array(sums + pairs, np.int64) % BUCKETS, minlength=BUCKETS)
        at, last = end, sums[-1] if sums else last
    return counts


def corpus_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    limit_batches(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for body in batch.column(0):
                total += bucket_counts(body.as_py() or b"")
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    body = texts.select(F.col(f"`{text}`").cast("string").cast("binary").alias("body"))
    found = body.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for row in found.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """The gain of each bucket from the counts of both, with one feature more in each."""
    wanted, there = int(target.sum()) + BUCKETS, int(corpus.sum()) + BUCKETS
    ratio = lambda t, s: float((t + 1) * there) / float((s + 1) * wanted)
    return np.array([math.floor(SCALE * math.log(ratio(t, s))) for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def _planes(values: np.ndarray, bit: int) -> np.ndarray:
    """One bit of all values (in rows of ``BUCKETS``), 64 in a word."""
    packed = np.packbits((values >> bit & 1).astype(bool), axis=-1)
    return np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)]).view(np.uint64)


def summed_gains(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """For each row of counts the sum of its features' gains."""
    places = int(np.abs(gains).max()).bit_length() + 1
    signed = np.concatenate([_planes(gains[None], k) for k in range(places)])
    powers = np.append(1 << np.arange(places - 1), -(1 << places - 1))
    total = np.zeros(len(counts), np.int64)
    for bit in range(int(counts.max(initial=0)).bit_length()):
        both = np.bitwise_count(_planes(counts, bit)[:, None] & signed).sum(-1, dtype=np.int64)
        total += both @ powers << bit
    return total


def weigh_documents(docs: DataFrame, gains: np.ndarray, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The columns ``keep`` (all by default) of every document, the number of its features as
    ``n_features`` and its ``weight``, which replace columns of those names."""

    def weigh(column: pa.Array) -> list[pa.Array]:
        column, features, weights = column.cast(pa.binary()), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a in range(0, len(column), ROWS):
            counts = np.stack([bucket_counts(body.as_py() or b"") for body in column[a : a + ROWS]])
            n = counts.sum(1)
            features.append(n)
            weights.append(summed_gains(counts, gains) // np.maximum(n, 1))
        return [pa.array(np.concatenate(features)), pa.array(np.concatenate(weights))]

    return add_columns(docs, weigh, "n_features long, weight long", [text], keep)


def draw_documents(weighed: DataFrame, percent: int, least_words: int = 20, seed: int = 7, key: str = "doc_id") -> DataFrame:
    """All rows with their ``score`` and, for those drawn, their ``rank``, which replace columns
    of those names. ``percent`` of the documents of at least ``least_words`` words are drawn."""
    work_dir(weighed.sparkSession)
    names = [c for c in weighed.columns if c.lower() not in ("score", "rank")]
    drawn = F.conv(F.substring(F.sha2(F.concat_ws("", F.lit(f"{seed}:"), F.col(f"`{key}`").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-SCALE * F.log(-F.log((drawn.cast("double") + 0.5) / 2.0**32)))
    row = F.struct(*[F.col(f"`{c}`") for c in names])
    rows = weighed.select(row.alias("row"), F.col(f"`{key}`").alias("id"), (F.col("weight") + noise).alias("score"), F.col("n_features")).checkpoint()
    # A text of n words has n single words and n - 1 pairs.
    enough = F.col("n_features") >= 2 * least_words - 1
    number = rows.where(enough).count() * percent // 100
    ranked = global_rank(rows.where(enough), [F.col("score").desc(), F.col("id")], "rank", "bigint")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= number, F.col("rank")))
    out = ranked.unionByName(rows.where(~enough).withColumn("rank", F.lit(None).cast("bigint")))
    return out.select(*[F.col(f"row.`{c}`") for c in names], "score", "rank")
