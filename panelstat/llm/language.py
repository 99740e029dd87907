"""Language identification by rank-order profiles.

A language profile lists the most frequent n-grams of all texts known to be in
that language, most frequent first. A text's own list is compared with each
profile: every n-gram adds the distance between its two ranks, or the length
of a profile where the language lacks it, and the nearest profile names the
language. N-grams are runs of one to three UTF-8 bytes of lower-cased words
and their edges; digits and ASCII punctuation count as edges.

Counts are summed inside each task before they are shuffled. Null languages and
texts teach nothing. A text that is null or has no letter is ``und`` with score
0; so is every text while no language is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstat.llm.arrow import add_columns
from panelstat.llm.words import utf8_column

#: N-grams in a profile and in a text's own list.
PROFILE = 300
UNKNOWN = "und"
#: Texts whose n-grams are sorted together: their number shares 32 bits with a 26-bit n-gram.
TOGETHER = 64

_BYTES = np.arange(256)
#: Letters as they are, every other ASCII byte as a space.
_LETTER = np.where((_BYTES >= 128) | ((_BYTES >= 97) & (_BYTES <= 122)), _BYTES, 32).astype(np.uint32)


def _grams(text: np.ndarray, tag: np.ndarray | np.uint32 = np.uint32(0)) -> np.ndarray:
    """Codes of all n-grams of texts that are joined by spaces: ``tag``, length and bytes."""
    c = _LETTER[text]
    space = c == 32
    two = c[:-1] << np.uint32(8) | c[1:]
    three = two[:-1] << np.uint32(8) | c[2:]
    shift = np.uint32(24)
    parts = [
        (c | np.uint32(1) << shift, ~space),
        (two | np.uint32(2) << shift, ~(space[:-1] & space[1:])),
        (three | np.uint32(3) << shift, ~space[1:-1]),
    ]
    if np.ndim(tag):
        parts = [(code | tag[: len(code)] << np.uint32(26), real) for code, real in parts]
    return np.concatenate([code[real] for code, real in parts])


def _counted(sorted_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(np.append(True, sorted_codes[1:] != sorted_codes[:-1])) if len(sorted_codes) else np.zeros(0, np.int64)
    return sorted_codes[at], np.diff(np.append(at, len(sorted_codes)))


def _spaced(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows joined with a space before, between and after them, and the row of each byte."""
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes + 1)
    out = np.full(len(row) + 1, 32, np.uint8)
    body = raw[offsets[0] : offsets[-1]]
    out[np.arange(len(body)) + np.repeat(np.arange(len(sizes)), sizes) + 1] = body
    return out, np.append(row, len(sizes) - 1).astype(np.uint32)


def count_grams(texts: DataFrame) -> DataFrame:
    """How often each n-gram occurs in each language: ``lang, gram, n`` from ``lang, body``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            langs, body = batch.column(0), batch.column(1)
            for lang in langs.unique().to_pylist():
                raw, offsets = utf8_column(body.filter(pa.compute.equal(langs, lang)))
                at, n = 0, len(offsets) - 1
                while at < n:
                    end = min(n, max(at + 1, int(np.searchsorted(offsets, offsets[at] + (1 << 20), "right")) - 1))
                    text, _ = _spaced(raw, offsets[at : end + 1])
                    codes, counts = _counted(np.sort(_grams(text)))
                    if lang in totals:
                        codes, counts = np.append(totals[lang][0], codes), np.append(totals[lang][1], counts)
                        order = np.argsort(codes, kind="stable")
                        unique, runs = _counted(codes[order])
                        codes, counts = unique, np.add.reduceat(counts[order], np.cumsum(runs) - runs) if len(runs) else runs
                    totals[lang] = codes, counts
                    at = end
        for lang, (codes, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

    counted = texts.mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class Profiles:
    """Names of the languages, all n-grams of their profiles, and each one's rank by language
    (``PROFILE`` where a language lacks it; the last row is for n-grams in no profile)."""

    names: np.ndarray
    grams: np.ndarray
    ranks: np.ndarray


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> Profiles:
    """Profiles of all languages in ``lang``, from every text that has one."""
    known = docs.select(F.col(lang).cast("string").alias("lang"), F.lower(text).alias("body")).where("lang is not null and body is not null")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = count_grams(known).withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE)
    rows = top.select("lang", "gram", "rank").toPandas()
    names, where = np.unique(rows["lang"].to_numpy(str), return_inverse=True)
    grams, gram = np.unique(rows["gram"].to_numpy(np.uint32), return_inverse=True)
    ranks = np.full((len(grams) + 1, len(names)), PROFILE, np.int32)
    ranks[gram, where] = rows["rank"]
    return Profiles(names, grams, ranks)


def nearest(body: pa.Array, profiles: Profiles) -> list[pa.Array]:
    """The nearest language of each lower-cased text and how much nearer it is than the next (0 to 1)."""
    raw, offsets = utf8_column(body)
    n, k = len(offsets) - 1, len(profiles.names)
    best, score = np.full(n, None, object), np.zeros(n)
    for a in range(0, n if k else 0, TOGETHER):
        part = offsets[a : a + TOGETHER + 1]
        rows = len(part) - 1
        text, row = _spaced(raw, part)
        codes, counts = _counted(np.sort(_grams(text, row)))
        if not len(codes):
            continue
        order = np.sort((codes >> np.uint32(26)).astype(np.uint64) << np.uint64(58) | (np.uint64(2**32 - 1) - counts.astype(np.uint64)) << np.uint64(26) | (codes & np.uint32(2**26 - 1)))
        owner = (order >> np.uint64(58)).astype(np.int64)
        rank = np.arange(len(order)) - np.searchsorted(owner, np.arange(rows))[owner]
        listed = rank < PROFILE
        owner, rank, gram = owner[listed], rank[listed], (order[listed] & np.uint64(2**26 - 1)).astype(np.uint32)
        at = np.minimum(np.searchsorted(profiles.grams, gram), len(profiles.grams) - 1)
        there = profiles.ranks[np.where(profiles.grams[at] == gram, at, len(profiles.grams))]
        apart = np.where(there < PROFILE, np.abs(there - rank[:, None]), PROFILE)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        total = np.add.reduceat(apart, starts, 0)
        near = total.argmin(1)
        two = np.partition(total, 1, 1)[:, :2] if k > 1 else np.stack([total[:, 0], total[:, 0] + 1], 1)
        best[a + owner[starts]] = profiles.names[near]
        score[a + owner[starts]] = 1 - two[:, 0] / np.maximum(two[:, 1], 1)
    return [pa.array(best, pa.string()), pa.array(np.clip(score, 0, 1))]


def identify_language(docs: DataFrame, profiles: Profiles, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The columns ``keep`` (all by default) of every row, ``lang_pred`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    body = F.when(has_letter, F.lower(text))
    found = add_columns(docs.withColumn("_body", body), lambda x: nearest(x, shared.value), "lang_pred string, score double", ["_body"], docs.columns if keep is None else keep)
    return found.withColumns({"score": F.when(F.col("lang_pred").isNull(), 0.0).otherwise(F.col("score")), "lang_pred": F.coalesce("lang_pred", F.lit(UNKNOWN))})
