"""Removal of training documents that repeat benchmark texts.

Each task sorts the word suffixes of its share of the documents (suffix
arrays over slices of a few megabytes) and binary-searches every benchmark
suffix in them. Where at least ``WINDOW`` words agree, the match is followed to
its end, which gives the longest verbatim match, its place and all words that
benchmark text covers. Benchmark items of fewer words must occur whole.

Documents are never shuffled. The benchmark goes to the tasks in blocks of a
fixed size; a benchmark of several blocks is searched block by block.

A null or empty document has no words and no match; null or empty items match
nothing; an item without id covers words but is not listed. Repeated documents
are each judged, repeated items are listed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.llm.arrow import add_columns
from panelstat.llm.words import Words, hashed_words

#: Consecutive words that count as copied.
WINDOW = 13
#: Words that a suffix is sorted by; more than ``WINDOW``.
SORTED_WORDS = 16
#: Benchmark text that is searched in one pass.
BLOCK_BYTES = 32 << 20
FOUND = "n_words bigint, spans array<int>, items array<string>, longest int, longest_item string, longest_at int"


@dataclass
class Suffixes:
    """Benchmark suffixes: all words, where each searched suffix starts and its item ends, its
    item (the first of its id) and searched length, and the ids of all items."""

    words: np.ndarray
    ends: np.ndarray
    at: np.ndarray
    item: np.ndarray
    length: np.ndarray
    ids: np.ndarray


def benchmark_suffixes(ids: list[str | None], texts: list[str | None]) -> Suffixes:
    """All suffixes of at least ``WINDOW`` words, or the whole item where it has fewer."""
    parts = [(w.hashes, np.diff(w.starts)) for w in hashed_words(pa.array(texts, pa.large_string()))]
    words = np.concatenate([np.zeros(0, np.uint64), *[p[0] for p in parts]])
    counts = np.concatenate([np.zeros(0, np.int64), *[p[1] for p in parts]])
    starts = np.concatenate([[0], np.cumsum(counts)])
    suffixes = np.where(counts >= WINDOW, counts - WINDOW + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(counts)), suffixes)
    at = starts[item] + np.arange(len(item)) - np.concatenate([[0], np.cumsum(suffixes)])[item]
    first = {name: i for i, name in reversed(list(enumerate(ids)))}
    named = np.array([first[name] for name in ids], np.int64)
    return Suffixes(words, starts[item + 1], at, named[item], np.minimum(counts[item], WINDOW), np.array(ids, object))


def _packed(words: np.ndarray, fill: int = 0) -> np.ndarray:
    """Sort keys of four words, 16 bits of each, for every position."""
    short = np.concatenate([(words >> np.uint64(48)), np.full(SORTED_WORDS + 4, fill, np.uint64)])
    n = len(words) + SORTED_WORDS
    key = short[:n].copy()
    for k in range(1, 4):
        key <<= np.uint64(16)
        key |= short[k : k + n]
    return key


def suffix_array(keys: np.ndarray, n: int) -> np.ndarray:
    """Positions 0 to n in the order of their first ``SORTED_WORDS`` words."""
    order = np.argsort(keys[:n])
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
    if len(tied):
        group = np.append(0, np.cumsum(~same))[tied]
        rows = order[tied]
        order[tied] = rows[np.lexsort((keys[rows + 12], keys[rows + 8], keys[rows + 4], group))]
    return order


def _search(keys: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-last place in ``order`` of the suffixes between the keys ``low`` and ``high``."""
    ranked = keys[order]
    bounds = []
    for want, side in ((low, "left"), (high, "right")):
        a = np.searchsorted(ranked, want[0], "left")
        b = np.searchsorted(ranked, want[0], "right")
        while (a < b).any():
            open_ = np.flatnonzero(a < b)
            middle = (a[open_] + b[open_]) // 2
            before = np.zeros(len(open_), bool)
            equal = np.ones(len(open_), bool)
            for k in (1, 2, 3):
                here, asked = keys[order[middle] + 4 * k], want[k][open_]
                before |= equal & (here < asked)
                equal &= here == asked
            if side == "right":
                before |= equal
            a[open_] = np.where(before, middle + 1, a[open_])
            b[open_] = np.where(before, b[open_], middle)
        bounds.append(a)
    return bounds[0], bounds[1]


def matches(words: Words, bench: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Places where a benchmark suffix occurs inside one row: word positions and suffix numbers."""
    n = len(words.hashes)
    none = np.zeros(0, np.int64)
    if not n or not len(bench.at):
        return none, none
    keys = _packed(words.hashes)
    order = suffix_array(keys, n)
    padded = np.append(bench.words, np.zeros(SORTED_WORDS, np.uint64)) >> np.uint64(48)
    low, high = [], []
    for k in range(0, SORTED_WORDS, 4):
        key = np.zeros((2, len(bench.at)), np.uint64)
        for j in range(k, k + 4):
            asked = j < bench.length
            word = padded[bench.at + np.minimum(j, bench.length - 1)]
            key[0] = key[0] << np.uint64(16) | np.where(asked, word, np.uint64(0))
            key[1] = key[1] << np.uint64(16) | np.where(asked, word, np.uint64(0xFFFF))
        low.append(key[0])
        high.append(key[1])
    first, past = _search(keys, order, low, high)
    counts = np.maximum(past - first, 0)
    suffix = np.repeat(np.arange(len(counts)), counts)
    place = order[np.arange(len(suffix)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)]
    row_end = words.starts[np.searchsorted(words.starts, place, "right")]
    true = place + bench.length[suffix] <= row_end
    for k in range(WINDOW):
        asked = true & (k < bench.length[suffix])
        true[asked] = words.hashes[place[asked] + k] == bench.words[bench.at[suffix[asked]] + k]
    return place[true], suffix[true]


def _followed(words: Words, bench: Suffixes, place: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Words for which each match goes on."""
    size = bench.length[suffix].copy()
    row_end = words.starts[np.searchsorted(words.starts, place, "right")]
    live = np.arange(len(place))
    while len(live):
        a, b = place[live] + size[live], bench.at[suffix[live]] + size[live]
        inside = (a < row_end[live]) & (b < bench.ends[suffix[live]])
        live, a, b = live[inside], a[inside], b[inside]
        live = live[words.hashes[a] == bench.words[b]]
        size[live] += 1
    return size


def _lists(rows: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), values)


def search_rows(column: pa.Array, bench: Suffixes) -> list[pa.Array]:
    """For each text: its words, merged spans covered by the benchmark (first and past-last
    word in turn), the items found, and length, item and place of the longest match."""
    out = []
    for words in hashed_words(column):
        n = len(words)
        place, suffix = matches(words, bench)
        row = np.searchsorted(words.starts, place, "right") - 1
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, place, 1)
        np.add.at(change, place + bench.length[suffix], -1)
        covered = np.append(np.cumsum(change)[:-1] > 0, False)
        edge = covered.copy()
        edge[1:] &= ~covered[:-1]
        inner = words.starts[:-1][np.diff(words.starts) > 0]
        edge[inner] = covered[inner]
        begins = np.flatnonzero(edge)
        stop = ~covered
        stop[inner] = True
        stops = np.flatnonzero(np.append(stop, True))
        ends = stops[np.searchsorted(stops, begins, "right")] if len(begins) else begins
        span_row = np.searchsorted(words.starts, begins, "right") - 1
        spans = np.stack([begins, ends], 1) - words.starts[span_row][:, None]
        pairs = np.unique(np.stack([row, bench.item[suffix]], 1), axis=0)
        pairs = pairs[[bench.ids[i] is not None for i in pairs[:, 1]]] if len(pairs) else pairs
        size = _followed(words, bench, place, suffix)
        best = np.lexsort((place, -size, row))
        best = best[np.append(True, row[best][1:] != row[best][:-1])] if len(best) else best
        longest, at, item = np.zeros(n, np.int64), np.full(n, -1), np.full(n, None, object)
        longest[row[best]], at[row[best]] = size[best], place[best] - words.starts[row[best]]
        item[row[best]] = bench.ids[bench.item[suffix[best]]]
        out.append([
            pa.array(np.diff(words.starts), pa.int64()),
            _lists(np.repeat(span_row, 2), pa.array(spans.reshape(-1), pa.int32()), n),
            _lists(pairs[:, 0], pa.array(bench.ids[pairs[:, 1]], pa.string()), n),
            pa.array(longest, pa.int32()),
            pa.array(item, pa.string()),
            pa.array(at, pa.int32(), mask=at < 0),
        ])
    if not out:
        return [pa.array([], k) for k in (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.int32(), pa.string(), pa.int32())]
    return [pa.concat_arrays(list(x)) for x in zip(*out, strict=True)]


def _joined(a: Column, b: Column) -> Column:
    """Spans of two passes as one list of disjoint spans."""
    pairs = lambda x: F.transform(F.sequence(F.lit(0), (F.size(x) / 2 - 1).cast("int")), lambda i: F.struct(x[(i * 2).cast("int")].alias("a"), x[(i * 2 + 1).cast("int")].alias("b")))
    listed = lambda x: F.when(F.size(x) > 0, pairs(x)).otherwise(F.array().cast("array<struct<a:int,b:int>>"))
    start = F.array().cast("array<int>")
    step = lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1) >= s["a"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.greatest(F.element_at(done, -1), s["b"]))),
    ).otherwise(F.concat(done, F.array(s["a"], s["b"])))
    return F.aggregate(F.array_sort(F.concat(listed(a), listed(b))), start, step)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, text: str = "text",
    item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The columns ``keep`` (all by default) of every document and what it shares with the
    benchmark, in the columns of ``FOUND`` and ``n_hit``, the words that are covered."""
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).cast("string").alias("body")).where("body is not null")
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found, kept = None, docs.columns if keep is None else keep
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("body"), F.lit(blocks)) == k).collect()
        bench = docs.sparkSession.sparkContext.broadcast(benchmark_suffixes([r["id"] for r in rows], [r["body"] for r in rows]))
        search = lambda column, bench=bench: search_rows(column, bench.value)
        if blocks == 1:
            found = add_columns(docs, search, FOUND, [text], keep)
            break
        before = found if found is not None else docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), F.col(text).alias("_text"))
        now = add_columns(before.withColumn("_old", F.struct(*[c for c in before.columns if c not in ("_row", "_text")]) if found is not None else F.lit(None)), search, FOUND, ["_text"], ["_row", "_text", "_old"])
        if found is not None:
            more = F.col("longest") > F.col("_old.longest")
            now = now.select(
                "_row", "_text", "n_words", _joined(F.col("_old.spans"), F.col("spans")).alias("spans"),
                F.array_union("_old.items", "items").alias("items"),
                *[F.when(more, F.col(c)).otherwise(F.col(f"_old.{c}")).alias(c) for c in ("longest", "longest_item", "longest_at")],
            )
        found = now.drop("_old").checkpoint()
    if blocks > 1:
        names = [f.split()[0] for f in FOUND.split(", ")]
        found = found.select(*[F.col(f"_row.`{c}`") for c in kept if c not in names], *names)
    ends = F.aggregate("spans", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).alias("sign")), lambda s, x: F.struct((s["n"] + x * s["sign"]).alias("n"), (-s["sign"]).alias("sign")), lambda s: s["n"])
    return found.withColumn("n_hit", ends)


def is_contaminated(one_in: int = 20) -> Column:
    """Whether the benchmark covers at least one in so many of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """The documents, with their own columns, that do not repeat the benchmark."""
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(columns.get("text", "text")).alias("_text"))
    found = find_overlaps(marked, benchmark, ["_row"], **{**columns, "text": "_text"})
    return found.where(~is_contaminated()).select("_row.*")
