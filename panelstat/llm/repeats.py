"""Passages that occur more than once, found by suffix arrays and removed.

A repeat is a string of at least ``LEAST`` bytes that starts at two places, in one
document or in two. Suffixes that can repeat are brought together by content: each
window of ``LEAST`` bytes belongs to the smallest hash of the ``GRAMS[0]``-byte strings
in it, so equal windows always belong together, and neighbouring windows of one hash
form a piece of text. Three cases follow for a piece:

* its hash occurs nowhere else: nothing in it is repeated;
* the same piece occurs elsewhere: all of it is repeated;
* other pieces share its hash: the pieces, each once, get an enhanced suffix array. A
  stack scan of the common prefixes builds the tree of their intervals. An interval of
  ``LEAST`` bytes or more whose occurrences are preceded by different bytes is a
  maximal repeat, and every occurrence is returned with the longest that starts there.

Where more than ``GROUP`` different pieces share a hash, they are divided by longer
strings first; strings of ``LEAST`` bytes are equal or not, which ends the division. So no
task ever holds more than ``GROUP`` pieces of a hash, however common a passage is.

Bytes are those of UTF-8, matches never cross documents, and null texts are empty. Empty
tables give empty results. Texts of any length are read in slices. Rows may share a key,
and the key may be null. Ties do not arise: what is repeated depends on the texts alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstat.llm.arrow import add_columns, limit_batches
from panelstat.llm.words import mix, utf8_column
from panelstat.session import new_run_dir, work_dir

#: Bytes of the shortest repeat.
LEAST = 200
#: Bytes of the strings that pieces are grouped by, from the first to the last division.
GRAMS = (48, 128, LEAST)
#: Different pieces of one hash that are compared in one suffix array.
GROUP = 8192
#: Window starts read at a time, and bytes of pieces in one suffix array (a group may add to them).
SLICE, SHARD = 2 << 20, 2 << 20
#: Bytes that suffixes are first sorted by.
FIRST = 7

_CODES = np.random.default_rng(20240307).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_POWERS = [np.full(SLICE + LEAST + 1, x, np.uint64) for x in (_STEP, pow(_STEP, -1, 2**64))]
for _x in _POWERS:
    _x[0] = 1
    np.cumprod(_x, out=_x)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = -(-len(values) // width) * width
    padded = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    padded = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(padded, 1).reshape(-1)
    back = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and past-last byte of parts with at most ``SLICE`` window starts: whole rows,
    or a fixed share of one long row."""
    at, n = 0, len(offsets) - 1
    while at < n:
        end = min(max(int(np.searchsorted(offsets, offsets[at] + SLICE, "right")) - 1, at + 1), n)
        for begin in range(offsets[at], offsets[end], SLICE):
            yield begin, min(begin + SLICE + LEAST - 1, offsets[end])
        at = end


def cut_pieces(column: pa.Array, gram: int) -> list[np.ndarray]:
    """The pieces of all texts: row, first byte, length, hash they are grouped by, hash of the
    whole piece, and whether it may hold equal windows."""
    raw, offsets = utf8_column(column)
    kinds, found = [np.int64] * 5 + [bool], []
    width = LEAST - gram + 1
    for a, b in _slices(offsets):
        text, n = raw[a:b], int(b - a)
        if n < LEAST:
            continue
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[text] * _POWERS[0][:n], out=sums[1:])
        hashes = mix((sums[gram:] - sums[:-gram]) * _POWERS[1][: n - gram + 1])
        smallest = _least(hashes, width)
        row = np.searchsorted(offsets, a, "right") - 1 + np.cumsum(np.bincount(offsets[(offsets > a) & (offsets < b)] - a, minlength=n))[: len(smallest)]
        whole = np.arange(a + LEAST, a + LEAST + len(smallest)) <= offsets[row + 1]
        change = np.append(True, smallest[1:] != smallest[:-1])
        begin = np.flatnonzero(whole & (change | np.append(True, ~whole[:-1])))
        end = np.flatnonzero(whole & np.append(change[1:] | ~whole[1:], True)) + LEAST
        # Equal windows of a piece hold its hash at different places, with no other smallest hash between.
        edge = np.full(width - 1, ~np.uint64(0))
        places = np.flatnonzero(~_least(np.concatenate([edge, ~smallest, edge]), width) == hashes)
        again = np.append(0, np.cumsum(hashes[places][1:] == hashes[places][:-1]))
        many = again[np.searchsorted(places, end - gram, "right") - 1] > again[np.searchsorted(places, begin)]
        content = mix((sums[end] - sums[begin]) * _POWERS[1][begin] + (end - begin).astype(np.uint64))
        found.append([row[begin], begin + a - offsets[row[begin]], end - begin, smallest[begin].view(np.int64), content.view(np.int64), many])
    return [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, k) for k in kinds]


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    ranked = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.append(1, np.cumsum(ranked[1:] != ranked[:-1]) + 1)
    return order, rank


def _intervals(prefixes: list[int], before: list[int]) -> tuple[list[int], list[int]]:
    """For neighbours in a suffix array that share ``prefixes`` bytes with the one before, and have
    the bytes ``before`` in front (-1 for none): length and number of the longest maximal
    repeat that starts at each, by a stack scan of the common-prefix intervals."""
    length, number, groups = [0] * len(before), [-1] * len(before), 0

    def join(interval: list, other: list) -> None:
        interval[1] = interval[1] if interval[1] == other[1] else -1
        small, large = sorted((interval[2], other[2]), key=len)
        large.extend(small)
        interval[2] = large

    stack: list[list] = [[0, -1, []]]
    for i, shared in enumerate([*prefixes[1:], 0][: len(before)]):
        node = [0, before[i], [i]]
        while stack[-1][0] > shared:
            top = stack.pop()
            join(top, node)
            if top[1] == -1:
                for k in top[2]:
                    length[k], number[k] = top[0], groups
                top[2], groups = [], groups + 1
            node = top
        if stack[-1][0] == shared:
            join(stack[-1], node)
        else:
            stack.append([shared, *node[1:]])
    return length, number


def maximal_repeats(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces between ``bounds`` repeat each other or themselves: place in ``text``, length
    and group of every occurrence of a maximal repeat, each in the group of the longest."""
    n, longest = len(text), int(np.diff(bounds).max(initial=0))
    none = np.zeros(0, np.int64)
    if longest < LEAST:
        return none, none, none
    place = np.arange(n)
    left = np.repeat(bounds[1:], np.diff(bounds)) - place
    padded = np.append(text.astype(np.uint64) + np.uint64(1), np.zeros(FIRST, np.uint64))
    keys = np.zeros(n, np.uint64)
    for k in range(FIRST):
        keys = keys << np.uint64(9) | np.where(left > k, padded[k : k + n], np.uint64(0))
    order, rank = _ranks(keys)
    ranks, step = [rank], FIRST
    while step < longest and rank[order[-1]] < n:
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:]
        order, rank = _ranks(rank << 32 | np.where(left > step, after, 0))
        ranks.append(rank)
        step *= 2
    order = order[left[order] >= LEAST]
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(a), np.int64)
    for k, rank in reversed(list(enumerate(ranks))):
        inside = (shared < left[a]) & (shared < left[b])
        shared += np.where(inside & (rank[np.minimum(a + shared, n - 1)] == rank[np.minimum(b + shared, n - 1)]), FIRST << k, 0)
    for _ in range(FIRST - 1):
        inside = (shared < left[a]) & (shared < left[b])
        shared += inside & (text[np.minimum(a + shared, n - 1)] == text[np.minimum(b + shared, n - 1)])
    shared = np.minimum(shared, np.minimum(left[a], left[b]))
    before = np.append(0, text[:-1]).astype(np.int64)
    before[bounds[:-1][np.diff(bounds) > 0]] = -1
    # Runs of suffixes that share enough; those that one byte precedes everywhere go on to the left.
    group = np.append(0, np.cumsum(shared < LEAST))
    first = np.flatnonzero(np.append(True, shared < LEAST))
    ahead = before[order]
    low, high = np.minimum.reduceat(ahead, first), np.maximum.reduceat(ahead, first)
    use = ((low != high) | (low == -1)) & (np.diff(np.append(first, len(order))) > 1)
    use = use[group]
    order, prefixes = order[use], np.where(np.append(0, shared) >= LEAST, np.append(0, shared), 0)[use]
    length, number = _intervals(prefixes.tolist(), ahead[use].tolist())
    length, number = np.array(length, np.int64), np.array(number, np.int64)
    real = length >= LEAST
    return order[real], length[real], number[real]


def _pieces(texts: DataFrame, gram: int) -> DataFrame:
    """The pieces of all ``texts`` (``id, mark, base, body``); ``at`` counts from the start of the document."""
    limit_batches(texts)
    added = ["at", "size", "key", "content", "many"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, at, *found = cut_pieces(batch.column(3), gram)
            own = [c.take(pa.array(row)) for c in batch.columns[:3]]
            yield pa.RecordBatch.from_arrays([*own, pa.array(at + own[2].to_numpy()), *map(pa.array, found)], ["id", "mark", "base", *added])

    schema = T.StructType([*texts.schema.fields[:3], *T.StructType.fromDDL("at long, size long, key long, content long, many boolean")])
    return texts.select("id", "mark", "base", "body").mapInArrow(cut, schema)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted pieces of each text."""
    for batch in batches:
        body, wanted = batch.column(3), batch.column(4)
        base = np.repeat(batch.column(2).to_numpy(), np.diff(wanted.offsets.to_numpy()))
        row = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy()))
        at, size, key, single, crowded = wanted.flatten().flatten()
        for a in range(0, len(row), 1000):
            part = slice(a, a + 1000)
            views = {i: body[int(i)].as_buffer() for i in np.unique(row[part])}
            cuts = [views[i][b : b + n].to_pybytes() for i, b, n in zip(row[part], (at.to_numpy() - base)[part].tolist(), size.to_numpy()[part].tolist())]
            own = [c.take(pa.array(row[part])) for c in batch.columns[:2]]
            columns = [*own, at[part], pa.array(cuts, pa.binary()), key[part], single[part], crowded[part]]
            yield pa.RecordBatch.from_arrays(columns, ["id", "mark", "base", "body", "key", "single", "crowded"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among pieces that come hash by hash."""

    def found(table: pa.Table) -> pa.RecordBatch:
        text, bounds = utf8_column(table["body"].combine_chunks())
        place, length, _ = maximal_repeats(text[bounds[0] : bounds[-1]], bounds - bounds[0])
        piece = np.searchsorted(bounds - bounds[0], place, "right") - 1
        use = table["single"].to_numpy()[piece]
        piece, place, length = piece[use], place[use], length[use]
        own = table.select(["id", "mark", "base"]).take(pa.array(piece)).combine_chunks()
        at = own["base"].to_numpy() + place - (bounds - bounds[0])[piece]
        columns = [own["id"].combine_chunks(), own["mark"].combine_chunks(), pa.array(at), pa.array(length)]
        return pa.RecordBatch.from_arrays(columns, ["id", "mark", "at", "size"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > SHARD:
            table = pa.Table.from_batches(held)
            keys = table["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield found(table[:cut])
            held, size = table[cut:].to_batches(), table[cut:].nbytes
    if held:
        yield found(pa.Table.from_batches(held))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans (``id, mark, at, size``) that cover all repeats of the texts (``id, mark, body``), and nothing else."""
    work_dir(texts.sparkSession)
    texts, spans = texts.select("id", "mark", F.lit(0).cast("long").alias("base"), "body"), []
    out = ["id", "mark", "at", "size"]
    schema = lambda df, more: T.StructType([*df.schema.fields[:2], *T.StructType.fromDDL(more)])
    for gram in GRAMS:
        pieces = _pieces(texts, gram)
        again = pieces.groupBy("key").agg(F.count("*").alias("n"), F.max("many").alias("self")).where("n > 1 or self").select("key")
        folder = new_run_dir(texts.sparkSession, "repeats")
        pieces.join(again, "key").drop("many").write.parquet(folder)
        again = texts.sparkSession.read.parquet(folder)
        if gram == LEAST:
            spans.append(again.select(out))
            break
        first = [F.first(c).alias(c) for c in ("id", "mark", "base", "at", "size")]
        kinds = again.groupBy("key", "content").agg(F.count("*").alias("n"), *first)
        spans.append(again.join(kinds.where("n > 1").select("key", "content"), ["key", "content"]).select(out))
        groups = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("least = 1")
        crowded = F.col("kinds") > GROUP
        wanted = F.struct("at", "size", "key", (F.col("n") == 1).alias("single"), crowded.alias("crowded"))
        wanted = kinds.join(groups, "key").groupBy("id", "mark", "base").agg(F.collect_list(wanted).alias("wanted"))
        same = texts["id"].eqNullSafe(wanted["id"]) & texts["mark"].eqNullSafe(wanted["mark"]) & (texts["base"] == wanted["base"])
        cut = texts.join(wanted, same).select(texts["id"], texts["mark"], texts["base"], "body", "wanted")
        cut = cut.mapInArrow(_cut_out, schema(cut, "base long, body binary, key long, single boolean, crowded boolean"))
        shards = cut.where("not crowded").repartition("key").sortWithinPartitions("key")
        spans.append(shards.mapInArrow(_search, schema(cut, "at long, size long")))
        if not groups.where(crowded).limit(1).count():
            break
        texts = cut.where("crowded").select("id", "mark", "base", "body").checkpoint()
    return reduce(DataFrame.union, spans)


def _without(body: pa.Array, repeats: pa.Array) -> list[pa.Array]:
    """Disjoint spans of each text (first and past-last byte in turn), and its other bytes."""
    spans, kept = [], []
    for text, found in zip(body, repeats):
        text = text.as_buffer() if text.is_valid else pa.py_buffer(b"")
        merged, parts, last = [], [], 0
        if found.is_valid:
            at, size = (x.to_numpy() for x in found.values.flatten())
            order = np.argsort(at)
            at, end = at[order], np.maximum.accumulate((at + size)[order])
            opens = np.flatnonzero(np.append(True, at[1:] > end[:-1]))
            merged = np.stack([at[opens], end[np.append(opens[1:], len(at)) - 1]], 1).tolist()
        for a, b in merged:
            parts.append(text[last:a].to_pybytes())
            last = b
        spans.append([x for span in merged for x in span])
        kept.append(b"".join([*parts, text[last:].to_pybytes()]))
    return [pa.array(spans, pa.list_(pa.int64())), pa.array(kept, pa.binary())]


def remove_repeats(docs: DataFrame, keep: list[str] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns ``keep`` (all by default) of every document, its repeated bytes as ``spans`` (first
    and past-last byte of each maximal run in turn) and its other bytes as ``kept``, which replace
    columns of those names. Both copies of a repeat are removed."""
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("spans", "kept")]
    body = F.coalesce(F.col(f"`{text}`").cast("string").cast("binary"), F.lit(b""))
    own = [F.col(f"`{key}`").alias("id"), F.hash(body).alias("mark"), body.alias("body")]
    found = repeated_spans(docs.select(*own)).groupBy("id", "mark").agg(F.collect_list(F.struct("at", "size")).alias("found"))
    rows = docs.select(*own, F.struct(F.lit(0), *[F.col(f"`{c}`") for c in names]).alias("row"))
    joined = rows.join(found, rows["id"].eqNullSafe(found["id"]) & (rows["mark"] == found["mark"]), "left")
    done = add_columns(joined.select("row", "body", "found"), _without, "spans array<long>, kept binary", ["body", "found"], ["row"])
    return done.select(*[F.col(f"row.`{c}`") for c in names], "spans", "kept")


def covered(spans: Column) -> Column:
    """The number of bytes in ``spans``."""
    return F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("sign")), lambda s, x: F.struct((s["n"] + x * s["sign"]).alias("n"), (-s["sign"]).alias("sign")), lambda s: s["n"])
