"""Near-duplicate documents by a chosen-path join on word n-grams.

Two documents are linked when their sets of five-word runs have a Jaccard
similarity of at least 0.8. Each run of the join picks one random token of every
set, shared by similar sets more often than not, and so splits the collection
into buckets. Buckets that are still large are split again on further tokens;
buckets small enough, or too alike to be split, are compared in full. ``RUNS``
independent runs find a pair at the threshold with a chance of over 0.99 and
closer pairs almost surely.

Documents of the same words in the same order form a class before anything is
compared, so thousands of copies cost as much as one. Large buckets are compared
in tiles of bounded size, with exact similarities, and each pair is counted in
the first bucket that holds it, so links are never written out as pairs.

Ids are taken to be unique. Null texts and texts without words are like no other
document; a text of fewer than five words is one run. Rows without an id never
have links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstat.llm.arrow import add_columns
from panelstat.llm.words import Words, hashed_words, mix, shingles
from panelstat.session import work_dir

#: Words in a run, and similarity that links two documents.
GRAM, SIMILAR = 5, 0.8
#: Independent runs of the join, and splits of a bucket at most.
RUNS, SPLITS = 8, 3
#: Documents that are compared in full with each other.
TILE = 512
#: Mean similarity from which a large bucket is compared in full: splits would part what belongs together.
ALIKE = 0.3
#: Numbers in a comparison matrix.
CELLS = 4_000_000

_PICKS = np.random.default_rng(41).integers(1, 2**63, RUNS * SPLITS, dtype=np.uint64) | np.uint64(1)


def _word_orders(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers that tell each row's sequence of words."""
    place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.starts[:-1], np.diff(words.starts)).astype(np.uint64)
    some = np.diff(words.starts) > 0
    out = []
    for salt in (0x632BE59BD9B4E019, 0x9E6C63D0876A9A35):
        total = np.zeros(len(words), np.uint64)
        if some.any():
            total[some] = np.add.reduceat(mix(words.hashes + (place + np.uint64(1)) * np.uint64(salt)), words.starts[:-1][some])
        out.append(total.view(np.int64))
    return out[0], out[1]


def _sketches(column: pa.Array) -> list[pa.Array]:
    """For each text two numbers of its word order and ``RUNS * SPLITS`` picked tokens."""
    first, second, picked = [], [], []
    for words in hashed_words(column):
        tokens, starts = shingles(words, GRAM)
        some = np.diff(starts) > 0
        picks = np.zeros((len(words), len(_PICKS)), np.int32)
        if some.any():
            at = starts[:-1][some]
            for k, salt in enumerate(_PICKS):
                picks[some, k] = (np.minimum.reduceat(tokens * salt, at) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        a, b = _word_orders(words)
        first.append(a)
        second.append(b)
        picked.append(picks)
        counts = np.diff(words.starts)
        first[-1] = np.where(counts > 0, a, 0)
    join = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
    picks = np.concatenate(picked).reshape(-1) if picked else np.zeros(0, np.int32)
    rows = len(column)
    return [pa.array(join(first, np.int64)), pa.array(join(second, np.int64)), pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * len(_PICKS), pa.int32()), pa.array(picks))]


def _token_sets(column: pa.Array) -> list[pa.Array]:
    """The set of each text's runs, as 32-bit numbers."""
    parts = []
    for words in hashed_words(column):
        tokens, starts = shingles(words, GRAM)
        row = np.repeat(np.arange(len(words), dtype=np.uint64), np.diff(starts))
        both = np.unique(row << np.uint64(32) | tokens >> np.uint64(32))
        bounds = np.searchsorted(both >> np.uint64(32), np.arange(len(words) + 1))
        parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(both.astype(np.uint32).view(np.int32))))
    return [pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))]


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which of the sets have a Jaccard similarity of at least ``SIMILAR``, as a matrix."""
    n = len(sets)
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    use = shared[token]
    owner, token = owner[use], number[token[use]]
    common, width = np.zeros((n, n), np.float32), max(1, CELLS // n)
    total = int(shared.sum())
    order = np.argsort(token, kind="stable") if total > width else None
    for a in range(0, total, width):
        if order is None:
            rows, columns = owner, token
        else:
            part = order[np.searchsorted(token, a, sorter=order) : np.searchsorted(token, a + width, sorter=order)]
            rows, columns = owner[part], token[part] - a
        there = np.zeros((n, min(width, total - a)), np.float32)
        there[rows, columns] = 1
        common += there @ there.T
    return common >= SIMILAR * (sizes[:, None] + sizes - common) - 1e-3


def _compare(tile: pa.Table) -> list[np.ndarray]:
    """Links of the documents of one tile: node, smallest linked node of the tile, and linked documents."""
    node = tile["node"].to_numpy()
    _, once = np.unique(node, return_index=True)
    node, block, weight = node[once], tile["block"].to_numpy()[once], tile["copies"].to_numpy()[once]
    column = tile["tokens"].combine_chunks()
    bounds, values = column.offsets.to_numpy(), column.values.to_numpy()
    sets = [values[bounds[i] : bounds[i + 1]] for i in once]
    buckets = tile["buckets"].combine_chunks().flatten().to_numpy().reshape(-1, RUNS)[once]
    own, i, j = tile["bucket"][0].as_py(), tile["i"][0].as_py(), tile["j"][0].as_py()
    linked = similar(sets)
    np.fill_diagonal(linked, False)
    counted, open_ = np.zeros_like(linked), linked.copy()
    if i != j:
        open_ &= block[:, None] != block
    elif len(block):
        open_ &= (block == i)[:, None] & (block == i)
    for run in range(RUNS):
        met = open_ & (buckets[:, run][:, None] == buckets[:, run]) & (buckets[:, run] != 0)
        counted |= met & (buckets[:, run] == own)
        open_ &= ~met
    label = np.arange(len(node))
    while True:
        best = np.minimum(label, np.where(linked, label, len(node)).min(1))
        if (best == label).all():
            break
        label = best
    some = linked.any(1)
    return [node[some], node[label][some], (counted @ weight)[some]]


def _compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the tiles of a partition, whose rows come tile by tile."""
    rest: pa.Table | None = None

    def tiles(table: pa.Table, last: bool) -> tuple[list[list[np.ndarray]], pa.Table | None]:
        key = np.stack([table[c].to_numpy() for c in ("bucket", "i", "j")], 1)
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1), len(key)]
        ends = cuts if last else cuts[:-1]
        found = [_compare(table.slice(a, b - a)) for a, b in zip(ends, ends[1:]) if b - a > 1]
        return found, None if last else table.slice(cuts[-2])

    def batch(found: list[list[np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["node", "root", "links"])

    for new in batches:
        table = pa.Table.from_batches([new])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if len(table):
            found, rest = tiles(table, False)
            if found:
                yield batch(found)
    if rest is not None:
        found, _ = tiles(rest, True)
        if found:
            yield batch(found)


def _buckets(classes: DataFrame) -> DataFrame:
    """The bucket in which each class ends in each run: ``node, run, bucket, size``."""
    pick = lambda k: F.col("picks")[(F.col("run") * SPLITS + k).cast("int")]
    rows = classes.select("node", "picks", F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1))).alias("run")).withColumn("key", F.xxhash64("run", pick(0)))
    done = None
    for split in range(1, SPLITS + 1):
        # Buckets of the same members count as one, whatever run they come from.
        sizes = rows.groupBy("key").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("bucket")).where("size > 1")
        sized = rows.join(sizes, "key")
        if split == SPLITS:
            return sized.select("node", "run", "bucket", "size").unionByName(done)
        sized = sized.checkpoint()
        large = sized.where(F.col("size") > TILE).withColumn("next", F.xxhash64("key", pick(split)))
        parts = large.groupBy("key", "next").agg(F.count("*").cast("double").alias("n"))
        # Two members share a random token as often as they are similar.
        alike = parts.groupBy("key").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n") / F.sum("n")).alias("alike")).where(F.col("alike") >= ALIKE)
        whole = large.join(alike, "key", "left_semi").unionByName(sized.where(F.col("size") <= TILE), allowMissingColumns=True).select("node", "run", "bucket", "size")
        done = whole if done is None else done.unionByName(whole)
        rows = large.join(alike, "key", "left_anti").select("node", "picks", "run", F.col("next").alias("key"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``node, root``) is connected to: ``node, label``."""
    both = edges.select(F.col("node").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
    both = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label")).checkpoint()
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        above = labels.select(F.col("node").alias("up"), F.col("label").alias("top"))
        now = lower.join(above, lower.label == above.up, "left").select("node", F.least("label", "top").alias("label"), "old").checkpoint()
        labels = now.select("node", "label")
        if not now.where("label <> old").limit(1).count():
            return labels


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document its ``class_id``, the smallest id among all that it is linked to
    directly or through others, and ``n_links``, the number of documents it is linked to."""
    work_dir(docs.sparkSession)
    body = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("body"))
    sketches = add_columns(body, _sketches, "first bigint, second bigint, picks array<int>", ["body"], ["id"]).checkpoint()
    real = sketches.where("first <> 0 and id is not null")
    classes = real.groupBy("first", "second").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("picks").alias("picks")).checkpoint()
    ended = _buckets(classes.select("node", "picks"))
    by_run = F.map_from_entries(F.collect_list(F.struct("run", F.struct("bucket", "size"))))
    found = ended.groupBy("node").agg(by_run.alias("ended")).join(classes.select("node", "copies"), "node")
    runs = F.sequence(F.lit(0), F.lit(RUNS - 1))
    found = found.select("node", "copies", F.array_distinct(F.map_values("ended")).alias("places"), F.transform(runs, lambda r: F.coalesce(F.col("ended")[r]["bucket"], F.lit(0))).alias("buckets"))
    sets = add_columns(body.join(found, body.id == found.node), _token_sets, "tokens array<int>", ["body"], ["node", "copies", "places", "buckets"])
    place = F.col("place")
    blocks = F.ceil(place["size"] / TILE).cast("int")
    tiles = sets.withColumn("place", F.explode("places")).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    tiles = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = tiles.select(place["bucket"].alias("bucket"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "block", "copies", "buckets", "tokens")
    compared = tiles.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j").mapInArrow(_compare_all, "node long, root long, links long").checkpoint()
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    labels = components(compared.select("node", "root"))
    told = classes.select("first", "second", "node", "copies").join(links, "node", "left").join(labels, "node", "left")
    told = told.select(F.col("first").alias("f"), F.col("second").alias("s"), F.coalesce("label", "node").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    rows = sketches.select("id", "first", "second")
    same = (F.col("first") == F.col("f")) & (F.col("second") == F.col("s")) & F.col("id").isNotNull() & (F.col("first") != 0)
    return rows.join(told, same, "left").select(F.col("id").alias(key), F.coalesce("class", "id").alias("class_id"), F.coalesce("n", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that are linked to one of a smaller id, directly or
    through others; rows that share an id stay or go together."""
    found = near_duplicates(docs, key, text)
    extra = found.where(F.col("class_id") != F.col(key)).select(F.col(key).alias("_extra"))
    return docs.join(extra, docs[key] == extra["_extra"], "left_anti")
