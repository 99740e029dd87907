"""The tree of shared openings of conversations.

A node stands for the first turns that some conversations have in common; the root has
none. Training on the tree instead of the conversations reads every shared opening once,
and the tree tells how many words that saves.

Turns become numbers of 128 bits, conversations rows of them. Equal rows are counted as
one, and range partitions deal the rows in their order over shards. A shard pads its rows
to a matrix, ``COLUMNS`` turns at a time, and sorts it. The columns in which a row differs
from the one before it, with all after them, mark where nodes start, and one sum over each
stretch of rows between two starts gives the figures of all nodes of one depth. Nodes that
go over the edge of a shard are added up in the end. For that, the first and last row of
each shard go through the driver.

A conversation is one row, of 20 bytes for each turn. Turns are ordered by their number,
those without one first, and turns of one number in a fixed order of their contents; a null
role or text is empty; repeated turns count as often as they occur. Rows without a
conversation belong to none and are left out. An empty table has no nodes, not even a root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstat.session import work_dir

#: Turns of a row that are compared at a time.
COLUMNS = 16
#: Turns in a shard, about.
SHARD = 1_000_000
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = "home long, depth long, parent_home long, conv_id long, parent_conv_id long, " + ", ".join(f"{f} long" for f in FIGURES) + ", ends string"


def sort_rows(turns: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of different rows of turns, and how many first turns each has in common with the
    one before it. Row i has ``turns`` from ``starts[i]`` to ``starts[i + 1]``."""
    n, size = len(starts) - 1, np.diff(starts)
    order, shared, group = np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
    places, column = np.arange(n), 0
    while len(places) > 1:
        rows = order[places]
        at = starts[rows][:, None] + np.arange(column, column + COLUMNS)
        padded = np.where((at < starts[rows + 1][:, None])[:, :, None], turns[np.minimum(at, len(turns) - 1)], np.iinfo(np.int64).min) if len(turns) else np.zeros((len(rows), COLUMNS, 2), np.int64)
        keys = padded.reshape(len(rows), -1)
        sorted_ = np.lexsort((*keys.T[::-1], group))
        order[places], padded = rows[sorted_], padded[sorted_]
        changed = np.logical_or.accumulate((padded[1:] != padded[:-1]).any(2), axis=1)
        within = group[1:] == group[:-1]
        shared[places[1:]] += np.where(within, (~changed).sum(1), 0)
        tied = np.append(False, within & ~changed[:, -1])
        group = np.cumsum(~tied)
        use = tied | np.append(tied[1:], False)
        places, group, column = places[use], group[use], column + COLUMNS
    return order, np.minimum(shared, size[order])


def shard_nodes(turns: np.ndarray, words: np.ndarray, starts: np.ndarray, counts: np.ndarray, first: np.ndarray, ends: np.ndarray, edge: dict) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, depth by depth. Those that other shards have too are named by the
    shard where they begin (``home``) and hold only this shard's part of their figures."""
    order, shared = sort_rows(turns, starts)
    shared[0] = max(edge["shared"], 0)
    new = shared.copy()
    new[0] = edge["shared"]
    begin, size = starts[order], np.diff(starts)[order]
    counts, first, ends = counts[order], first[order], ends[order]
    leaf = np.append(new[1:], edge["next"]) != size
    total = np.append(0, np.cumsum(words))
    said = lambda a, b: total[begin[live] + b] - total[begin[live] + a]
    above_first, above_home = np.full(len(order), -1), np.full(len(order), -1)
    for depth in range(int(size.max()) + 1):
        live = np.flatnonzero(size >= depth)
        opens = new[live] < depth
        opens[0] = True
        at = np.flatnonzero(opens)
        before = max(depth - 1, 0)
        add = lambda x: np.add.reduceat(x.astype(np.int64), at)
        saved = counts[live] * said(before, size[live]) - said(np.maximum(before, shared[live]), size[live])
        smallest = np.minimum.reduceat(first[live], at)
        home = np.full(len(at), -1)
        if edge["next"] >= depth:
            home[-1] = edge["shard"]
        if edge["shared"] >= depth:
            home[0] = edge["homes"][depth]
        figures = [add(counts[live]), add((size[live] > depth) & (new[live] <= depth)), add(leaf[live]), add(saved)]
        top = live[at]
        known = above_home[top] < 0
        columns = [
            pa.array(home, mask=home < 0), pa.array(np.full(len(at), depth)), pa.array(above_home[top], mask=known),
            pa.array(smallest), pa.array(above_first[top], mask=~known | (depth == 0)),
            *map(pa.array, figures), pa.array(ends[top], pa.string(), mask=size[top] != depth),
        ]
        yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in NODES.split(", ")])
        node = np.cumsum(opens) - 1
        above_first[live], above_home[live] = smallest[node], home[node]


def _shared(a: list[int], b: list[int]) -> int:
    """First turns that two rows have in common."""
    both = min(len(a), len(b)) // 2
    differ = np.flatnonzero((np.array(a[: 2 * both]) != np.array(b[: 2 * both])).reshape(both, 2).any(1))
    return int(differ[0]) if len(differ) else both


def shard_edges(rows: list[tuple[int, list[int], list[int]]]) -> dict[int, dict]:
    """For each shard (number, first and last row): turns that its first row shares with the shard
    before (-1: there is none) and the last with the next, and where the nodes of the former begin."""
    edges: dict[int, dict] = {}
    last = None
    for shard, low, high in sorted(rows):
        edges[shard] = {"shard": shard, "shared": -1, "next": -1, "homes": []}
        if last is not None:
            before, (number, start, end) = edges[last[0]], last
            common, through = _shared(end, low), min(before["shared"], _shared(start, end))
            edges[shard] |= {"shared": common, "homes": [before["homes"][d] if d <= through else number for d in range(common + 1)]}
            before["next"] = common
        last = (shard, low, high)
    return edges


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of the conversations of each row of turns, a batch at a time."""
    for batch in batches:
        if len(batch):
            a, b, conv = (c.to_numpy() for c in batch.columns)
            at = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
            texts = [",".join(map(str, part.tolist())) for part in np.split(conv, at[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a[at], b[at], conv[at], texts)], ["a", "b", "conv_id", "members"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each row's whole list, from its parts in their order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for *now, part in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "members"))):
            if now == key:
                digest.update(b"," + part.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = now, sha256(part.encode())
        yield pa.RecordBatch.from_pylist([dict(zip("abc", x)) for x in done], pa.schema([("a", pa.int64()), ("b", pa.int64()), ("c", pa.string())])).rename_columns(["a", "b", "ends"])
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, digest.hexdigest())], ["a", "b", "ends"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each node: ``conv_id``, the smallest conversation that starts so; ``depth``, its
    turns; ``parent_conv_id``; ``n_convs``, how many start so; ``n_children``; ``n_leaves`` below it
    or itself; ``saved_tokens``, the words below it and in its last turn that need not be read again;
    ``ends_sha256`` of the ids of conversations that end there, in their order, with commas between.

    ``conversations`` may list ids (in a column of the same name) that are to count without turns."""
    work_dir(turns.sparkSession)
    who, what = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role, text))
    said = turns.where(F.col(f"`{conv}`").isNotNull()).select(
        F.col(f"`{conv}`").cast("long").alias("conv_id"),
        F.struct(F.col(f"`{turn}`"), F.xxhash64(who, what).alias("a"), F.xxhash64(what, who, F.lit(1)).alias("b"), F.regexp_count(what, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"),
    )
    rows = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    rows = rows.select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("ids"), F.transform("turns", lambda t: t["words"]).alias("words"))
    if conversations is not None:
        named = conversations.select(F.col(f"`{conv}`").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        none = [F.coalesce(c, F.array().cast(kind)).alias(c) for c, kind in (("ids", "array<long>"), ("words", "array<int>"))]
        rows = rows.join(named, "conv_id", "full").select("conv_id", *none)
    rows = rows.select("*", F.xxhash64("ids").alias("a"), F.xxhash64(F.lit(1), "ids").alias("b")).checkpoint()

    lists = rows.select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_members, "a long, b long, conv_id long, members string")
    ends = lists.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_digests, "a long, b long, ends string")
    different = rows.groupBy("a", "b", "ids", "words").agg(F.count("*").alias("n"), F.min("conv_id").alias("first")).join(ends, ["a", "b"]).drop("a", "b").checkpoint()
    size = different.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = max(turns.sparkSession.sparkContext.defaultParallelism, size // SHARD)
    dealt = different.repartitionByRange(shards, "ids").withColumn("shard", F.spark_partition_id()).checkpoint()
    edges = shard_edges([tuple(r) for r in dealt.groupBy("shard").agg(F.min("ids"), F.max("ids")).collect()])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if held:
            table = pa.Table.from_batches(held)
            ids, words = (table[c].combine_chunks() for c in ("ids", "words"))
            starts = np.append(0, np.cumsum(np.diff(words.offsets.to_numpy()))).astype(np.int64)
            own = (table[c].to_numpy() for c in ("n", "first", "ends"))
            yield from shard_nodes(ids.flatten().to_numpy().reshape(-1, 2), words.flatten().to_numpy(), starts, *own, edges[table["shard"][0].as_py()])

    nodes = dealt.mapInArrow(build, NODES).checkpoint()
    sums = [F.min("parent_home").alias("parent_home"), F.min("conv_id").alias("conv_id"), *[F.sum(f).alias(f) for f in FIGURES], F.max("ends").alias("ends")]
    over = nodes.where("home is not null").groupBy("home", "depth").agg(*sums)
    parents = over.select(F.col("home").alias("parent_home"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    inside = nodes.where("home is null")
    out = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends"]
    below = inside.where("parent_home is not null").drop("parent_conv_id", "home").unionByName(over.where("depth > 0").drop("home")).join(parents, ["parent_home", "depth"])
    tops = over.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    found = inside.where("parent_home is null").select(out).union(below.select(out)).union(tops.select(out))
    return found.select(*out[:-1], F.coalesce("ends", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))
