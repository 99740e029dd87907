"""Shards of equal bytes by k-d tree partitioning.

The rows are the points of a space whose dimensions are metadata columns. The
space is cut in two at the weighted median of its widest dimension (weights are
bytes), then each half again, until every leaf holds the bytes of one shard. So
shards are even in size and rows of a shard are alike in source, language or
length.

Medians are found by all tasks together: rows are counted into bins of their
sort key, only the bin that holds the median is looked at more closely, and
ties are broken by a hash of the row's id. The driver sees one row per node.

Null dimensions come before all others, text dimensions are ordered by a hash,
null texts weigh as empty ones, and repeated rows are points of their own. A
table without rows gives no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of the sort key: of the dimension's value, then of the tie-breaking hash.
VALUE_BITS, TIE_BITS = 20, 12
#: Bits that one pass over the data settles.
STEP_BITS = 16
#: Rows that share a task when they are numbered within their shard.
NUMBERED = 50_000


def _coordinate(df: DataFrame, name: str) -> Column:
    column = F.col(name)
    if dict(df.dtypes)[name] in ("string", "binary", "boolean") or "<" in dict(df.dtypes)[name]:
        column = F.pmod(F.xxhash64(column), F.lit(2**24 - 1)) + F.when(column.isNull(), None).otherwise(0)
    return column.cast("double")


def kd_shards(df: DataFrame, dimensions: list[str], size: str, key: str, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """All rows and columns of ``df`` (metadata, not texts: it is read at each level) and
    their ``shard``, from 0. The number of shards is given or follows from ``target_bytes``."""
    rows = df.select("*", F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("_weight"), F.xxhash64(key).alias("_tie"), *[_coordinate(df, c).alias(f"_r{i}") for i, c in enumerate(dimensions)])
    limits = rows.agg(F.sum("_weight").alias("bytes"), *[f(f"_r{i}").alias(f"{name}{i}") for i in range(len(dimensions)) for name, f in (("low", F.min), ("high", F.max))]).first()
    leaves = shards or max(1, -(-(limits["bytes"] or 0) // (target_bytes or 1 << 30)))
    scaled = [
        F.coalesce((F.col(f"_r{i}") - limits[f"low{i}"]) / max((limits[f"high{i}"] - limits[f"low{i}"]) * 1.000001, 1e-300) + 0.000001, F.lit(0.0)).alias(f"_d{i}")
        if limits[f"low{i}"] is not None else F.lit(0.0).alias(f"_d{i}")
        for i in range(len(dimensions))
    ]
    # A node is named after its first leaf; open nodes map to their number of leaves.
    rows = rows.select(*df.columns, "_weight", "_tie", *scaled, F.lit(0).alias("_node")).checkpoint()
    open_ = {0: leaves} if leaves > 1 else {}
    while open_:
        rows = _split(rows, open_, len(dimensions))
        halves = [(first, n // 2) for first, n in open_.items()] + [(first + n // 2, n - n // 2) for first, n in open_.items()]
        open_ = {first: n for first, n in halves if n > 1}
    return rows.select(*df.columns, F.col("_node").alias("shard"))


def _split(rows: DataFrame, open_: dict[int, int], n: int) -> DataFrame:
    """Cut every open node in two at its weighted median; with an odd number of leaves, at their share."""
    size = max(first + leaves for first, leaves in open_.items())
    # What is known of each node, as a list to look up by node; at most one entry for each shard.
    of_node = lambda known, other: F.lit([known.get(k, other) for k in range(size)])[F.least(F.col("_node"), F.lit(size - 1))]
    spans = [F.struct((F.max(f"_d{i}") - F.min(f"_d{i}")).alias("width"), F.lit(i).alias("i"), F.min(f"_d{i}").alias("low")) for i in range(n)]
    inside = rows.where(F.col("_node").isin(list(open_)))
    nodes = inside.groupBy("_node").agg(F.sum("_weight").alias("bytes"), F.array(*spans).alias("spans")).collect()
    widest = {r["_node"]: max(r["spans"], key=lambda x: x["width"]) for r in nodes}
    value = F.lit(0.0)
    for i in range(n):
        value = F.when(of_node({k: x["i"] for k, x in widest.items()}, 0) == i, F.col(f"_d{i}")).otherwise(value)
    share = (value - of_node({k: x["low"] for k, x in widest.items()}, 0.0)) / of_node({k: max(x["width"], 1e-300) for k, x in widest.items()}, 1.0)
    place = F.greatest(F.lit(0), F.least(F.floor(share * (2**VALUE_BITS - 1)), F.lit(2**VALUE_BITS - 1))).cast("bigint")
    key = F.shiftleft(place, TIE_BITS).bitwiseOR(F.shiftrightunsigned("_tie", 64 - TIE_BITS))
    want = {r["_node"]: float(r["bytes"] * (open_[r["_node"]] // 2) / open_[r["_node"]]) for r in nodes}
    cut = dict.fromkeys(want, 0)
    for shift in range(VALUE_BITS + TIE_BITS - STEP_BITS, -1, -STEP_BITS):
        held = inside.select("_node", key.alias("key"), "_weight").where(F.shiftright("key", shift + STEP_BITS) == of_node(cut, 0))
        bins = held.groupBy("_node", F.shiftright("key", shift).alias("bin")).agg(F.sum("_weight").alias("bytes"))
        bins = bins.withColumn("before", F.sum("bytes").over(Window.partitionBy("_node").orderBy("bin")) - F.col("bytes"))
        # The last bin that begins before the wanted share is reached holds the median.
        first = bins.where((F.col("before") < of_node(want, 0.0)) | (F.col("before") == 0)).groupBy("_node").agg(F.max(F.struct("bin", "before")).alias("x"))
        for r in first.collect():
            cut[r["_node"]] = r["x"]["bin"]
            want[r["_node"]] -= r["x"]["before"]
    step = F.when((key > of_node(cut, 0)) & F.col("_node").isin(list(cut)), of_node({k: leaves // 2 for k, leaves in open_.items()}, 0)).otherwise(0)
    return rows.withColumn("_node", (F.col("_node") + step).cast("int")).checkpoint()


def number_within(df: DataFrame, group: str, key: str, into: str) -> DataFrame:
    """Number the rows of every group from 0 without gaps, in blocks that tasks share."""
    blocks = max(1, -(-df.count() // NUMBERED))
    rows = df.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    sizes = rows.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    start = F.sum("_n").over(Window.partitionBy(group).orderBy("_block")) - F.col("_n")
    placed = rows.withColumn("_place", F.row_number().over(Window.partitionBy(group, "_block").orderBy(key)) - 1)
    return placed.join(sizes.select(group, "_block", start.alias("_start")), [group, "_block"]).select(*df.columns, (F.col("_start") + F.col("_place")).alias(into))
