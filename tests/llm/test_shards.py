"""Shards of equal bytes: balance, likeness of their rows and gapless numbers."""

import random

from pyspark.sql import functions as F

from panelstat.llm.shards import kd_shards, number_within


def test_shards_are_even_and_alike(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice("aaab"), rng.randrange(1, 2000), rng.random()) for i in range(6000)] + [(None, None, None, None)] * 3
    df = spark.createDataFrame(rows, "id long, source string, size long, node double")
    placed = kd_shards(df, ["source", "size"], "size", "id", shards=7)
    assert placed.columns == [*df.columns, "shard"]
    sizes = {r.shard: r.b for r in placed.groupBy("shard").agg(F.sum("size").alias("b")).collect()}
    assert sorted(sizes) == list(range(7))
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    mixed = placed.where("source is not null").groupBy("shard").agg(F.countDistinct("source").alias("n")).where("n > 1").count()
    assert mixed <= 3
    numbered = number_within(placed, "shard", "id", "slot")
    assert numbered.count() == len(rows)
    for r in numbered.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m")).collect():
        assert (r.d, r.m) == (r.n, r.n - 1)


def test_target_bytes_and_odd_tables(spark):
    df = spark.createDataFrame([(i, 100) for i in range(40)], "id long, size long")
    assert kd_shards(df, ["size"], "size", "id", target_bytes=1000).select("shard").distinct().count() == 4
    assert kd_shards(df.limit(0), ["size"], "size", "id", shards=5).count() == 0
    assert number_within(df.limit(0).withColumn("shard", F.lit(0)), "shard", "id", "slot").count() == 0
