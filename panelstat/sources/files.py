"""Land export files from disk: each file becomes one delivery and its lines
become numbered raw lines, the same model the landing tables use, so every
job runs unchanged on files delivered as plain text.

Lines are read with Spark's text reader, which keeps the bytes of each line
as they are (any encoding); only a UTF-8 byte-order mark at the very start of
a file is consumed by the reader, so such a file is reported as ``utf-8``.
Line numbers are assigned without shuffling the lines: the rows of one file
block are read in order by one task, so a line's number is its block's offset
in the file (a running count over the file's blocks, one small row each) plus
its position within the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstat.sources.raw import LINE_TABLES, Landing


def land_files(spark: SparkSession, paths: str | list[str], export: str) -> tuple[DataFrame, DataFrame]:
    """Manifest rows and numbered raw lines for export files of one layout.

    Returns ``(deliveries, lines)`` with the landing-table schemas. A file's
    delivery id is a hash of its path and modification time, its landing
    time is its modification time and its line count the lines read.
    """
    rows = (
        spark.read.option("lineSep", "\n").text(paths)
        .select(
            F.col("value").cast("binary").alias("raw"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    blocks = rows.groupBy("path", "source_file", "modified", "block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    delivery_id = F.xxhash64("path", "modified")
    placed = rows.join(blocks.select("path", "block", "_first", "_off", "modified"),
                       ["path", "block", "modified"])
    lines = placed.select(
        delivery_id.alias("delivery_id"),
        (F.col("_off") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        "raw",
    )
    deliveries = blocks.groupBy("path", "source_file", "modified").agg(F.sum("_n").alias("line_count")).select(
        delivery_id.alias("delivery_id"),
        "source_file",
        F.lit(export).alias("export"),
        F.col("modified").cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("string").alias("declared_encoding"),
        F.col("line_count").cast("int").alias("line_count"),
    )
    return deliveries, lines


def land_export_files(spark: SparkSession, files: dict[str, str | list[str]],
                      region_map: DataFrame) -> Landing:
    """A landing zone from export files on disk, by layout
    (``{"hotel": paths, "arrivals": paths, "spend": paths}``)."""
    deliveries = None
    lines = {}
    for export in LINE_TABLES:
        if export not in files:
            continue
        d, l = land_files(spark, files[export], export)
        deliveries = d if deliveries is None else deliveries.unionByName(d)
        lines[export] = l
    if deliveries is None:
        raise ValueError("no export files given")
    for export in LINE_TABLES:
        lines.setdefault(export, spark.createDataFrame([], "delivery_id bigint, line_no int, raw binary"))
    return Landing(deliveries, lines, region_map)


def write_landing(landing: Landing, out_dir: str) -> str:
    """Write a landing zone as the landing tables the jobs read."""
    base = out_dir.rstrip("/")
    landing.deliveries.write.mode("overwrite").parquet(f"{base}/deliveries.parquet")
    for export, table in LINE_TABLES.items():
        landing.lines[export].write.mode("overwrite").parquet(f"{base}/{table}.parquet")
    landing.region_map.write.mode("overwrite").parquet(f"{base}/region_map.parquet")
    return base
