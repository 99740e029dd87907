"""Writers for published tables.

A publication is a set of tables written together into a new version folder;
a small commit marker is written last. Readers take the newest committed
version, so they see either the previous complete set or the new complete set,
never a mix: the replacement is atomic without renaming or deleting anything.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_COMMITTED"


def missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write one table, replacing the folder's content."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)


def run_together(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent jobs at the same time, so that the last tasks of one leave no
    executor idle; returns their results. The first failure is raised once all have ended."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]
    return [done.result() for done in running]


def new_version(out_dir: str) -> str:
    """A fresh version folder name; names sort by creation time."""
    return f"{out_dir.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, version_dir: str, tables: dict[str, int], inputs: str | None = None) -> None:
    """Mark a version complete, recording each table's row count and,
    optionally, a signature of the inputs it was built from."""
    rows = [(name, int(count), inputs) for name, count in tables.items()]
    spark.createDataFrame(rows, "table_name string, row_count bigint, inputs string").coalesce(1).write.mode(
        "overwrite"
    ).json(f"{version_dir}/{COMMIT_MARKER}")


def latest_version(spark: SparkSession, out_dir: str) -> str | None:
    """The newest committed version folder below ``out_dir``, or None."""
    try:
        markers = (
            spark.read.schema("table_name string, row_count bigint")
            .json(f"{out_dir.rstrip('/')}/v*/{COMMIT_MARKER}")
            .select(F.input_file_name().alias("f"))
            .distinct()
            .collect()
        )
    except AnalysisException as error:
        if not missing_path(error):
            raise
        return None
    versions = sorted({m.f.split(f"/{COMMIT_MARKER}")[0] for m in markers})
    if not versions:
        return None
    path = versions[-1]
    return path[len("file:"):] if path.startswith("file:") and not out_dir.startswith("file:") else path


def committed_counts(spark: SparkSession, version_dir: str) -> DataFrame:
    """Row counts recorded when ``version_dir`` was committed."""
    return spark.read.schema("table_name string, row_count bigint").json(f"{version_dir}/{COMMIT_MARKER}")


def committed_inputs(spark: SparkSession, version_dir: str) -> str | None:
    """The input signature recorded when ``version_dir`` was committed."""
    marker = spark.read.schema("inputs string").json(f"{version_dir}/{COMMIT_MARKER}")
    row = marker.where(F.col("inputs").isNotNull()).first()
    return None if row is None else row.inputs
