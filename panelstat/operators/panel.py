"""Shared building blocks over the monthly panel (region x market x month).

The national total is stored as a member of the region dimension; a share of
the total reads the total's own row. That row is attached with an equi-join on
the time key against the national slice, which has one row per month or year
and is therefore broadcast with a proven bound (the calendar), never a cross
join and never a sum of regions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstat.config import ALL_GUESTS, NATIONAL_TOTAL
from panelstat.session import work_dir


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` from ``date`` when missing."""
    if "year" not in df.columns:
        df = df.withColumn("year", F.year("date").cast("int"))
    if "month" not in df.columns:
        df = df.withColumn("month", F.month("date").cast("int"))
    return df


def nights(hotel: DataFrame) -> DataFrame:
    """All-guests nights per (region, date): ``region, date, year, month, nights``."""
    return with_calendar(hotel.where(F.col("market") == ALL_GUESTS)).select(
        "region", "date", "year", "month", F.col("overnight_stays").alias("nights")
    )


def attach_national(df: DataFrame, on: list[str], values: dict[str, str]) -> DataFrame:
    """Left-join the national total's values onto every row, matching on the
    time key ``on``. ``values`` maps source column -> output column.

    The national slice has one row per time key, so its size is bounded by
    the calendar and it is broadcast.
    """
    national = df.where(F.col("region") == NATIONAL_TOTAL).select(
        *on, *[F.col(src).alias(dst) for src, dst in values.items()]
    )
    return df.join(F.broadcast(national), on, "left")


def year_in(col: Column, years: tuple[int, int]) -> Column:
    return col.between(years[0], years[1])


def global_rank(df: DataFrame, orders: list[Column], key_col: str, kind: str = "int") -> DataFrame:
    """Number rows 1..n in the given total order.

    Rows are range partitioned and sorted in parallel, then checkpointed so that
    their places are fixed. A row's rank is its partition's offset (a running
    count over the partitions, one row each) plus its position in the partition:
    no single task ever sorts the whole input.
    """
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(*orders).sortWithinPartitions(*orders).checkpoint()
    ids = ranged.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), 33)
    counts = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    keyed = ids.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    pos = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return keyed.withColumn(key_col, (F.col("_off") + pos + 1).cast(kind)).drop("_mid", "_part", "_off")
