"""Serving payload: one nested record per region for a dashboard.

A region's record holds its monthly series (at most one row per month) and
its yearly international totals, so ``collect_list`` gathers a bounded group
per region; regions themselves are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstat.sources import sinks

MONTHLY_TYPE = "array<struct<year:int,month:int,nights:bigint,nights_intl:bigint>>"
INTL_TYPE = "array<struct<year:int,tourists:bigint,spend_meur:double,months:bigint>>"
PAYLOAD_SCHEMA = f"region string, monthly {MONTHLY_TYPE}, intl {INTL_TYPE}"


def dashboard_payload(monthly: DataFrame, yearly: DataFrame) -> DataFrame:
    """Nest each region's monthly series and yearly international totals.

    Nights are cut toward zero to whole numbers, tourists rounded to whole
    numbers and spend to two places, both half to even; NULL stays NULL and a
    region absent from one source has an empty array there.
    """
    m = monthly.groupBy("region").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
            F.col("nights").cast("bigint").alias("nights"),
            F.col("nights_intl").cast("bigint").alias("nights_intl"),
        ))).alias("monthly")
    )
    y = yearly.groupBy("region").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("year").cast("int").alias("year"),
            F.bround("tourists", 0).cast("bigint").alias("tourists"),
            F.bround("spend_meur", 2).alias("spend_meur"),
            F.col("months").cast("bigint").alias("months"),
        ))).alias("intl")
    )
    out = m.join(y, "region", "full")
    return out.select(
        "region",
        F.coalesce("monthly", F.array().cast(MONTHLY_TYPE)).alias("monthly"),
        F.coalesce("intl", F.array().cast(INTL_TYPE)).alias("intl"),
    )


def export_payload(payload: DataFrame, out_dir: str) -> str:
    """Write one JSON object per region into a new version folder of
    ``out_dir`` and commit it; readers take the newest committed version."""
    version = sinks.new_version(out_dir)
    sinks.write_table(payload, f"{version}/payload", fmt="json")
    sinks.commit(payload.sparkSession, version, {"payload": payload.sparkSession.read.json(
        f"{version}/payload").count()})
    return version
