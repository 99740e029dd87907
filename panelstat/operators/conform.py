"""Conform parsed observations into the two facts at month x published region.

Observations are first aggregated on their own label (combinable partial sums
and counts, computed map-side), and only the aggregated cells are joined to
the recode list. The join input is then one row per cell rather than one per
line, so a region that holds a large share of the lines causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstat.config import (
    ALL_GUESTS,
    BASE_DATA_TYPE,
    HOTEL_BLANK_REGION_LABEL,
    HOTEL_METRICS,
    RESIDENCE_TO_MARKET,
    SPEND_METRICS,
)

HOTEL_FACT_COLUMNS = ["date", "region", "market", "travellers", "overnight_stays"]
INTL_FACT_COLUMNS = ["date", "region", "tourists", "spend_meur", "spend_per_tourist_eur",
                     "spend_per_day_eur", "avg_stay_days"]


def _recode(region_map: DataFrame) -> DataFrame:
    return region_map.select(F.col("label").alias("_label"), F.col("region").alias("_region"))


def market_of(residence: F.Column) -> F.Column:
    """Guest market from the residence cell; NULL for unknown residences."""
    expr = F.when(residence.isNull(), F.lit(ALL_GUESTS))
    for label, market in RESIDENCE_TO_MARKET.items():
        expr = expr.when(residence == F.lit(label), F.lit(market))
    return expr


def conform_hotel(obs: DataFrame, region_map: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Hotel fact: one row per (date, region, market) with travellers and
    overnight stays, for each value of the further columns ``by``.

    Only region-level monthly rows are kept (province rows would count twice).
    A blank region is the national total. Repeated observations of a cell are
    added; a suppressed value counts as 0, and a measure is NULL only when the
    cell has no row of that metric.
    """
    kept = (
        obs.where(F.col("province").isNull() & (F.col("freq") == "month") & F.col("date").isNotNull())
        .withColumn("market", market_of(F.col("residence")))
        .where(F.col("market").isNotNull() & F.col("metric").isin(list(HOTEL_METRICS)))
        .withColumn("_label", F.coalesce(F.col("region"), F.lit(HOTEL_BLANK_REGION_LABEL)))
    )
    measures = [
        F.sum(F.when(F.col("metric") == label, F.coalesce(F.col("value"), F.lit(0.0)))).alias(name)
        for label, name in HOTEL_METRICS.items()
    ]
    cells = kept.groupBy(*by, "date", "_label", "market").agg(*measures)
    recoded = cells.join(_recode(region_map), "_label")
    return (
        recoded.groupBy(*by, "date", F.col("_region").alias("region"), "market")
        .agg(*[F.sum(name).alias(name) for name in HOTEL_METRICS.values()])
        .select(*by, *HOTEL_FACT_COLUMNS)
    )


def conform_international(arrivals: DataFrame, spend: DataFrame, region_map: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """International fact: one row per (date, region), arrivals and spend
    merged by full outer join, for each value of the further columns ``by``.

    Each measure is the mean of the non-NULL values of its rows; repeated
    cells are averaged, and two labels of the same region (the national total
    is spelled two ways) merge. A month present in one source only has NULL
    measures from the other.
    """
    recode = _recode(region_map)

    def base_monthly(df: DataFrame) -> DataFrame:
        return df.where(
            (F.col("data_type") == BASE_DATA_TYPE) & (F.col("freq") == "month") & F.col("date").isNotNull()
        ).withColumnRenamed("region", "_label")

    a = (
        base_monthly(arrivals)
        .groupBy(*by, "date", "_label")
        .agg(F.sum("value").alias("t_sum"), F.count("value").alias("t_n"))
        .join(recode, "_label")
        .groupBy(*by, "date", F.col("_region").alias("region"))
        .agg(F.sum("t_sum").alias("t_sum"), F.sum("t_n").alias("t_n"))
        .select(*by, "date", "region", (F.col("t_sum") / F.nullif(F.col("t_n"), F.lit(0))).alias("tourists"))
    )

    s_kept = base_monthly(spend).where(F.col("metric").isin(list(SPEND_METRICS)))
    partial = []
    for label, name in SPEND_METRICS.items():
        hit = F.col("metric") == label
        partial += [
            F.sum(F.when(hit, F.col("value"))).alias(f"{name}_sum"),
            F.count(F.when(hit, F.col("value"))).alias(f"{name}_n"),
        ]
    merged = []
    for name in SPEND_METRICS.values():
        merged += [F.sum(f"{name}_sum").alias(f"{name}_sum"), F.sum(f"{name}_n").alias(f"{name}_n")]
    s = (
        s_kept.groupBy(*by, "date", "_label")
        .agg(*partial)
        .join(recode, "_label")
        .groupBy(*by, "date", F.col("_region").alias("region"))
        .agg(*merged)
    )
    any_value = sum((F.col(f"{name}_n") for name in SPEND_METRICS.values()), F.lit(0))
    s = s.where(any_value > 0).select(
        *by, "date", "region",
        *[
            (F.col(f"{name}_sum") / F.nullif(F.col(f"{name}_n"), F.lit(0))).alias(name)
            for name in SPEND_METRICS.values()
        ],
    )
    return a.join(s, [*by, "date", "region"], "full").select(*by, *INTL_FACT_COLUMNS)
