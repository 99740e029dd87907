"""Star schema: calendar, region and market dimensions, keyed facts, views.

Keys that follow from the value itself (``date_key`` = yyyyMM, the market's
position) are computed as expressions instead of joins. Only the region key
needs a lookup; that dimension grows with the data, so Spark chooses its joins
by measured size and its keys are assigned without a single-task sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstat.config import (
    MARKETS,
    MONTH_NAMES,
    PEAK_MONTHS,
    SEASON_LOW,
    SEASON_PEAK,
    SEASON_SHOULDER,
    SHOULDER_MONTHS,
    Params,
)
from panelstat.operators.panel import global_rank

DIM_DATE_COLUMNS = ["date", "date_key", "year", "month", "quarter", "month_name", "season",
                    "is_covid_period"]
FACT_HOTEL_COLUMNS = ["date_key", "region_key", "market_key", "travellers", "overnight_stays"]
FACT_INTL_COLUMNS = ["date_key", "region_key", "tourists", "spend_meur", "spend_per_tourist_eur",
                     "spend_per_day_eur", "avg_stay_days"]


def date_key(date: F.Column) -> F.Column:
    """yyyyMM as an integer."""
    return (F.year(date) * 100 + F.month(date)).cast("int")


def month_name(month: F.Column) -> F.Column:
    """English three-letter month abbreviation."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month)


def season(month: F.Column) -> F.Column:
    return (
        F.when(month.isin(list(PEAK_MONTHS)), F.lit(SEASON_PEAK))
        .when(month.isin(list(SHOULDER_MONTHS)), F.lit(SEASON_SHOULDER))
        .otherwise(F.lit(SEASON_LOW))
    )


def market_key(market: F.Column) -> F.Column:
    """Position of the market in the market dimension (1-based)."""
    expr = None
    for i, name in enumerate(MARKETS, start=1):
        expr = F.when(market == name, F.lit(i)) if expr is None else expr.when(market == name, F.lit(i))
    return expr.cast("int")


def build_dim_date(facts: list[DataFrame], params: Params = Params()) -> DataFrame:
    """One row per month observed in any of the facts (no gap filling)."""
    dates = reduce(DataFrame.unionByName, [fact.select("date") for fact in facts]).distinct()
    m = F.month("date")
    return dates.select(
        "date",
        date_key(F.col("date")).alias("date_key"),
        F.year("date").cast("int").alias("year"),
        m.cast("int").alias("month"),
        F.quarter("date").cast("int").alias("quarter"),
        month_name(m).alias("month_name"),
        season(m).alias("season"),
        F.col("date").between(F.lit(params.disruption_start).cast("date"),
                              F.lit(params.disruption_end).cast("date")).alias("is_covid_period"),
    )


def build_dim_region(region_map: DataFrame, spark: SparkSession) -> DataFrame:
    """Distinct published regions keyed 1..n in byte order, with an island flag."""
    regions = region_map.groupBy("region").agg(F.bool_or("is_island").alias("is_island"))
    keyed = global_rank(regions, [F.col("region").asc()], "region_key")
    return keyed.select("region_key", "region", "is_island")


def build_dim_market(spark: SparkSession) -> DataFrame:
    """The three guest markets in their fixed key order."""
    rows = [(i, name) for i, name in enumerate(MARKETS, start=1)]
    return spark.createDataFrame(rows, "market_key int, market string")


def key_hotel(hotel: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Replace natural keys of the hotel fact with surrogate keys."""
    regions = dim_region.select("region", "region_key")
    return hotel.join(regions, "region").select(
        date_key(F.col("date")).alias("date_key"),
        "region_key",
        market_key(F.col("market")).alias("market_key"),
        "travellers", "overnight_stays",
    ).where(F.col("market_key").isNotNull())


def key_international(intl: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Replace natural keys of the international fact with surrogate keys."""
    regions = dim_region.select("region", "region_key")
    return intl.join(regions, "region").select(
        date_key(F.col("date")).alias("date_key"), "region_key", *FACT_INTL_COLUMNS[2:]
    )


def hotel_view(fact_hotel: DataFrame, dim_date: DataFrame, dim_region: DataFrame,
               dim_market: DataFrame) -> DataFrame:
    """Every hotel fact row with readable calendar, region and market names."""
    dates = dim_date.select("date_key", "date", "year", "month", "month_name", "season")
    regions = dim_region.select("region_key", "region")
    return (
        fact_hotel.join(dates, "date_key")
        .join(regions, "region_key")
        .join(F.broadcast(dim_market), "market_key")
        .select("date", "year", "month", "month_name", "season", "region", "market",
                "travellers", "overnight_stays")
    )


def intl_view(fact_intl: DataFrame, dim_date: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Every international fact row with readable calendar and region names."""
    dates = dim_date.select("date_key", "date", "year", "month", "season")
    regions = dim_region.select("region_key", "region")
    return (
        fact_intl.join(dates, "date_key")
        .join(regions, "region_key")
        .select("date", "year", "month", "season", "region", "date_key", "region_key",
                *FACT_INTL_COLUMNS[2:])
    )
