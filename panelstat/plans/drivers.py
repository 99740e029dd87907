"""What lies behind a change: seasons taken out of hotel series, and the drivers of spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Months before and after a month that its trend covers.
HALF_YEAR = 6
# Years before and after a month's own whose ratios make its season factor.
SEASON_YEARS = 3


def seasonal_adjustment(regular: DataFrame) -> DataFrame:
    """Every row of the regular monthly series with its trend (a centred mean over one year), the
    factor of its calendar month and the value without it.

    The factor is the median ratio of value to trend in the same calendar month of the years
    around; it is NULL where no such ratio exists, and so is the adjusted value.
    """
    month = F.year("date") * 12 + F.month("date")
    series = Window.partitionBy("region", "market")
    around = series.orderBy("_month").rangeBetween(-HALF_YEAR, HALF_YEAR)
    inner = series.orderBy("_month").rangeBetween(1 - HALF_YEAR, HALF_YEAR - 1)
    rows = regular.select("region", "market", "date", "value", month.alias("_month"))
    trend = F.when(F.count("value").over(around) == 2 * HALF_YEAR + 1, (F.sum("value").over(around) + F.sum("value").over(inner)) / (4 * HALF_YEAR))
    rows = rows.withColumn("trend", trend)
    rows = rows.withColumn("_ratio", F.col("value") / F.nullif("trend", F.lit(0.0)))
    years = Window.partitionBy("region", "market", F.month("date")).orderBy(F.year("date")).rangeBetween(-SEASON_YEARS, SEASON_YEARS)
    rows = rows.withColumn("_ratios", F.array_sort(F.collect_list("_ratio").over(years)))
    count = F.size("_ratios")
    middle = lambda i: F.try_element_at("_ratios", i.cast("int"))
    median = (middle(F.floor((count + 1) / 2)) + middle(F.floor(count / 2) + 1)) / 2
    rows = rows.withColumn("season_factor", F.when(count > 0, median))
    adjusted = F.col("value") / F.nullif("season_factor", F.lit(0.0))
    return rows.select("region", "market", "date", "value", "trend", "season_factor", adjusted.alias("adjusted"))


def spend_growth_drivers(intl: DataFrame, base_year: int) -> DataFrame:
    """Each region's change in spend since the base year, split into more tourists, longer stays
    and higher spend a day.

    Only months count that have tourists, spend and length of stay in both years. Each part is the
    share of the logarithm of its quantity's growth in that of spend, so the parts add up.
    """
    filled = (F.col("tourists") > 0) & (F.col("spend_meur") > 0) & (F.col("avg_stay_days") > 0)
    days = F.col("tourists") * F.col("avg_stay_days")
    rows = intl.where(filled).select("region", F.year("date").alias("year"), F.month("date").alias("month"), F.col("spend_meur").alias("s"), F.col("tourists").alias("t"), days.alias("d"))
    base = rows.where(F.col("year") == base_year).select("region", "month", *[F.col(c).alias(f"{c}0") for c in "std"])
    both = rows.where(F.col("year") != base_year).join(base, ["region", "month"])
    sums = both.groupBy("region", "year").agg(F.count("*").alias("months"), *[F.sum(c).alias(c) for c in ("s", "t", "d", "s0", "t0", "d0")])
    s, t, d, s0, t0, d0 = (F.col(c) for c in ("s", "t", "d", "s0", "t0", "d0"))
    # The limit of change over the logarithm of growth is the sum itself; near it the quotient is inexact.
    growth = s / s0 - 1
    scale = F.when(F.abs(growth) < 1e-9, s).otherwise((s - s0) / F.log(s / s0))
    part = lambda now, then: scale * F.log(now / then)
    parts: dict[str, Column] = {"tourists_meur": part(t, t0), "stay_meur": part(d / t, d0 / t0), "daily_spend_meur": part(s / d, s0 / d0)}
    return sums.select("region", "year", "months", (s - s0).alias("change_meur"), *[c.alias(name) for name, c in parts.items()])
