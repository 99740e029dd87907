"""Data-quality checks over the published facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstat.config import ALL_GUESTS, BASE_DATA_TYPE, DOMESTIC, INTERNATIONAL, Params
from panelstat.functions.numeric import dsum, safe_div
from panelstat.operators.panel import with_calendar

P = Params()


def coverage(facts: dict[str, DataFrame], dim_date: DataFrame, params: Params = P) -> DataFrame:
    """Per fact table: first and last month, row count, and distinct months in
    each of the latest years it has."""
    dates = F.broadcast(dim_date.select("date_key", "date", "year"))
    parts = []
    for name, fact in facts.items():
        rows = fact.select("date_key").join(dates, "date_key")
        per_year = rows.groupBy("year").agg(
            F.count_distinct("date").alias("months"), F.min("date").alias("y_first"),
            F.max("date").alias("y_last"), F.count(F.lit(1)).alias("y_rows"),
        )
        whole = Window.partitionBy(F.lit(name))
        per_year = per_year.select(
            F.lit(name).alias("table_name"), "year", "months",
            F.min("y_first").over(whole).alias("first_date"),
            F.max("y_last").over(whole).alias("last_date"),
            F.sum("y_rows").over(whole).cast("bigint").alias("rows"),
            F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(F.col("year").desc())).alias("_r"),
        )
        parts.append(per_year.where(F.col("_r") <= params.coverage_years).drop("_r"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def complete_years(hotel: DataFrame, params: Params = P) -> DataFrame:
    """Per region and year: all-guests monthly rows, whether all twelve are
    there, and whether the year may be offered for selection."""
    rows = with_calendar(hotel.where(F.col("market") == ALL_GUESTS))
    out = rows.groupBy("region", "year").agg(F.count(F.lit(1)).alias("rows"))
    complete = F.col("rows") == 12
    return out.select(
        "region", "year", "rows", complete.alias("complete"),
        (complete & ~F.col("year").isin(list(params.excluded_selection_years))).alias("selectable"),
    ).orderBy(F.col("region").asc(), F.col("year").desc())


def null_profile(facts: dict[str, DataFrame]) -> DataFrame:
    """Missing values per column of each fact, listing only columns with any."""
    parts = []
    for name, fact in facts.items():
        counts = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in fact.columns])
        long = counts.unpivot([], fact.columns, "column_name", "nulls")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("nulls").cast("bigint").alias("nulls")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("nulls") > 0)


def reconcile_parts(hotel: DataFrame) -> DataFrame:
    """Gap between domestic plus international nights and the published
    all-guests total per region and month, and the largest gap per region."""
    def m(market: str):
        return F.max(F.when(F.col("market") == market, F.col("overnight_stays")))

    cells = hotel.groupBy("region", "date").agg(
        m(ALL_GUESTS).alias("total"), m(DOMESTIC).alias("dom"), m(INTERNATIONAL).alias("intl"),
        F.count_if(F.col("market") == ALL_GUESTS).alias("_has_total"),
    ).where(F.col("_has_total") > 0)
    gap = safe_div(F.abs(F.col("dom") + F.col("intl") - F.col("total")), F.col("total"))
    return cells.select("region", "date", gap.alias("gap")).withColumn(
        "max_gap_region", F.max("gap").over(Window.partitionBy("region"))
    )


def yoy_all_months(hotel: DataFrame, params: Params = P) -> DataFrame:
    """Year-on-year change of every region, market and month: by row position
    (the row twelve earlier) and by calendar (the month twelve earlier)."""
    base = hotel.select("region", "market", "date", F.col("overnight_stays").alias("nights"))
    by_date = Window.partitionBy("region", "market").orderBy("date")
    with_lag = base.withColumn("_pos_prev", F.lag("nights", params.lag_rows).over(by_date))
    prev = base.select("region", "market", F.add_months("date", 12).alias("date"),
                       F.col("nights").alias("_cal_prev"))
    out = with_lag.join(prev, ["region", "market", "date"], "left")

    def yoy(prev_col: str):
        return (safe_div(F.col("nights"), F.col(prev_col)) - 1) * 100

    return out.select("region", "market", "date", "nights",
                      yoy("_pos_prev").alias("yoy_positional_pct"),
                      yoy("_cal_prev").alias("yoy_calendar_pct"))


def reconcile_published_totals(arrivals: DataFrame, spend: DataFrame, intl: DataFrame, region_map: DataFrame) -> DataFrame:
    """Quarterly and yearly totals of tourists and spend as published in the exports, against
    the sum of the published months, with the relative gap (NULL when a month is lacking)."""
    def published(rows: DataFrame, measure: str) -> DataFrame:
        return rows.where((F.col("data_type") == BASE_DATA_TYPE) & F.col("freq").isin("quarter", "year")).select(
            F.lit(measure).alias("measure"), F.col("region").alias("label"), "freq", "date", "value")

    totals = published(arrivals, "tourists").unionByName(published(spend.where(F.col("metric") == "Gasto total"), "spend_meur"))
    totals = totals.groupBy("measure", "label", "freq", "date").agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    keys = ["measure", "region", "freq", "date"]
    totals = (totals.where("n > 0").join(region_map.select("label", "region"), "label")
              .groupBy(*keys).agg((F.sum("total") / F.sum("n")).alias("published")))
    periods = F.explode(F.array(*[F.struct(F.lit(freq).alias("freq"), F.trunc("date", freq).alias("date")) for freq in ("quarter", "year")]))
    months = intl.select("region", periods.alias("period"), "tourists", "spend_meur").select("region", "period.*", "tourists", "spend_meur")
    months = months.unpivot(["region", "freq", "date"], ["tourists", "spend_meur"], "measure", "value")
    months = months.groupBy(*keys).agg(F.count("value").alias("months"), dsum("value").alias("months_sum"))
    full = F.col("months") == F.when(F.col("freq") == "quarter", 3).otherwise(12)
    gap = safe_div(F.abs(F.col("months_sum") - F.col("published")), F.col("published"))
    return totals.join(months, keys, "left").select(
        *keys, "published", F.coalesce("months", F.lit(0)).cast("bigint").alias("months"), "months_sum", F.when(full, gap).alias("gap"))
