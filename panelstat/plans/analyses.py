"""Business analyses over the conformed facts, for every region at once.

Inputs are the conformed hotel fact (``date, region, market, travellers,
overnight_stays``) and the international fact (``date, region, tourists,
spend_meur, ...``). Every job filters to the years it needs first (the filter
reaches the Parquet scan), aggregates with map-side partial sums keyed by
region, and joins only aggregated rows. Percentages are rounded half away
from zero at output; divisions by zero or NULL give NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstat.config import ALL_GUESTS, DOMESTIC, HOTEL_BLANK_REGION_LABEL, INTERNATIONAL, MONTH_NAMES, Params
from panelstat.functions.numeric import dsum, growth_pct, pct, round_half_up, safe_div
from panelstat.operators.panel import attach_national, global_rank, nights, with_calendar, year_in
from panelstat.operators.star import season

P = Params()


def market_share(hotel: DataFrame, intl: DataFrame, params: Params = P) -> DataFrame:
    """Each region's size within the country in one year: nights (millions),
    share of national nights, international tourists (millions) and share of
    national spend. Regions need rows in both facts; the national row is 100."""
    y = params.year
    n = (nights(hotel).where(F.col("year") == y).groupBy("region", "year")
         .agg(dsum("nights").alias("nights")))
    i = (with_calendar(intl).where(F.col("year") == y).groupBy("region", "year")
         .agg(dsum("tourists").alias("tourists"), dsum("spend_meur").alias("spend")))
    n = attach_national(n, ["year"], {"nights": "nat_nights"})
    i = attach_national(i, ["year"], {"spend": "nat_spend"})
    both = n.join(i, ["region", "year"])
    return both.select(
        "region",
        round_half_up(F.col("nights") / 1e6, 1).alias("hotel_nights_m"),
        round_half_up(pct(F.col("nights"), F.col("nat_nights")), 1).alias("share_nights_pct"),
        round_half_up(F.col("tourists") / 1e6, 1).alias("intl_tourists_m"),
        round_half_up(pct(F.col("spend"), F.col("nat_spend")), 1).alias("share_spend_pct"),
    ).orderBy(F.col("hotel_nights_m").desc_nulls_last(), F.col("region").asc())


def seasonality(hotel: DataFrame, params: Params = P) -> DataFrame:
    """Share of a region's yearly nights in the peak months, and its largest
    over its smallest month (NULL when the smallest is 0)."""
    n = nights(hotel).where(F.col("year") == params.year)
    peak = F.col("month").isin(list(params.peak_months))
    agg = n.groupBy("region").agg(
        dsum(F.when(peak, F.col("nights"))).alias("peak"),
        dsum("nights").alias("total"),
        F.max("nights").alias("hi"),
        F.min("nights").alias("lo"),
    )
    return agg.select(
        "region",
        round_half_up(pct(F.col("peak"), F.col("total")), 1).alias("peak_share_pct"),
        round_half_up(safe_div(F.col("hi"), F.col("lo")), 1).alias("peak_to_trough_ratio"),
    ).orderBy(F.col("peak_share_pct").desc_nulls_last(), F.col("region").asc())


def _yearly_nights(hotel: DataFrame, years: tuple[int, int]) -> DataFrame:
    return (nights(hotel).where(year_in(F.col("year"), years))
            .groupBy("region", "year").agg(dsum("nights").alias("nights")))


def recovery_index(hotel: DataFrame, params: Params = P) -> DataFrame:
    """Yearly nights per region indexed to the first year present in the window."""
    yearly = _yearly_nights(hotel, params.recovery_years)
    first = Window.partitionBy("region").orderBy("year")
    return yearly.select(
        "region", "year",
        round_half_up(pct(F.col("nights"), F.first("nights").over(first)), 1).alias(f"nights_index_{params.recovery_years[0]}"),
    ).orderBy("region", "year")


def volume_vs_value(intl: DataFrame, params: Params = P) -> DataFrame:
    """Tourists, spend and spend per tourist per region and chosen year."""
    agg = (with_calendar(intl).where(F.col("year").isin(list(params.volume_years)))
           .groupBy("region", "year")
           .agg(dsum("tourists").alias("t"), dsum("spend_meur").alias("s")))
    return agg.select(
        "region", "year",
        round_half_up(F.col("t") / 1e6, 2).alias("tourists_m"),
        round_half_up(F.col("s"), 0).alias("spend_meur"),
        round_half_up(safe_div(F.col("s") * 1e6, F.col("t")), 0).alias("spend_per_tourist_eur"),
    )


def guest_mix(hotel: DataFrame, params: Params = P) -> DataFrame:
    """Domestic versus international guests per region in one year."""
    rows = with_calendar(hotel).where((F.col("year") == params.year) & (F.col("market") != ALL_GUESTS))
    agg = rows.groupBy("region", "market").agg(
        dsum("overnight_stays").alias("n"), dsum("travellers").alias("g")
    )
    return agg.select(
        "region", "market",
        round_half_up(F.col("n") / 1e6, 1).alias("nights_m"),
        round_half_up(safe_div(F.col("n"), F.col("g")), 2).alias("avg_nights_per_guest"),
    ).orderBy("region", "market")


def latest_yoy(hotel: DataFrame, params: Params = P) -> DataFrame:
    """The latest months per region with year-on-year change against the row
    twelve positions earlier (positional: after a gap it reaches further back).
    The lag sees the whole history; only the output is cut to the last months."""
    n = nights(hotel)
    by_date = Window.partitionBy("region").orderBy("date")
    latest = F.max("date").over(Window.partitionBy("region"))
    out = n.select(
        "region", "date", "nights",
        F.lag("nights", params.lag_rows).over(by_date).alias("prev"),
        latest.alias("latest"),
    ).where(F.col("date") > F.add_months(F.col("latest"), -params.latest_months))
    return out.select(
        "region",
        F.date_format("date", "yyyy-MM").alias("month"),
        "nights",
        round_half_up(growth_pct(F.col("nights"), F.col("prev")), 1).alias("yoy_pct"),
    )


def growth_by_month(hotel: DataFrame, params: Params = P) -> DataFrame:
    """Per region and calendar month: nights in the base and current year and
    the growth between them."""
    b, y = params.base_year, params.year
    n = nights(hotel).where(F.col("year").isin(b, y))
    agg = n.groupBy("region", "month").agg(
        dsum(F.when(F.col("year") == b, F.col("nights"))).alias("nb"),
        dsum(F.when(F.col("year") == y, F.col("nights"))).alias("ny"),
    )
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return agg.select(
        "region", "month",
        F.element_at(names, F.col("month")).alias("month_name"),
        F.col("nb").alias(f"nights_{b}"),
        F.col("ny").alias(f"nights_{y}"),
        round_half_up(growth_pct(F.col("ny"), F.col("nb")), 1).alias("growth_pct"),
    ).orderBy("region", "month")


def context_table(hotel: DataFrame, intl: DataFrame, params: Params = P) -> DataFrame:
    """Per region in either fact for one year: nights (millions), tourists
    (millions), spend (billions) and share of national nights."""
    y = params.year
    n = (nights(hotel).where(F.col("year") == y).groupBy("region", "year")
         .agg(dsum("nights").alias("nights")))
    n = attach_national(n, ["year"], {"nights": "nat"})
    i = (with_calendar(intl).where(F.col("year") == y).groupBy("region")
         .agg(dsum("tourists").alias("t"), dsum("spend_meur").alias("s")))
    both = n.drop("year").join(i, "region", "full")
    return both.select(
        "region",
        round_half_up(F.col("nights") / 1e6, 1).alias("hotel_nights_m"),
        round_half_up(F.col("t") / 1e6, 1).alias("intl_tourists_m"),
        round_half_up(F.col("s") / 1e3, 1).alias("intl_spend_bn_eur"),
        round_half_up(pct(F.col("nights"), F.col("nat")), 1).alias("share_of_national_nights_pct"),
    )


def seasonal_profile(hotel: DataFrame, params: Params = P) -> DataFrame:
    """Each month's percentage of the region's nights in one year."""
    n = nights(hotel).where(F.col("year") == params.year)
    monthly = n.groupBy("region", "month").agg(dsum("nights").alias("nights"))
    total = dsum("nights", Window.partitionBy("region"))
    return monthly.select("region", "month", pct(F.col("nights"), total).alias("share_pct"))


def seasonal_profile_wide(hotel: DataFrame, params: Params = P) -> DataFrame:
    """The seasonal profile with one column per month (m01..m12)."""
    prof = seasonal_profile(hotel, params)
    return prof.groupBy("region").agg(
        *[F.max(F.when(F.col("month") == m, F.col("share_pct"))).alias(f"m{m:02d}") for m in range(1, 13)]
    )


def base_year_index(hotel: DataFrame, params: Params = P) -> DataFrame:
    """Yearly nights per region with the base year = 100; NULL without a base."""
    yearly = _yearly_nights(hotel, params.recovery_years)
    base = (nights(hotel).where(F.col("year") == params.base_year).groupBy("region")
            .agg(dsum("nights").alias("base")))
    return yearly.join(base, "region", "left").select(
        "region", "year", "nights",
        round_half_up(pct(F.col("nights"), F.col("base")), 1).alias("index"),
    )


def nights_crosstab(hotel: DataFrame, params: Params = P) -> DataFrame:
    """Base-year indices of chosen years, one column per year, regions sorted
    by the latest chosen year's index."""
    idx = base_year_index(hotel, params)
    cols = [F.max(F.when(F.col("year") == y, F.col("index"))).alias(f"index_{y}")
            for y in params.crosstab_years]
    last = f"index_{params.crosstab_years[-1]}"
    return idx.groupBy("region").agg(*cols).orderBy(F.col(last).desc_nulls_last(), F.col("region").asc())


def peak_vs_rest_growth(hotel: DataFrame, params: Params = P) -> DataFrame:
    """Growth of summed peak-month nights and of the other months, base to
    current year (growth of sums, not a mean of monthly rates)."""
    b, y = params.base_year, params.year
    n = nights(hotel).where(F.col("year").isin(b, y))
    peak = F.col("month").isin(list(params.peak_months))

    def s(year: int, is_peak: bool):
        cond = (F.col("year") == year) & (peak if is_peak else ~peak)
        return dsum(F.when(cond, F.col("nights")))

    agg = n.groupBy("region").agg(
        s(y, True).alias("py"), s(b, True).alias("pb"), s(y, False).alias("ry"), s(b, False).alias("rb")
    )
    return agg.select(
        "region",
        round_half_up(growth_pct(F.col("py"), F.col("pb")), 1).alias("peak_growth_pct"),
        round_half_up(growth_pct(F.col("ry"), F.col("rb")), 1).alias("rest_growth_pct"),
    )


def value_volume_index(intl: DataFrame, params: Params = P) -> DataFrame:
    """Tourists, spend and spend per tourist per region and year, each indexed
    to the base year (unrounded)."""
    yearly = (with_calendar(intl).where(year_in(F.col("year"), params.value_index_years))
              .groupBy("region", "year")
              .agg(dsum("tourists").alias("tourists"), dsum("spend_meur").alias("spend_meur")))
    yearly = yearly.withColumn(
        "spend_per_tourist_eur", safe_div(F.col("spend_meur") * 1e6, F.col("tourists"))
    )
    base_rows = (with_calendar(intl).where(F.col("year") == params.base_year).groupBy("region")
                 .agg(dsum("tourists").alias("bt"), dsum("spend_meur").alias("bs")))
    base_rows = base_rows.withColumn("bspt", safe_div(F.col("bs") * 1e6, F.col("bt")))
    out = yearly.join(base_rows, "region", "left")
    return out.select(
        "region", "year", "tourists", "spend_meur", "spend_per_tourist_eur",
        pct(F.col("tourists"), F.col("bt")).alias("tourists_index"),
        pct(F.col("spend_meur"), F.col("bs")).alias("spend_index"),
        pct(F.col("spend_per_tourist_eur"), F.col("bspt")).alias("spend_per_tourist_index"),
    )


def origin_mix(hotel: DataFrame, params: Params = P) -> DataFrame:
    """International share of domestic plus international nights, and mean
    stay per origin, per region in one year."""
    rows = with_calendar(hotel).where(
        (F.col("year") == params.year) & F.col("market").isin(DOMESTIC, INTERNATIONAL)
    )

    def s(market: str, col: str):
        return dsum(F.when(F.col("market") == market, F.col(col)))

    agg = rows.groupBy("region").agg(
        s(INTERNATIONAL, "overnight_stays").alias("ni"), s(DOMESTIC, "overnight_stays").alias("nd"),
        s(INTERNATIONAL, "travellers").alias("gi"), s(DOMESTIC, "travellers").alias("gd"),
    )
    return agg.select(
        "region",
        round_half_up(pct(F.col("ni"), F.col("nd") + F.col("ni")), 1).alias("international_share_pct"),
        round_half_up(safe_div(F.col("ni"), F.col("gi")), 2).alias("avg_nights_international"),
        round_half_up(safe_div(F.col("nd"), F.col("gd")), 2).alias("avg_nights_domestic"),
    ).orderBy(F.col("international_share_pct").desc_nulls_last(), F.col("region").asc())


def region_month_panel(hotel: DataFrame, intl: DataFrame) -> DataFrame:
    """One row per (region, month) in either fact: nights by market, guests,
    tourists and spend; absent sources give NULL."""
    def m(market: str, col: str):
        return F.max(F.when(F.col("market") == market, F.col(col)))

    h = hotel.groupBy("region", "date").agg(
        m("All guests", "overnight_stays").alias("nights"),
        m(DOMESTIC, "overnight_stays").alias("nights_domestic"),
        m(INTERNATIONAL, "overnight_stays").alias("nights_international"),
        m("All guests", "travellers").alias("guests"),
    )
    i = intl.select("region", "date", "tourists", "spend_meur")
    return h.join(i, ["region", "date"], "full").select(
        "region", "date", "nights", "nights_domestic", "nights_international", "guests",
        "tourists", "spend_meur",
    )


def kpi_summary(hotel: DataFrame, intl: DataFrame, params: Params = P) -> DataFrame:
    """Headline indicators per region for the current year, each with growth
    on the base year, plus national, peak and international shares."""
    b, y = params.base_year, params.year
    h = with_calendar(hotel).where(F.col("year").isin(b, y))
    peak = F.col("month").isin(list(params.peak_months))
    allg = F.col("market") == ALL_GUESTS

    def hs(year: int, cond=None, market=allg):
        c = (F.col("year") == year) & market
        if cond is not None:
            c = c & cond
        return dsum(F.when(c, F.col("overnight_stays")))

    hagg = h.groupBy("region").agg(
        hs(y).alias("nights"), hs(b).alias("nights_b"), hs(y, peak).alias("peak"),
        hs(y, market=F.col("market") == INTERNATIONAL).alias("intl_nights"),
        # The current year where the region has rows: the key that attaches
        # the national total's row (a data column, so the join stays an equi-join).
        F.max(F.when(F.col("year") == y, F.col("year"))).alias("year"),
    )
    hagg = attach_national(hagg, ["year"], {"nights": "nat"}).drop("year")
    i = with_calendar(intl).where(F.col("year").isin(b, y))

    def isum(year: int, col: str):
        return dsum(F.when(F.col("year") == year, F.col(col)))

    iagg = i.groupBy("region").agg(
        isum(y, "tourists").alias("tourists"), isum(b, "tourists").alias("tourists_b"),
        isum(y, "spend_meur").alias("spend"), isum(b, "spend_meur").alias("spend_b"),
    )
    regions = hotel.select("region").unionByName(intl.select("region")).distinct()
    out = regions.join(hagg, "region", "left").join(iagg, "region", "left")
    spt = safe_div(F.col("spend") * 1e6, F.col("tourists"))
    spt_b = safe_div(F.col("spend_b") * 1e6, F.col("tourists_b"))
    return out.select(
        "region",
        "nights",
        growth_pct(F.col("nights"), F.col("nights_b")).alias("nights_growth_pct"),
        pct(F.col("nights"), F.col("nat")).alias("national_share_pct"),
        "tourists",
        growth_pct(F.col("tourists"), F.col("tourists_b")).alias("tourists_growth_pct"),
        F.col("spend").alias("spend_meur"),
        growth_pct(F.col("spend"), F.col("spend_b")).alias("spend_growth_pct"),
        spt.alias("spend_per_tourist_eur"),
        growth_pct(spt, spt_b).alias("spend_per_tourist_growth_pct"),
        pct(F.col("peak"), F.col("nights")).alias("peak_share_pct"),
        pct(F.col("intl_nights"), F.col("nights")).alias("intl_share_pct"),
    )


def region_scorecard(hotel: DataFrame, intl: DataFrame, spark: SparkSession, params: Params = P) -> DataFrame:
    """All regions ranked by current-year nights (NULL last, ties by name)."""
    kpi = kpi_summary(hotel, intl, params)
    ranked = global_rank(kpi, [F.col("nights").desc_nulls_last(), F.col("region").asc()], "rank")
    return ranked.select(
        "region", "rank", "nights", "nights_growth_pct", "tourists",
        (F.col("spend_meur") / 1e3).alias("spend_bn_eur"),
        "spend_per_tourist_eur", "peak_share_pct",
    ).orderBy("rank")


def monthly_series(hotel: DataFrame, params: Params = P) -> DataFrame:
    """Serving table: monthly nights (all guests and international) per
    region from the serving start date."""
    rows = with_calendar(hotel.where(F.col("date") >= F.lit(params.serving_from).cast("date")))

    def m(market: str):
        return F.max(F.when(F.col("market") == market, F.col("overnight_stays")))

    return rows.groupBy("region", "year", "month").agg(
        m("All guests").alias("nights"), m(INTERNATIONAL).alias("nights_intl")
    )


def yearly_intl(intl: DataFrame) -> DataFrame:
    """Serving table: yearly tourists and spend per region with the number of
    monthly rows behind each."""
    return with_calendar(intl).groupBy("region", "year").agg(
        dsum("tourists").alias("tourists"), dsum("spend_meur").alias("spend_meur"),
        F.count(F.lit(1)).alias("months"),
    )


def province_breakdown(observations: DataFrame, hotel: DataFrame, region_map: DataFrame, params: Params = P) -> DataFrame:
    """Each province's all-guests nights per year, with their peak share, their share of the
    region's own published nights and their growth on the base year (unrounded).

    Observations are added up by label before the recode list is joined, so a
    region with very many province lines is spread over all tasks."""
    kept = observations.where(
        F.col("province").isNotNull() & (F.col("metric") == "Pernoctaciones") & F.col("residence").isNull()
        & (F.col("freq") == "month") & F.col("date").isNotNull()
    ).select(F.coalesce("region", F.lit(HOTEL_BLANK_REGION_LABEL)).alias("label"), "province", F.year("date").alias("year"),
             F.month("date").isin(list(params.peak_months)).alias("peak"), F.coalesce("value", F.lit(0.0)).alias("value"))
    labels = kept.groupBy("label", "province", "year").agg(
        dsum("value").alias("nights"), dsum(F.when(F.col("peak"), F.col("value"))).alias("peak_nights"))
    yearly = labels.join(region_map.select("label", "region"), "label").groupBy("region", "province", "year").agg(
        dsum("nights").alias("nights"), dsum("peak_nights").alias("peak_nights"))
    whole = nights(hotel).groupBy("region", "year").agg(dsum("nights").alias("region_nights"))
    base = F.max(F.when(F.col("year") == params.base_year, F.col("nights"))).over(Window.partitionBy("region", "province"))
    return yearly.withColumn("base", base).join(whole, ["region", "year"], "left").select(
        "region", "province", "year", "nights",
        pct(F.col("peak_nights"), F.col("nights")).alias("peak_share_pct"),
        pct(F.col("nights"), F.col("region_nights")).alias("share_of_region_pct"),
        growth_pct(F.col("nights"), F.col("base")).alias("growth_pct"),
    )


def year_pair_comparison(panel: DataFrame, years: DataFrame) -> DataFrame:
    """Change of nights, tourists and spend between any two selectable years of a region, for
    the whole year and for each season (unrounded).

    ``panel`` has one row per region and month, ``years`` tells which years are
    ``selectable``. Pairs are built from yearly sums, of which a region has one
    per calendar year and season."""
    seasons = F.explode(F.array(F.lit("All year"), season(F.month("date")))).alias("season")
    rows = panel.select("region", F.year("date").alias("year"), seasons, "nights", "tourists", "spend_meur")
    rows = rows.join(years.where(F.col("selectable")).select("region", "year"), ["region", "year"], "left_semi")
    sums = rows.groupBy("region", "season", "year").agg(*[dsum(c).alias(c) for c in ("nights", "tourists", "spend_meur")])
    base = sums.select("region", "season", F.col("year").alias("base_year"), F.col("nights").alias("nights_base"),
                       F.col("tourists").alias("tourists_base"), F.col("spend_meur").alias("spend_base"))
    return sums.join(base, ["region", "season"]).where(F.col("base_year") < F.col("year")).select(
        "region", "base_year", "year", "season", "nights_base", "nights",
        growth_pct(F.col("nights"), F.col("nights_base")).alias("nights_growth_pct"),
        growth_pct(F.col("tourists"), F.col("tourists_base")).alias("tourists_growth_pct"),
        growth_pct(F.col("spend_meur"), F.col("spend_base")).alias("spend_growth_pct"),
    )
