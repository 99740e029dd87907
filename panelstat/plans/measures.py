"""Report measures evaluated at any grain under any filters.

A measure is an aggregate under a filter context that it may override: hotel
nights always read the all-guests market; the base-year measure replaces the
year filter; the share-of-year measure removes month and season filters; the
share-of-national measure replaces the region with the national total. A
single ``filter().groupBy()`` cannot express that, so each side is aggregated
under its own filters at its own (reduced) grain and joined back on the
columns they share. Joins are between aggregated rows only.

Grain columns may be any of ``region, market, date, year, month, month_name,
season``. Filters map a column to the allowed values. Ratios are fractions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstat.config import ALL_GUESTS, INTERNATIONAL, NATIONAL_TOTAL, SEASON_PEAK, Params
from panelstat.functions.numeric import dsum, safe_div
from panelstat.operators.panel import attach_national
from panelstat.operators.star import month_name

P = Params()

MEASURES = (
    "hotel_nights", "hotel_guests", "avg_nights_per_guest", "international_share",
    "nights_base", "growth_vs_base", "nights_py", "yoy", "peak_share", "share_of_year",
    "intl_tourists", "intl_spend_meur", "spend_per_tourist_eur", "share_of_national",
)
_DATE_COLS = ("date", "year", "month", "month_name", "season")
_MONTH_COLS = ("date", "month", "month_name", "season")


def _apply(df: DataFrame, filters: dict[str, list]) -> DataFrame:
    for col, values in filters.items():
        if col in df.columns:
            df = df.where(F.col(col).isin(list(values)))
    return df


def _agg(df: DataFrame, grain: list[str], filters: dict, exprs: dict[str, F.Column]) -> DataFrame:
    rows = _apply(df, filters)
    return rows.groupBy(*grain).agg(*[e.alias(n) for n, e in exprs.items()])


def evaluate(hotel_view: DataFrame, intl_view: DataFrame, grain: list[str],
             filters: dict[str, list] | None = None, measures: tuple[str, ...] = MEASURES,
             params: Params = P) -> DataFrame:
    """All requested measures at ``grain`` under ``filters``.

    Rows: the grain cells present in the hotel view under the filters, plus
    cells present only in the international view when an international
    measure is requested. ``market`` in the grain or filters never restricts
    the hotel-nights measures (they read all guests), and never applies to
    the international fact.
    """
    filters = dict(filters or {})
    if "region" not in grain and "region" not in filters:
        raise ValueError("region must be in the grain or the filters: the national total is a member")
    hv = hotel_view
    non_market = {k: v for k, v in filters.items() if k != "market"}
    all_g = F.col("market") == ALL_GUESTS
    nights_all = F.sum(F.when(all_g, F.col("overnight_stays")))
    hgrain = [g for g in grain if g != "market"]

    cells = _apply(hv, filters).select(*grain).distinct()
    # A date pins its calendar year: year-level comparisons at date grain
    # use the date's year.
    pinned_year = "date" in grain and "year" not in grain
    out = cells.withColumn("year", F.year("date").cast("int")) if pinned_year else cells
    base = _agg(hv, hgrain, non_market, {
        "hotel_nights": nights_all,
        "hotel_guests": F.sum(F.when(all_g, F.col("travellers"))),
        "international_nights": F.sum(F.when(F.col("market") == INTERNATIONAL, F.col("overnight_stays"))),
    })
    out = out.join(base, hgrain, "left") if hgrain else out.crossJoin(F.broadcast(base))
    out = out.withColumn("avg_nights_per_guest", safe_div(F.col("hotel_nights"), F.col("hotel_guests")))
    out = out.withColumn("international_share", safe_div(F.col("international_nights"), F.col("hotel_nights")))

    # Base year: the year filter is replaced, so join on the grain without year.
    bgrain = [g for g in hgrain if g not in ("year", "date")]
    bf = {k: v for k, v in non_market.items() if k not in ("year", "date")}
    bf["year"] = [params.base_year]
    based = _agg(hv, bgrain, bf, {"nights_base": nights_all})
    if "date" in hgrain or "date" in non_market:
        # A date pins the year, so the base year has no rows in context.
        out = out.withColumn("nights_base", F.lit(None).cast("double"))
    else:
        out = out.join(based, bgrain, "left") if bgrain else out.crossJoin(F.broadcast(based))
    out = out.withColumn("growth_vs_base", safe_div(F.col("hotel_nights"), F.col("nights_base")) - 1)

    # Prior year by calendar: each month in context against the month 12 earlier.
    keys = [g for g in hgrain if g not in _DATE_COLS]
    monthly = _apply(hv, non_market).where(all_g).groupBy(*keys, "date").agg(
        F.sum("overnight_stays").alias("cur")
    )
    prev = _apply(hv, {k: v for k, v in non_market.items() if k not in _DATE_COLS}).where(all_g)
    prev = prev.groupBy(*keys, F.add_months("date", 12).alias("date")).agg(
        F.sum("overnight_stays").alias("py")
    )
    cal = hv.select("date", "year", "month", "month_name", "season").distinct()
    paired = monthly.join(prev, [*keys, "date"], "left").join(F.broadcast(cal), "date")
    py = paired.groupBy(*hgrain).agg(F.sum("py").alias("nights_py"))
    out = out.join(py, hgrain, "left") if hgrain else out.crossJoin(F.broadcast(py))
    out = out.withColumn("yoy", safe_div(F.col("hotel_nights") - F.col("nights_py"), F.col("nights_py")))

    # Peak share: the season filter is replaced by the peak season (month
    # filters stay and may not overlap it), over the year with month and
    # season filters removed.
    pf = {k: v for k, v in non_market.items() if k != "season"}
    pf["season"] = [SEASON_PEAK]
    pgrain = [g for g in hgrain if g != "season"]
    peak = _agg(hv, pgrain, pf, {"peak_nights": nights_all})
    ygrain = [g for g in hgrain if g not in _MONTH_COLS] + (["year"] if pinned_year else [])
    yf = {k: v for k, v in non_market.items() if k not in _MONTH_COLS}
    if "date" in non_market:
        # Dates keep their years: a share of the year compares with those years only.
        years = {int(str(day)[:4]) for day in non_market["date"]}
        yf["year"] = sorted(years.intersection(yf.get("year", years)))
    year_n = _agg(hv, ygrain, yf, {"year_nights": nights_all})
    out = out.join(peak, pgrain, "left") if pgrain else out.crossJoin(F.broadcast(peak))
    out = out.join(year_n, ygrain, "left") if ygrain else out.crossJoin(F.broadcast(year_n))
    out = out.withColumn("peak_share", safe_div(F.col("peak_nights"), F.col("year_nights")))
    out = out.withColumn("share_of_year", safe_div(F.col("hotel_nights"), F.col("year_nights")))

    # Share of national: region replaced by the national total.
    ngrain = [g for g in hgrain if g != "region"]
    nf = {k: v for k, v in non_market.items() if k != "region"}
    nf["region"] = [NATIONAL_TOTAL]
    nat = _agg(hv, ngrain, nf, {"national_nights": nights_all})
    out = out.join(F.broadcast(nat), ngrain, "left") if ngrain else out.crossJoin(F.broadcast(nat))
    out = out.withColumn("share_of_national", safe_div(F.col("hotel_nights"), F.col("national_nights")))

    # International fact: market never filters it; month names follow the month.
    iv = intl_view
    if "month_name" not in iv.columns:
        iv = iv.withColumn("month_name", month_name(F.month("date")))
    igrain = [g for g in grain if g in ("region", "date", "year", "month", "month_name", "season")]
    intl = _agg(iv, igrain, non_market, {
        "intl_tourists": F.sum("tourists"), "intl_spend_meur": F.sum("spend_meur"),
    })
    if set(igrain) == set(grain):
        out = out.join(intl, igrain, "full")
    else:
        out = out.join(intl, igrain, "left") if igrain else out.crossJoin(F.broadcast(intl))
    out = out.withColumn(
        "spend_per_tourist_eur", safe_div(F.col("intl_spend_meur") * 1e6, F.col("intl_tourists"))
    )
    return out.select(*grain, *measures)


def evaluate_grains(hotel_view: DataFrame, intl_view: DataFrame, dim_date: DataFrame, months: tuple[int, ...],
                    region: str, params: Params = P) -> DataFrame:
    """All measures per region at year, season and month grain, for all months and for
    ``months`` only, and the same once more for ``region`` alone: the pages of a report.

    Both facts become one row per region and month, which are added up to every
    grain at once. Comparisons with other rows of the region (its base year, its
    whole year) are windows over those sums."""
    market = lambda name, column: F.when(F.col("market") == name, F.col(column))
    hotel = hotel_view.groupBy("region", "date").agg(
        F.sum(market(ALL_GUESTS, "overnight_stays")).alias("nights"), F.sum(market(ALL_GUESTS, "travellers")).alias("guests"),
        F.sum(market(INTERNATIONAL, "overnight_stays")).alias("foreign"))
    here = hotel.withColumn("here", F.lit(True)).unionByName(
        intl_view.select("region", "date", "tourists", F.col("spend_meur").alias("spend"), F.lit(True).alias("here")), True)
    # A month's nights also count as the earlier nights of the month a year later.
    later = hotel.select("region", F.add_months("date", 12).alias("date"), F.col("nights").alias("earlier"))
    rows = here.unionByName(later, True).join(F.broadcast(dim_date.select("date", "year", "month", "month_name", "season")), "date")
    # A region has a few rows a month at most. Brought together before they multiply, they are
    # added up and compared where they are, and no task holds sums of all regions.
    rows = rows.repartition("region")
    cell = lambda grain, member, only: F.struct(F.lit(grain).alias("grain"), member.alias("member"), F.lit(only).alias("only"))
    cells = lambda only: F.array(cell("year", F.lit("all"), only), cell("season", F.col("season"), only), cell("month", F.col("month_name"), only))
    chosen = F.when(F.col("month").isin(list(months)), F.concat(cells(False), cells(True))).otherwise(cells(False))
    rows = rows.withColumn("cell", F.explode(chosen)).select("*", "cell.*")
    peak = F.when(F.col("season") == SEASON_PEAK, F.col("nights"))
    sums = rows.groupBy("region", "grain", "only", "year", "member").agg(
        F.max("here").alias("here"), dsum(peak).alias("peak"),
        *[dsum(c).alias(c) for c in ("nights", "guests", "foreign", "earlier", "tourists", "spend")])

    of_year = lambda column, *keys: F.max(F.when(F.col("grain") == "year", column)).over(Window.partitionBy("region", "year", *keys))
    base = F.max(F.when(F.col("year") == params.base_year, F.col("nights"))).over(Window.partitionBy("region", "grain", "only", "member"))
    found = sums.withColumns({
        "base": base,
        "year_nights": of_year(F.when(~F.col("only"), F.col("nights"))),
        "peak": F.when(F.col("grain") == "season", of_year(F.col("peak"), "only")).otherwise(F.col("peak")),
    }).where("here")
    found = attach_national(found, ["grain", "only", "year", "member"], {"nights": "national"})
    named = F.when(F.col("only"), F.array(F.lit("months"), F.lit("both"))).otherwise(F.array(F.lit("none"), F.lit("region")))
    found = found.withColumn("filters", F.explode(F.when(F.col("region") == region, named).otherwise(F.slice(named, 1, 1))))
    n = F.col("nights")
    return found.select(
        "grain", "filters", "region", "year", "member", n.alias("hotel_nights"), F.col("guests").alias("hotel_guests"),
        safe_div(n, F.col("guests")).alias("avg_nights_per_guest"), safe_div(F.col("foreign"), n).alias("international_share"),
        F.col("base").alias("nights_base"), (safe_div(n, F.col("base")) - 1).alias("growth_vs_base"),
        F.col("earlier").alias("nights_py"), safe_div(n - F.col("earlier"), F.col("earlier")).alias("yoy"),
        safe_div(F.col("peak"), F.col("year_nights")).alias("peak_share"), safe_div(n, F.col("year_nights")).alias("share_of_year"),
        F.col("tourists").alias("intl_tourists"), F.col("spend").alias("intl_spend_meur"),
        safe_div(F.col("spend") * 1e6, F.col("tourists")).alias("spend_per_tourist_eur"), safe_div(n, F.col("national")).alias("share_of_national"),
    )


# Fixed-grain measures --------------------------------------------------------

def _nights(hotel_view: DataFrame) -> DataFrame:
    return hotel_view.where(F.col("market") == ALL_GUESTS)


def nights_guests(hotel_view: DataFrame) -> DataFrame:
    """Hotel nights, guests and nights per guest per region and month (all guests)."""
    n = _nights(hotel_view).groupBy("region", "date").agg(
        F.sum("overnight_stays").alias("hotel_nights"), F.sum("travellers").alias("hotel_guests")
    )
    return n.withColumn("avg_nights_per_guest", safe_div(F.col("hotel_nights"), F.col("hotel_guests")))


def international_share(hotel_view: DataFrame) -> DataFrame:
    """International nights over the published all-guests total, per region and year."""
    out = hotel_view.groupBy("region", "year").agg(
        F.sum(F.when(F.col("market") == ALL_GUESTS, F.col("overnight_stays"))).alias("hotel_nights"),
        F.sum(F.when(F.col("market") == INTERNATIONAL, F.col("overnight_stays"))).alias("international_nights"),
    )
    return out.withColumn(
        "international_share", safe_div(F.col("international_nights"), F.col("hotel_nights"))
    )


def growth_vs_base(hotel_view: DataFrame, params: Params = P) -> DataFrame:
    """Nights per region and year against the region's base-year nights; the
    base is computed outside any year filter."""
    yearly = hotel_view.groupBy("region", "year").agg(
        F.sum(F.when(F.col("market") == ALL_GUESTS, F.col("overnight_stays"))).alias("hotel_nights")
    )
    base = (_nights(hotel_view).where(F.col("year") == params.base_year).groupBy("region")
            .agg(F.sum("overnight_stays").alias("nights_base")))
    out = yearly.join(base, "region", "left")
    return out.withColumn("growth_vs_base", safe_div(F.col("hotel_nights"), F.col("nights_base")) - 1)


def yoy_calendar(hotel_view: DataFrame) -> DataFrame:
    """Nights per region and year against the same months one year earlier."""
    monthly = _nights(hotel_view).groupBy("region", "date").agg(F.sum("overnight_stays").alias("cur"))
    prev = monthly.select("region", F.add_months("date", 12).alias("date"), F.col("cur").alias("py"))
    paired = monthly.join(prev, ["region", "date"], "left").withColumn("year", F.year("date").cast("int"))
    agg = paired.groupBy("region", "year").agg(
        F.sum("cur").alias("hotel_nights"), F.sum("py").alias("nights_py")
    )
    cells = hotel_view.select("region", "year").distinct()
    out = cells.join(agg, ["region", "year"], "left")
    return out.withColumn("yoy", safe_div(F.col("hotel_nights") - F.col("nights_py"), F.col("nights_py")))


def _with_year_nights(hotel_view: DataFrame) -> DataFrame:
    monthly = _nights(hotel_view).groupBy("region", "date", "year", "season").agg(
        F.sum("overnight_stays").alias("nights")
    )
    return monthly.withColumn("year_nights", F.sum("nights").over(Window.partitionBy("region", "year")))


def peak_share(hotel_view: DataFrame) -> DataFrame:
    """At month grain: a peak month's nights over its year's nights; NULL
    for months outside the peak season."""
    m = _with_year_nights(hotel_view)
    share = F.when(F.col("season") == SEASON_PEAK, safe_div(F.col("nights"), F.col("year_nights")))
    return m.select("region", "date", "year_nights", share.alias("peak_share"))


def share_of_year(hotel_view: DataFrame) -> DataFrame:
    """Each month's nights as a fraction of the region's calendar-year nights."""
    m = _with_year_nights(hotel_view)
    return m.select("region", "date", safe_div(F.col("nights"), F.col("year_nights")).alias("share_of_year"))


def intl_spend(intl_view: DataFrame) -> DataFrame:
    """Tourists, spend and spend per tourist per region and year (ratio of sums)."""
    out = intl_view.groupBy("region", "year").agg(
        F.sum("tourists").alias("intl_tourists"), F.sum("spend_meur").alias("intl_spend_meur")
    )
    return out.withColumn(
        "spend_per_tourist_eur", safe_div(F.col("intl_spend_meur") * 1e6, F.col("intl_tourists"))
    )


def share_of_national(hotel_view: DataFrame) -> DataFrame:
    """Each region's nights over the national total's nights in the same month."""
    m = _nights(hotel_view).groupBy("region", "date").agg(F.sum("overnight_stays").alias("nights"))
    m = attach_national(m, ["date"], {"nights": "national_nights"})
    return m.select(
        "region", "date", "national_nights",
        safe_div(F.col("nights"), F.col("national_nights")).alias("share_of_national"),
    )
