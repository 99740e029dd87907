"""Known answers on a panel whose values follow a formula.

Nights for all guests are 1000 * r * w(month) * (10 + year - 2019) with
w = 4 in June to September and 1 otherwise; r = 1 and 2 for two regions and
r = 10 for the national total (deliberately more than their sum).
International nights are 75% and domestic 25%; travellers are nights / 5.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelstat.config import Params
from panelstat.plans import analyses, forecast, measures, quality

REGIONS = {"R1": 1, "R2": 2, "National total": 10}


def _months():
    d = dt.date(2019, 1, 1)
    while d <= dt.date(2026, 8, 1):
        yield d
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


@pytest.fixture(scope="module")
def hotel(spark):
    rows = []
    for region, r in REGIONS.items():
        for d in _months():
            w = 4 if 6 <= d.month <= 9 else 1
            n = 1000.0 * r * w * (10 + d.year - 2019)
            for market, share in (("All guests", 1.0), ("Domestic (Spain)", 0.25), ("International", 0.75)):
                rows.append((d, region, market, n * share / 5, n * share))
    return spark.createDataFrame(
        rows, "date date, region string, market string, travellers double, overnight_stays double")


@pytest.fixture(scope="module")
def intl(spark):
    rows = [(d, region, 100.0 * r, 1.0 * r, None, None, None)
            for region, r in REGIONS.items() for d in _months() if d.year >= 2015]
    return spark.createDataFrame(
        rows, "date date, region string, tourists double, spend_meur double, spend_per_tourist_eur double, "
              "spend_per_day_eur double, avg_stay_days double")


def _by(df, key="region"):
    return {r[key]: r for r in df.collect()}


def test_yearly_nights_and_shares(hotel, intl):
    share = _by(analyses.market_share(hotel, intl))
    assert share["R1"].hotel_nights_m == 0.4  # 384,000 nights
    assert share["R1"].share_nights_pct == 10.0
    assert share["National total"].share_nights_pct == 100.0


def test_seasonality_recovery_growth(hotel):
    s = _by(analyses.seasonality(hotel))
    assert (s["R1"].peak_share_pct, s["R1"].peak_to_trough_ratio) == (66.7, 4.0)
    rec = {(r.region, r.year): r.nights_index_2019 for r in analyses.recovery_index(hotel).collect()}
    assert rec[("R1", 2025)] == 160.0 and rec[("R1", 2019)] == 100.0
    g = analyses.growth_by_month(hotel).where(F.col("region") == "R1").collect()
    assert {r.growth_pct for r in g} == {60.0}


def test_guest_mix_and_origin(hotel):
    mix = {(r.region, r.market): r.avg_nights_per_guest for r in analyses.guest_mix(hotel).collect()}
    assert mix[("R1", "International")] == 5.0
    assert _by(analyses.origin_mix(hotel))["R1"].international_share_pct == 75.0


def test_calendar_yoy_for_partial_year(hotel):
    yoy = {(r.region, r.year): r.yoy for r in measures.yoy_calendar(
        hotel.withColumn("year", F.year("date"))).collect()}
    assert yoy[("R1", 2026)] == pytest.approx(0.0625)


def test_reconcile_and_complete_years(hotel):
    rec = quality.reconcile_parts(hotel).agg(F.max("max_gap_region")).first()[0]
    assert rec == 0.0
    years = {r.year for r in quality.complete_years(hotel).where("region = 'R1' AND complete").collect()}
    assert years == set(range(2019, 2026))


def test_seasonal_naive_mape(hotel):
    split = forecast.holdout_split(forecast.regularize_monthly(hotel), Params())
    naive = forecast.seasonal_naive(split)
    hw = forecast.holt_winters(split)
    scores = {(r.region, r.market): r for r in forecast.backtest(split, naive, hw).collect()}
    r1 = scores[("R1", "All guests")]
    assert r1.status == "ok" and r1.train_months == 41
    assert r1.naive_mape == pytest.approx((4 * 100 / 16 + 8 * 100 / 17) / 12)


def test_holt_winters_fits_an_exactly_repeating_series(spark):
    rows = [(d, "S", "All guests", 10.0, 1000.0 * (4 if 6 <= d.month <= 9 else 1)) for d in _months()]
    hotel = spark.createDataFrame(
        rows, "date date, region string, market string, travellers double, overnight_stays double")
    split = forecast.holdout_split(forecast.regularize_monthly(hotel), Params())
    scores = forecast.backtest(split, forecast.seasonal_naive(split), forecast.holt_winters(split)).first()
    assert scores.naive_mape == pytest.approx(0.0, abs=1e-9)
    assert scores.hw_mape == pytest.approx(0.0, abs=1.0)


def test_bad_series_are_flagged_and_others_unaffected(spark):
    rows = []
    for d in _months():
        if d >= dt.date(2022, 4, 1):
            rows.append((d, "gap", "All guests", 1.0, None if d == dt.date(2023, 1, 1) else 100.0))
            rows.append((d, "zero", "All guests", 1.0, 0.0 if d == dt.date(2023, 1, 1) else 100.0))
            rows.append((d, "good", "All guests", 1.0, 100.0))
        if d >= dt.date(2023, 10, 1):
            rows.append((d, "short", "All guests", 1.0, 100.0))
    hotel = spark.createDataFrame(
        rows, "date date, region string, market string, travellers double, overnight_stays double")
    split = forecast.holdout_split(forecast.regularize_monthly(hotel), Params())
    scores = _by(forecast.backtest(split, forecast.seasonal_naive(split), forecast.holt_winters(split)))
    assert scores["gap"].status == "gap" and scores["gap"].hw_mape is None
    assert scores["zero"].status == "nonpositive"
    assert scores["short"].status == "short_history" and scores["short"].train_months == 23
    assert scores["good"].status == "ok" and scores["good"].hw_mape == pytest.approx(0.0, abs=1e-6)


def test_measures_keep_comparison_rows_under_filters(hotel, intl):
    view = hotel.withColumn("year", F.year("date")).withColumn("month", F.month("date")).withColumn(
        "month_name", F.date_format("date", "MMM")).withColumn(
        "season", F.when(F.month("date").between(6, 9), "Peak (Jun-Sep)").otherwise("Low (Nov-Mar)"))
    iv = intl.withColumn("year", F.year("date")).withColumn("month", F.month("date")).withColumn(
        "season", F.lit("x"))
    out = measures.evaluate(view, iv, ["region", "month"], {"year": [2025], "month": [7], "region": ["R1"]})
    row = out.first()
    assert row.growth_vs_base == pytest.approx(0.6)
    assert row.share_of_year == pytest.approx(64000 / 384000)
    assert row.share_of_national == pytest.approx(0.1)
    assert row.peak_share == pytest.approx(64000 / 384000)


def test_forced_season_replaces_the_season_filter(hotel, intl):
    view = hotel.withColumn("year", F.year("date")).withColumn("month", F.month("date")).withColumn(
        "month_name", F.date_format("date", "MMM")).withColumn(
        "season", F.when(F.month("date").between(6, 9), "Peak (Jun-Sep)").otherwise("Low (Nov-Mar)"))
    iv = intl.withColumn("year", F.year("date")).withColumn("month", F.month("date")).withColumn(
        "season", F.lit("x"))
    by_season = {r.season: r for r in measures.evaluate(
        view, iv, ["region", "season"], {"year": [2025], "region": ["R1"]}).collect()}
    assert by_season["Low (Nov-Mar)"].peak_share == pytest.approx(256000 / 384000)
    assert by_season["Peak (Jun-Sep)"].peak_share == pytest.approx(256000 / 384000)
    assert by_season["Low (Nov-Mar)"].share_of_year == pytest.approx(128000 / 384000)
    by_month = {r.month: r for r in measures.evaluate(
        view, iv, ["region", "month"], {"year": [2025], "region": ["R1"]}).collect()}
    assert by_month[1].peak_share is None
    assert by_month[7].peak_share == pytest.approx(64000 / 384000)


def test_international_measures_follow_month_names(hotel, intl):
    view = hotel.withColumn("year", F.year("date")).withColumn("month", F.month("date")).withColumn(
        "month_name", F.date_format("date", "MMM")).withColumn("season", F.lit("x"))
    iv = intl.withColumn("year", F.year("date")).withColumn("month", F.month("date")).withColumn(
        "season", F.lit("x"))
    rows = {r.month_name: r for r in measures.evaluate(
        view, iv, ["region", "month_name"], {"year": [2025], "region": ["R1"]}).collect()}
    assert rows["Jul"].intl_tourists == pytest.approx(100.0)
    assert rows["Jul"].spend_per_tourist_eur == pytest.approx(1e6 * 1.0 / 100.0)
