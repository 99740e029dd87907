"""Hand-worked values of the report measures under date filters, and of sums of huge numbers."""

import datetime

import pytest
from pyspark.sql import functions as F

from panelstat.functions.numeric import dsum
from panelstat.operators.star import month_name
from panelstat.plans.measures import evaluate


@pytest.fixture(scope="module")
def views(spark):
    """Every month of 2019, 2024 and 2025 has 100 nights in the region and 400 in the country."""
    rows = [
        (region, "All guests", datetime.date(year, month, 1), nights / 2, nights)
        for region, nights in (("Alfa", 100.0), ("National total", 400.0)) for year in (2019, 2024, 2025) for month in range(1, 13)
    ]
    hotel = spark.createDataFrame(rows, "region string, market string, date date, travellers double, overnight_stays double")
    from panelstat.config import ALL_GUESTS, SEASON_PEAK

    season = F.when(F.month("date").between(6, 9), SEASON_PEAK).otherwise("rest")
    hotel = hotel.withColumns({"market": F.lit(ALL_GUESTS), "year": F.year("date"), "month": F.month("date"), "month_name": month_name(F.month("date")), "season": season})
    intl = hotel.where("false").select("region", "date", "year", "month", "season", F.lit(1.0).alias("tourists"), F.lit(1.0).alias("spend_meur"))
    return hotel, intl


@pytest.mark.parametrize("year", [None, [2025]])
def test_a_date_filter_pins_the_year(views, year):
    filters = {"region": ["Alfa"], "date": [datetime.date(2025, 7, 1)]} | ({"year": year} if year else {})
    row = evaluate(*views, ["region"], filters).first()
    assert (row.hotel_nights, row.nights_base, row.growth_vs_base) == (100.0, None, None)
    assert row.share_of_year == pytest.approx(1 / 12) and row.peak_share == pytest.approx(1 / 12)
    assert (row.nights_py, row.yoy) == (100.0, 0.0)


def test_a_month_filter_keeps_the_base_year(views):
    row = evaluate(*views, ["region"], {"region": ["Alfa"], "year": [2025], "month": [7]}).first()
    assert (row.hotel_nights, row.nights_base, row.growth_vs_base) == (100.0, 100.0, 0.0)
    assert row.share_of_year == pytest.approx(1 / 12)


def test_huge_values_are_summed(spark):
    df = spark.createDataFrame([("a", 1e30), ("a", 1.0), ("b", 0.1), ("b", 0.2), ("c", None)], "k string, v double")
    assert {r.k: r.s for r in df.groupBy("k").agg(dsum("v").alias("s")).collect()} == {"a": 1e30, "b": 0.3, "c": None}
