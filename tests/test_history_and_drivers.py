"""Figures through time, seasonal adjustment and drivers of spend, by hand and against plain
versions. All figures are made up for the tests."""

import datetime as dt
import math
from statistics import median

import pytest

from panelstat import jobs
from panelstat.plans import drivers, history
from tests.landing_builder import ARRIVALS_HEADER, HOTEL_HEADER, SPEND_HEADER, LandingBuilder, ts


def same(found: float | None, want: float | None) -> bool:
    return found == want if want is None else found == pytest.approx(want, rel=1e-9)


@pytest.fixture(scope="module")
def landed(spark):
    b = LandingBuilder()
    hotel = lambda *cells: [HOTEL_HEADER, *(f"{region};;Pernoctaciones;;{period};{value}" for region, period, value in cells)]
    b.land("h1.csv", "hotel", hotel(("01 Alfa", "2024M01", "100"), ("01 Alfa", "2024M02", "50")), ts(1))
    b.land("h1.csv", "hotel", hotel(("01 Alfa", "2024M01", "100"), ("01 Alfa", "2024M02", "60")), ts(3))
    b.land("h1.csv", "hotel", hotel(("01 Alfa", "2024M01", "999")), ts(4), line_count=9)
    b.land("h1.csv", "hotel", hotel(("01 Alfa", "2024M01", "100")), ts(5))
    b.land("h1.csv", "hotel", hotel(("01 Alfa", "2024M01", "100"), ("01 Alfa", "2024M02", "60")), ts(7))
    b.land("h2.csv", "hotel", hotel(("01 Alfa", "2024M01", "5")), ts(6))
    b.land("a.csv", "arrivals", [ARRIVALS_HEADER, "Total Nacional;Dato base;2024M01;10"], ts(2))
    b.land("s.csv", "spend", [SPEND_HEADER, "Total;Dato base;Gasto total;2024M01;7,5"], ts(2))
    b.land("s.csv", "spend", [SPEND_HEADER, "Total;Dato base;Gasto total;2024M01;.."], ts(8))
    return b, b.write(spark)


def test_history_by_hand(spark, landed):
    rows = jobs.fact_history(spark, landed[1]).where("measure in ('overnight_stays', 'tourists', 'spend_meur')").collect()
    day = lambda t: t and t.day
    found = {(r.measure, r.region, r.date.month, day(r.valid_from), day(r.valid_to), r.value) for r in rows}
    assert len(rows) == len(found) and found == {
        ("overnight_stays", "Alfa", 1, 1, 6, 100.0), ("overnight_stays", "Alfa", 1, 6, None, 105.0), ("overnight_stays", "Alfa", 2, 1, 3, 50.0),
        ("overnight_stays", "Alfa", 2, 3, 5, 60.0), ("overnight_stays", "Alfa", 2, 7, None, 60.0),
        ("tourists", "National total", 1, 2, None, 10.0), ("spend_meur", "National total", 1, 2, 8, 7.5), ("spend_meur", "National total", 1, 8, None, None),
    }


def test_history_gives_back_the_facts_of_any_time(spark, landed):
    builder, path = landed
    kept = jobs.fact_history(spark, path).checkpoint()
    for day in (1, 3, 5, 8):
        then = ts(day)
        early = LandingBuilder()
        early.deliveries = [d for d in builder.deliveries if d[3] <= then]
        early.lines = {e: [x for x in lines if x[0] in {d[0] for d in early.deliveries}] for e, lines in builder.lines.items()}
        folder = early.write(spark)
        hotel, intl = history.facts_as_of(kept, then)
        assert set(map(tuple, hotel.collect())) == set(map(tuple, jobs.conform_hotel(spark, folder).collect()))
        assert set(map(tuple, intl.collect())) == set(map(tuple, jobs.conform_international(spark, folder).collect()))


def test_latest_state_of_the_history_is_the_current_fact(spark, sf001):
    hotel, intl = history.facts_as_of(jobs.fact_history(spark, sf001), dt.datetime(2100, 1, 1))
    for found, want, keys in ((hotel, jobs.conform_hotel(spark, sf001), 3), (intl, jobs.conform_international(spark, sf001), 2)):
        rows = {tuple(r)[:keys]: tuple(r)[keys:] for r in want.collect()}
        have = {tuple(r)[:keys]: tuple(r)[keys:] for r in found.collect()}
        assert rows.keys() == have.keys() and all(same(a, b) for k in rows for a, b in zip(have[k], rows[k]))


def test_seasonal_adjustment_equals_plain_version(spark):
    season = [1, 1, 2, 3, 5, 8, 9, 9, 6, 3, 1, 0]
    months = [(2015 + k // 12, k % 12 + 1) for k in range(96)]
    series = {
        "same": {m: 10.0 * season[m[1] - 1] for m in months},
        "odd": {m: None if m == (2017, 5) else (k + 20.0) * (season[m[1] - 1] + 1) + k * k % 7 for k, m in enumerate(months)},
    }
    rows = [(r, "All guests", dt.date(*m, 1), v) for r, values in series.items() for m, v in values.items()]
    frame = spark.createDataFrame(rows, "region string, market string, date date, value double")
    found = {(r.region, (r.date.year, r.date.month)): r for r in drivers.seasonal_adjustment(frame).collect()}
    assert len(found) == len(rows)
    for region, values in series.items():
        order = list(values.values())
        trend = {}
        for k, m in enumerate(months):
            part = order[k - 6 : k + 7] if k >= 6 else []
            trend[m] = (sum(part) - (part[0] + part[-1]) / 2) / 12 if len(part) == 13 and None not in part else None
        for (year, month), value in values.items():
            near = [(y, month) for y in range(year - 3, year + 4)]
            ratios = [values[m] / trend[m] for m in near if trend.get(m) and values[m] is not None]
            factor = median(ratios) if ratios else None
            got = found[region, (year, month)]
            assert same(got.trend, trend[year, month]) and same(got.season_factor, factor)
            assert same(got.adjusted, value / factor if value is not None and factor else None)
            if region == "same" and value:
                assert got.adjusted == pytest.approx(40.0)


def test_drivers_of_spend_by_hand(spark):
    rows = [
        ("A", dt.date(2019, 1, 1), 100.0, 50.0, 5.0), ("A", dt.date(2020, 1, 1), 200.0, 200.0, 10.0), ("A", dt.date(2020, 2, 1), 9.0, 9.0, 9.0),
        ("A", dt.date(2021, 1, 1), 50.0, 50.0, 5.0), ("B", dt.date(2020, 1, 1), 1.0, 1.0, 1.0), ("A", dt.date(2022, 1, 1), 0.0, 50.0, 5.0),
    ]
    frame = spark.createDataFrame(rows, "region string, date date, tourists double, spend_meur double, avg_stay_days double")
    found = {(r.region, r.year): tuple(r)[2:] for r in drivers.spend_growth_drivers(frame, 2019).collect()}
    # Four times the spend: twice the tourists, who stay twice as long, at the same spend a day.
    assert found.keys() == {("A", 2020), ("A", 2021)}
    assert found["A", 2020] == pytest.approx((1, 150.0, 75.0, 75.0, 0.0), abs=1e-9)
    assert found["A", 2021] == pytest.approx((1, 0.0, 50 * math.log(0.5), 0.0, 50 * math.log(2)), abs=1e-9)
