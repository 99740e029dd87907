"""Jobs need only the tables they are made from; revisions and outlooks on small made-up landings."""

import math
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelstat import jobs
from tests.landing_builder import HOTEL_HEADER, LandingBuilder, ts, write_parts


def landed(builder):
    """A folder with the hotel lines and the recode list only."""
    base, part = tempfile.mkdtemp(prefix="landing-", dir="/tmp"), tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    ids = {d[0] for d in builder.deliveries}
    write_parts(builder, part, "1", ids, ids)
    for name in ("deliveries", "hotel_lines"):
        pq.write_table(pq.read_table(f"{part}/{name}-1.parquet"), f"{base}/{name}.parquet")
    label, region, island = zip(*builder.region_map)
    pq.write_table(pa.table({"label": label, "region": region, "is_island": island}), f"{base}/region_map.parquet")
    return base


def test_hotel_jobs_run_without_international_tables(spark):
    b = LandingBuilder()
    b.land("h.csv", "hotel", [HOTEL_HEADER, "01 Alfa;;Pernoctaciones;;2025M07;40", "01 Alfa;02 Norte;Pernoctaciones;;2025M07;10"], ts(1))
    base = landed(b)
    assert [r.overnight_stays for r in jobs.conform_hotel(spark, base).collect()] == [40.0]
    assert [(r.province, r.nights, r.share_of_region_pct) for r in jobs.province_breakdown(spark, base).collect()] == [("02 Norte", 10.0, 25.0)]
    assert jobs.hotel_view(spark, base).count() == 1 and jobs.build_dim_region(spark, base).count() == 3
    with pytest.raises(FileNotFoundError, match="arrival_lines, spend_lines"):
        jobs.validate_deliveries(spark, base)


def test_revisions_compare_first_and_current_landing(spark):
    """The second landing changes one month, drops one and adds one; a third is incomplete."""
    b = LandingBuilder()
    row = lambda month, value: f"01 Alfa;;Pernoctaciones;;2025M{month:02d};{value}"
    b.land("h.csv", "hotel", [HOTEL_HEADER, row(1, 10), row(2, 20), row(3, 30)], ts(1))
    b.land("h.csv", "hotel", [HOTEL_HEADER, row(1, 10), row(2, 25), row(4, 40)], ts(2))
    b.land("h.csv", "hotel", [HOTEL_HEADER, row(1, 99)], ts(3), line_count=9)
    found = {r.date.month: (r.first_value, r.current_value, r.change_pct) for r in jobs.fact_revisions(spark, b.write(spark)).collect()}
    assert found == {2: (20.0, 25.0, 25.0), 3: (30.0, None, None), 4: (None, 40.0, None)}


def test_outlook_follows_the_model_that_the_backtest_keeps(spark, sf001):
    rows = jobs.next_year_outlook(spark, sf001).collect()
    last = {(r.region, r.market): r.best_model or "seasonal_naive" for r in jobs.forecast_backtest(spark, sf001).collect()}
    assert {r.method for r in rows} == {"seasonal_naive", "holt_winters"}
    for r in rows:
        assert r.method == last.get((r.region, r.market), "seasonal_naive")
        assert r.forecast == r.baseline if r.method == "seasonal_naive" else r.forecast > 0 and math.isfinite(r.forecast)
    assert all(n == 12 for n in Counter((r.region, r.market) for r in rows).values())
