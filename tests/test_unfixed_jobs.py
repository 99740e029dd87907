"""Jobs without reference SQL, checked against brute-force versions and
round trips over the sf0.01 landing tables."""

import math
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelstat import jobs
from panelstat.config import Params
from panelstat.plans import forecast, measures


def test_payload_round_trip(spark, sf001):
    payload = {r.region: r for r in jobs.export_dashboard_payload(spark, sf001).collect()}
    monthly = jobs.monthly_series(spark, sf001).collect()
    yearly = jobs.yearly_intl(spark, sf001).collect()
    regions = {r.region for r in monthly} | {r.region for r in yearly}
    assert set(payload) == regions

    def half_even(x, unit):
        # Half to even on the value's decimal form, as published figures are decimals.
        if x is None:
            return None
        q = Decimal(repr(x)).quantize(Decimal(unit), rounding=ROUND_HALF_EVEN)
        return int(q) if unit == "1" else float(q)

    def trunc(x):
        return None if x is None else int(math.trunc(x))

    for region, rec in payload.items():
        want_m = sorted((r.year, r.month, trunc(r.nights), trunc(r.nights_intl))
                        for r in monthly if r.region == region)
        assert [tuple(x) for x in rec.monthly] == want_m
        want_i = sorted((r.year, half_even(r.tourists, "1"), half_even(r.spend_meur, "0.01"), r.months)
                        for r in yearly if r.region == region)
        got_i = [(x.year, x.tourists, x.spend_meur, x.months) for x in rec.intl]
        assert [g[:2] + g[3:] for g in got_i] == [w[:2] + w[3:] for w in want_i]
        for g, w in zip(got_i, want_i):
            assert (g[2] is None and w[2] is None) or g[2] == pytest.approx(w[2], abs=1e-9)


def test_measure_evaluator_equals_fixed_grain_measures(spark, sf001):
    wh = jobs._wh(spark, sf001)
    hv, iv = wh.hotel_view(), wh.intl_view()
    generic = {(r.region, r.date): r for r in measures.evaluate(hv, iv, ["region", "date"]).collect()}
    national = {(r.region, r.date): r.share_of_national for r in measures.share_of_national(hv).collect()}
    of_year = {(r.region, r.date): r.share_of_year for r in measures.share_of_year(hv).collect()}
    peak = {(r.region, r.date): r.peak_share for r in measures.peak_share(hv).collect()}
    for key, want in national.items():
        got = generic[key]
        for g, w in ((got.share_of_national, want), (got.share_of_year, of_year[key]), (got.peak_share, peak[key])):
            assert (g is None and w is None) or g == pytest.approx(w, rel=1e-12)
    yearly = {(r.region, r.year): r for r in measures.evaluate(hv, iv, ["region", "year"]).collect()}
    for r in measures.growth_vs_base(hv).collect():
        g = yearly[(r.region, r.year)].growth_vs_base
        assert (g is None and r.growth_vs_base is None) or g == pytest.approx(r.growth_vs_base, rel=1e-12)
    for r in measures.yoy_calendar(hv).collect():
        g = yearly[(r.region, r.year)].yoy
        assert (g is None and r.yoy is None) or g == pytest.approx(r.yoy, rel=1e-12)


def test_distributed_holt_winters_equals_local_fit(spark, sf001):
    split = jobs.holdout_split(spark, sf001).where(F.col("market") == "All guests")
    hw = {(r.region, r.date): r.forecast for r in forecast.holt_winters(split).collect()}
    rows = split.orderBy("region", "date").collect()
    p = Params()
    for region in {r.region for r in rows}:
        series = [r for r in rows if r.region == region]
        train = [r for r in series if r.role == "train"]
        test = [r for r in series if r.role == "test"]
        values = [r.value for r in series]
        usable = (len(train) >= p.min_train_months and all(v is not None and v > 0 for v in values))
        if not usable:
            assert all(hw[(region, r.date)] is None for r in test)
            continue
        local = np.exp(forecast.fit_damped_additive(np.log([r.value for r in train]), 12, len(test)))
        for r, want in zip(test, local):
            assert hw[(region, r.date)] == pytest.approx(want, rel=1e-9)
