"""Plan properties: native expressions, pruned scans, partition independence."""

import re

from panelstat import jobs
from panelstat.plans.warehouse import warehouse_for


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_analyses_use_no_python_udfs(spark, sf001):
    for name in ("market_share", "seasonality", "kpi_summary", "measure_under_filters", "latest_yoy"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_year_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.seasonality(spark, sf001))
    assert "EqualTo(market,All guests)" in plan
    assert "ReadSchema: struct<date:date,region:string,market:string,overnight_stays:double>" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    warehouse_for(spark, sf001)
    before = sorted(map(tuple, jobs.kpi_summary(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = sorted(map(tuple, jobs.kpi_summary(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_measures_at_all_grains_are_added_up_where_a_region_lies(spark, sf001):
    plan = _plan(jobs.measure_under_filters_grains(spark, sf001))
    assert "Window" in plan and not re.search(r"hashpartitioning\(region#\d+, (grain|year)", plan)
