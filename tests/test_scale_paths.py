"""Results do not depend on how Spark joins: with broadcasts off, every join
runs as a shuffle join and still gives what the reference SQL gives."""

import pytest

from panelstat import jobs
from panelstat.plans import warehouse
from panelstat.plans.warehouse import ingest, load_star
from panelstat.session import new_run_dir
from panelstat.sql import oracle_queries
from panelstat.sql.compare import diff_rows, run_reference


@pytest.fixture(scope="module")
def built_by_shuffles(spark, data_root):
    """A warehouse ingested anew without broadcasts, which the jobs then read."""
    landing = f"{data_root}/sf0.001"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    saved = dict(warehouse._BUILT)
    key = (landing, warehouse.fingerprint(spark, landing))
    warehouse._BUILT[key] = ingest(spark, landing, new_run_dir(spark, "test-shuffles")).path
    yield landing
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    warehouse._BUILT.clear()
    warehouse._BUILT.update(saved)


@pytest.mark.parametrize("name", ["build_dim_region", "conform_hotel", "conform_international",
                                  "rejected_observations", "region_scorecard", "hotel_view"])
def test_shuffle_joins_match_reference(spark, built_by_shuffles, name):
    cols, expected = run_reference(oracle_queries()[name], built_by_shuffles)
    df = getattr(jobs, name)(spark, built_by_shuffles)
    assert df.columns == cols
    assert diff_rows([tuple(r) for r in df.collect()], expected) == []


def test_star_goes_to_the_named_folder(spark, data_root):
    folder = new_run_dir(spark, "test-publish")
    spark.conf.set(jobs.PUBLISH_SETTING, folder)
    try:
        counts = {r.table_name: r.row_count for r in jobs.build_star(spark, f"{data_root}/sf0.001").collect()}
    finally:
        spark.conf.unset(jobs.PUBLISH_SETTING)
    assert {name: df.count() for name, df in load_star(spark, folder).items()} == counts
