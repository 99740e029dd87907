"""The plan of the figure history stays small enough for a modest driver."""

from panelstat.plans import history
from panelstat.plans.warehouse import warehouse_for
from panelstat.session import work_dir
from panelstat.sources.raw import read_landing


def test_rules_of_parsing_are_not_repeated_in_filters(spark, data_root):
    folder = f"{data_root}/sf0.001"
    work_dir(spark)
    lines = history._all_lines(warehouse_for(spark, folder), read_landing(spark, folder))
    assert len(lines._jdf.queryExecution().optimizedPlan().toString()) < 100_000
