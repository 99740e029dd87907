"""Lines that are landed several times count once. All lines are made up for the tests."""

import re
import tempfile

from panelstat.operators import landings, parse
from panelstat.session import new_run_dir
from panelstat.sources.raw import read_landing
from panelstat.streaming.landing_stream import run_landing_stream
from tests.landing_builder import HOTEL_HEADER, LandingBuilder, ts, write_parts


def _landed(spark):
    """Two landings of 300 lines; some lines come two, three or four times."""
    b = LandingBuilder()
    lines = [HOTEL_HEADER, *(f"01 Alfa;;Pernoctaciones;;2024M07;{k}" for k in range(2, 301))]
    ids = [b.land(f"h{k}.csv", "hotel", lines, ts(k)) for k in (1, 2)]
    copies = {2: 2, 63: 3, 64: 2, 65: 4, 130: 3, 131: 2, 300: 2}
    b.lines["hotel"] += [x for x in b.lines["hotel"] if x[0] == ids[0] for _ in range(copies.get(x[1], 1) - 1)]
    return b, ids, sum(copies.values()) - len(copies)


def test_copies_are_counted_and_removed(spark):
    b, ids, extra = _landed(spark)
    landing = read_landing(spark, b.write(spark))
    validated = landings.validate_landings(landing)
    found = {r.delivery_id: (r.landed_lines, r.repeated_lines, r.complete) for r in validated.collect()}
    assert found == {ids[0]: (300, extra, True), ids[1]: (300, 0, True)}
    rows = parse.split_lines(landing.all_lines(), landings.readable_landings(validated)).collect()
    assert sorted((r.delivery_id, r.line_no, r.cell_value) for r in rows) == [(i, k, str(k)) for i in ids for k in range(2, 301)]


def test_only_lines_that_may_have_copies_are_moved(spark):
    landing = read_landing(spark, _landed(spark)[0].write(spark))
    split = parse.split_lines(landing.all_lines(), landings.readable_landings(landings.validate_landings(landing)))
    # Lines landed once reach the result beside the aggregation that removes copies.
    assert split._jdf.queryExecution().optimizedPlan().toString().startswith("Union")


def test_runs_of_lines_are_summed_up_before_they_are_moved(spark):
    summary = landings.line_summary(read_landing(spark, _landed(spark)[0].write(spark)).all_lines())
    keys = re.findall(r"Aggregate \[(.*?)\]", summary._jdf.queryExecution().optimizedPlan().toString())
    assert keys and not any("line_no" in key for key in keys)


def test_the_stream_stages_lines_in_the_order_they_landed(spark):
    b, ids, _ = _landed(spark)
    b.lines["hotel"].sort(key=lambda x: x[1])
    base, run = tempfile.mkdtemp(prefix="landing-", dir="/tmp"), new_run_dir(spark, "test-order")
    spark.createDataFrame(b.region_map, "label string, region string, is_island boolean").write.parquet(f"{base}/region_map.parquet")
    write_parts(b, base, "1", set(ids), set(ids))
    state = run_landing_stream(spark, base, f"{run}/state", f"{run}/checkpoint")
    staged = [(r.delivery_id, r.line_no) for r in state.lines().coalesce(1).collect()]
    assert staged == [(x[0], x[1]) for x in b.lines["hotel"]]
    assert state.observations().count() == 598
