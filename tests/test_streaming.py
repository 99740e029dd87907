"""The landing stream resumes after a stop and ends equal to the batch jobs."""

import contextlib
import io
import re
import tempfile

import pytest

from panelstat import jobs
from panelstat.operators import conform, landings, parse
from panelstat.plans.warehouse import ingest
from panelstat.session import new_run_dir
from panelstat.sql.compare import diff_rows
from panelstat.streaming.landing_stream import LandingState, landing_events, run_landing_stream
from tests.landing_builder import HOTEL_HEADER, LandingBuilder, ts, write_parts


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_stream_resumes_and_matches_batch(spark):
    b = LandingBuilder()
    first = [";;Pernoctaciones;;2024M07;900", "01 Alfa;;Pernoctaciones;;2024M07;100",
             "01 Alfa;;Viajero;;2024M07;10"]
    second = [";;Pernoctaciones;;2024M07;950", "02 Isla Beta;;Pernoctaciones;;2024M08;40"]
    a1 = b.land("h1.csv", "hotel", [HOTEL_HEADER] + first, ts(1))
    a2 = b.land("h1.csv", "hotel", [HOTEL_HEADER] + second, ts(3), repeat=(2,))
    late = b.land("h1.csv", "hotel", [HOTEL_HEADER] + first, ts(2))  # older, arrives last
    other = b.land("h2.csv", "hotel", [HOTEL_HEADER, "01 Alfa;;Pernoctaciones;;2024M09;7"], ts(4))

    complete = b.write(spark)
    stream_dir = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    spark.read.parquet(f"{complete}/region_map.parquet").write.parquet(f"{stream_dir}/region_map.parquet")
    run = new_run_dir(spark, "test-stream")

    # First arrival: landing a1, the lines of a2 without its manifest row, other.
    write_parts(b, stream_dir, "1", {a1, other}, {a1, a2, other})
    state = run_landing_stream(spark, stream_dir, f"{run}/state", f"{run}/checkpoint")
    assert {r.source_file for r in state.observations().collect()} == {"h1.csv", "h2.csv"}

    # Second arrival after a stop: a2's manifest row and a late, older landing.
    write_parts(b, stream_dir, "2", {a2, late}, {late})
    state = run_landing_stream(spark, stream_dir, f"{run}/state", f"{run}/checkpoint")

    wh = ingest(spark, complete, new_run_dir(spark, "test-stream-batch"))
    assert diff_rows(_rows(state.observations()),
                     _rows(wh.observations("hotel").select(*parse.OBSERVATION_COLUMNS["hotel"]))) == []
    assert diff_rows(_rows(state.validation()), _rows(landings.validation_report(wh.landings()))) == []
    assert diff_rows(_rows(state.fact_hotel()), _rows(wh.table("fact_hotel"))) == []
    current = {r.delivery_id for r in state.validation().collect() if r.is_current}
    assert current == {a2, other}


def test_stream_calendar_follows_the_fact(spark):
    b = LandingBuilder()
    b.land("h.csv", "hotel", [HOTEL_HEADER, "01 Alfa;;Pernoctaciones;;2024M07;1",
                              "01 Alfa;;Pernoctaciones;;2024M09;2"], ts(1))
    base = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    write_parts(b, base, "1", {1000}, {1000})
    spark.createDataFrame(b.region_map, "label string, region string, is_island boolean").write.parquet(
        f"{base}/region_map.parquet")
    run = new_run_dir(spark, "test-stream-calendar")
    state = run_landing_stream(spark, base, f"{run}/state", f"{run}/checkpoint")
    assert sorted(r.date_key for r in state.dim_date().collect()) == [202407, 202409]


def test_a_new_landing_rebuilds_the_warehouse(spark):
    from panelstat.plans.warehouse import warehouse_for

    b = LandingBuilder()
    b.land("h.csv", "hotel", [HOTEL_HEADER, "01 Alfa;;Pernoctaciones;;2024M07;1"], ts(1))
    b.land("h.csv", "hotel", [HOTEL_HEADER, "01 Alfa;;Pernoctaciones;;2024M07;5"], ts(2))
    base = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    spark.createDataFrame(b.region_map, "label string, region string, is_island boolean").write.parquet(
        f"{base}/region_map.parquet")
    write_parts(b, base, "1", {1000}, {1000})
    first = warehouse_for(spark, base)
    assert [r.overnight_stays for r in first.conform_hotel().collect()] == [1.0]
    assert warehouse_for(spark, base).path == first.path
    write_parts(b, base, "2", {1001}, {1001})
    second = warehouse_for(spark, base)
    assert second.path != first.path
    assert [r.overnight_stays for r in second.conform_hotel().collect()] == [5.0]


WRITES = ["manifest", "lines", "validation", "touched_cells", "observations", "file_versions", "fact_hotel"]


@pytest.mark.parametrize("stopped_after", WRITES[3:])
def test_a_stop_inside_a_batch_changes_nothing(spark, stopped_after):
    """The second landing no longer has one cell; the batch that brings it is stopped and replayed."""
    b = LandingBuilder()
    b.land("h.csv", "hotel", [HOTEL_HEADER, "01 Alfa;;Pernoctaciones;;2024M07;1", "01 Alfa;;Pernoctaciones;;2024M08;2"], ts(1))
    b.land("h.csv", "hotel", [HOTEL_HEADER, "01 Alfa;;Pernoctaciones;;2024M07;5"], ts(2))
    base = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    regions = spark.createDataFrame(b.region_map, "label string, region string, is_island boolean")
    regions.write.parquet(f"{base}/region_map.parquet")
    run = new_run_dir(spark, "test-stop")
    write_parts(b, base, "1", {1000}, {1000})
    run_landing_stream(spark, base, f"{run}/state", f"{run}/checkpoint")

    class Stopped(LandingState):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            # As if the batch had ended right after one of its writes.
            for name in WRITES[WRITES.index(stopped_after) + 1 :]:
                spark.createDataFrame([], spark.read.parquet(f"{self.dir}/{name}/batch_id={batch_id}").schema).write.mode("overwrite").parquet(f"{self.dir}/{name}/batch_id={batch_id}")
            raise RuntimeError("stopped")

    write_parts(b, base, "2", {1001}, {1001})
    query = landing_events(spark, base).writeStream.foreachBatch(Stopped(spark, f"{run}/state", regions).apply)
    with pytest.raises(Exception, match="stopped"):
        query.option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    state = run_landing_stream(spark, base, f"{run}/state", f"{run}/checkpoint")
    assert [(r.date_key, r.overnight_stays) for r in state.fact_hotel().collect()] == [(202407, 5.0)]


def test_tables_may_be_files_or_folders(spark, data_root):
    """Folders of part files give what single files give."""
    source, base = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for name in ("deliveries", "hotel_lines", "arrival_lines", "spend_lines", "region_map"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(2).write.parquet(f"{base}/{name}.parquet")
    found = jobs.stream_delivery_validation(spark, base)
    assert diff_rows(_rows(found), _rows(jobs.validate_deliveries(spark, source))) == []
    assert diff_rows(_rows(jobs.refresh_star_incremental(spark, base)), _rows(jobs.refresh_star_incremental(spark, source))) == []


def test_files_share_cells_under_two_labels_of_a_region(spark):
    b = LandingBuilder()
    b.region_map.append(("Alfa Norte", "Alfa", False))
    b.land("h1.csv", "hotel", [HOTEL_HEADER, "01 Alfa;;Pernoctaciones;;2024M07;100", "01 Alfa;;Pernoctaciones;;2024M08;7"], ts(1))
    b.land("h2.csv", "hotel", [HOTEL_HEADER, "03 Alfa Norte;;Pernoctaciones;;2024M07;5"], ts(2))
    b.land("h1.csv", "hotel", [HOTEL_HEADER, "01 Alfa;;Viajero;;2024M09;1"], ts(3))
    base, run = tempfile.mkdtemp(prefix="landing-", dir="/tmp"), new_run_dir(spark, "test-shared-cells")
    spark.createDataFrame(b.region_map, "label string, region string, is_island boolean").write.parquet(f"{base}/region_map.parquet")
    found = []
    for delivery in (1000, 1001, 1002):
        write_parts(b, base, str(delivery), {delivery}, {delivery})
        state = run_landing_stream(spark, base, f"{run}/state", f"{run}/checkpoint")
        found.append(sorted((r.date_key, r.travellers, r.overnight_stays) for r in state.fact_hotel().collect()))
    assert found == [
        [(202407, None, 100.0), (202408, None, 7.0)],
        [(202407, None, 105.0), (202408, None, 7.0)],
        [(202407, None, 5.0), (202409, 1.0, None)],
    ]


def test_first_landings_are_not_compared_with_earlier_ones(spark, monkeypatch):
    """Observations go into the fact, and its cells to the reader, without being moved to find older versions."""
    b = LandingBuilder()
    b.land("h.csv", "hotel", [HOTEL_HEADER, "01 Alfa;;Pernoctaciones;;2024M07;1"], ts(1))
    base, run = tempfile.mkdtemp(prefix="landing-", dir="/tmp"), new_run_dir(spark, "test-first")
    spark.createDataFrame(b.region_map, "label string, region string, is_island boolean").write.parquet(f"{base}/region_map.parquet")
    write_parts(b, base, "1", {1000}, {1000})
    plans, conform_hotel = [], conform.conform_hotel

    def noted(obs, region_map):
        plans.append(obs._jdf.queryExecution().optimizedPlan().toString())
        return conform_hotel(obs, region_map)

    monkeypatch.setattr(conform, "conform_hotel", noted)
    fact = run_landing_stream(spark, base, f"{run}/state", f"{run}/checkpoint").fact_hotel()
    assert len(plans) == 1 and "Join" not in plans[0]
    assert "hashpartitioning" not in fact._jdf.queryExecution().executedPlan().toString()
    assert [r.overnight_stays for r in fact.collect()] == [1.0]


def test_later_landings_leave_earlier_rows_in_place(spark, monkeypatch):
    """Of the earlier files, only rows that may share a cell with the batch are moved between tasks."""
    b = LandingBuilder()
    months = [f"{year}M{month:02d}" for year in range(2000, 2020) for month in range(1, 13)]
    b.land("h1.csv", "hotel", [HOTEL_HEADER, *[f"01 Alfa;;Pernoctaciones;;{month};1" for month in months]], ts(1))
    b.land("h2.csv", "hotel", [HOTEL_HEADER, "02 Isla Beta;;Pernoctaciones;;2005M07;5"], ts(2))
    b.land("h3.csv", "hotel", [HOTEL_HEADER, "01 Alfa;;Pernoctaciones;;2005M07;3"], ts(3))
    base, run = tempfile.mkdtemp(prefix="landing-", dir="/tmp"), new_run_dir(spark, "test-later")
    spark.createDataFrame(b.region_map, "label string, region string, is_island boolean").write.parquet(f"{base}/region_map.parquet")
    moved, conform_hotel = [], conform.conform_hotel

    def noted(obs, region_map):
        obs.collect()
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            obs.explain("formatted")
        moved.append([float(rows) for rows in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue())])
        return conform_hotel(obs, region_map)

    monkeypatch.setattr(conform, "conform_hotel", noted)
    for delivery in (1000, 1001, 1002):
        write_parts(b, base, str(delivery), {delivery}, {delivery})
        state = run_landing_stream(spark, base, f"{run}/state", f"{run}/checkpoint")
    assert len(moved) == 3 and moved[2] and max(moved[1] + moved[2]) < 10
    nights = {(r.region_key, r.date_key): r.overnight_stays for r in state.fact_hotel().collect()}
    assert len(nights) == len(months) + 1 and sorted(nights.values())[-2:] == [4.0, 5.0]
