"""Landing checks and parsing on small made-up landing zones."""

import pytest
from pyspark.sql import functions as F

from panelstat.plans.warehouse import ingest
from panelstat.session import new_run_dir
from tests.landing_builder import ARRIVALS_HEADER, HOTEL_HEADER, SPEND_HEADER, LandingBuilder, ts


@pytest.fixture(scope="module")
def wh(spark):
    b = LandingBuilder()
    hotel_rows = [
        ";;Pernoctaciones;;2024M07;9.000.000",
        "01 Alfa;;Pernoctaciones;;2024M07;1.200.000",
        "01 Alfa;;Viajero;;2024M07;300.000",
        "01 Alfa;;Pernoctaciones;Residentes en España;2024M07;..",
        "01 Alfa;29 Provincia;Pernoctaciones;;2024M07;500.000",
        "06 Gamma;;Pernoctaciones;;2024M07;80.000",
        "01 Alfa;;Pernoctaciones;;2024M13;5",
        "01 Alfa;;Pernoctaciones;;2024M08",
    ]
    # An older landing of the same file with different values: replaced.
    b.land("hotel_a.csv", "hotel", [HOTEL_HEADER] + [r.replace("1.200.000", "1") for r in hotel_rows], ts(1))
    b.land("hotel_a.csv", "hotel", [HOTEL_HEADER] + hotel_rows, ts(2), repeat=(3,))
    # A later but truncated landing never replaces a complete one.
    b.land("hotel_a.csv", "hotel", [HOTEL_HEADER] + hotel_rows, ts(3), drop=(4,))
    # Latin-1 file with reordered, padded, quoted columns and a byte-order-free header.
    reordered = " Total ; Periodo ; Comunidades y Ciudades Autónomas ; Provincias ; Viajeros y pernoctaciones ; Residencia: Nivel 2 "
    b.land("hotel_b.csv", "hotel", [reordered, '2.000;2024M07;"02 Isla Beta";;"Pernoctaciones";\r'], ts(4),
           encoding="latin-1")
    # A file whose header lacks a column is quarantined.
    b.land("hotel_c.csv", "hotel", ["Periodo;Total", "2024M07;1"], ts(5))
    b.land("arr.csv", "arrivals", [ARRIVALS_HEADER, "Total Nacional;Dato base;2024M07;10.000",
                                   "01 Alfa;Dato base;2024M07;1.000", "01 Alfa;Tasa;2024M07;3,5"], ts(6), bom=True)
    b.land("spend.csv", "spend", [SPEND_HEADER, "Total;Dato base;Gasto total;2024M07;20,5",
                                  "Total;Dato base;Gasto total;2024M07;30,5",
                                  "01 Alfa;Dato base;Gasto total;2024M08;.."], ts(7))
    return ingest(spark, b.write(spark), new_run_dir(spark, "test-landings"))


def test_landing_report(wh):
    rep = {r.delivery_id: r for r in wh.landings().collect()}
    assert [rep[i].is_current for i in (1000, 1001, 1002)] == [False, True, False]
    assert rep[1001].repeated_lines == 1 and rep[1001].complete
    assert not rep[1002].complete and rep[1002].landed_lines == 8
    assert rep[1003].encoding == "latin-1" and rep[1003].header_ok
    assert not rep[1004].header_ok
    assert rep[1005].encoding == "utf-8-bom" and rep[1005].header_ok
    cur = {r.source_file: r for r in wh.current_files().collect()}
    assert cur["hotel_a.csv"].delivery_id == 1001 and cur["hotel_a.csv"].landings == 3
    assert cur["hotel_c.csv"].status == "current"


def test_hotel_conform_matches_hand_result(wh):
    rows = {(r.region, r.market): (r.travellers, r.overnight_stays)
            for r in wh.conform_hotel().where(F.col("date") == "2024-07-01").collect()}
    assert rows == {
        ("National total", "All guests"): (None, 9000000.0),
        ("Alfa", "All guests"): (300000.0, 1200000.0),
        ("Alfa", "Domestic (Spain)"): (None, 0.0),
        ("Beta", "All guests"): (None, 2000.0),
    }
    reasons = {(r.source_file, r.line_no): r.reason for r in wh.table("rejected").collect()}
    assert reasons[("hotel_a.csv", 6)] == "province"
    assert reasons[("hotel_a.csv", 7)] == "unlisted_region"
    assert reasons[("hotel_a.csv", 8)] == "not_monthly"
    assert reasons[("hotel_a.csv", 9)] == "cell_count"
    assert reasons[("arr.csv", 4)] == "not_base_data"
    assert not any(f == "hotel_c.csv" for f, _ in reasons)


def test_international_merges_both_total_labels(wh):
    rows = {(r.date.isoformat(), r.region): (r.tourists, r.spend_meur)
            for r in wh.conform_international().collect()}
    assert rows == {
        ("2024-07-01", "National total"): (10000.0, 25.5),
        ("2024-07-01", "Alfa"): (1000.0, None),
    }


def test_star_reads_back_from_csv(spark, wh):
    from panelstat.plans.warehouse import load_star

    out = wh.path.rsplit("/", 1)[0]
    parquet, csv = load_star(spark, out), load_star(spark, out, fmt="csv")
    for name in parquet:
        assert sorted(map(tuple, parquet[name].collect())) == sorted(map(tuple, csv[name].collect())), name


def test_quarantine_lists_bad_landings(wh):
    rows = {(r.source_file, r.reason) for r in wh.table("quarantined_landings").collect()}
    assert rows == {("hotel_a.csv", "incomplete"), ("hotel_c.csv", "bad_header")}
