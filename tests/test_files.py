"""Landing export files from disk gives the same lines and the same facts."""

import tempfile

from panelstat import jobs
from panelstat.sources.files import land_export_files, write_landing
from panelstat.sql.compare import diff_rows
from tests.landing_builder import ARRIVALS_HEADER, HOTEL_HEADER, LandingBuilder, ts


def test_files_land_as_numbered_lines_and_parse_alike(spark):
    b = LandingBuilder()
    hotel = [HOTEL_HEADER, ";;Pernoctaciones;;2024M07;9.000", '"01 Alfa";;Viajero;;2024M07;30\r',
             "", "02 Isla Beta;;Pernoctaciones;;2024M07;1,5"]
    b.land("hotel_x.csv", "hotel", hotel, ts(1))
    b.land("hotel_y.csv", "hotel", [HOTEL_HEADER, "01 Alfa;;Pernoctaciones;;2024M08;7"], ts(2), encoding="latin-1")
    b.land("arr.csv", "arrivals", [ARRIVALS_HEADER, "01 Alfa;Dato base;2024M07;1.000"], ts(3))
    folder = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    paths = {"hotel": [], "arrivals": []}
    for (did, name, export, _, _, _) in b.deliveries:
        rows = sorted((r for r in b.lines[export] if r[0] == did), key=lambda r: r[1])
        with open(f"{folder}/{name}", "wb") as fh:
            fh.write(b"\n".join(bytes(r[2]) for r in rows) + b"\n")
        paths[export].append(f"{folder}/{name}")

    region_map = spark.createDataFrame(b.region_map, "label string, region string, is_island boolean")
    landing = land_export_files(spark, paths, region_map)
    got = sorted((r.line_no, bytes(r.raw)) for r in landing.lines["hotel"].collect())
    want = sorted((r[1], bytes(r[2])) for r in b.lines["hotel"])
    assert got == want
    counts = {r.source_file: r.line_count for r in landing.deliveries.collect()}
    assert counts == {"hotel_x.csv": 5, "hotel_y.csv": 2, "arr.csv": 2}

    landed_dir = write_landing(landing, tempfile.mkdtemp(prefix="landing-", dir="/tmp"))
    built_dir = b.write(spark)
    for name in ("conform_hotel", "conform_international", "parse_hotel_export"):
        a = [tuple(r) for r in getattr(jobs, name)(spark, landed_dir).collect()]
        e = [tuple(r) for r in getattr(jobs, name)(spark, built_dir).collect()]
        assert diff_rows(a, e) == [], name
