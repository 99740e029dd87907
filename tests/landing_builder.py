"""Builds small landing zones (manifest, line tables, recode list) for tests.

Every file, region and number here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from panelstat.sources.raw import DELIVERIES_SCHEMA, LINES_SCHEMA, REGION_MAP_SCHEMA

HOTEL_HEADER = "Comunidades y Ciudades Autónomas;Provincias;Viajeros y pernoctaciones;Residencia: Nivel 2;Periodo;Total"
ARRIVALS_HEADER = "Comunidades autónomas;Tipo de dato;Periodo;Total"
SPEND_HEADER = "Comunidades  autónomas;Tipo de dato;Gastos y duración media de los viajes;Periodo;Total"


class LandingBuilder:
    def __init__(self):
        self.deliveries = []
        self.lines = {"hotel": [], "arrivals": [], "spend": []}
        self.region_map = [
            ("Total Nacional", "National total", False),
            ("Total", "National total", False),
            ("Alfa", "Alfa", False),
            ("Isla Beta", "Beta", True),
        ]
        self._next = 1000

    def land(self, source_file, export, text_lines, received, encoding="utf-8", line_count=None,
             drop=(), repeat=(), bom=False):
        """Add one landing of ``text_lines`` (header first)."""
        did = self._next
        self._next += 1
        total = len(text_lines) if line_count is None else line_count
        self.deliveries.append((did, source_file, export, received, None, total))
        for i, text in enumerate(text_lines, start=1):
            if i in drop:
                continue
            raw = text.encode(encoding)
            if bom and i == 1:
                raw = b"\xef\xbb\xbf" + raw
            copies = 2 if i in repeat else 1
            for _ in range(copies):
                self.lines[export].append((did, i, bytearray(raw)))
        return did

    def write(self, spark) -> str:
        base = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
        spark.createDataFrame(self.deliveries, DELIVERIES_SCHEMA).coalesce(1).write.parquet(
            f"{base}/deliveries.parquet")
        for export, table in (("hotel", "hotel_lines"), ("arrivals", "arrival_lines"), ("spend", "spend_lines")):
            spark.createDataFrame(self.lines[export], LINES_SCHEMA).coalesce(1).write.parquet(
                f"{base}/{table}.parquet")
        spark.createDataFrame(self.region_map, REGION_MAP_SCHEMA).coalesce(1).write.parquet(
            f"{base}/region_map.parquet")
        return base


def ts(day: int) -> dt.datetime:
    return dt.datetime(2026, 10, day, 12, 0, 0)


def write_parts(builder: LandingBuilder, base: str, part: str, delivery_ids, line_ids) -> None:
    """Write one arrival of files into ``base``: the manifest rows of
    ``delivery_ids`` and the lines of ``line_ids``, as single Parquet files
    named ``<table>-<part>.parquet``."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    d = [r for r in builder.deliveries if r[0] in delivery_ids]
    pq.write_table(pa.table({
        "delivery_id": pa.array([r[0] for r in d], pa.int64()),
        "source_file": pa.array([r[1] for r in d], pa.string()),
        "export": pa.array([r[2] for r in d], pa.string()),
        "received_at": pa.array([r[3] for r in d], pa.timestamp("us")),
        "declared_encoding": pa.array([r[4] for r in d], pa.string()),
        "line_count": pa.array([r[5] for r in d], pa.int32()),
    }), f"{base}/deliveries-{part}.parquet")
    for export, table in (("hotel", "hotel_lines"), ("arrivals", "arrival_lines"), ("spend", "spend_lines")):
        rows = [r for r in builder.lines[export] if r[0] in line_ids]
        pq.write_table(pa.table({
            "delivery_id": pa.array([r[0] for r in rows], pa.int64()),
            "line_no": pa.array([r[1] for r in rows], pa.int32()),
            "raw": pa.array([bytes(r[2]) for r in rows], pa.binary()),
        }), f"{base}/{table}-{part}.parquet")
