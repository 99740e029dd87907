"""Run reference SQL with DuckDB over a landing folder and compare results
with a Spark DataFrame, ignoring row order and tolerating float rounding."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

LANDING_TABLES = ("deliveries", "hotel_lines", "arrival_lines", "spend_lines", "region_map")


def run_reference(sql: str, landing_dir: str) -> tuple[list[str], list[tuple]]:
    """Execute ``sql`` in a private in-process DuckDB with the landing tables
    registered as views; returns column names and rows."""
    import duckdb

    con = duckdb.connect()
    for name in LANDING_TABLES:
        path = Path(landing_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) if abs(v) < 1e6 else float(f"{v:.{places + 6}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def diff_rows(a: list[tuple], b: list[tuple], places: int = 6) -> list[str]:
    """Differences between two row multisets (empty when they match)."""
    na = sorted((tuple(_norm(v, places) for v in r) for r in a), key=repr)
    nb = sorted((tuple(_norm(v, places) for v in r) for r in b), key=repr)
    if len(na) != len(nb):
        return [f"row counts differ: {len(na)} vs {len(nb)}"]
    out = []
    for x, y in zip(na, nb):
        if x != y:
            close = len(x) == len(y) and all(
                (isinstance(p, float) and isinstance(q, float) and math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9))
                or p == q for p, q in zip(x, y)
            )
            if not close:
                out.append(f"{x} != {y}")
        if len(out) >= 5:
            break
    return out
