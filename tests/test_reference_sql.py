"""Every job with reference SQL returns what DuckDB derives independently
from the same landing tables (sf0.01 and the copy with odd rows)."""

import pytest

from panelstat import jobs
from panelstat.sql import oracle_queries
from panelstat.sql.compare import diff_rows, run_reference

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, data_root, folder, name):
    landing = f"{data_root}/{folder}"
    cols, expected = run_reference(oracle_queries()[name], landing)
    df = getattr(jobs, name)(spark, landing)
    assert df.columns == cols
    assert diff_rows([tuple(r) for r in df.collect()], expected) == []
