"""Each batch job equals its DuckDB statement on the sample tables."""

from __future__ import annotations

import pytest
from compare import duckdb_rows, spark_rows
from conftest import data_dir

from roadpulse.plans import catalog, streams
from roadpulse.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_equals_reference(spark, name, folder):
    path = data_dir(folder)
    job = getattr(catalog, name, None) or getattr(streams, name)
    df = job(spark, path)
    assert spark_rows(df) == duckdb_rows(path, REFERENCE_SQL[name], df.columns)
