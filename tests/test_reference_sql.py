"""Every exactly-defined query equals its DuckDB reference SQL."""

import os

import pytest

from edgepulse.plans import queries
from edgepulse.plans.reference_sql import REFERENCE_SQL
from edgepulse.testing.compare import diff, duckdb_rows

SCALES = ["sf0.001", "odd"]


def _tables(data_dir, scale):
    path = os.path.join(data_dir, scale)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    return path


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    tables = _tables(data_dir, scale)
    df = getattr(queries, name)(spark, tables)
    rows = df.collect()
    cols, expected = duckdb_rows(tables, REFERENCE_SQL[name])
    assert diff(rows, df.columns, expected, cols) is None
