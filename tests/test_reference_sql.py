"""Each report with a reference SQL file gives the same rows as DuckDB on it."""

from __future__ import annotations

import pytest

from fleetlens.operators.sql import names, reference_sql
from fleetlens.plans import catalog
from tests.helpers import assert_same_rows, data_dir, duckdb_rows


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    df = catalog.JOBS[name](spark, tables)
    cols, expected = duckdb_rows(tables, reference_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_same_rows(df.collect(), expected, name)


@pytest.mark.parametrize("name", names())
def test_odd_rows(spark, odd_dir, name):
    """Nulls, repeated rows and repeated keys give the reference rows too."""
    tables = odd_dir
    df = catalog.JOBS[name](spark, tables)
    _, expected = duckdb_rows(tables, reference_sql(name))
    assert_same_rows(df.collect(), expected, name)
