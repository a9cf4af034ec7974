"""Every query with reference SQL returns what the SQL returns, on small and odd tables."""

import os

import pytest

from compare import difference, duckdb_rows, spark_rows
from preciario.plans import queries as Q
from preciario.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    got = spark_rows(getattr(Q, name)(spark, tables))
    expected = duckdb_rows(tables, REFERENCE_SQL[name])
    assert got == expected, difference(got, expected)
