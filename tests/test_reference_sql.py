"""Every query with reference SQL returns what DuckDB returns over the same tables."""

import pytest
from compare import diff, duckdb_rows

from starloom import queries as q
from starloom.plans.reference_sql import reference_sql_by_query

SQL = reference_sql_by_query()
# Queries that are not one library call of (spark, folder).
NAMES = {"build_fact_online_sales": "build_fact_online_sales_table"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    run = getattr(q, NAMES.get(name, name))
    _, expected = duckdb_rows(folder, SQL[name])
    got = run(spark, folder).collect()
    assert diff(got, expected) == ""
