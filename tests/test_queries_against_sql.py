"""Check that each query with reference SQL exactly matches DuckDB's result for that SQL."""

import duckdb
import pytest

from mastermill.queries import discover_queries
from mastermill.queries.statements import load_sql_statements
from mastermill.sources.tables import SCHEMAS, get_table_path
from tests.helpers import assert_same_rows, run_query


@pytest.mark.parametrize("name", load_sql_statements())
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(get_table_path(data_dir, table)).create_view(table)
        relation = conn.sql(load_sql_statements()[name])
        columns = relation.columns
        expected = relation.fetchall()

    result_df = run_query(discover_queries()[name], spark, data_dir)

    assert expected, "the data should give this query something to return"
    assert result_df.columns == columns
    assert_same_rows(result_df, [dict(zip(columns, row)) for row in expected])
