"""Check queries that have reference SQL against DuckDB on the sample corpus."""

import duckdb
import pytest

from roadspan.llm import queries
from roadspan.sources.tables import table_path
from tests.comparison import assert_same_table


@pytest.mark.parametrize("name", sorted(queries.reference_sql()))
def test_query_matches_reference_sql(spark, small_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(table_path(small_dir, table)).create_view(table)
        expected = connection.sql(queries.reference_sql()[name]).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, small_dir).toArrow(), expected)
