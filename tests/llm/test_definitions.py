"""Tests that corpus queries return the same results as their SQL definitions."""

import duckdb
import pyarrow as pa
import pytest

from muster import definitions
from muster.llm import queries
from tests.support import assert_same_table


@pytest.mark.parametrize("name", ["benchmark_leaks", "nearest_vectors"])
def test_query_matches_sql_definition(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(definitions.build_statement(name)))
    assert_same_table(getattr(queries, name)(spark, sample_dir), expected)
