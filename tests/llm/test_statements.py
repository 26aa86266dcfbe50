"""Test that corpus queries with a SQL equivalent return exactly the same rows as that statement in DuckDB."""

import duckdb
import pytest

from clickmill.llm.decontamination import benchmark_contamination
from clickmill.llm.jaccard import corpus_near_duplicates
from clickmill.statements import load_statement
from tests.support import collect_sorted


@pytest.mark.parametrize("query", [benchmark_contamination, corpus_near_duplicates])
def test_query_matches_reference_sql(spark, sample_tables, query):
    tables = sample_tables("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
        expected = connection.sql(load_statement(query.__name__))
        result_df = query(spark, tables)
        assert (result_df.columns, collect_sorted(result_df)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )
