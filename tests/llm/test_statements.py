import duckdb
import pytest

from callplan.llm import queries, statements
from tests.support import assert_same_table


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
        (queries.repeated_lines, statements.REPEATED_LINES_SQL),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["near_duplicates", "repeated_lines", "benchmark_overlap"],
)
def test_query_matches_duckdb_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        assert_same_table(
            query(spark, sample_dir).toArrow(),
            connection.sql(statement).to_arrow_table(),
        )
