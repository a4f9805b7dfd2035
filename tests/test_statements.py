"""Check that every query with a reference SQL statement matches that statement's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from callplan.queries.catalog import get_all_queries, get_all_sql_statements
from tests.builders import write_tables
from tests.support import assert_same_table, run_sql

QUERIES = get_all_queries()
STATEMENTS = get_all_sql_statements()

# One query for each use of the code paths that handle skewed keys and tables too large to broadcast.
SIZE_SENSITIVE_QUERIES = [
    "apply_features",
    "audit_bookings",
    "call_overlaps",
    "explain_rejected_offers",
    "extended_features",
    "holdout_success_rate",
    "model_report",
    "namesake_contacts",
    "prior_history_features",
    "rank_candidates",
    "ranking_quality",
    "schedule_around_bookings",
    "scheduling_groups",
    "stream_score_bookings",
]


@pytest.fixture
def check(spark, subtests):
    """Return a helper that runs the named queries concurrently and compares each with DuckDB in a subtest."""

    def run_and_compare(data_dir, names):
        with ThreadPoolExecutor(6) as pool:
            futures = {
                name: pool.submit(lambda q: q(spark, data_dir).toArrow(), QUERIES[name])
                for name in names
            }
        for name, future in futures.items():
            with subtests.test(name):
                assert_same_table(future.result(), run_sql(data_dir, STATEMENTS[name]))

    return run_and_compare


def test_queries_match_sql_on_edge_cases(check, awkward_dir):
    check(awkward_dir, STATEMENTS)


def test_queries_match_sql_on_empty_tables(check, tmp_path):
    check(write_tables(tmp_path), STATEMENTS)


def test_large_table_code_paths_match_sql(check, awkward_dir, cramped):
    check(awkward_dir, SIZE_SENSITIVE_QUERIES)


def test_scheduling_queries_match_sql_with_overloaded_reps(check, larger_sample_dir):
    check(
        larger_sample_dir,
        [
            "scorecard_schedule",
            "multi_week_schedule",
            "contact_coverage",
            "greedy_assign",
        ],
    )
