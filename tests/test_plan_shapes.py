"""Test the physical plan properties that keep jobs efficient on large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from callplan.queries.catalog import get_all_queries

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(spark, awkward_dir, capsys, monkeypatch):
    """Return a function that captures the physical plans of a query's intermediate writes, then of its result."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    def explain(name: str) -> str:
        QUERIES[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("filter_reached")
    assert "EqualTo(outcome,Ulasildi)" in plan
    assert "talk_sec" not in plan


def test_weekly_capacity_summary_uses_one_scan(plan_of):
    assert len(re.findall(r"^\(\d+\) Scan", plan_of("size_week"), re.MULTILINE)) == 1


@pytest.mark.parametrize(
    "name", ["score_visits", "prior_history_features", "enrich_visits"]
)
def test_history_uses_one_shuffle_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert not re.search("Python|InArrow", plan)
    assert "note" not in plan


@pytest.mark.parametrize(
    "name",
    ["rank_candidates", "slot_score_summary", "scorecard_schedule", "greedy_assign"],
)
def test_candidate_queries_avoid_cross_join(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))


@pytest.mark.parametrize(
    "name", ["rank_candidates", "visits_per_rep", "one_hot_levels"]
)
def test_global_row_numbering_avoids_single_partition(plan_of, name):
    assert "SinglePartition" not in plan_of(name)


def test_replan_prefilters_log_and_writes_without_rebalancing(plan_of):
    plan = plan_of("replan_after_changes")
    assert "bit_or" in plan
    assert "REBALANCE" not in plan
