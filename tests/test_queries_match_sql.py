"""Tests that each query with reference SQL returns the same rows on combined sample and edge-case data."""

import re

import pytest

from acrewatt import plain_sql
from acrewatt.cli import discover_queries
from tests.support import (
    assert_same_rows,
    executed_plan,
    session_settings,
    run_reference_sql,
)

QUERIES = discover_queries()


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the executed plan at each checkpoint, since checkpointing truncates the final plan's lineage."""
    plans, dataframe_class = [], type(spark.range(1))
    original_checkpoint = dataframe_class.checkpoint

    def record_and_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(executed_plan(df))
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", record_and_checkpoint)
    return plans


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in plain_sql.find_statement_files()]
)
def test_query_matches_reference_sql_without_cross_joins(
    spark, mixed_data, checkpointed_plans, name
):
    result_df = QUERIES[name](spark, mixed_data)
    for plan in (*checkpointed_plans, executed_plan(result_df)):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
    expected = run_reference_sql(name, mixed_data)
    assert expected.num_rows
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "name", ["scene_quality", "duplicate_facility_pairs", "facility_hotspots"]
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, mixed_data, monkeypatch, name
):
    monkeypatch.setattr("acrewatt.operators.keyed.BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = QUERIES[name](spark, mixed_data)
        assert "Broadcast" not in executed_plan(result_df)
        assert_same_rows(result_df, run_reference_sql(name, mixed_data))
