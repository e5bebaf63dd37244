"""Loads and replays avoid unnecessary shuffles and sorts. All order lines are synthetic."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from stockwright.catalog import all_jobs
from stockwright.operators import order_lines
from stockwright.sources.stored_table import TableLayout
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.support import assert_same_rows, day, run_sql_statement

JOBS = all_jobs()


def line(item_id: int, day_offset: int, load_day: int) -> tuple:
    order_ts = f"{day(day_offset):%m/%d/%Y} 9:05"
    loaded_at = datetime(2021, 6, load_day)
    return (
        item_id,
        0,
        order_ts,
        "tents",
        0,
        "",
        item_id + load_day,
        1.0,
        0.1,
        0,
        None,
        loaded_at,
    )


@pytest.fixture
def amended_data(tmp_path) -> str:
    """Write three item ID ranges spanning months. A second load redates two items and inserts one."""
    lines = [line(item_id, item_id, 1) for item_id in [*range(60), 7]]
    lines += [line(0, 70, 2), line(3, 4, 2), line(60, 71, 2)]
    model_tables = {
        name: make_edge_case_tables()[name] for name in ["boosted_trees", "saved_codes"]
    }
    return write_tables(tmp_path, model_tables | {"order_lines": lines})


@pytest.fixture
def writes(spark):
    """Record each Parquet write's directory and executed plan. No write may alter the session config."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
        original_write(writer, path)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        execution = (
            spark._jsparkSession.sharedState().statusStore().executionsList().last()
        )
        plans.append((Path(path).parent.name, execution.physicalPlanDescription()))

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield plans


def count_full_line_shuffles(plan: str) -> int:
    """Count executed shuffles of full order lines, ignoring exchanges in the initial AQE plan."""
    return sum(
        ") ShuffleQueryStage\n" in node and "buyer_note" in node
        for node in plan.split("\n\n")
    )


def test_replan_writes_change_log_with_one_shuffle_per_load(
    spark, amended_data, writes
):
    job_name = "amended_orders_replan"
    result_df = JOBS[job_name](spark, amended_data, loads=2, layout=TableLayout(20, 1))
    assert_same_rows(result_df, run_sql_statement(amended_data, job_name))
    shuffle_counts = [
        count_full_line_shuffles(plan)
        for table, plan in writes
        if table == "line_changes"
    ]
    assert shuffle_counts == [1, 1]
    assert not any(
        "REBALANCE" in plan for table, plan in writes if table == "current_order_lines"
    )


@pytest.mark.parametrize("broadcast_items", [0, 100])
def test_apply_changes_matches_merge_versions(spark, monkeypatch, broadcast_items):
    monkeypatch.setattr(order_lines, "MAX_BROADCAST_ITEMS", broadcast_items)
    stored_df, incoming_df = (
        spark.sql(f"VALUES {rows} AS lines(order_item_id, loaded_at)")
        for rows in [
            "(NULL, 5), (0L, 5), (1, 5), (2, 5), (3, 5), (4, 5)",
            "(NULL, 6), (1L, 4), (2, 5), (3, 6), (3, 7), (3, 7), (5, 1)",
        ]
    )
    changes_df = order_lines.compute_version_changes(
        order_lines.find_redelivered_versions(stored_df, incoming_df), incoming_df
    )
    expected = [
        (None, 5, True),
        (None, 6, False),
        (3, 5, True),
        (3, 7, False),
        (5, 1, False),
    ]
    assert changes_df.orderBy(changes_df.columns).collect() == expected
    merged_df = order_lines.merge_versions(stored_df, incoming_df)
    assert_same_rows(order_lines.apply_changes(stored_df, changes_df), merged_df)


def test_replay_partitions_rows_into_batches_without_sorting(
    spark, amended_data, writes
):
    job_name = "stream_daily_demand"
    assert_same_rows(
        JOBS[job_name](spark, amended_data), run_sql_statement(amended_data, job_name)
    )
    (staging_plan,) = (plan for table, plan in writes if table == "order_lines.dealing")
    assert ") WriteFiles" in staging_plan and ") Sort" not in staging_plan
    assert sum(table == "live_daily_totals" for table, _ in writes) == 3


def test_upsert_shuffles_order_lines_once_per_load(spark, amended_data, writes):
    job_name = "order_lines_upsert"
    current_df = JOBS[job_name](spark, amended_data, loads=2, layout=TableLayout(20))
    assert_same_rows(current_df, run_sql_statement(amended_data, job_name))
    assert [count_full_line_shuffles(plan) for _, plan in writes] == [1, 1]
