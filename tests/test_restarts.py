"""Tests for exactly-once results from stored tables, incremental jobs and streams on restart."""

import shutil
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from stockwright.catalog import all_jobs
from stockwright.functions.dates import month_number
from stockwright.operators import rollup
from stockwright.sources.filesystem import Folder
from stockwright.sources.loads import split_into_loads
from stockwright.sources.order_exports import read_landing_stream
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.stored_table import COMMIT_MARKER, AppendTable, StoredTable
from stockwright.sources.tables import read_table
from stockwright.streaming.orders import live_daily_totals, live_file_ledger
from tests import brute_force
from tests.awkward_tables import write_tables
from tests.support import (
    DAILY_SCHEMA,
    assert_same_rows,
    day,
    run_sql_statement,
    read_parquet_rows,
)

JOBS = all_jobs()

# Partition directories for the first three months of 2021.
JANUARY = "part=12"
FEBRUARY = "part=13"
MARCH = "part=14"


@contextmanager
def stopped_at_commit(number: int, committed: bool):
    """Inject a failure at commit `number` (1-based) and assert that the block raises it.

    The failure occurs just after the commit marker is written if `committed`, else just before.
    """
    commit_counter = count(1)
    original_touch = Folder.touch

    def touch_with_failure(folder, name):
        should_fail = name.endswith(COMMIT_MARKER) and next(commit_counter) == number
        if committed or not should_fail:
            original_touch(folder, name)
        if should_fail:
            raise InterruptedError("stopped on purpose")

    with patch.object(Folder, "touch", touch_with_failure):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    initial_df = spark.createDataFrame(
        [("a", day(0), 1), ("a", day(40), 2), ("b", day(41), 3)], DAILY_SCHEMA
    )
    folder = Folder(spark, tmp_path / "a folder")
    table = StoredTable(folder, "days", initial_df.schema, month_number("order_date"))
    table.write(initial_df, "first")
    updates_df = spark.createDataFrame(
        [("a", day(40), None), ("a", day(70), 4)], DAILY_SCHEMA
    )
    with stopped_at_commit(1, committed=False):
        table.upsert(updates_df, rollup.DAY_KEYS, "second")
    assert_same_rows(table.read(), initial_df)

    table.upsert(updates_df, rollup.DAY_KEYS, "second")
    table.upsert(initial_df, rollup.DAY_KEYS, "first")

    assert table.applied() == ["first", "second"]
    assert [row.quantity for row in table.read().orderBy("order_date").collect()] == [
        1,
        None,
        3,
        4,
    ]
    unused_partitions = sorted(Path(folder).name for folder in table.unused_folders())
    assert unused_partitions == [FEBRUARY, FEBRUARY, MARCH]


def test_partition_stays_empty_after_all_rows_are_deleted(spark, tmp_path):
    initial_df = spark.createDataFrame(
        [("a", day(0), 1), ("b", day(40), 2)], DAILY_SCHEMA
    )
    table = StoredTable(
        Folder(spark, tmp_path), "last", initial_df.schema, month_number("order_date")
    )
    table.write(initial_df)
    table.merge(
        initial_df.filter("category = 'a'"),
        lambda stored_df, deletes_df: stored_df.exceptAll(deletes_df),
    )
    assert table.read().collect() == [("b", day(40), 2)]
    assert [Path(folder).name for folder in table.unused_folders()] == [JANUARY]


def test_upsert_preserves_other_months_in_same_partition(spark, tmp_path):
    initial_df = spark.createDataFrame(
        [("a", day(10), 1), ("a", day(10 + 3652), 2)], DAILY_SCHEMA
    )
    table = StoredTable(
        Folder(spark, tmp_path), "days", initial_df.schema, month_number("order_date")
    )
    table.write(initial_df)
    table.upsert(
        spark.createDataFrame([("a", day(10), 3)], DAILY_SCHEMA), rollup.DAY_KEYS
    )
    assert [row.quantity for row in sorted(table.read().collect())] == [3, 2]
    assert [Path(folder).name for folder in table.unused_folders()] == [JANUARY]


def test_append_is_idempotent_per_commit_name(spark, tmp_path):
    table = AppendTable(Folder(spark, tmp_path), "log", spark.range(1).schema)
    for commit_name in ["one", "two", "one"]:
        table.write(spark.range(3), commit_name)
    assert table.read().count() == 6


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize(
    "name",
    [
        "daily_demand_incremental",
        "daily_demand_upsert",
        "demand_features_incremental",
        "inventory_plan_refresh",
        "order_lines_upsert",
        "stream_daily_demand",
        "stream_forecast_errors",
        "stream_inventory_plan",
        "stream_latest_forecast",
        "stream_plan_requests",
    ],
)
def test_interrupted_job_resumes_with_same_result(
    spark, awkward_data, output_dir, name, committed
):
    with stopped_at_commit(2, committed):
        JOBS[name](spark, awkward_data, output_dir)
    assert_same_rows(
        JOBS[name](spark, awkward_data, output_dir),
        run_sql_statement(awkward_data, name),
    )


@pytest.mark.parametrize(
    ("name", "number"),
    [
        ("amended_orders_replan", 7),
        ("amended_orders_replan", 9),
        ("stream_forecast_errors", 3),
        ("stream_latest_forecast", 3),
        ("stream_top_categories", 4),
        ("stream_top_categories", 5),
    ],
)
def test_job_recovers_from_failure_between_table_commits(
    spark, awkward_data, output_dir, name, number
):
    with stopped_at_commit(number, committed=True):
        JOBS[name](spark, awkward_data, output_dir)
    assert_same_rows(
        JOBS[name](spark, awkward_data, output_dir),
        run_sql_statement(awkward_data, name),
    )


def test_ledger_records_each_file_exactly_once_after_restart(spark, data, output_dir):
    with stopped_at_commit(4, committed=True):
        JOBS["stream_order_files"](spark, data, output_dir)
    expected = []
    for file in read_parquet_rows(data, "order_files"):
        lines = brute_force.parse_export_lines(file["file_bytes"])
        valid_lines = [
            r for r in lines if r["category"] and brute_force.order_time(r["order_ts"])
        ]
        order_dates = [
            brute_force.order_time(line["order_ts"]).date() for line in valid_lines
        ]
        expected.append(
            {
                "file_id": file["file_id"],
                "file_name": file["file_name"],
                "record_count": len(lines),
                "accepted": len(valid_lines),
                "rejected": len(lines) - len(valid_lines),
                "quantity": sum(line["quantity"] or 0 for line in valid_lines),
                "first_date": min(order_dates, default=None),
                "last_date": max(order_dates, default=None),
            }
        )
    ledger_df = JOBS["stream_order_files"](spark, data, output_dir)
    assert_same_rows(ledger_df, expected)
    for status in ["accepted", "rejected"]:
        schema = ledger_df.select("file_id").schema
        records_table = AppendTable(
            Folder(spark, output_dir), f"{status}_records", schema
        )
        assert len(records_table.applied()) > 1
        assert records_table.read().count() == sum(entry[status] for entry in expected)


@pytest.mark.parametrize("name", ["daily_demand_incremental", "order_lines_upsert"])
def test_incremental_run_ingests_new_lines(
    spark, awkward_data, tmp_path, output_dir, name
):
    lines_df = read_table(spark, awkward_data, "order_lines")
    split_into_loads(lines_df, 2)[0].lines.write.parquet(
        str(tmp_path / "order_lines.parquet")
    )
    JOBS[name](spark, str(tmp_path), output_dir, loads=1)
    for _ in range(2):
        result_df = JOBS[name](spark, awkward_data, output_dir, loads=2)
        assert_same_rows(result_df, run_sql_statement(awkward_data, name))


def copy_with_filtered_table(
    spark, source_dir: str, target_dir: Path, table: str, condition: str
) -> str:
    """Copy a data directory, filtering `table` by `condition`, and return the new path."""
    shutil.copytree(
        source_dir, target_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    read_table(spark, source_dir, table).filter(condition).write.parquet(
        str(target_dir / f"{table}.parquet")
    )
    return str(target_dir)


@pytest.mark.parametrize(
    "name", ["amended_orders_replan", "daily_demand_incremental", "order_lines_upsert"]
)
def test_handles_split_duplicate_and_out_of_order_loads(
    spark, awkward_data, tmp_path, output_dir, name
):
    # Simulate weekly exports so that each newer export is split into odd and even item IDs.
    lines = read_parquet_rows(awkward_data, "order_lines")
    for line in lines:
        line["loaded_at"] = datetime.fromordinal(line["loaded_at"].toordinal() // 7 * 7)
    full_dir = shutil.copytree(awkward_data, tmp_path / "whole")
    full_dir = write_tables(
        full_dir, {"order_lines": [tuple(line.values()) for line in lines]}
    )
    first_load_filter = (
        "loaded_at > TIMESTAMP_NTZ '2021-04-01' AND order_item_id % 2 = 0"
    )
    newer_dir = copy_with_filtered_table(
        spark, full_dir, tmp_path / "newer", "order_lines", first_load_filter
    )
    remaining_dir = copy_with_filtered_table(
        spark, full_dir, tmp_path / "rest", "order_lines", f"NOT ({first_load_filter})"
    )
    with stopped_at_commit(1, committed=True):
        JOBS[name](spark, newer_dir, output_dir, loads=1)
    for data_dir in [remaining_dir, remaining_dir, full_dir]:
        assert_same_rows(
            JOBS[name](spark, data_dir, output_dir, loads=1),
            run_sql_statement(full_dir, name),
        )


def test_stream_rerun_ingests_new_rows_and_raises_on_deleted_rows(
    spark, awkward_data, tmp_path, output_dir
):
    name = "stream_daily_demand"
    condition = "order_item_id < 0"
    subset_dir = copy_with_filtered_table(
        spark, awkward_data, tmp_path / "smaller", "order_lines", condition
    )
    for data_dir in [subset_dir, awkward_data]:
        assert_same_rows(
            JOBS[name](spark, data_dir, output_dir, batches=1),
            run_sql_statement(data_dir, name),
        )
    with pytest.raises(ValueError, match="gone or changed"):
        JOBS[name](spark, subset_dir, output_dir)
    expected = JOBS["daily_demand"](spark, awkward_data).drop("day_of_week")
    assert_same_rows(read_table(spark, output_dir, "demand_history"), expected)


def test_inventory_plan_reads_from_stored_table(
    spark, awkward_data, tmp_path, output_dir
):
    merged_df = JOBS["daily_demand_upsert"](spark, awkward_data, output_dir)
    merged_df.write.parquet(str(tmp_path / "demand_history.parquet"))
    expected = run_sql_statement(str(tmp_path), "inventory_plan")
    assert_same_rows(JOBS["inventory_plan"](spark, output_dir), expected)


@pytest.mark.parametrize(
    "name, table, condition, stored",
    [
        (
            "stream_latest_forecast",
            "demand_history",
            "category <> 'tents'",
            "recent_days",
        ),
        ("stream_top_categories", "order_lines", "order_item_id <> 0", "item_versions"),
    ],
)
def test_single_key_batch_rewrites_one_partition(
    spark, awkward_data, tmp_path, output_dir, name, table, condition, stored
):
    subset_dir = copy_with_filtered_table(
        spark, awkward_data, tmp_path / "without", table, condition
    )
    JOBS[name](spark, subset_dir, output_dir, batches=1)
    result_df = JOBS[name](spark, awkward_data, output_dir, batches=1)
    assert_same_rows(result_df, run_sql_statement(awkward_data, name))
    first_version, second_version = sorted(Path(output_dir, stored).iterdir())
    assert (
        len(list(first_version.glob("part=*")))
        > len(list(second_version.glob("part=*")))
        == 1
    )


def test_live_daily_totals_ingests_new_landing_files(
    spark, awkward_data, tmp_path, output_dir
):
    lines_df = read_table(spark, awkward_data, "order_lines")
    landing_dir = tmp_path / "landing"
    valid_line_count = rollup.daily_totals(lines_df).agg(F.sum("line_count")).first()[0]
    landing_dir.mkdir()
    for file_count in [1, 2]:
        shutil.copy(
            Path(awkward_data) / "order_lines.parquet",
            landing_dir / f"{file_count}.parquet",
        )
        stream_df = spark.readStream.schema(lines_df.schema).parquet(str(landing_dir))
        totals_df = live_daily_totals(
            stream_df, OutputFolder(spark, output_dir)
        ).catch_up()
        assert (
            totals_df.agg(F.sum("line_count")).first()[0]
            == file_count * valid_line_count
        )


def test_live_file_ledger_ingests_new_landing_files(
    spark, sample_data, tmp_path, output_dir
):
    exports = [
        file["file_bytes"] for file in read_parquet_rows(sample_data, "order_files")
    ]
    landing_dir, expected = tmp_path / "landing", {}
    landing_dir.mkdir()
    for name, content in zip(["first.csv", "second.csv"], filter(None, exports)):
        (landing_dir / name).write_bytes(content)
        expected[name] = len(brute_force.parse_export_lines(content))
        live_table = live_file_ledger(
            read_landing_stream(spark, str(landing_dir)),
            OutputFolder(spark, output_dir),
        )
        ledger_df = live_table.catch_up().select("file_name", "record_count")
        assert sorted(ledger_df.collect()) == list(expected.items())
