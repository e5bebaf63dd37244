"""Tests for the properties that let jobs scale to large and skewed data."""

import random
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stockwright.catalog import all_jobs
from stockwright.operators.lookup import salted_lookup_join
from stockwright.operators.order_lines import (
    build_brand_order_lines,
    get_latest_versions,
)
from stockwright.operators.ranking import with_global_rank, with_running_total
from stockwright.sources.scratch import new_run_folder, ensure_checkpoint_dir
from stockwright.sources.tables import read_table
from tests.support import assert_same_rows, run_sql_statement

JOBS = all_jobs()


@pytest.fixture
def spread_out(spark):
    """Return a session that mimics large-table plans: many partitions and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_running_total_and_rank_continue_across_partitions(spread_out):
    amounts = [random.Random(key).randint(-5, 50) for key in range(500)]
    df = spread_out.createDataFrame(
        list(enumerate(amounts))[::-1], "key int, amount bigint"
    )
    totals = (
        with_running_total(df, ["key"], F.col("amount"), "total")
        .orderBy("key")
        .collect()
    )
    assert [row.total for row in totals] == list(accumulate(amounts))
    ranked_df = with_global_rank(df, [F.desc("amount"), "key"], "rank").orderBy(
        F.desc("amount"), "key"
    )
    assert [row.rank for row in ranked_df.collect()] == list(range(1, 501))


@pytest.mark.parametrize("hot_key", ["7", None])
def test_salted_lookup_join_matches_left_join_and_reduces_skew(spread_out, hot_key):
    join_key = F.when(F.col("id") < 3000, hot_key).otherwise(
        (F.col("id") % 300).cast("string")
    )
    skewed_df = spread_out.range(6000).withColumn("key", join_key)
    lookup_df = spread_out.createDataFrame(
        [(str(n), n) for n in range(200)], "key string, value int"
    )
    joined_df = salted_lookup_join(
        skewed_df, lookup_df, ["key"], "id", rows_per_slice=50
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    max_partition_size = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_size < 1200


def test_duplicate_lines_of_hot_order_key_are_spread_across_partitions(spread_out):
    key_exprs = (
        f"if(id < 60000, 7, id % 500) AS {name}" for name in ["l_orderkey", "l_partkey"]
    )
    lineitem_df = spread_out.range(0, 120_000, 1, 24).selectExpr(
        *key_exprs, "2D AS l_quantity"
    )
    orders_df = spread_out.range(400).selectExpr(
        "id AS o_orderkey", "DATE '2021-01-01' o_orderdate"
    )
    part_df = spread_out.range(500).selectExpr("id AS p_partkey", "'tents' AS p_brand")
    counts_df = (
        build_brand_order_lines(lineitem_df, orders_df, part_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 60_000 + 48_000 and max(partition_sizes) < 36_000


@pytest.mark.parametrize(
    "name",
    [
        "answer_horizon_requests",
        "daily_csv_round_trip",
        "feature_matrix",
        "score_boosted",
        "stream_latest_forecast",
        "validation_curve",
    ],
)
def test_results_do_not_depend_on_partitions_or_batches(spread_out, awkward_data, name):
    assert_same_rows(
        JOBS[name](spread_out, awkward_data), run_sql_statement(awkward_data, name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "baseline_backtest",
        "calendar_filled_features",
        "demand_features",
        "inventory_plan",
        "inventory_plan_calendar_days",
        "reorder_point_coverage",
        "split_per_series",
    ],
)
def test_series_jobs_shuffle_once(spark, sample_data, capsys, name):
    assert (
        physical_plan(JOBS[name](spark, sample_data), capsys).count(") Exchange\n") == 1
    )


def test_category_filter_is_pushed_down_and_columns_are_pruned(
    spark, sample_data, capsys
):
    plan = physical_plan(
        JOBS["inventory_plan"](spark, sample_data, categories=["a", "b"]), capsys
    )
    assert "PushedFilters: [In(category, [a,b]), IsNotNull(category)]" in plan
    assert "ReadSchema: struct<category:string,quantity:bigint>" in plan


def test_latest_forecast_drops_old_rows_before_shuffle(spark, sample_data, capsys):
    assert "31, Partial" in physical_plan(
        JOBS["latest_forecast"](spark, sample_data), capsys
    )


def test_get_latest_versions_deduplicates_before_shuffle(spark, sample_data, capsys):
    lines_df = read_table(spark, sample_data, "order_lines")
    assert "1, Partial" in physical_plan(get_latest_versions(lines_df), capsys)


def test_run_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_run_folder(spark).startswith(configured_dir)
    assert configured_dir in spark.sparkContext.getCheckpointDir()
    assert new_run_folder(spark) != new_run_folder(spark)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
