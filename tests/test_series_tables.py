"""Test that bucketing daily tables by category lets readers avoid shuffles and skip most rows."""

from pathlib import Path

import pytest

from stockwright.catalog import all_jobs
from stockwright.sources.tables import read_table
from tests.support import assert_same_rows, run_sql_statement

JOBS = all_jobs()


@pytest.fixture(scope="module")
def laid_out(spark, awkward_data, tmp_path_factory) -> str:
    bucketed_dir = str(tmp_path_factory.mktemp("laid_out") / "it's here")
    JOBS["bucketed_demand_features"](spark, awkward_data, bucketed_dir, buckets=4)
    return bucketed_dir


def count_output_and_scanned_rows(df) -> tuple[int, int]:
    """Return the DataFrame's row count and the number of rows decoded by its scan."""
    output_count = len(df.collect())
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return output_count, scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "name",
    [
        "calendar_filled_features",
        "demand_features",
        "inventory_plan",
        "split_per_series",
    ],
)
def test_series_jobs_on_bucketed_tables_match_sql_without_shuffle(
    spark, awkward_data, laid_out, capsys, name
):
    result_df = JOBS[name](spark.newSession(), laid_out)
    result_df.explain("formatted")
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(result_df, run_sql_statement(awkward_data, name))


def test_demand_features_avoid_sort_and_leave_no_catalog_tables(
    spark, laid_out, capsys
):
    JOBS["demand_features"](spark, laid_out).explain("formatted")
    assert ") Sort" not in capsys.readouterr().out
    assert not spark.catalog.listTables(pattern="series_*")


def test_daily_demand_rerun_can_change_or_disable_bucketing(
    spark, awkward_data, output_dir
):
    expected = run_sql_statement(awkward_data, "daily_demand")
    for num_buckets in [2, 3, None]:
        daily_df = JOBS["daily_demand"](
            spark, awkward_data, output_dir, buckets=num_buckets
        )
        assert_same_rows(daily_df, expected)
        category_df = read_table(spark, output_dir, "demand_history").filter(
            "category = 'constant'"
        )
        assert category_df.count() == sum(
            row["category"] == "constant" for row in expected
        )
        files = list(Path(output_dir, "daily_demand.parquet").glob("*.parquet"))
        assert num_buckets is None or len(files) == num_buckets
