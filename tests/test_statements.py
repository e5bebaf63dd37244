"""Test that each job with a SQL statement matches that statement's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stockwright.catalog import all_jobs
from stockwright.statements import list_statement_names
from tests.support import assert_same_rows, collect_rows, run_sql_statement

JOBS = all_jobs()
SQL_JOBS = sorted(set(JOBS) & set(list_statement_names()))


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs' rows, keyed by (name, tables).

    Small jobs spend most of their time waiting, so they run concurrently.
    """
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_job(name: str, data_dir: str) -> list[dict]:
        return collect_rows(JOBS[name](spark, data_dir))

    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(run_job, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql_statement(request, results, name, tables):
    expected = run_sql_statement(request.getfixturevalue(tables), name)
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_data"])
@pytest.mark.parametrize("name", sorted(set(JOBS) - set(SQL_JOBS)))
def test_non_sql_jobs_return_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result() == []


@pytest.mark.parametrize("name", ["inventory_plan", "latest_forecast"])
def test_requested_categories_return_matching_row_or_not_found(
    spark, awkward_data, name
):
    result_df = JOBS[name](spark, awkward_data, categories=["tents", "TENTS"])
    expected = [
        row
        for row in run_sql_statement(awkward_data, name)
        if row["category"] == "tents"
    ]
    not_found_row = dict.fromkeys(result_df.columns) | {
        "category": "TENTS",
        "status": "not_found",
    }
    assert_same_rows(result_df, [*expected, not_found_row])
