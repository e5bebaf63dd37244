"""Test helpers for reading tables without Spark and comparing results."""

import math
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stockwright.statements import render_statement

DAILY_SCHEMA = "category string, order_date date, quantity bigint"
FIRST_DAY = date(2021, 1, 1)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=int(offset))


def daily_rows(category: str, quantities, step: int = 1) -> list[tuple]:
    return [
        (category, day(step * index), value) for index, value in enumerate(quantities)
    ]


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def read_csv_folder(data_dir: str, table: str) -> pd.DataFrame:
    """Read a table's CSV part files in filename order, as an external consumer would."""
    files = sorted((Path(data_dir) / f"{table}.csv").glob("*.csv"))
    parts = [
        pd.read_csv(file, keep_default_na=False, dtype={"category": str})
        for file in files
    ]
    return pd.concat(parts, ignore_index=True)


def run_sql_statement(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so DuckDB would otherwise assume there are no NaNs.
            source = f"read_parquet('{files}', can_have_nan = true)"
            connection.sql(f"CREATE VIEW {path.stem} AS FROM {source}")
        result = connection.sql(render_statement(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def group_rows(rows: list[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def load_daily_series(data_dir: str) -> dict[str, list[dict]]:
    """Load the daily demand history, grouped by category and sorted by date."""
    rows = sorted(
        read_parquet_rows(data_dir, "demand_history"), key=lambda row: row["order_date"]
    )
    return group_rows(rows, "category")


def wape(actuals, forecasts) -> float:
    return (
        100
        * sum(abs(a - f) for a, f in zip(actuals, forecasts, strict=True))
        / sum(actuals)
    )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in [actual, expected]
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(got) == list(wanted), f"{list(got)} instead of {list(wanted)}"
        assert _values_match(got, wanted), f"\n{got}\ninstead of\n{wanted}"


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, dict):
        return _values_match(list(got.values()), list(wanted.values()))
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
