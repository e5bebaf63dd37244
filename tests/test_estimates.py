"""Sketch-based jobs stay within their error bounds of the exact values."""

from datetime import timedelta

import numpy as np
from stockwright.plans.inventory import approx_lead_time_demand
from tests.support import group_rows, collect_rows, load_daily_series, run_sql_statement


def assert_is_quantile(
    estimate: float, values: list, probability: float, rank_error: float
) -> None:
    values = np.array(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def test_lead_time_percentile_includes_days_without_orders(spark, data):
    series = load_daily_series(data)
    plans = group_rows(run_sql_statement(data, "inventory_plan"), "category")
    estimates = collect_rows(approx_lead_time_demand(spark, data))
    assert len(estimates) == sum(len(rows) >= 10 for rows in series.values())
    for row in estimates:
        quantity_by_date = {
            record["order_date"]: record["quantity"]
            for record in series[row["category"]]
        }
        start_date, end_date = min(quantity_by_date), max(quantity_by_date)
        daily_demand = [
            quantity_by_date.get(start_date + timedelta(n), 0)
            for n in range((end_date - start_date).days + 1)
        ]
        window_totals = [
            sum(daily_demand[start : start + 7])
            for start in range(len(daily_demand) - 6)
        ]
        assert row["window_count"] == len(window_totals)
        assert row["reorder_point"] == plans[row["category"]][0]["reorder_point"]
        assert_is_quantile(row["demand_p95"], window_totals, 0.95, 0.01)
