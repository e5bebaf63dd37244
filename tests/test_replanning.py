"""Tests that replanning reads only the required month partitions, using synthetic order lines."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

from stockwright.plans.replanning import amended_orders_replan
from stockwright.sources.stored_table import StoredTable
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.support import assert_same_rows, day, run_sql_statement


def line(offset: int, category: str, load_day: int) -> tuple:
    """Build an order line dated `offset` days into 2021 and loaded on June `load_day`.

    The offset is also the item ID, so there is one item per order date.
    """
    order_ts = f"{day(offset):%m/%d/%Y} 9:05"
    quantity = offset + offset**2 % 37
    loaded_at = datetime(2021, 6, load_day)
    return (
        offset,
        0,
        order_ts,
        category,
        0,
        "",
        quantity,
        1.0,
        offset % 3 / 10,
        0,
        None,
        loaded_at,
    )


def test_load_reads_only_changed_and_forecast_lookback_months(
    spark, tmp_path, output_dir
):
    tables = {
        name: make_edge_case_tables()[name] for name in ["boosted_trees", "saved_codes"]
    }
    lines = []

    def load_and_get_months_read(new_lines: list[tuple]) -> set[int]:
        lines.extend(new_lines)
        (folder := tmp_path / f"{len(lines)} lines").mkdir()
        data_dir = write_tables(folder, tables | {"order_lines": lines})
        spy_kwargs = {"autospec": True, "side_effect": StoredTable._read}
        with patch.object(StoredTable, "_read", **spy_kwargs) as spy:
            result_df = amended_orders_replan(spark, data_dir, output_dir, loads=1)
        assert_same_rows(
            result_df, run_sql_statement(data_dir, "amended_orders_replan")
        )
        return {
            int(partition.rpartition("=")[2]) % 12 + 1
            for table, partitions in (call.args for call in spy.call_args_list)
            for partition in partitions
            if Path(table.path).name == "current_demand"
        }

    assert load_and_get_months_read(
        [line(offset, "tents", 1) for offset in range(100)]
    ) == {1, 2, 3, 4}
    assert load_and_get_months_read([line(100, "tents", 2)]) == {4}
    # Recategorizing removes all of April and ten days of March from "tents", so its forecast
    # lookback window extends into February.
    assert load_and_get_months_read(
        [line(offset, "lamps", 3) for offset in range(80, 101)]
    ) == {2, 3, 4}
