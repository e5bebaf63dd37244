"""Incremental updates of stock plans and forecasts from new and amended order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import MONTH_FIRST, month_number
from stockwright.functions.stock import DEFAULT_POLICY, StockPolicy
from stockwright.models.tree_model import TreeModel
from stockwright.operators import month_summaries, rollup
from stockwright.operators.order_lines import (
    apply_changes,
    find_redelivered_versions,
    compute_version_changes,
    warn_if_no_valid_lines,
    with_order_time,
    with_parsed_times,
)
from stockwright.operators.stock_plans import plan_stock
from stockwright.operators.tree_forecasts import current_forecasts
from stockwright.sources.loads import DEFAULT_LOAD_COUNT, Load, split_into_loads
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.stored_table import (
    DEFAULT_LAYOUT,
    AppendTable,
    StoredTable,
    TableLayout,
)
from stockwright.sources.tables import read_all_columns


def amended_orders_replan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    policy: StockPolicy = DEFAULT_POLICY,
    loads: int = DEFAULT_LOAD_COUNT,
    time_format: str = MONTH_FIRST,
    layout: TableLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Update each category's stock plan and forecast from new and amended order lines.

    Only the latest version of each item counts, even with duplicate or out-of-order lines.
    Maintains the stored tables ``line_changes``, ``current_order_lines``, ``current_demand``,
    ``demand_months`` and ``current_outlook``. Later or restarted runs resume from them. Each load
    reads daily rows for the affected months and uses the monthly summaries for the rest.
    """
    required_columns = ["order_item_id", "loaded_at", *rollup.LINE_COLUMNS]
    lines = read_all_columns(spark, data_dir, "order_lines", *required_columns)
    model = TreeModel.load(spark, data_dir)
    valid_lines = with_order_time(lines, time_format).dropna(
        subset=["category", "order_time"]
    )
    warn_if_no_valid_lines(lines, valid_lines, time_format)
    output = OutputFolder(spark, output_dir)
    tables = _ReplanTables(output, lines, model, policy, time_format, layout)
    tables.catch_up()
    for load in split_into_loads(lines, loads):
        tables.log(load)
        tables.catch_up()
    return tables.outlook.read()


class _ReplanTables:
    """A write-ahead change log and the downstream tables that apply each change exactly once."""

    def __init__(
        self,
        output: OutputFolder,
        lines: DataFrame,
        model: TreeModel,
        policy: StockPolicy,
        time_format: str,
        layout: TableLayout,
    ):
        self._model = model
        self._policy = policy
        self._time_format = time_format
        self._item_slice = layout.item_slice()
        month = month_number("order_date")
        daily = rollup.daily_totals(lines)
        self.changes = AppendTable(
            output, "line_changes", self._dated_changes(lines, lines).schema, month
        )
        self.lines = StoredTable(
            output, "current_order_lines", lines.schema, layout.by_item()
        )
        self.demand = StoredTable(output, "current_demand", daily.schema, month)
        monthly = month_summaries.summarize_months(daily)
        self.months = StoredTable(
            output, "demand_months", monthly.schema, layout.by_category()
        )
        outlook_schema = self._outlook_of(monthly).schema
        self.outlook = StoredTable(
            output, "current_outlook", outlook_schema, layout.by_category()
        )
        if set(self.lines.applied()) - set(self.changes.applied()):
            raise ValueError(
                f"{self.lines.path} is kept by another job; choose another output folder"
            )

    def log(self, load: Load) -> None:
        if load.name not in self.changes.applied():
            stored = find_redelivered_versions(
                self.lines.read_parts_of(load.lines), load.lines
            )
            self.changes.write(
                self._dated_changes(stored, load.lines), load.name, clustered=True
            )

    def catch_up(self) -> None:
        for name, change in self.changes.changes_not_in(self.months):
            days = _changed_days(change)
            self.lines.merge(change, apply_changes, name, clustered=True)
            self.demand.merge(days, self._roll_up_again, name)
            self.months.merge(
                month_summaries.distinct_month_keys(days), self._summarize_again, name
            )
        for name, change in self.changes.changes_not_in(self.outlook):
            categories = _changed_days(change).select("category").distinct()
            self.outlook.merge(categories, self._plan_again, name)

    def _roll_up_again(self, _stored: DataFrame, changed_days: DataFrame) -> DataFrame:
        # Recompute each month from its current lines so retracted lines leave no rounding error.
        # The month's change log partition identifies which item ranges to read.
        current_lines = self.lines.read_parts_of(
            self.changes.read_parts_of(changed_days)
        )
        totals = rollup.daily_totals(
            with_parsed_times(current_lines, self._time_format)
        )
        return totals.filter(self.demand.is_in_parts_of(changed_days))

    def _summarize_again(
        self, stored: DataFrame, changed_months: DataFrame
    ) -> DataFrame:
        def read_daily_totals(months: DataFrame) -> DataFrame:
            return self.demand.read_parts_of(
                months.withColumnRenamed("order_month", "order_date")
            )

        return month_summaries.refresh_month_summaries(
            stored, changed_months, read_daily_totals
        )

    def _plan_again(self, stored: DataFrame, categories: DataFrame) -> DataFrame:
        monthly = self.months.read_parts_of(categories).join(
            categories, "category", "left_semi"
        )
        unchanged = stored.join(categories, "category", "left_anti")
        return unchanged.unionByName(self._outlook_of(monthly))

    def _outlook_of(self, monthly: DataFrame) -> DataFrame:
        columns = ["category", *month_summaries.SIZE_COLUMNS]
        plans = plan_stock(
            month_summaries.pooled_summary(monthly), columns, self._policy
        ).select(
            *columns,
            "safety_stock",
            "reorder_point",
            "economic_order_quantity",
            F.col("status").alias("plan_status"),
        )
        forecasts = current_forecasts(month_summaries.recent_days(monthly), self._model)
        forecasts = forecasts.withColumnRenamed("status", "forecast_status")
        return plans.join(forecasts.drop("last_actual_demand"), "category")

    def _dated_changes(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        changes = compute_version_changes(stored, incoming, self._item_slice)
        return with_order_time(changes, self._time_format).drop("order_time")


def _changed_days(change: DataFrame) -> DataFrame:
    return change.select(*rollup.DAY_KEYS).dropna().distinct()
