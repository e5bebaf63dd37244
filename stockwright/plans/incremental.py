"""Jobs that incrementally update stored tables as new orders arrive.

When rerun with the same ``output_dir``, each job resumes from the stored state, whether the
previous run completed or was interrupted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import MONTH_FIRST, month_number
from stockwright.functions.stock import DEFAULT_POLICY, StockPolicy
from stockwright.operators import rollup
from stockwright.operators.features import add_features, compute_incremental_features
from stockwright.operators.order_lines import (
    merge_versions,
    warn_if_no_valid_lines,
    with_parsed_times,
)
from stockwright.operators.stock_plans import demand_summary, diff_plans, plan_stock
from stockwright.plans._inputs import load_current_history, load_order_rollup
from stockwright.sources.deliveries import DeliveryLog
from stockwright.sources.loads import DEFAULT_LOAD_COUNT, split_into_loads
from stockwright.sources.order_exports import DEFAULT_EXPORT_FORMAT, ExportFormat
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.scratch import cached, materialize
from stockwright.sources.stored_table import (
    DEFAULT_LAYOUT,
    AppendTable,
    StoredTable,
    TableLayout,
)
from stockwright.sources.tables import read_table, read_all_columns


def order_lines_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOAD_COUNT,
    layout: TableLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Upsert the latest version of each order item so that duplicates do not inflate demand.

    Maintains the stored table ``current_order_lines``, partitioned by item ID range. Each load
    rewrites only the affected partitions. Handles out-of-order and duplicate lines.
    """
    lines = read_all_columns(
        spark, data_dir, "order_lines", "order_item_id", "loaded_at"
    )
    output = OutputFolder(spark, output_dir)
    table = StoredTable(output, "current_order_lines", lines.schema, layout.by_item())
    # A single shuffle both co-locates each item's versions and clusters the output files.
    merge_by_slice = partial(merge_versions, item_slice=layout.item_slice())
    for load in split_into_loads(lines, loads):
        table.merge(load.lines, merge_by_slice, load.name, clustered=True)
    return table.read()


def daily_demand_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOAD_COUNT,
    time_format: str = MONTH_FIRST,
    cumulative: bool = True,
) -> DataFrame:
    """Update daily demand incrementally, correcting earlier dates for late-arriving lines.

    Maintains the stored table ``daily_totals``; each load rewrites only the affected month
    partitions. Each input file is a delivery, identified by name and content and logged once in
    ``counted_lines``. Lines are not deduplicated across deliveries. With ``cumulative``, new files
    that contain a strict superset of an earlier delivery's lines supersede it, with a warning.
    """
    columns = ["order_item_id", "loaded_at", *rollup.LINE_COLUMNS]
    lines = read_all_columns(spark, data_dir, "order_lines", *columns)
    schema = rollup.daily_totals(lines, with_arrivals=True).schema
    output = OutputFolder(spark, output_dir)
    table = StoredTable(output, "daily_totals", schema, month_number("order_date"))
    delivery_log = DeliveryLog(output, lines.select(*columns).schema)
    delivery_log.take_in(lines, loads, cumulative)
    for load_name, load_lines in delivery_log.loads_not_in(table):
        parsed = with_parsed_times(load_lines, time_format)
        with cached(rollup.daily_totals(parsed, with_arrivals=True)) as daily_totals:
            warn_if_no_valid_lines(load_lines, daily_totals, time_format)
            table.merge(daily_totals, rollup.merge_totals, load_name)
    return rollup.demand_from_totals(
        table.read(), "line_count", "late_lines", "last_loaded_at"
    )


def daily_demand_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export: ExportFormat = DEFAULT_EXPORT_FORMAT,
) -> DataFrame:
    """Upsert newly aggregated order lines into the daily history, replacing restated days.

    Maintains the stored table ``merged_demand``. Only month partitions with new orders are
    rewritten.
    """
    history = rollup.init_stored_history(read_table(spark, data_dir, "demand_history"))
    output = OutputFolder(spark, output_dir)
    table = StoredTable(
        output, "merged_demand", history.schema, month_number("order_date")
    )
    table.write(history, "history")
    with cached(load_order_rollup(spark, data_dir, export)) as daily_updates:
        table.merge(daily_updates, rollup.restate)
    return table.read()


def demand_features_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export: ExportFormat = DEFAULT_EXPORT_FORMAT,
) -> DataFrame:
    """Append features for new dates, using the stored history to compute lags.

    Maintains the stored table ``demand_features`` and returns only the rows appended from orders.
    """
    history = add_features(
        rollup.replace_nan_with_null(read_table(spark, data_dir, "demand_history"))
    )
    history = history.withColumn("is_appended", F.lit(False))
    table = AppendTable(
        OutputFolder(spark, output_dir), "demand_features", history.schema
    )
    table.write(history, "history")
    new_features = compute_incremental_features(
        table.read(), load_order_rollup(spark, data_dir, export)
    )
    table.write(new_features.withColumn("is_appended", F.lit(True)))
    appended = table.read().filter("is_appended")
    return appended.drop(
        "is_appended", "sales", "avg_discount_rate", "late_delivery_risk"
    )


def inventory_plan_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    policy: StockPolicy = DEFAULT_POLICY,
    export: ExportFormat = DEFAULT_EXPORT_FORMAT,
) -> DataFrame:
    """Refresh the inventory plan with new orders and report which categories' plans changed.

    Maintains the stored table ``stock_plans``, initialised from the demand history alone.
    """
    history = read_table(spark, data_dir, "demand_history")
    initial_plans = materialize(plan_stock(demand_summary(history), policy=policy))
    table = StoredTable(
        OutputFolder(spark, output_dir), "stock_plans", initial_plans.schema
    )
    table.write(initial_plans, "history")
    refreshed_plans = plan_stock(
        demand_summary(load_current_history(spark, data_dir, export)), policy=policy
    )
    changed_plans = materialize(refreshed_plans.subtract(table.read()))
    if not changed_plans.isEmpty():
        table.upsert(changed_plans, ["category"])
    return diff_plans(initial_plans, table.read())
