"""Incrementally update forecasts and accuracy metrics from streams of daily demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions import status
from stockwright.functions.columns import is_missing
from stockwright.functions.dates import month_number
from stockwright.models.tree_model import TreeModel
from stockwright.operators.accuracy import with_actuals
from stockwright.operators.model_rows import MIN_FORECAST_DAYS
from stockwright.operators.series import get_last_n_rows
from stockwright.operators.tree_forecasts import current_forecasts
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.stored_table import (
    DEFAULT_LAYOUT,
    AppendTable,
    StoredTable,
    TableLayout,
)
from stockwright.sources.tables import read_quantities, read_table
from stockwright.streaming.runner import (
    DEFAULT_BATCH_COUNT,
    LiveTable,
    create_live_table,
    replay,
)


def live_forecasts(
    daily: DataFrame,
    model: TreeModel,
    output: OutputFolder,
    layout: TableLayout = DEFAULT_LAYOUT,
) -> LiveTable:
    """Update ``live_forecasts`` from each category's latest 31 rows, stored in ``recent_days``.

    Backfilled days are merged into that window; older days cannot affect the forecast. Both tables
    are partitioned by category, and a batch rewrites only the partitions containing its categories.
    """
    recent_days = StoredTable(output, "recent_days", daily.schema, layout.by_category())
    schema = _compute_forecasts(daily, model).schema
    forecasts = StoredTable(output, "live_forecasts", schema, layout.by_category())

    def process_batch(batch: DataFrame, commit_name: str) -> None:
        recent_days.merge(batch, _merge_latest_days, commit_name)
        categories = batch.select("category").distinct()
        affected_history = recent_days.read_parts_of(categories).join(
            categories, "category", "left_semi"
        )
        forecasts.upsert(
            _compute_forecasts(affected_history, model), ["category"], commit_name
        )

    return create_live_table(daily, forecasts, process_batch)


def _merge_latest_days(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return get_last_n_rows(stored.unionByName(arrived), MIN_FORECAST_DAYS)


def _compute_forecasts(daily: DataFrame, model: TreeModel) -> DataFrame:
    forecasts = current_forecasts(daily, model, "rolling_mean_7", "rolling_mean_30")
    is_scored = F.col("status") != status.INSUFFICIENT_HISTORY
    return forecasts.withColumn(
        "rolling_mean_7", F.when(is_scored, F.col("rolling_mean_7"))
    )


def live_error_totals(
    forecasts: DataFrame, daily: DataFrame, output: OutputFolder
) -> LiveTable:
    """Join seasonal forecasts to actual demand and accumulate their errors in ``error_totals``.

    Either side may arrive arbitrarily late, so both are appended to ``arrivals``, partitioned by
    month. Each matched pair is counted in the batch in which its second side arrives.
    """
    valid_forecasts = forecasts.filter(~is_missing("yhat")).withColumnRenamed(
        "ds", "order_date"
    )
    combined = daily.unionByName(valid_forecasts, allowMissingColumns=True)
    arrivals = AppendTable(
        output, "arrivals", combined.schema, month_number("order_date")
    )
    schema_template = _compute_errors(combined, combined)
    totals = StoredTable(
        output,
        "error_totals",
        _merge_error_totals(schema_template, schema_template).schema,
    )

    def process_batch(batch: DataFrame, commit_name: str) -> None:
        prior_arrivals = arrivals.read_parts_of(batch)
        new_forecast_errors = _compute_errors(
            forecasts=batch, actuals=prior_arrivals.unionByName(batch)
        )
        new_actual_errors = _compute_errors(forecasts=prior_arrivals, actuals=batch)
        # Commit totals first: once the batch is in arrivals, a retry cannot tell it from older rows.
        totals.merge(
            new_forecast_errors.unionByName(new_actual_errors),
            _merge_error_totals,
            commit_name,
        )
        arrivals.write(batch, commit_name)

    return create_live_table(combined, totals, process_batch)


def _compute_errors(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    matches = with_actuals(
        forecasts.dropna(subset="yhat").withColumnRenamed("order_date", "ds"),
        actuals.dropna(subset="quantity"),
    )
    return matches.select(
        "category",
        F.lit(1).cast("bigint").alias("scored_rows"),
        F.col("ds").alias("last_scored_date"),
        F.abs(F.col("y") - F.col("yhat")).alias("abs_error"),
        F.col("y").alias("demand"),
    )


def _merge_error_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ["scored_rows", "abs_error", "demand"]]
    last_scored_date = F.max("last_scored_date").alias("last_scored_date")
    totals = (
        stored.select(*new.columns)
        .union(new)
        .groupBy("category")
        .agg(*sums, last_scored_date)
    )
    wape = F.try_divide(100 * F.col("abs_error"), "demand")
    return totals.withColumns(
        {"wape": wape, "mae": F.col("abs_error") / F.col("scored_rows")}
    )


def stream_latest_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
    layout: TableLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Update each category's features and tree forecast as daily rows arrive in any order."""
    output = OutputFolder(spark, output_dir)
    history = read_table(spark, data_dir, "demand_history").drop("sales")
    daily = replay(history, output, "daily_rows", batches)
    return live_forecasts(
        daily, TreeModel.load(spark, data_dir), output, layout
    ).catch_up()


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Monitor seasonal forecast accuracy by joining the forecast and actual demand streams."""
    output = OutputFolder(spark, output_dir)
    stored = read_table(spark, data_dir, "seasonal_forecasts")
    forecasts = replay(stored, output, "seasonal_forecasts", batches)
    daily = replay(
        read_quantities(spark, data_dir), output, "daily_quantities", batches
    )
    totals = live_error_totals(forecasts, daily, output).catch_up()
    return totals.select("category", "scored_rows", "last_scored_date", "wape", "mae")
