"""Shared input loaders used by jobs in multiple modules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockwright.models.tree_model import TreeModel
from stockwright.operators import blending, rollup
from stockwright.operators.model_rows import build_scoring_rows
from stockwright.operators.order_lines import warn_if_no_valid_lines, with_parsed_times
from stockwright.operators.series import filter_categories
from stockwright.sources.order_exports import DEFAULT_EXPORT_FORMAT, ExportFormat
from stockwright.sources.tables import read_table


def read_parsed_lines(
    spark: SparkSession, data_dir: str, *columns: str, export: ExportFormat
) -> DataFrame:
    """Read the given order line columns and parse ``order_ts``. Warn if no line is valid."""
    lines = read_table(spark, data_dir, "order_lines", *columns, export=export)
    parsed = with_parsed_times(lines, export.time_format)
    valid = parsed.dropna(
        subset=[name for name in ["category", "order_ts"] if name in columns]
    )
    warn_if_no_valid_lines(lines, valid, export.time_format)
    return parsed


def load_order_rollup(
    spark: SparkSession, data_dir: str, export: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> DataFrame:
    return rollup.roll_up(
        read_parsed_lines(spark, data_dir, *rollup.LINE_COLUMNS, export=export)
    )


def load_current_history(
    spark: SparkSession, data_dir: str, export: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> DataFrame:
    """Return the daily demand history with the order line rollup upserted into it."""
    history = rollup.init_stored_history(read_table(spark, data_dir, "demand_history"))
    return rollup.restate(history, load_order_rollup(spark, data_dir, export)).drop(
        "origin"
    )


def load_model_and_scoring_rows(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = ()
) -> tuple[TreeModel, DataFrame]:
    """Load the saved tree model and build its scoring rows from the demand history."""
    model = TreeModel.load(spark, data_dir)
    history = filter_categories(
        read_table(spark, data_dir, "demand_history"), categories
    )
    return model, build_scoring_rows(history, model.dictionary)


def read_forecasts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the tree and seasonal forecast tables."""
    tree = read_table(spark, data_dir, "tree_forecasts")
    return tree, read_table(spark, data_dir, "seasonal_forecasts")


def read_forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return blending.pair_forecasts(*read_forecasts(spark, data_dir))
