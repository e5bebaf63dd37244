"""End-to-end pipelines in which each job reads the outputs of upstream jobs."""

import hashlib
import logging
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.stock import DEFAULT_POLICY, StockPolicy
from stockwright.models.boosting import DEFAULT_BOOSTING, BoostingSettings
from stockwright.operators.rollup import LINE_COLUMNS
from stockwright.plans.blending import blend_report, blended_forecast
from stockwright.plans.explanations import explain_boosted
from stockwright.plans.ingest import daily_demand
from stockwright.plans.inventory import top_inventory_plan
from stockwright.plans.seasonal_training import seasonal_backtest
from stockwright.plans.tree_training import boosted_backtest
from stockwright.sources.csv_tables import read_csv
from stockwright.sources.loads import content_digest
from stockwright.sources.order_exports import DEFAULT_EXPORT_FORMAT, ExportFormat
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.tables import read_table

logger = logging.getLogger(__name__)

_STAGE_OUTPUTS = {
    "roll-up": ["daily_demand.parquet"],
    "trees": [
        "saved_codes.parquet",
        "boosted_trees.parquet",
        "tree_forecasts.csv",
        "tree_errors.csv",
        "worst_predictions.csv",
    ],
    "seasonal": [
        "seasonal_models.parquet",
        "seasonal_forecasts.parquet",
        "seasonal_errors.csv",
    ],
    "blend": ["blend_weight_grid.parquet", "blend_report.parquet"],
    "explanation": ["sample_attributions.parquet", "feature_ranking.parquet"],
    "plan": ["inventory_plan.csv"],
}

_PLAN_SUMMARY_SCHEMA = {
    "category": "string",
    "units_rank": "int",
    "safety_stock": "double",
    "reorder_point": "double",
    "economic_order_quantity": "double",
    "status": "string",
}


def ensemble_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train both models, then blend their holdout forecasts with each category's best weight.

    Writes the outputs of both backtests and ``blended_forecasts``.
    """
    run_dir = OutputFolder(spark, output_dir).path
    boosted_backtest(spark, data_dir, run_dir, settings=settings)
    seasonal_backtest(spark, data_dir, run_dir)
    return blended_forecast(spark, run_dir, run_dir)


def full_run_from_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export: ExportFormat = DEFAULT_EXPORT_FORMAT,
    policy: StockPolicy = DEFAULT_POLICY,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Run the full pipeline: order rollup, training, blending, explanation and inventory planning.

    A rerun with the same arguments resumes from the first stage with missing or incomplete
    output. Raises ``ValueError`` if the output folder belongs to a run with different orders or
    settings.
    """
    output = OutputFolder(spark, output_dir)
    lines = read_table(spark, data_dir, "order_lines", *LINE_COLUMNS, export=export)
    _claim_output_folder(output, content_digest(lines), export, policy, settings)
    run_dir = output.path
    stages = {
        "roll-up": lambda: daily_demand(spark, data_dir, run_dir, export=export),
        "trees": lambda: boosted_backtest(spark, run_dir, run_dir, settings=settings),
        "seasonal": lambda: seasonal_backtest(spark, run_dir, run_dir),
        "blend": lambda: blend_report(spark, run_dir, run_dir),
        "explanation": lambda: explain_boosted(spark, run_dir, run_dir),
        "plan": lambda: top_inventory_plan(spark, run_dir, run_dir, policy=policy),
    }
    for name in dropwhile(
        lambda name: all(map(output.is_complete, _STAGE_OUTPUTS[name])), stages
    ):
        logger.info("Running the %s stage", name)
        stages[name]()
    return _build_run_summary(output)


def _claim_output_folder(output: OutputFolder, *run_args: object) -> None:
    """Write a run marker, or raise if existing files could be mistaken for this run's output."""
    if output.find("demand_history.*"):
        raise ValueError(
            f"{output.path} holds a demand_history, which would hide the new orders"
        )
    marker = f"_run-{hashlib.sha256(repr(run_args).encode()).hexdigest()[:16]}"
    if set(output.find("_run-*")) - {marker}:
        raise ValueError(
            f"{output.path} holds a run with other orders or other settings"
        )
    output.touch(marker)


def _build_run_summary(output: OutputFolder) -> DataFrame:
    plans = read_csv(
        output.spark, output.path_of("inventory_plan.csv"), _PLAN_SUMMARY_SCHEMA
    )
    blends = output.spark.read.parquet(output.path_of("blend_report.parquet")).drop(
        "status"
    )
    return (
        plans.select(*_PLAN_SUMMARY_SCHEMA)
        .join(blends, "category", "left")
        .fillna({"pairs": 0})
    )
