"""Model explainability jobs: exact Shapley values and seasonal-trend decomposition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.errors import abs_pct_error
from stockwright.models.boosting import DEFAULT_BOOSTING, BoostingSettings
from stockwright.models.tree_model import TreeModel
from stockwright.operators import attributions, model_rows
from stockwright.operators.model_rows import FEATURES
from stockwright.operators.ranking import SAMPLE_ROWS, SAMPLE_SEED, sample_fixed_size
from stockwright.operators.rollup import DAY_KEYS, DAY_MEASURES
from stockwright.operators.seasonal_forecasts import decompose
from stockwright.operators.series import to_seasonal_input, filter_categories
from stockwright.operators.splits import get_holdout_set, split_by_date
from stockwright.operators.tree_backtests import backtest_trees
from stockwright.operators.tree_forecasts import with_prediction
from stockwright.plans._inputs import load_model_and_scoring_rows
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.scratch import cached, materialize
from stockwright.sources.tables import read_quantities, read_table

_DIAGNOSTIC_COLUMNS = [
    *DAY_KEYS,
    *DAY_MEASURES,
    "category_code",
    *["year", "month", "day", "day_of_week", "week_of_year", "is_weekend"],
    *["lag_1", "lag_7", "lag_14", "lag_30", "rolling_mean_7", "rolling_mean_30"],
]


def explain_boosted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Rank the saved model's features by mean absolute Shapley value over sampled training rows.

    Writes the sampled feature values and attributions to ``sample_attributions`` and the ranking
    to ``feature_ranking``.
    """
    model = TreeModel.load(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    training_df = model_rows.training_rows(
        read_table(spark, data_dir, "demand_history")
    )
    encoded = model_rows.encode(training_df.drop("category_code"), model.dictionary)
    # Materialize so Spark cannot move the sample's limit past the Python step, forcing a full sort.
    sample = materialize(sample_fixed_size(encoded, DAY_KEYS, sample_rows, seed))
    with cached(attributions.with_attributions(sample, model.trees)) as attributions_df:
        output.write_table(
            "sample_attributions", attributions.explode_attributions(attributions_df)
        )
        ranking = attributions.rank_features(attributions_df).select(
            "feature",
            "mean_abs_attribution",
            "importance_rank",
            F.col("explained_rows").alias("sampled_rows"),
        )
        return output.write_table("feature_ranking", ranking)


def tree_attributions(
    spark: SparkSession, data_dir: str, *, categories: Sequence[str] = ()
) -> DataFrame:
    """Compute per-feature attributions for every prediction of the saved tree model."""
    return attributions.explode_attributions(
        _compute_daily_attributions(spark, data_dir, categories)
    )


def feature_importance_by_category(
    spark: SparkSession, data_dir: str, *, categories: Sequence[str] = ()
) -> DataFrame:
    """Rank the saved tree model's features by importance within each category."""
    return attributions.rank_features(
        _compute_daily_attributions(spark, data_dir, categories), ["category"]
    )


def attribution_summary(
    spark: SparkSession, data_dir: str, *, categories: Sequence[str] = ()
) -> DataFrame:
    """Summarise the magnitude and direction of each feature's attributions for the saved model."""
    return attributions.summarise_features(
        _compute_daily_attributions(spark, data_dir, categories)
    )


def latest_forecast_drivers(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the top contributing features for each category's latest forecast."""
    model = TreeModel.load(spark, data_dir)
    latest = model_rows.get_latest_scoring_rows(
        read_table(spark, data_dir, "demand_history"), model.dictionary
    )
    return attributions.get_top_features(
        latest.dropna(subset=FEATURES), model.trees, count
    )


def fitted_model_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train the tree model and compute feature attributions for its holdout predictions.

    Writes ``boosted_trees`` and ``saved_codes`` so the attributions can be reproduced.
    """
    history = read_table(spark, data_dir, "demand_history")
    output = OutputFolder(spark, output_dir)
    backtest = backtest_trees(
        history, settings=settings, folder=output if output_dir else None
    )
    backtest.model.save(output)
    attributions_df = attributions.with_attributions(
        backtest.holdout, backtest.model.trees
    )
    return attributions.explode_attributions(attributions_df, "prediction")


def holdout_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the saved model's holdout predictions with all features and the top contributor.

    Writes ``holdout_diagnostics.csv`` for debugging inaccurate predictions.
    """
    model = TreeModel.load(spark, data_dir)
    history = read_table(spark, data_dir, "demand_history")
    scoring_df = model_rows.build_scoring_rows(
        history, model.dictionary, "sales", "year", "day", "lag_30"
    )
    holdout = get_holdout_set(split_by_date(scoring_df)).select(*_DIAGNOSTIC_COLUMNS)
    error = abs_pct_error("quantity", "prediction")
    scored = with_prediction(holdout, model.trees).withColumn("abs_pct_error", error)
    diagnostics = attributions.with_main_feature(scored, model.trees)
    return OutputFolder(spark, output_dir).write_csv("holdout_diagnostics", diagnostics)


def seasonal_components(
    spark: SparkSession, data_dir: str, *, categories: Sequence[str] = ()
) -> DataFrame:
    """Decompose daily demand into trend, seasonality and residual with the saved seasonal model."""
    daily = to_seasonal_input(
        filter_categories(read_quantities(spark, data_dir), categories)
    )
    return decompose(daily, read_table(spark, data_dir, "seasonal_models"))


def _compute_daily_attributions(
    spark: SparkSession, data_dir: str, categories: Sequence[str]
) -> DataFrame:
    model, scoring_df = load_model_and_scoring_rows(spark, data_dir, categories)
    return attributions.with_attributions(scoring_df, model.trees)
