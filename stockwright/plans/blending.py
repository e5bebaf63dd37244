"""Jobs that tune, apply and evaluate blends of the stored tree and seasonal forecasts."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions import status
from stockwright.operators import blending
from stockwright.operators.series import (
    create_categories_df,
    filter_categories,
    add_missing_categories,
)
from stockwright.plans._inputs import read_forecasts, read_forecast_pairs
from stockwright.sources.forecast_files import read_series_forecasts
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.scratch import cached, materialize
from stockwright.sources.tables import read_quantities, read_table


def blend_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    categories: Sequence[str] = (),
    seasonal_files: Sequence[str] = (),
) -> DataFrame:
    """Select the best blend for each category and compare it with the individual models.

    Writes ``blend_report``, plus the MAPE and WAPE of each candidate weight to
    ``blend_weight_grid``. If given, ``seasonal_files`` is read instead of ``seasonal_forecasts``
    and must list one ``ds,y,yhat`` file per entry in ``categories``, in the same order.
    """
    output = OutputFolder(spark, output_dir)
    if seasonal_files:
        if not len(set(categories)) == len(categories) == len(seasonal_files):
            raise ValueError("Name one category of its own for each seasonal file")
        tree = filter_categories(
            read_table(spark, data_dir, "tree_forecasts"), categories
        )
        return blend_series_files(tree, dict(zip(categories, seasonal_files)), output)
    tree, seasonal = (
        filter_categories(df, categories) for df in read_forecasts(spark, data_dir)
    )
    report = add_missing_categories(
        _grid_search_weights(tree, seasonal, output), categories
    )
    return output.write_table("blend_report", report.fillna({"pairs": 0}))


def blend_series_files(
    tree: DataFrame, files: Mapping[str, str], output: OutputFolder
) -> DataFrame:
    """Build the :func:`blend_report` outputs from one ``ds,y,yhat`` file per category.

    Returns one row per file, with its row count in ``file_rows``, even if the file is empty or
    has no matching category or dates in the tree forecasts.
    """
    categories_df = output.spark.createDataFrame(
        pa.table({"category": pa.array(list(files), pa.string())})
    )
    with cached(read_series_forecasts(output.spark, files)) as seasonal:
        best_weights = _grid_search_weights(
            tree.join(categories_df, "category", "left_semi"), seasonal, output
        )
        row_counts = seasonal.groupBy("category").agg(F.count("*").alias("file_rows"))
        report = categories_df.join(row_counts, "category", "left").join(
            best_weights, "category", "left"
        )
        defaults = {"file_rows": 0, "pairs": 0, "status": status.NOT_FOUND}
        return output.write_table("blend_report", report.fillna(defaults))


def named_category_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    categories: Sequence[str] | str = (),
) -> DataFrame:
    """Report monthly demand, model errors and blend errors for the given categories.

    Defaults to the saved tree model's categories. Writes their ``blend_weight_grid``.
    """
    categories = [categories] if isinstance(categories, str) else categories
    if categories:
        categories_df = create_categories_df(spark, categories)
    else:
        categories_df = read_table(
            spark, data_dir, "saved_codes", "category"
        ).distinct()
    daily, tree, seasonal = (
        filter_categories(df, categories).join(categories_df, "category", "left_semi")
        for df in [read_quantities(spark, data_dir), *read_forecasts(spark, data_dir)]
    )
    best_weights = _grid_search_weights(tree, seasonal, OutputFolder(spark, output_dir))
    return blending.build_monthly_review(
        categories_df, daily, blending.pair_forecasts(tree, seasonal), best_weights
    )


def blend_weight_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate eight blends per category, with tree model weights from 0% to 70%."""
    return blending.explode_weight_scores(
        blending.score_blends(read_forecast_pairs(spark, data_dir))
    )


def blended_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily blended forecasts using each category's best weight.

    Writes ``blended_forecasts``.
    """
    blended = blending.apply_best_weights(read_forecast_pairs(spark, data_dir))
    return OutputFolder(spark, output_dir).write_table("blended_forecasts", blended)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tree model, seasonal model and blends on the same rows across all categories."""
    return blending.compare_models(
        blending.apply_best_weights(read_forecast_pairs(spark, data_dir))
    )


def blend_out_of_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each category's blend weight on earlier dates and evaluate it on later dates."""
    return blending.evaluate_out_of_sample(read_forecast_pairs(spark, data_dir))


def blend_weight_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each category's optimal blend weight in [0, 1], without restricting it to the grid."""
    return blending.find_optimal_weights(read_forecast_pairs(spark, data_dir))


def _grid_search_weights(
    tree: DataFrame, seasonal: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write errors for all weights and return the best per category, reusing a single join."""
    scores = materialize(
        blending.score_blends(blending.align_forecasts(tree, seasonal, "full"))
    )
    output.write_table("blend_weight_grid", blending.explode_weight_scores(scores))
    return blending.select_best_weights(scores)
