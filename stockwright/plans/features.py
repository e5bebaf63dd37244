"""Feature tables, category encodings, train/holdout splits and samples for the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.columns import double_array
from stockwright.operators import model_rows
from stockwright.operators.features import add_features, add_history_features
from stockwright.operators.model_rows import DEFAULT_SCOPE, TrainingScope
from stockwright.operators.ranking import (
    SAMPLE_ROWS,
    SAMPLE_SEED,
    sample_by_threshold,
    sample_fixed_size,
)
from stockwright.operators.rollup import DAY_KEYS, daily_sum, replace_nan_with_null
from stockwright.operators.series import to_seasonal_input, fill_missing_dates
from stockwright.operators.splits import split_by_date, split_each_series
from stockwright.plans._inputs import read_parsed_lines
from stockwright.sources.order_exports import DEFAULT_EXPORT_FORMAT, ExportFormat
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.scratch import materialize
from stockwright.sources.series_tables import choose_bucket_count, write_bucketed_series
from stockwright.sources.tables import read_quantities, read_table

ALL_CATEGORIES_SCOPE = TrainingScope(top_categories=None)


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar, lag and rolling-mean features to every daily series."""
    return add_features(
        replace_nan_with_null(read_table(spark, data_dir, "demand_history"))
    )


def bucketed_demand_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the daily table by category, then build features from it without a shuffle.

    Writes ``demand_history``; the default bucket count is based on its size. Downstream jobs that
    use the output folder as their ``data_dir`` also benefit from the bucketing.
    """
    history = read_table(spark, data_dir, "demand_history")
    output = OutputFolder(spark, output_dir)
    write_bucketed_series(
        output, "demand_history", history, buckets or choose_bucket_count(history)
    )
    return demand_features(spark, output.path)


def product_sales_features(
    spark: SparkSession, data_dir: str, *, export: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> DataFrame:
    """Build calendar, lag and rolling-mean features for each product's daily sales amount."""
    lines = read_parsed_lines(
        spark, data_dir, "product_id", "order_ts", "sales", export=export
    )
    return add_features(
        daily_sum(lines, ["product_id"], "sales"), ["product_id"], target="sales"
    )


def calendar_filled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill missing dates, then compute lags and rolling means over calendar days."""
    return add_history_features(fill_missing_dates(read_quantities(spark, data_dir)))


def training_table(
    spark: SparkSession, data_dir: str, *, scope: TrainingScope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the tree model's training set: top categories, high-volume days, no null features."""
    return model_rows.training_rows(
        read_table(spark, data_dir, "demand_history"), scope
    )


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scoring rows for all categories, encoded with the saved model's category index."""
    history = read_table(spark, data_dir, "demand_history")
    return model_rows.build_scoring_rows(
        history, read_table(spark, data_dir, "saved_codes")
    )


def category_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode all categories and return the new codes alongside the saved model's codes.

    Writes the new category index to ``category_codes``.
    """
    categories_df = read_table(spark, data_dir, "demand_history", "category")
    category_index = OutputFolder(spark, output_dir).write_table(
        "category_codes", model_rows.build_category_index(categories_df)
    )
    new_codes = category_index.withColumnRenamed("category_code", "new_code")
    joined_codes = model_rows.encode(
        new_codes, read_table(spark, data_dir, "saved_codes")
    )
    return joined_codes.toDF("category", "category_code", "saved_code")


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scope: TrainingScope = ALL_CATEGORIES_SCOPE,
) -> DataFrame:
    """Export feature vectors and labels of all categories for external training.

    Writes ``feature_matrix``.
    """
    matrix = training_table(spark, data_dir, scope=scope).select(
        *DAY_KEYS,
        double_array(scope.features).alias("features"),
        F.col("quantity").cast("double").alias("label"),
    )
    return OutputFolder(spark, output_dir).write_table("feature_matrix", matrix)


def chronological_split(
    spark: SparkSession, data_dir: str, *, scope: TrainingScope = DEFAULT_SCOPE
) -> DataFrame:
    """Split the training table 80/20 chronologically, with one cutoff date for all categories."""
    training_df = training_table(spark, data_dir, scope=scope).select(
        *DAY_KEYS, "quantity"
    )
    return split_by_date(materialize(training_df))


def split_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each daily series 80/20 chronologically, with a separate cutoff date per series."""
    return split_each_series(to_seasonal_input(read_quantities(spark, data_dir)), "ds")


def sample_feature_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Draw a reproducible, fixed-size random sample of scoring rows."""
    return sample_fixed_size(
        scoring_table(spark, data_dir), DAY_KEYS, sample_rows, seed
    )


def sample_feature_share(
    spark: SparkSession, data_dir: str, *, percent: int = 25, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Reproducibly sample an exact fraction of scoring rows without a single-partition shuffle."""
    scoring_df = materialize(scoring_table(spark, data_dir))
    return sample_by_threshold(
        scoring_df, DAY_KEYS, scoring_df.count() * percent // 100, seed
    )
