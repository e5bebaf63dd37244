"""Forecasting with the tree model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions import status
from stockwright.functions.columns import double_array, round_to_tenth, zero_if_missing
from stockwright.functions.dates import calendar_parts
from stockwright.models.tree_model import TreeModel
from stockwright.models.trees import (
    Tree,
    to_feature_matrix,
    from_feature_matrix,
    predict_batch,
    prediction,
)
from stockwright.operators import model_rows
from stockwright.operators.features import LAGS, LOOKBACK_ROWS, MEAN_WINDOWS
from stockwright.operators.model_rows import FEATURES, SAME_DAY_RATES
from stockwright.operators.series import get_last_n_rows


def with_prediction(
    df: DataFrame, trees: list[Tree], output_col: str = "prediction"
) -> DataFrame:
    """Add the model's raw prediction (not floored or rounded) to feature rows."""
    return df.withColumn(output_col, prediction(trees, double_array(FEATURES)))


def current_forecasts(daily: DataFrame, model: TreeModel, *features: str) -> DataFrame:
    """Return one forecast and status per category, with the given ``features`` of the scored row.

    This scores the last observed day; use :func:`recursive_forecasts` for future dates.
    """
    latest = with_prediction(
        model_rows.get_latest_scoring_rows(daily, model.dictionary), model.trees
    )
    has_history = F.col("rolling_mean_30").isNotNull()
    return latest.select(
        "category",
        *features,
        F.when(has_history, round_to_tenth("prediction")).alias(
            "predicted_next_day_demand"
        ),
        F.when(has_history, F.col("quantity").cast("double")).alias(
            "last_actual_demand"
        ),
        F.when(has_history, F.col("order_date").cast("string")).alias("last_date"),
        F.when(~has_history, status.INSUFFICIENT_HISTORY)
        .when(
            F.col("category_code") == model_rows.UNSEEN_CATEGORY_CODE,
            status.UNSEEN_CATEGORY,
        )
        .otherwise(status.OK)
        .alias("status"),
    )


def recursive_forecasts(daily: DataFrame, model: TreeModel, days: int) -> DataFrame:
    """Forecast ``days`` days past the end of each series, feeding predictions back in as lags.

    The discount and late-delivery rates are held at their last observed values.
    """
    if days < 1:
        raise ValueError("days must be positive")
    sorted_history = F.sort_array(F.collect_list(F.struct("order_date", "quantity")))
    recent = get_last_n_rows(daily, LOOKBACK_ROWS)
    histories = recent.groupBy("category").agg(
        sorted_history.quantity.cast("array<double>").alias("history"),
        F.max("order_date").alias("last_date"),
        *(
            F.max_by(zero_if_missing(rate), "order_date").alias(rate)
            for rate in SAME_DAY_RATES
        ),
    )
    encoded = model_rows.encode(
        histories.filter(F.size("history") == LOOKBACK_ROWS), model.dictionary
    )
    step_features = F.flatten(
        F.transform(F.sequence(F.lit(1), F.lit(days)), _features_known_at_step)
    )
    forecasts = _predict_recursively(model.trees, F.col("history"), step_features)
    return encoded.select(
        "*", F.posexplode(forecasts).alias("offset", "prediction")
    ).select(
        "category",
        (F.col("offset") + 1).alias("step"),
        F.date_add("last_date", F.col("offset") + 1).alias("forecast_date"),
        "prediction",
    )


def _features_known_at_step(step: Column) -> Column:
    """Build a future day's feature array, with null for features that depend on prior forecasts."""
    static_features = {name: F.col(name) for name in ["category_code", *SAME_DAY_RATES]}
    known_features = static_features | calendar_parts(F.date_add("last_date", step))
    return F.array(
        *(known_features.get(name, F.lit(None)).cast("double") for name in FEATURES)
    )


def _predict_recursively(
    trees: list[Tree], history: Column, step_features: Column
) -> Column:
    @F.arrow_udf("array<double>")
    def forecast(histories: pa.Array, known_features: pa.Array) -> pa.Array:
        series = to_feature_matrix(histories)
        for step in to_feature_matrix(known_features).reshape(
            -1, len(FEATURES), len(known_features)
        ):
            values = dict(zip(FEATURES, step))
            values |= {f"lag_{lag}": series[-lag] for lag in LAGS}
            values |= {
                f"rolling_mean_{size}": series[-size:].mean(axis=0)
                for size in MEAN_WINDOWS
            }
            features = np.array([values[name] for name in FEATURES])
            series = np.vstack([series, predict_batch(trees, features)])
        return from_feature_matrix(series[LOOKBACK_ROWS:])

    return forecast(history, step_features)
