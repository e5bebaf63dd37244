"""Forecast error metrics. Aggregates work with any grouping and skip rows missing either value."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.columns import ColumnOrName, as_column, nan_to_null


def _forecast_error(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    return nan_to_null(as_column(forecast) - as_column(actual))


def abs_pct_error(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return each row's absolute error as a percentage of its signed actual; null if that is 0."""
    return F.try_divide(100 * F.abs(_forecast_error(actual, forecast)), actual)


def wape(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return total absolute error as a percentage of total demand; null if the actuals sum to 0."""
    error = _forecast_error(actual, forecast)
    total_demand = F.sum(F.when(error.isNotNull(), as_column(actual)))
    return F.try_divide(100 * F.sum(F.abs(error)), total_demand)


def mape(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return the mean absolute percentage error. Zero actuals inflate it, so also check WAPE."""
    denominator = F.greatest(
        F.abs(as_column(actual).cast("double")), F.lit(sys.float_info.epsilon)
    )
    return 100 * F.avg(F.abs(_forecast_error(actual, forecast)) / denominator)


def mae(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return the mean absolute error, in units."""
    return F.avg(F.abs(_forecast_error(actual, forecast)))


def bias(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return the mean of forecast minus actual. Positive values indicate over-forecasting."""
    return F.avg(_forecast_error(actual, forecast))


def scored_rows(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Count the rows that have both an actual and a forecast."""
    return F.count(_forecast_error(actual, forecast))
