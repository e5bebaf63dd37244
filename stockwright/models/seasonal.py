"""The seasonal model: a piecewise-linear trend plus weekly and yearly Fourier terms.

A fitted model is one row of coefficients, so forecasting needs only a join and column expressions.
The trend uses time scaled to [0, 1] over the training span; Fourier terms use days since the epoch.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Period in days and number of harmonics (Fourier order) of each seasonality.
SEASONALITIES = {"weekly": (7.0, 3), "yearly": (365.25, 10)}

COMPONENTS = ("trend", *SEASONALITIES)


def prepare_fitted_models(models_df: DataFrame) -> DataFrame:
    """Filter to fitted models and add ``pieces``, the linear segments of each trend.

    Selecting a day's segment stays in whole-stage codegen, whereas summing changepoints for every
    day would be interpreted and takes twice as long.
    """

    def build_segment(index: Column) -> Column:
        preceding = F.slice("changepoints", 1, index)
        return F.struct(
            F.coalesce(
                F.get("changepoints", index - 1).t_start, F.lit(-math.inf)
            ).alias("start"),
            F.coalesce(F.get("changepoints", index).t_start, F.lit(math.inf)).alias(
                "end"
            ),
            F.aggregate(
                preceding, "intercept", lambda acc, c: acc - c.delta * c.t_start
            ).alias("level"),
            F.aggregate(preceding, "slope", lambda acc, c: acc + c.delta).alias(
                "slope"
            ),
        )

    fitted_df = models_df.filter(F.col("start_date").isNotNull())
    sorted_df = fitted_df.withColumn("changepoints", F.sort_array("changepoints"))
    segments = F.transform(F.sequence(F.lit(0), F.size("changepoints")), build_segment)
    return sorted_df.withColumn("pieces", segments)


def predict_components(df: DataFrame) -> DataFrame:
    """Add components in original units and their sum ``yhat`` to days joined to prepared models."""
    time = F.datediff("ds", "start_date") / F.col("span_days")
    segment = F.col("piece")
    # A plain explode would make Spark evaluate the segments twice, first to check for emptiness.
    matched_df = df.withColumn("piece", F.explode_outer("pieces")).filter(
        (segment["start"] <= time) & (time < segment["end"])
    )
    components = {
        name: _seasonal_component(F.col(name), *spec)
        for name, spec in SEASONALITIES.items()
    }
    components["trend"] = segment.level + segment.slope * time
    scaled_df = matched_df.withColumns(
        {name: F.col("y_scale") * expr for name, expr in components.items()}
    )
    return scaled_df.withColumn("yhat", sum(map(F.col, COMPONENTS)))


def _seasonal_component(coefficients: Column, period: float, harmonics: int) -> Column:
    angles = [
        2 * math.pi * n * F.unix_date("ds") / period for n in range(1, harmonics + 1)
    ]
    fourier_terms = [trig_fn(angle) for angle in angles for trig_fn in [F.sin, F.cos]]
    return sum(coefficients[index] * term for index, term in enumerate(fourier_terms))
