"""Fit the seasonal model to each series independently.

The model and its priors follow Taylor and Letham, "Forecasting at Scale" (2018).
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwright.functions import status
from stockwright.models.seasonal import SEASONALITIES
from stockwright.sources.schemas import TABLE_SCHEMAS, arrow_schema, to_ddl

MIN_FIT_ROWS = 2
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

# Prior scales for a max-abs scaled series: normal for the linear trend and Fourier terms, Laplace
# for the changepoint deltas.
TREND_PRIOR = 5.0
SEASONALITY_PRIOR = 10.0
CHANGEPOINT_PRIOR = 0.05

# Fourier terms are unconstrained in unobserved phases of a cycle. Each such phase shrinks their
# prior scale by this factor, down to near zero. A phase with few rows counts as partly unseen.
SHRINKAGE_PER_UNSEEN_PHASE = 4.0
ROWS_PER_PHASE = 3
UNSEEN_SEASONALITY_PRIOR = 0.01

# With a year of data, the priors may raise RMSE by less than 2% over ordinary least squares. The
# tolerance grows for shorter series.
ROWS_PER_YEAR = 365
MAX_PRIOR_COST = 1.019
RELAXATION_STEPS = 100

MAX_ITERATIONS = 200
FIT_TOLERANCE = 1e-3
MIN_VARIANCE = 1e-12

_FIT_COLUMNS = {
    "train_rows": "bigint",
    "status": "string",
    **{
        name: dtype
        for name, dtype in TABLE_SCHEMAS["seasonal_models"].items()
        if name != "category"
    },
    "train_rmse": "double",
    "train_mean": "double",
}


def fit_models(df: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """Fit one model row per series of ``ds`` and ``y``. Series too short to fit get a status."""
    columns = dict(df.select(*keys).dtypes) | _FIT_COLUMNS
    schema = arrow_schema(columns)

    def fit_group(group: pa.Table) -> pa.Table:
        key = {name: group[name][0].as_py() for name in keys}
        observed = group.select(["ds", "y"]).drop_null().sort_by("ds")
        model = fit_series(
            observed["ds"].cast(pa.int32()).to_numpy(), observed["y"].to_numpy()
        )
        return pa.Table.from_pylist([key | model], schema)

    return (
        df.select(*keys, "ds", "y")
        .groupBy(*keys)
        .applyInArrow(fit_group, to_ddl(columns))
    )


def fit_series(days: np.ndarray, quantities: np.ndarray) -> dict:
    """Fit one series from its ascending epoch days and quantities, and return the model row."""
    if len(days) < MIN_FIT_ROWS or days[-1] == days[0]:
        return {"train_rows": len(days), "status": status.INSUFFICIENT_HISTORY}
    quantities = quantities.astype(float)
    span = int(days[-1] - days[0])
    scale = float(np.abs(quantities).max()) or 1.0
    time = (days - days[0]) / span
    target = quantities / scale
    knots = _changepoint_times(time)
    terms = {
        "line": np.column_stack([np.ones_like(time), time]),
        **{
            name: _fourier_features(days, *spec) for name, spec in SEASONALITIES.items()
        },
        "changes": np.maximum(time[:, None] - knots, 0.0),
    }
    design = np.hstack(list(terms.values()))
    coefs = _fit_coefficients(design, target, _normal_prior_scales(days))
    offsets = np.cumsum([columns.shape[1] for columns in terms.values()])
    term_coefs = {
        name: part.tolist() for name, part in zip(terms, np.split(coefs, offsets[:-1]))
    }
    return {
        "train_rows": len(days),
        "status": status.OK,
        "start_date": int(days[0]),
        "span_days": span,
        "y_scale": scale,
        "intercept": term_coefs["line"][0],
        "slope": term_coefs["line"][1],
        "changepoints": list(zip(knots.tolist(), term_coefs["changes"])),
        **{name: term_coefs[name] for name in SEASONALITIES},
        "train_rmse": scale * _rmse(design, target, coefs),
        "train_mean": quantities.mean(),
    }


def _changepoint_times(time: np.ndarray) -> np.ndarray:
    last_index = int(len(time) * CHANGEPOINT_RANGE) - 1
    indices = np.linspace(0, last_index, min(MAX_CHANGEPOINTS, last_index) + 1)
    return time[indices.round().astype(int)[1:]]


def _fourier_features(days: np.ndarray, period: float, harmonics: int) -> np.ndarray:
    angles = 2 * np.pi * np.arange(1, harmonics + 1) * days[:, None] / period
    return np.stack([np.sin(angles), np.cos(angles)], axis=2).reshape(len(days), -1)


def _normal_prior_scales(days: np.ndarray) -> np.ndarray:
    scales = [TREND_PRIOR] * 2
    for period, harmonics in SEASONALITIES.values():
        n_phases = 2 * harmonics + 1
        counts = np.bincount(
            (days % period * n_phases // period).astype(int), minlength=n_phases
        )
        n_unseen = np.maximum(1 - counts / ROWS_PER_PHASE, 0).sum()
        scale = max(
            SEASONALITY_PRIOR / SHRINKAGE_PER_UNSEEN_PHASE**n_unseen,
            UNSEEN_SEASONALITY_PRIOR,
        )
        scales += [scale] * 2 * harmonics
    return np.array(scales)


def _fit_coefficients(
    design: np.ndarray, target: np.ndarray, normal_scales: np.ndarray
) -> np.ndarray:
    """Fit the coefficients, falling back to the mean for a constant series or a failed solve."""
    intercept_only = np.pad([target.mean()], (0, design.shape[1] - 1))
    if np.ptp(target) == 0:
        return intercept_only
    try:
        coefs = _estimate_posterior_mode(design, target, normal_scales)
        ols_design = design[:, : len(normal_scales)]
        max_rmse = MAX_PRIOR_COST * _rmse(
            ols_design, target, np.linalg.lstsq(ols_design, target)[0]
        )
        max_rmse += np.ptp(target) * max(1 - len(target) / ROWS_PER_YEAR, 0)
        coefs = _relax_regularization(design, target, coefs, normal_scales, max_rmse)
    except np.linalg.LinAlgError:
        return intercept_only
    return coefs if np.isfinite(coefs).all() else intercept_only


def _relax_regularization(
    design: np.ndarray,
    target: np.ndarray,
    coefs: np.ndarray,
    normal_scales: np.ndarray,
    max_rmse: float,
) -> np.ndarray:
    """Apply the smallest correction to ``coefs`` that brings the RMSE down to ``max_rmse``.

    The correction is a ridge fit to the residuals, with the penalty halved at each step. The
    changepoint deltas use the trend prior, so they adjust long before unobserved seasonal terms do.
    """
    if _rmse(design, target, coefs) <= max_rmse:
        return coefs
    n_changepoints = len(coefs) - len(normal_scales)
    scales = np.pad(normal_scales, (0, n_changepoints), constant_values=TREND_PRIOR)
    u, sigma, vt = np.linalg.svd(design * scales, full_matrices=False)
    numerators = sigma * ((target - design @ coefs) @ u)
    penalties = sigma[0] ** 2 * 0.5 ** np.arange(RELAXATION_STEPS)
    candidates = coefs + scales * (numerators / np.add.outer(penalties, sigma**2) @ vt)
    errors = [
        max(_rmse(design, target, candidate), max_rmse) for candidate in candidates
    ]
    return candidates[np.argmin(errors)]


def _estimate_posterior_mode(
    design: np.ndarray, target: np.ndarray, normal_scales: np.ndarray
) -> np.ndarray:
    """Return the MAP coefficients; those beyond ``normal_scales`` have the Laplace prior.

    Each iteration estimates the noise variance and solves a ridge regression that penalises each
    changepoint delta inversely to its previous magnitude, which converges to the Laplace solution.
    """
    gram = design.T @ design
    moments = design.T @ target
    abs_deltas = np.full(len(gram) - len(normal_scales), CHANGEPOINT_PRIOR)
    residuals = target - target.mean()
    for _ in range(MAX_ITERATIONS):
        variance = max(residuals @ residuals / len(target), MIN_VARIANCE)
        prior_variances = np.concatenate(
            [normal_scales**2, CHANGEPOINT_PRIOR * abs_deltas]
        )
        coefs = np.linalg.solve(gram + np.diag(variance / prior_variances), moments)
        abs_deltas = np.abs(coefs[len(normal_scales) :]) + MIN_VARIANCE
        prev_residuals = residuals
        residuals = target - design @ coefs
        if np.abs(residuals - prev_residuals).max() <= FIT_TOLERANCE * math.sqrt(
            variance
        ):
            break
    return coefs


def _rmse(design: np.ndarray, target: np.ndarray, coefs: np.ndarray) -> float:
    return math.sqrt(np.mean((design @ coefs - target) ** 2))
