"""General-purpose helpers for building column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def nan_to_null(column: ColumnOrName) -> Column:
    """Convert NaN to null so that aggregates skip it like any other missing value."""
    return F.nanvl(column, F.lit(None).cast("double"))


def is_missing(column: ColumnOrName) -> Column:
    return as_column(column).isNull() | F.isnan(column)


def zero_if_missing(column: ColumnOrName) -> Column:
    return F.coalesce(nan_to_null(column), F.lit(0.0))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum the column, returning 0 for a group with no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def floor_at_zero(column: ColumnOrName) -> Column:
    """Clip negative values to 0. Missing values become null, never 0."""
    value = as_column(column)
    return F.when(value < 0, 0.0).otherwise(nan_to_null(value))


def round_to_tenth(column: ColumnOrName) -> Column:
    """Round to one decimal place: multiply by 10, round half to even, then divide by 10."""
    return F.rint(as_column(column) * 10) / 10


def round_float_noise(value: Column) -> Column:
    """Round to ten decimal places to remove floating-point noise.

    The last digits of a standard deviation depend on row order. Removing them makes later rounding
    deterministic for values on a tie.
    """
    return F.rint(value * 1e10) / 1e10


def double_array(names: Sequence[str]) -> Column:
    return F.array(*(F.col(name).cast("double") for name in names))


def is_sampled(key: ColumnOrName, salt: str, fraction: float) -> Column:
    """Return whether the key is in a deterministic hash sample, independent of partitioning."""
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(1 << 40)) < int(
        min(fraction, 1) * (1 << 40)
    )


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a plain expression into every filter, which doubles the work. Spark
    does not inline the output of a generator.
    """
    return F.explode(F.array(column))


def explode_alternatives(
    label_col: str, alternatives: dict[object, dict[str, Column]]
) -> Column:
    """Explode each row into one row per alternative, with its key in ``label_col``."""
    structs = [
        F.struct(
            F.lit(key).alias(label_col),
            *(expr.alias(name) for name, expr in fields.items())
        )
        for key, fields in alternatives.items()
    ]
    return F.inline(F.array(*structs))
