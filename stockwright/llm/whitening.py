"""PCA whitening: centre embeddings, project them onto principal axes and scale to unit variance.

The covariance matrix is never materialized. Each product with it takes one pass, in which every
task centres its vectors X and sums X^T X Q for a tall-skinny block Q. Only matrices the size of Q
are shuffled or collected, regardless of the number of vectors.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.frames import checkpoint
from stockwright.llm.subspace_iteration import compute_leading_eigenpairs

logger = logging.getLogger(__name__)

# Components below this fraction of the largest variance are treated as rounding noise.
MIN_VARIANCE_SHARE = 1e-12

# Sums of squares do not overflow for entries below this magnitude.
MAX_ENTRY = 1e75

_SLAB_BYTES = 1 << 21

# Entries per task. Use one task per core, as long as the task size stays within these bounds.
MIN_TASK_ENTRIES = 1 << 22
MAX_TASK_ENTRIES = 1 << 26

# Partial sums from up to this many tasks are collected directly. More are aggregated in a shuffle.
MAX_COLLECTED_SUMS = 16


@dataclass(frozen=True)
class WhiteningModel:
    """PCA fit on ``count`` vectors. ``axes`` are columns, by descending population ``variances``.

    ``identity_error`` is the maximum absolute difference between the whitened covariance and the
    identity matrix, measured in a final pass.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_valid_embedding(dimension: int | None = None) -> Column:
    """Check that ``embedding`` is non-empty, finite, null-free and of ``dimension``, if given."""
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < MAX_ENTRY
    )
    size = F.size("embedding")
    return (
        is_finite & (size > 0) & (dimension is None or size == dimension)
    ).eqNullSafe(True)


def fit_whitening(
    df: DataFrame, n_components: int = 32, seed: int = 0
) -> WhiteningModel:
    """Fit up to ``n_components`` principal axes to the ``embedding`` column, without sampling.

    Vectors are skipped if they are null or empty, have a null or non-finite entry or one beyond
    ``MAX_ENTRY``, or differ from the most common length (the longer on a tie). Duplicate rows are
    kept. Zero-variance axes are dropped, so fewer than two vectors yield none. Each axis's largest
    entry is positive. For tied variances, ``seed`` determines the orthonormal basis.

    ``df`` is scanned once. All passes read a compact checkpoint in the shared folder.
    """
    if n_components < 1:
        raise ValueError("n_components must be positive")
    slabs_df = checkpoint(_pack_slabs(df.filter(is_valid_embedding())))
    length_counts_df = slabs_df.groupBy("length").agg(F.sum("count").alias("count"))
    dimension, count = length_counts_df.orderBy(
        F.desc("count"), F.desc("length")
    ).first() or (0, 0)
    if count == 0:
        return WhiteningModel(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0, 0.0)
    n_tasks = _task_count(
        count * dimension, slabs_df.sparkSession.sparkContext.defaultParallelism
    )
    train_df = slabs_df.filter(F.col("length") == dimension)

    def average(partial_sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return _sum_over_slabs(train_df, n_tasks, partial_sum_fn) / count

    # The second pass corrects the rounding error of the first, so a constant feature centres to 0.
    approx_mean = average(lambda vectors: vectors.sum(axis=0))
    shift, mean_squares = average(
        lambda vectors: _moments(vectors - approx_mean)
    ).reshape(2, -1)
    mean = approx_mean + shift
    total_variance = float((mean_squares - shift**2).sum())

    def apply_covariance(block: np.ndarray) -> np.ndarray:
        return average(
            lambda vectors: _scatter_matrix_product(vectors - mean, block)
        ).reshape(block.shape)

    variances, axes = compute_leading_eigenpairs(
        apply_covariance, dimension, n_components, seed=seed
    )
    has_variance = variances > max(MIN_VARIANCE_SHARE * variances[0], 0)
    variances = variances[has_variance]
    axes = axes[:, has_variance]
    axes = axes * np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=0)[None], axis=0)
    )
    projection = axes / np.sqrt(variances)
    identity = np.eye(len(variances))
    covariance = average(
        lambda vectors: _scatter_matrix_product((vectors - mean) @ projection, identity)
    )
    error = float(np.abs(covariance - identity.ravel()).max(initial=0))
    logger.info(
        "%d axes whiten %d vectors to within %.1e", len(variances), count, error
    )
    return WhiteningModel(count, mean, axes, variances, total_variance, error)


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add a ``whitened`` column with one entry per component, or null for invalid embeddings."""
    mean = model.mean
    projection = model.axes / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        matrix = vectors.flatten().to_numpy().reshape(is_valid.sum(), len(mean))
        offsets = projection.shape[1] * np.cumsum([0, *is_valid], dtype=np.int32)
        values = ((matrix - mean) @ projection).ravel()
        return pa.ListArray.from_arrays(offsets, values, mask=vectors.is_null())

    valid_vector = F.when(
        is_valid_embedding(len(mean)), F.col("embedding").cast("array<double>")
    )
    return df.withColumn("whitened", project(valid_vector))


def _moments(centred: np.ndarray) -> np.ndarray:
    return np.stack([centred.sum(axis=0), np.square(centred).sum(axis=0)])


def _scatter_matrix_product(centred: np.ndarray, block: np.ndarray) -> np.ndarray:
    return centred.T @ (centred @ block)


def _pack_slabs(valid_df: DataFrame) -> DataFrame:
    """Pack equal-length vectors into binary matrices (slabs) that later passes need not parse."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in (
            chunk for batch in batches for chunk in _iter_matrices(batch["embedding"])
        ):
            (count, length), slab = (
                matrix.shape,
                _downcast_if_lossless(matrix).tobytes(),
            )
            yield pa.record_batch(
                {"length": [length], "count": [count], "slab": [slab]}
            )

    vectors_df = valid_df.select(
        F.col("embedding").cast("array<double>").alias("embedding")
    )
    return vectors_df.mapInArrow(pack, "length bigint, count bigint, slab binary")


def _iter_matrices(vectors: pa.Array) -> Iterator[np.ndarray]:
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths).tolist():
        matrix = (
            vectors.filter(lengths == length).flatten().to_numpy().reshape(-1, length)
        )
        n_slabs = min(math.ceil(matrix.nbytes / _SLAB_BYTES), len(matrix))
        yield from np.array_split(matrix, n_slabs)


def _downcast_if_lossless(matrix: np.ndarray) -> np.ndarray:
    """Downcast the matrix to float32 if lossless, which halves the bytes read per pass."""
    with np.errstate(over="ignore"):
        downcast = matrix.astype(np.float32)
    return downcast if np.array_equal(downcast, matrix) else matrix


def _unpack_slabs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    shapes = zip(batch["count"].to_pylist(), batch["length"].to_pylist())
    for shape, slab in zip(shapes, batch["slab"]):
        buffer = slab.as_buffer()
        entries = np.frombuffer(buffer, f"f{buffer.size // math.prod(shape)}")
        yield entries.astype(np.float64, copy=False).reshape(shape)


def _task_count(n_entries: int, cores: int) -> int:
    return max(
        math.ceil(n_entries / MAX_TASK_ENTRIES),
        min(cores, n_entries // MIN_TASK_ENTRIES),
    )


def _sum_over_slabs(
    slabs_df: DataFrame, n_tasks: int, map_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of ``map_fn`` over all slabs, pre-aggregating per partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (
            map_fn(matrix).ravel()
            for batch in batches
            for matrix in _unpack_slabs(batch)
        )
        if (first := next(terms, None)) is not None:
            yield pa.record_batch(
                {"cell": np.arange(len(first)), "value": sum(terms, first)}
            )

    sums_df = slabs_df.coalesce(n_tasks).mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    if n_tasks > MAX_COLLECTED_SUMS:
        sums_df = sums_df.groupBy("cell").agg(F.sum("value").alias("value"))
    cells, values = (column.to_numpy() for column in sums_df.toArrow().columns)
    return np.bincount(cells, values)
