"""Rankings and running totals that avoid shuffling a whole table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.columns import ColumnOrName
from stockwright.sources.scratch import materialize

SAMPLE_ROWS = 2000
SAMPLE_SEED = 42

# Samples up to this size use a top-k, which takes one pass and ends in a single partition.
MAX_SINGLE_PARTITION_ROWS = 10_000


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1 in ``rank_col``. Each task emits at most ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], amount: Column, total_col: str
) -> DataFrame:
    """Add the global cumulative sum of the integer ``amount``, including the current row.

    Range partitions are summed in parallel, then offset by the totals of the preceding partitions.
    The partitions are materialized because their boundaries are determined by sampling.
    """
    partitioned = df.repartitionByRange(*order_by)
    ranges = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    sum_by_range = dict(ranges.groupBy("_range").agg(F.sum(amount)).collect())
    sums = (
        sum_by_range.get(index) or 0 for index in range(max(sum_by_range, default=0))
    )
    offsets = F.array(
        *(F.lit(offset).cast("bigint") for offset in accumulate(sums, initial=0))
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.get(offsets, "_range") + F.sum(amount).over(window)
    return ranges.withColumn(total_col, running_total).drop("_range")


def with_global_rank(
    df: DataFrame, order_by: Sequence[ColumnOrName], rank_col: str, first: int = 1
) -> DataFrame:
    """Add a global row number starting at ``first``, with no gaps or duplicates."""
    ranked = with_running_total(df, order_by, F.lit(1), rank_col)
    return ranked.withColumn(rank_col, (F.col(rank_col) + first - 1).cast("int"))


def sample_fixed_size(
    df: DataFrame, keys: Sequence[str], size: int | None, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows uniformly without replacement, or all rows if ``size`` is None.

    Sampling uses a seeded hash of the keys, so it is independent of row order and partitioning.
    """
    if size is None:
        return df
    if size > MAX_SINGLE_PARTITION_ROWS:
        return sample_by_threshold(df, keys, size, seed)
    return df.orderBy(_sampling_hash(keys, seed), *keys).limit(size)


def sample_by_threshold(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Return the same sample as :func:`sample_fixed_size`, leaving rows in their partitions.

    Finds the ``size``-th smallest hash and filters on it, at the cost of three passes.
    """
    if size <= 0:
        return df.limit(0)
    key_hash = _sampling_hash(keys, seed)
    cutoff = nth_smallest(df.select(key_hash.alias("value")), size)
    if cutoff is None:
        return df
    threshold, ties_needed, tie_count = cutoff
    if ties_needed == tie_count:
        return df.filter(key_hash <= threshold)
    tie_rank = F.row_number().over(Window.partitionBy(key_hash).orderBy(*keys))
    ties = df.filter(key_hash == threshold).withColumn("_place", tie_rank)
    return df.filter(key_hash < threshold).union(
        ties.filter(F.col("_place") <= ties_needed).drop("_place")
    )


def nth_smallest(df: DataFrame, n: int) -> tuple[int, int, int] | None:
    """Return the ``n``-th smallest 64-bit ``value``, its rank among ties, and the tie count.

    Uses radix selection: values are bucketed 16 bits at a time, and only the bucket containing the
    ``n``-th value is scanned again. Returns None if there are fewer than ``n`` values.
    """
    for shift in (48, 32, 16, 0):
        prefix = F.shiftright("value", shift)
        histogram = (
            df.groupBy(prefix.alias("prefix")).count().toArrow().sort_by("prefix")
        )
        counts = histogram["count"].to_numpy()
        bucket = int(counts.cumsum().searchsorted(n))
        if bucket == len(counts):
            return None
        target_prefix = histogram["prefix"][bucket].as_py()
        n = n - int(counts[:bucket].sum())
        df = df.filter(prefix == target_prefix)
        if shift == 48:
            df = materialize(df)
    return target_prefix, n, int(counts[bucket])


def _sampling_hash(keys: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *keys)
