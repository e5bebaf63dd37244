"""DataFrame utilities shared by the corpus operators."""

import posixpath
import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.operators.lookup import salted_lookup_join
from stockwright.sources.scratch import materialize

ROWS_PER_SLICE = 1000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPARK_CONF_LOCK = threading.Lock()


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{table}.parquet"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared scratch directory and clean up its shuffle files.

    Otherwise, shuffle files from every step would accumulate on disk until garbage collection.
    """
    conf = df.sparkSession.conf
    # A DataFrame reads this setting on creation, so override it only while creating one.
    with _SPARK_CONF_LOCK:
        original_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            df_with_cleanup = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP, original_value)
    return materialize(df_with_cleanup)


def fingerprint(*columns: Column) -> Column:
    """Return a non-null 128-bit hash to shuffle in place of the column values."""
    hash_inputs = [part for column in columns for part in (column.isNull(), column)]
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *hash_inputs)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*hex_hashes))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], key_counts: DataFrame
) -> DataFrame:
    """Left join ``lookup_df``, salting skewed keys with each row's source partition id.

    This salt spreads out even identical rows and is stable across task retries.
    """
    return salted_lookup_join(
        df, lookup_df, join_keys, F.spark_partition_id(), ROWS_PER_SLICE, key_counts
    )


def join_lookup(
    df: DataFrame,
    join_keys: dict[str, Column],
    lookup_df: DataFrame,
    key_counts: DataFrame,
) -> DataFrame:
    """Add or replace the non-key columns of ``lookup_df`` in ``df``, whatever its column names.

    ``join_keys`` maps each key column of ``lookup_df`` to an expression over ``df``.
    """
    lookup_cols = [name for name in lookup_df.columns if name not in join_keys]
    alias_to_name = {f"column_{index}": name for index, name in enumerate(df.columns)}
    keyed_df = df.select("*", *join_keys.values()).toDF(*alias_to_name, *join_keys)
    input_cols = (
        F.col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name.lower() not in lookup_cols
    )
    return salted_join(keyed_df, lookup_df, list(join_keys), key_counts).select(
        *input_cols, *lookup_cols
    )


def running_sum(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col`` within each non-null ``group_col``.

    A group may span many range partitions, which are summed in parallel. Only a partition's first
    group can continue from an earlier partition, so at most one row per partition is broadcast.
    """
    partitioned = df.repartitionByRange(group_col, *order_by)
    ranges = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranges.groupBy("_range", group_col)
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            "_range", group_col, F.sum("_sum").over(preceding_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    local_window = Window.partitionBy("_range", group_col).orderBy(*order_by)
    local_sum = F.sum(value_col).over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranges.join(F.broadcast(offsets), ["_range", group_col], "left")
        .withColumn(output_col, local_sum + F.zeroifnull("_carried"))
        .drop("_range", "_carried")
    )
