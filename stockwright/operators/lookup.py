"""A salted left join for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import ColumnOrName

ROWS_PER_SALT_BUCKET = 10_000
MAX_SALT_BUCKETS = 100_000

# Caps the broadcast list of hot keys. Any key beyond this limit has less than one ten-thousandth
# of the rows and is joined without salting.
MAX_SALTED_KEYS = 10_000


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id: ColumnOrName,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have at most one row per join key.

    Rows with a hot key, including null, are hashed into salt buckets by ``row_id``, and only that
    key's lookup row is replicated to each bucket. Pass ``key_counts`` to skip counting the rows: it
    holds some or all of the join key columns, with one row per distinct value and its ``count``.
    """
    if key_counts is None:
        key_hash = F.xxhash64(*join_keys)
        counts_df = df.groupBy(key_hash.alias("_key_hash")).count()
    else:
        key_hash = F.xxhash64(*(key for key in join_keys if key in key_counts.columns))
        counts_df = key_counts.select(key_hash.alias("_key_hash"), "count")
    hot_keys_df = counts_df.filter(F.col("count") > rows_per_slice).orderBy(
        F.desc("count"), "_key_hash"
    )
    bucket_count = F.least(
        F.ceil(F.col("count") / rows_per_slice), F.lit(MAX_SALT_BUCKETS)
    )
    bucket_counts_df = hot_keys_df.limit(MAX_SALTED_KEYS).select(
        "_key_hash", bucket_count.alias("_slices")
    )

    def with_bucket_count(input_df: DataFrame) -> DataFrame:
        hashed_df = input_df.withColumn("_key_hash", key_hash)
        return hashed_df.join(
            F.broadcast(bucket_counts_df), "_key_hash", "left"
        ).fillna({"_slices": 1})

    row_salt = F.pmod(F.xxhash64(row_id), F.col("_slices"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    salted_df = with_bucket_count(df).select(*df.columns, row_salt.alias("_slice"))
    replicated_df = with_bucket_count(lookup_df).select(
        *lookup_df.columns, all_salts.alias("_slice")
    )
    return salted_df.join(replicated_df, [*join_keys, "_slice"], "left").drop("_slice")
