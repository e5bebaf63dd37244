"""Tests for exact-size sampling without moving the sample to a single partition."""

import random

import pytest
from pyspark.sql import functions as F

from stockwright.operators.ranking import (
    nth_smallest,
    sample_by_threshold,
    sample_fixed_size,
)
from stockwright.plans.features import sample_feature_rows, sample_feature_share
from tests.support import assert_same_rows, collect_rows, run_sql_statement


def test_nth_smallest_matches_sorted_list(spark):
    rng = random.Random(0)
    values = [-(2**63), 2**63 - 1, *(rng.randrange(-(2**63), 2**63) for _ in range(50))]
    values = sorted(values + [rng.randrange(-9, 9) for _ in range(200)])
    df = spark.createDataFrame([(value,) for value in values], "value bigint").coalesce(
        2
    )
    for n in [1, 100, 150, len(values)]:
        value = values[n - 1]
        assert nth_smallest(df, n) == (
            value,
            n - values.index(value),
            values.count(value),
        )
    assert nth_smallest(df, len(values) + 1) is None


@pytest.mark.parametrize("size", [0, 1, 70, 101, 700, 701])
def test_threshold_sample_matches_top_k_with_duplicates(spark, size):
    df = spark.range(700).select((F.col("id") % 100).alias("key"))
    actual = sorted(sample_by_threshold(df, ["key"], size, 7).collect())
    assert len(actual) == min(size, 700)
    assert actual == sorted(
        sample_fixed_size(df.repartition(3), ["key"], size, 7).collect()
    )


def test_large_sample_avoids_shuffle(spark, capsys):
    df = spark.range(0, 200_000, 1, 8)
    sample_df = sample_fixed_size(df, ["id"], 50_001, 7)
    sample_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "TakeOrdered" not in plan
    partition_sizes = [
        count
        for _, count in sample_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 50_001 and max(partition_sizes) < 7000
    assert sample_df.exceptAll(
        df.orderBy(F.xxhash64(F.lit(7), "id")).limit(50_001)
    ).isEmpty()


def test_fractional_sample_matches_fixed_size_sample(spark, awkward_data):
    size = len(run_sql_statement(awkward_data, "scoring_table")) // 4
    sampled_rows = collect_rows(sample_feature_share(spark, awkward_data))
    assert len(sampled_rows) == size
    assert_same_rows(
        sampled_rows, sample_feature_rows(spark, awkward_data, sample_rows=size)
    )
