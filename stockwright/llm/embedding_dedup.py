"""Deduplicate embeddings with random-hyperplane LSH, exact cosines and connected components.

Only a 32-byte sketch of each vector is shuffled to its bucket in every hash table. The full vector
is shuffled only to buckets that contain a similar sketch. Vectors in oversized buckets are first
compared with their cluster centroid; the close ones form a core with no internal pairwise checks.
"""

import math
import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.columns import is_sampled
from stockwright.llm.components import (
    LINK_SUMMARY_SCHEMA,
    group_duplicates,
    summarize_links,
)
from stockwright.llm.crowds import (
    NO_CORE,
    share_no_core,
    select_pivots,
    summarize_core_links,
    with_cores,
)
from stockwright.llm.frames import checkpoint, fingerprint, salted_join, join_lookup

SKETCH_BITS = 256

# Approximate number of vectors collected to the driver to size the tables from pairwise angles.
PLANNING_SAMPLE_SIZE = 1024
MAX_TABLE_BITS = 48

# Safety margin on the core membership threshold, far larger than a cosine's rounding error.
_COSINE_MARGIN = 1e-9
_BUCKET_KEYS = ["table", "bucket", "dimension"]
_CELL_KEYS = [*_BUCKET_KEYS, "low_block", "high_block"]


@dataclass(frozen=True)
class SignHashing:
    """LSH parameters: table count, bits per table and maximum Hamming distance between sketches."""

    tables: int
    bits: int
    max_sketch_distance: int
    seed: int

    @classmethod
    def plan(
        cls, n_buckets: float, threshold: float, miss_rate: float, seed: int
    ) -> "SignHashing":
        """Plan tables with at least ``n_buckets`` that meet ``miss_rate`` at the threshold."""
        mismatch_prob = math.acos(threshold) / math.pi
        bits = math.ceil(math.log2(max(n_buckets, 2)))
        miss_prob = 1 - (1 - mismatch_prob) ** bits
        tables = (
            math.ceil(math.log(0.99 * miss_rate) / math.log(miss_prob))
            if miss_prob
            else 1
        )
        distance_probs = [
            math.comb(SKETCH_BITS, k)
            * mismatch_prob**k
            * (1 - mismatch_prob) ** (SKETCH_BITS - k)
            for k in range(SKETCH_BITS, 0, -1)
        ]
        return cls(
            tables,
            bits,
            int((np.cumsum(distance_probs) > 0.01 * miss_rate).sum()),
            seed,
        )

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in every table, followed by its sketch as 64-bit words."""
        shape = vectors.shape[1], SKETCH_BITS + self.tables * self.bits
        signs = vectors @ np.random.default_rng(self.seed).standard_normal(shape) > 0
        keys = signs[:, SKETCH_BITS:].reshape(len(vectors), self.tables, self.bits)
        sketches = np.packbits(signs[:, :SKETCH_BITS], axis=1).view(np.int64)
        return np.hstack([keys @ (1 << np.arange(self.bits)), sketches])


def dedup_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link rows (vec_id, embedding) whose float64 cosine similarity is at least ``threshold``.

    Adds ``n_links`` (number of other rows linked directly), ``component_id`` (the smallest id in
    the connected component, null if there is none) and ``kept`` (whether the row has that id).
    Pairs below the threshold are never linked. A pair at the threshold is missed with probability
    ``miss_rate`` regardless of table size; more similar pairs are missed less often.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Duplicate rows link like any other identical vectors.
    Buckets are split into blocks of about ``block_size`` vectors, and block pairs are distributed
    across tasks. In clusters larger than that, vectors within half the threshold angle of the
    centroid are processed in linear time.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
    key = fingerprint(F.col("embedding"), F.size("embedding"))
    distinct = checkpoint(_deduplicate_vectors(embeddings, key))
    vectors = distinct.filter("linkable").select("node", "copies", "embedding")
    bits = _choose_table_bits(vectors, threshold, block_size / 4)
    hashing = SignHashing.plan(2**bits, threshold, miss_rate, seed)
    hashed = checkpoint(_with_lsh_signatures(vectors, hashing))
    bucket_sizes = _explode_buckets(hashed).groupBy(*_BUCKET_KEYS).count()
    large_buckets = checkpoint(bucket_sizes.filter(F.col("count") > block_size))
    core_members = checkpoint(_find_core_members(hashed, large_buckets, threshold))

    def filter_candidates(cell: pa.Table) -> pa.Table:
        is_close = _comparison_mask(cell) & (
            _sketch_distances(cell) <= hashing.max_sketch_distance
        )
        return cell.drop_columns("sketch").filter(
            is_close.any(axis=0) | is_close.any(axis=1)
        )

    def verify_links(cell: pa.Table) -> pa.Table:
        return _verify_cell_links(cell, threshold)

    members = _cell_members(with_cores(hashed, core_members), large_buckets, block_size)
    candidates = members.groupBy(*_CELL_KEYS).applyInArrow(
        filter_candidates, members.drop("sketch").schema
    )
    cells = candidates.join(hashed.drop("sketch", "dimension"), "node").groupBy(
        *_CELL_KEYS
    )
    links = cells.applyInArrow(verify_links, LINK_SUMMARY_SCHEMA).unionByName(
        summarize_core_links(core_members)
    )
    groups = group_duplicates(distinct.drop("embedding"), links)
    lookup_df = groups.select("key", "n_links", "component_id")
    key_counts = distinct.select("key", F.col("copies").alias("count"))
    result_df = join_lookup(embeddings, {"key": key}, lookup_df, key_counts)
    vec_id = F.col("vec_id").cast("bigint")
    component_id = F.when(F.col("n_links") > 0, F.col("component_id")).otherwise(vec_id)
    result_df = result_df.withColumn("component_id", component_id)
    return result_df.withColumn("kept", vec_id.eqNullSafe(F.col("component_id")))


def _choose_table_bits(vectors: DataFrame, threshold: float, bucket_size: float) -> int:
    """Choose the number of hash bits per table for buckets of about ``bucket_size`` vectors.

    Bits may be added until a bucket is expected to hold at most twice that many unlinked vectors.
    Embeddings often lie in a narrow cone, where a hyperplane separates far fewer than half of all
    pairs, so that probability is estimated from a sample. It affects cost, never the miss rate.
    """
    count = vectors.count()
    sample = vectors.filter(
        is_sampled("embedding", "planning", PLANNING_SAMPLE_SIZE / max(count, 1))
    )
    embeddings = sample.select("embedding").toArrow()["embedding"]
    if len(embeddings) < 2:
        return 1
    dimensions = pc.list_value_length(embeddings).to_numpy()
    cosines = []
    for dimension in np.unique(dimensions):
        similarities = _pairwise_cosine_similarity(
            embeddings.filter(dimensions == dimension)
        )
        cosines.append(similarities[np.triu(similarities < threshold, 1)])
    collision_probs = 1 - np.arccos(np.concatenate(cosines).clip(-1, 1)) / math.pi
    pair_weight = count / math.comb(len(embeddings), 2)
    threshold_prob = 1 - math.acos(threshold) / math.pi

    def estimate_collisions(bits: int) -> float:
        return pair_weight * (collision_probs**bits).sum()

    def estimate_cost(bits: int) -> float:
        return (bucket_size + estimate_collisions(bits)) / threshold_prob**bits

    widths = range(
        math.ceil(math.log2(max(count / bucket_size, 2))), MAX_TABLE_BITS + 1
    )
    sufficient_widths = (
        bits for bits in widths if estimate_collisions(bits) <= 2 * bucket_size
    )
    best_width = min(
        next(sufficient_widths, MAX_TABLE_BITS), min(widths, key=estimate_cost)
    )
    # More bits mean more tables to shuffle, and cannot separate pairs just below the threshold.
    return (
        best_width
        if estimate_cost(best_width) <= estimate_cost(widths[0]) / 2
        else widths[0]
    )


def _deduplicate_vectors(embeddings: DataFrame, key: Column) -> DataFrame:
    grouped = embeddings.select(key.alias("key"), "vec_id", "embedding").groupBy("key")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    return grouped.agg(
        F.min("vec_id").cast("bigint").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    ).withColumns(
        {"linkable": is_valid.eqNullSafe(True), "node": F.monotonically_increasing_id()}
    )


def _with_lsh_signatures(vectors: DataFrame, hashing: SignHashing) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(embeddings).to_numpy()
        signatures = np.empty(
            (len(embeddings), hashing.tables + SKETCH_BITS // 64), np.int64
        )
        for dimension in np.unique(dimensions):
            mask = dimensions == dimension
            signatures[mask] = hashing.signatures(
                _rescale_vectors(embeddings.filter(mask))
            )
        return pa.array(list(signatures), pa.list_(pa.int64()))

    return vectors.withColumn("signature", compute_signatures("embedding")).select(
        *vectors.columns,
        F.size("embedding").alias("dimension"),
        F.slice("signature", 1, hashing.tables).alias("buckets"),
        F.slice("signature", hashing.tables + 1, SKETCH_BITS // 64).alias("sketch"),
    )


def _explode_buckets(hashed: DataFrame) -> DataFrame:
    """Return one row per vector and hash table, with the vector's bucket in that table."""
    return hashed.select("*", F.posexplode("buckets").alias("table", "bucket"))


def _find_core_members(
    hashed: DataFrame, large_buckets: DataFrame, threshold: float
) -> DataFrame:
    """Find vectors in large buckets within half the threshold angle of their cluster centroid."""

    @F.arrow_udf("array<double>")
    def normalize(embeddings: pa.Array) -> pa.Array:
        return pa.array(_normalize_vectors(embeddings), pa.list_(pa.float64()))

    entries = salted_join(
        _explode_buckets(hashed).select("node", *_BUCKET_KEYS),
        large_buckets,
        _BUCKET_KEYS,
        large_buckets,
    )
    large_bucket_entries = entries.filter(F.col("count").isNotNull())
    # Vectors closer to a cluster's centroid fall into more large buckets, and into larger ones.
    scored = large_bucket_entries.withColumn(
        "merit", F.sum("count").over(Window.partitionBy("node"))
    )
    assigned = hashed.join(select_pivots(scored, _BUCKET_KEYS, large_buckets), "node")
    candidates = checkpoint(
        assigned.select("node", "copies", "core", normalize("embedding").alias("unit"))
    )
    centroids = (
        candidates.select("core", F.posexplode("unit").alias("axis", "value"))
        .groupBy("core", "axis")
        .agg(F.avg("value").alias("value"), F.count("*").alias("count"))
        .groupBy("core")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            ),
            F.sqrt(F.sum(F.col("value") ** 2)).alias("length"),
            F.max("count").alias("count"),
        )
    )
    dot_product = F.aggregate(
        F.zip_with("unit", "centre", operator.mul), F.lit(0.0), operator.add
    )
    min_cosine = math.cos(math.acos(threshold) / 2) + _COSINE_MARGIN
    joined = salted_join(candidates, centroids, ["core"], centroids)
    core_members = joined.filter(
        F.try_divide(dot_product, F.col("length")) >= min_cosine
    )
    return core_members.select("node", "copies", "core")


def _compute_block_counts(
    entries: DataFrame, large_buckets: DataFrame, block_size: int
) -> DataFrame:
    """Return each large bucket's ``main_core`` and the block counts inside and outside it."""
    core_sizes = (
        entries.filter(F.col("core") != NO_CORE).groupBy(*_BUCKET_KEYS, "core").count()
    )
    main_cores = core_sizes.groupBy(*_BUCKET_KEYS).agg(
        F.max(F.struct("count", "core")).alias("main")
    )
    main_core_size = F.zeroifnull("main.count")
    return large_buckets.join(main_cores, _BUCKET_KEYS, "left").select(
        *_BUCKET_KEYS,
        F.col("main.core").alias("main_core"),
        F.ceil(main_core_size / block_size).alias("inner_blocks"),
        F.ceil((F.col("count") - main_core_size) / block_size).alias("outer_blocks"),
    )


def _cell_members(
    hashed: DataFrame, large_buckets: DataFrame, block_size: int
) -> DataFrame:
    """Replicate each sketch to every cell (block pair in a bucket) that includes its block.

    The blocks of a bucket's main core are numbered last and are not paired with each other.
    """
    entries = _explode_buckets(hashed).select("node", "core", "sketch", *_BUCKET_KEYS)
    joined = salted_join(
        entries,
        _compute_block_counts(entries, large_buckets, block_size),
        _BUCKET_KEYS,
        large_buckets,
    )
    n_inner = F.zeroifnull("inner_blocks")
    n_outer = F.coalesce("outer_blocks", F.lit(1))
    in_main_core = F.col("core") == F.col("main_core")
    node_hash = F.xxhash64("node")
    block = F.when(in_main_core, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_pairs = F.when(in_main_core, n_outer).otherwise(n_outer + n_inner)
    paired = joined.filter(n_pairs > 0).select(
        "*",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), n_pairs - 1)).alias("other_block"),
    )
    return paired.select(
        *_BUCKET_KEYS,
        F.least("block", "other_block").alias("low_block"),
        F.greatest("block", "other_block").alias("high_block"),
        *["block", "node", "core", "sketch"],
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _rescale_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector losslessly by a power of two to keep its squares in float range."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _pairwise_cosine_similarity(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _rescale_vectors(embeddings)
    dot_products = vectors @ vectors.T
    return dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )


def _normalize_vectors(embeddings: pa.Array) -> list[np.ndarray]:
    """L2-normalize vectors of any dimensions, scaling first to avoid overflow and underflow."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    row_indices = embeddings.value_parent_indices().to_numpy()
    offsets = np.flatnonzero(np.diff(row_indices, prepend=-1))
    values /= np.maximum.reduceat(np.abs(values), offsets)[row_indices]
    values /= np.sqrt(np.add.reduceat(values**2, offsets))[row_indices]
    return np.split(values, offsets[1:])


def _comparison_mask(cell: pa.Table) -> np.ndarray:
    """Return a mask of the row pairs to compare in this cell, counting each pair once."""
    is_same_block = cell["low_block"][0] == cell["high_block"][0]
    order_keys = cell["node" if is_same_block else "block"].to_numpy()
    cores = cell["core"].to_numpy()
    return np.less.outer(order_keys, order_keys) & share_no_core(cores[:, None], cores)


def _sketch_distances(cell: pa.Table) -> np.ndarray:
    distances = np.zeros((len(cell), len(cell)), np.uint16)
    for words in _to_matrix(cell["sketch"]).view(np.uint64).T:
        distances += np.bitwise_count(np.bitwise_xor.outer(words, words))
    return distances


def _verify_cell_links(cell: pa.Table, threshold: float) -> pa.Table:
    """Summarize the cell's links, counting each pair only in the first table where it collides."""
    left_idx, right_idx = np.nonzero(
        _comparison_mask(cell)
        & (_pairwise_cosine_similarity(cell["embedding"]) >= threshold)
    )
    for prior_buckets in _to_matrix(cell["buckets"]).T[: cell["table"][0].as_py()]:
        no_collision = prior_buckets[left_idx] != prior_buckets[right_idx]
        left_idx = left_idx[no_collision]
        right_idx = right_idx[no_collision]
    return summarize_links(cell, left_idx, right_idx)
