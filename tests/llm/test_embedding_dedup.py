import math

import numpy as np
import pytest

from stockwright.llm import embedding_dedup
from stockwright.llm.embedding_dedup import SignHashing, dedup_embeddings
from stockwright.llm.queries import embedding_duplicates
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_df,
    brute_force_components,
    spy_on,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, run_sql_statement

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=-1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=-1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_link_counts_and_components_match_brute_force(spark, many_partitions):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((60, 24))
    vectors = [
        *base,
        *rotate_to_cosine(base[:20], 0.9501, rng),
        *rotate_to_cosine(base[20:40], 0.9499, rng),
    ]
    # Add a dense cluster spanning several blocks of one bucket, exact duplicates, and a chain.
    vectors += [
        *rotate_to_cosine(np.tile(base[40], (90, 1)), 0.975, rng),
        *[base[41] * 3] * 15,
        base[42],
    ]
    for _ in range(8):
        vectors.append(rotate_to_cosine(vectors[-1], 0.96, rng))
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    components = brute_force_components(
        ids, lambda a, b: unit_vectors[a] @ unit_vectors[b] >= 0.95
    )
    expected = [
        (vec_id, *component, vec_id == component[1])
        for vec_id, component in zip(ids, components)
    ]
    embeddings = make_df(spark, list(zip(ids, vectors)), VECTOR_SCHEMA)
    actual = collect_rows(dedup_embeddings(embeddings, block_size=32))
    assert to_sorted_tuples(
        actual, "vec_id", "n_links", "component_id", "kept"
    ) == to_sorted_tuples(expected)


def test_dense_clusters_get_exact_link_counts_without_pairing_blocks(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.standard_normal((2, 24)), 320, axis=0)
    # The last two vectors link to part of a cluster but are too far from its centre to join its core.
    unit_vectors = np.vstack(
        [
            rotate_to_cosine(centres, 0.995, rng),
            rotate_to_cosine(centres[:2], 0.955, rng),
        ]
    )
    is_linked = unit_vectors @ unit_vectors.T >= 0.95
    components = brute_force_components(
        range(len(unit_vectors)), lambda a, b: is_linked[a, b]
    )
    assert 1 < components[-1][0] < 320
    cell_members = spy_on(monkeypatch, embedding_dedup, "_cell_members")
    actual = collect_rows(
        dedup_embeddings(
            make_df(spark, list(enumerate(unit_vectors)), VECTOR_SCHEMA), block_size=16
        )
    )
    expected = [(vec_id, *component) for vec_id, component in enumerate(components)]
    assert to_sorted_tuples(
        actual, "vec_id", "n_links", "component_id"
    ) == to_sorted_tuples(expected)
    n_tables = SignHashing.plan(len(unit_vectors) / 4, 0.95, 1e-4, seed=0).tables
    assert cell_members[0].count() < n_tables * len(unit_vectors)


@pytest.mark.parametrize("block_size", [1024, 1])
def test_handles_invalid_and_edge_case_vectors(spark, block_size):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None, 2.0],
        [1.0, math.nan],
        [math.inf, 2.0],
    ]
    cases = [
        ((vec_id, vector), (0, vec_id, True))
        for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    cases += [
        ((1, [1.0, 2.0]), (4, 1, True)),
        ((1, [1.0, 2.0]), (4, 1, True)),
        ((None, [1.0, 2.0]), (4, 1, False)),
        ((2, [1e300, 2e300]), (4, 1, False)),
        ((3, [1e-300, 2e-300]), (4, 1, False)),
        ((4, [1.0, 2.0, 0.0]), (0, 4, True)),
        ((None, [-1.0, -2.0]), (0, None, True)),
    ]
    embeddings = with_conflicting_columns(
        make_df(spark, [row for row, _ in cases], VECTOR_SCHEMA), "kept", "n_links"
    )
    actual = collect_rows(dedup_embeddings(embeddings, block_size=block_size))
    expected = [(row[0], *result) for row, result in cases]
    assert to_sorted_tuples(
        actual, "vec_id", "n_links", "component_id", "kept"
    ) == to_sorted_tuples(expected)
    assert_conflicting_columns_preserved(actual)


def test_anisotropic_vectors_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    anisotropic = rotate_to_cosine(
        np.tile(rng.standard_normal(64), (6000, 1)), math.sqrt(0.7), rng
    )
    unit_vectors = np.vstack(
        [anisotropic, rotate_to_cosine(anisotropic[:50], 0.951, rng)]
    )
    cell_members = spy_on(monkeypatch, embedding_dedup, "_cell_members")
    actual = dedup_embeddings(
        make_df(spark, list(enumerate(unit_vectors)), VECTOR_SCHEMA), block_size=64
    )
    assert [
        row.vec_id for row in actual.filter("NOT kept").sort("vec_id").collect()
    ] == [*range(6000, 6050)]
    cell_sizes = (
        cell_members[0].groupBy("table", "bucket", "low_block", "high_block").count()
    )
    (n_comparisons,) = cell_sizes.selectExpr("sum(count * (count - 1) / 2)").first()
    assert n_comparisons < 0.4 * math.comb(len(unit_vectors), 2)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(dedup_embeddings(make_df(spark, [], VECTOR_SCHEMA))) == []


@pytest.mark.parametrize("n_buckets", [1, 1e3, 1e8])
def test_recall_at_threshold_holds_across_bucket_counts(n_buckets):
    rng = np.random.default_rng(1)
    hashing = SignHashing.plan(n_buckets, 0.95, 0.01, seed=0)
    vectors = rng.standard_normal((3000, 64))
    left_sigs = hashing.signatures(vectors)
    right_sigs = hashing.signatures(rotate_to_cosine(vectors, 0.95, rng))
    shares_bucket = (left_sigs == right_sigs)[:, : hashing.tables].any(axis=1)
    distances = np.bitwise_count(
        (left_sigs ^ right_sigs)[:, hashing.tables :].view(np.uint64)
    ).sum(axis=1)
    assert (shares_bucket & (distances <= hashing.max_sketch_distance)).mean() >= 0.98


def test_query_matches_reference_sql(spark, sample_data):
    expected = run_sql_statement(sample_data, "embedding_duplicates")
    assert_same_rows(embedding_duplicates(spark, sample_data), expected)
