import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm import jaccard_join as join_module
from stockwright.llm.jaccard_join import drop_near_duplicates, jaccard_join
from stockwright.llm.queries import near_duplicate_groups
from stockwright.llm.signature_tree import build_tree, join_trees, build_token_bitmaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    make_df,
    brute_force_components,
    make_random_text,
    spy_on,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, run_sql_statement


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def build_corpus():
    rng = random.Random(1)
    base = make_random_text(1, 80).split()
    chain = make_random_text(2, 400).split()
    passage = make_random_text(3, 60)
    texts = [make_random_text(100 + index, rng.randint(1, 90)) for index in range(30)]
    # Edited copies above and below the similarity threshold.
    for _ in range(60):
        texts.append(
            " ".join(word if rng.random() > 0.025 else word + "x" for word in base)
        )
    # A transitive chain with disjoint ends, a shared passage, and a template with a variable field.
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{passage} {make_random_text(200 + size, size)}" for size in range(1, 40, 2)
    ]
    texts += [
        f"{make_random_text(4, 50)} ticket{number} {make_random_text(5, 30)}"
        for number in range(12)
    ]
    texts += [
        f"{make_random_text(8, 16)} {make_random_text(300 + number, 3)}"
        for number in range(4)
    ]
    # Sharing 3 of 4 shingles puts a pair exactly at the threshold.
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "A  b\tC",
        "a b c",
        "É b c",
        "é b c",
        "la " * 500,
    ]
    texts += [
        make_random_text(6, 30_000),
        make_random_text(6, 29_000),
        *[make_random_text(7, 40)] * 25,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts)) + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    "percent, width, tile_shingles, crowd_size",
    [(75, 5, 1024, 512), (40, 2, 1 << 18, 512), (75, 5, 1024, 1)],
)
def test_link_counts_and_components_match_brute_force(
    spark, many_partitions, percent, width, tile_shingles, crowd_size
):
    rows = build_corpus()
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = brute_force_components(
        [row[0] for row in rows],
        lambda a, b: is_similar(shingle_sets[a], shingle_sets[b], percent),
    )
    expected = [
        (*row, len(shingle_set), *component)
        for row, shingle_set, component in zip(rows, shingle_sets, components)
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "n_links", "Component_Id")
    actual = collect_rows(jaccard_join(docs, percent, width, tile_shingles, crowd_size))
    columns = "doc_id", "text", "n_shingles", "n_links", "component_id"
    assert to_sorted_tuples(actual, *columns) == to_sorted_tuples(expected)
    assert_conflicting_columns_preserved(actual)


def test_dense_cluster_link_counts_are_exact_without_pairing_tiles(spark, monkeypatch):
    base = make_random_text(1, 200).split()
    texts = [
        " ".join([*base[: n % 200], f"edit{n}", *base[n % 200 + 1 :]])
        for n in range(600)
    ]
    # These match part of the cluster, but are too far from its center to belong to the core.
    texts += [" ".join([*base[:176], make_random_text(seed, 24)]) for seed in (2, 3)]
    shingle_sets = [shingles(text, 5) for text in texts]
    components = brute_force_components(
        range(len(shingle_sets)),
        lambda a, b: is_similar(shingle_sets[a], shingle_sets[b], 75),
    )
    assert 1 < components[-1][0] < 600
    cell_member_dfs = spy_on(monkeypatch, join_module, "_cell_members")
    actual = collect_rows(
        jaccard_join(make_df(spark, list(enumerate(texts))), tile_shingles=4096)
    )
    expected = [(doc_id, *component) for doc_id, component in enumerate(components)]
    assert to_sorted_tuples(
        actual, "doc_id", "n_links", "component_id"
    ) == to_sorted_tuples(expected)
    assert cell_member_dfs[0].count() < 3 * len(texts)


def test_groups_templated_documents_with_linear_work(spark, monkeypatch):
    template = make_random_text(0, 178)
    cell_member_dfs = spy_on(monkeypatch, join_module, "_cell_members")
    rows = [(n, f"{template} {make_random_text(n, 26)}") for n in range(1, 1501)]
    assert is_similar(shingles(rows[0][1], 5), shingles(rows[1][1], 5), 75)
    result_df = jaccard_join(
        make_df(spark, rows), tile_shingles=4096, count_links=False
    )
    assert result_df.groupBy("component_id").count().collect() == [(1, len(rows))]
    assert (
        cell_member_dfs[0].count() <= len(rows) and "n_links" not in result_df.columns
    )


def test_deduplication_with_wide_cores_matches_brute_force(spark):
    rows = build_corpus()[: -len(EDGE_CASE_TEXTS)]
    shingle_sets = [shingles(text, 5) for _, text in rows]
    components = brute_force_components(
        range(len(rows)), lambda a, b: is_similar(shingle_sets[a], shingle_sets[b], 75)
    )
    deduplicated = collect_rows(
        drop_near_duplicates(make_df(spark, rows), tile_shingles=1024, crowd_size=1)
    )
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        {component_id for _, component_id in components}
    )


def test_keeps_exactly_one_row_per_component(spark):
    text = make_random_text(1, 60)
    other_text = make_random_text(2, 60)
    null_id_text = make_random_text(3, 60)
    rows = [(5, text), (3, text + " more"), (3, text + " more"), (None, text)]
    rows += [
        (7, other_text),
        (7, other_text + " more"),
        (None, null_id_text),
        (None, null_id_text + " more"),
    ]
    rows += [(8, ""), (9, ""), (10, None)]
    docs = with_conflicting_columns(make_df(spark, rows), "leads")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(
        collect_rows(deduplicated_df), "doc_id"
    ) == to_sorted_tuples([(3,), (7,), (None,), (8,), (9,), (10,)])


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(jaccard_join(make_df(spark, []))) == []


def test_near_duplicate_groups_query_matches_sql(spark, sample_data):
    expected = run_sql_statement(sample_data, "near_duplicate_groups")
    assert_same_rows(near_duplicate_groups(spark, sample_data), expected)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.integers(1, 100),
    st.data(),
)
def test_tree_traversal_never_prunes_similar_pairs(token_sets, percent, data):
    sizes = np.array([len(tokens) for tokens in token_sets])
    tokens = np.array([token for tokens in token_sets for token in tokens])
    bitmaps = build_token_bitmaps(
        tokens, np.repeat(np.arange(len(token_sets)), sizes), len(token_sets)
    )
    expected_pairs = {
        (a, b)
        for b in range(len(token_sets))
        for a in range(b)
        if is_similar(token_sets[a], token_sets[b], percent)
    }
    full_tree = build_tree(bitmaps, sizes)
    assert sorted(zip(*join_trees(full_tree, full_tree, percent))) == sorted(
        expected_pairs
    )
    split = data.draw(st.integers(1, len(token_sets) - 1))
    left = build_tree(bitmaps[:split], sizes[:split])
    right = build_tree(bitmaps[split:], sizes[split:])
    cross_pairs = sorted((a, b - split) for a, b in expected_pairs if a < split <= b)
    assert sorted(zip(*join_trees(left, right, percent))) == cross_pairs
