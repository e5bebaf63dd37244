from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from stockwright.llm import sharding
from stockwright.llm.min_cost_flow import min_cost_flow
from stockwright.llm.sharding import ShardedCorpus, shard_documents
from stockwright.llm.transfers import (
    DuplicateGroup,
    plan_transfers,
    compute_shard_quotas,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_df,
    make_random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import group_rows, collect_rows


def check_shard_sizes(rows):
    """Validate row sizes and slots, and return the size of each shard in bytes."""
    assert all(row["size"] == len((row["text"] or "").encode()) + 1 for row in rows)
    sizes = Counter()
    for shard, shard_rows in group_rows(rows, "shard").items():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        sizes[shard] = sum(row["size"] for row in shard_rows)
    return sizes


def test_resharding_minimizes_bytes_moved_and_reuses_unaffected_files(
    spark, output_dir
):
    rows = [
        (doc_id, make_random_text(doc_id, 5 + doc_id % 20)) for doc_id in range(4000)
    ]
    corpus = ShardedCorpus(spark, output_dir).write(make_df(spark, rows), 3)
    for capacities in [[1, 1, 1, 1], [3, 0, 1]]:
        before, old_files = collect_rows(corpus.read()), set(corpus.read().inputFiles())
        after = collect_rows(corpus.reshard(capacities).read())
        assert to_sorted_tuples(after, "doc_id", "text") == to_sorted_tuples(rows)
        old_sizes = check_shard_sizes(before)
        new_sizes = check_shard_sizes(after)
        for shard, capacity in enumerate(capacities):
            assert new_sizes[shard] == pytest.approx(
                old_sizes.total() * capacity / sum(capacities), rel=0.01
            )
        old_shard_by_doc = {row["doc_id"]: row["shard"] for row in before}
        moved_bytes = sum(
            row["size"]
            for row in after
            if row["shard"] != old_shard_by_doc[row["doc_id"]]
        )
        assert moved_bytes == pytest.approx((old_sizes - new_sizes).total(), rel=0.02)
        assert len(old_files & set(corpus.read().inputFiles())) >= 4


def test_shards_edge_case_rows_and_skewed_duplicates_evenly(spark, output_dir):
    hot_text = make_random_text(-1, 30) + "!"
    rows = [
        (doc_id, make_random_text(doc_id % 700, 30)) for doc_id in range(1400)
    ] + EDGE_CASE_TEXTS
    rows += [(doc_id, hot_text) for doc_id in range(2000, 2900)] + [
        (1, make_random_text(1, 4000))
    ]
    passthrough_columns = [
        "shard_file",
        "block_bucket",
        "block_piece",
        "_metadata",
        "destination",
        "first_slot",
    ]
    passthrough_columns += [
        "text_hash",
        "Text_Hash_",
        "of_shard",
        "file",
        "block",
        "placed",
        "number",
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows), "size", "Shard", "slot", *passthrough_columns
    )
    sharded_rows = collect_rows(shard_documents(docs, output_dir, 8))
    assert to_sorted_tuples(sharded_rows, "doc_id", "text") == to_sorted_tuples(rows)
    assert_conflicting_columns_preserved(sharded_rows)
    assert all(
        row[name] == name for row in sharded_rows for name in passthrough_columns
    )
    sizes = check_shard_sizes(sharded_rows)
    assert len(sizes) == 8 and max(sizes.values()) < 1.05 * min(sizes.values())
    shards_per_text = Counter(
        text for text, _ in group_rows(sharded_rows, "text", "shard")
    )
    assert [text for text, n_shards in shards_per_text.items() if n_shards > 1] == [
        hot_text
    ]


def test_small_groups_sharing_a_block_with_an_oversized_group_are_not_split(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(sharding, "BLOCK_BITS", 5)
    rows = [(doc_id, make_random_text(doc_id % 900, 2)) for doc_id in range(5400)]
    rows += [(None, "huge " * 9)] * 1500
    sharded_rows = collect_rows(shard_documents(make_df(spark, rows), output_dir, 4))
    shards_per_text = Counter(
        text for text, _ in group_rows(sharded_rows, "text", "shard")
    )
    assert [text for text, n_shards in shards_per_text.items() if n_shards > 1] == [
        "huge " * 9
    ]
    sizes = check_shard_sizes(sharded_rows)
    assert len(sharded_rows) == len(rows) and max(sizes.values()) < 1.2 * min(
        sizes.values()
    )


def test_interrupted_resharding_preserves_existing_shards(
    spark, output_dir, monkeypatch
):
    rows = [(doc_id, make_random_text(doc_id, 9)) for doc_id in range(200)]
    corpus = ShardedCorpus(spark, output_dir).write(make_df(spark, rows), 1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ShardedCorpus, "_commit", lambda *_: 1 / 0)
        corpus.reshard([1, 1])
    Path(output_dir, "manifest-000001-unfinished").mkdir()
    assert check_shard_sizes(collect_rows(corpus.read())).keys() == {0}
    after = collect_rows(corpus.reshard([1, 1]).read())
    assert check_shard_sizes(after).keys() == {0, 1} and len(after) == len(rows)


def test_empty_input_returns_no_rows(spark, output_dir):
    sharded_df = shard_documents(make_df(spark, []), output_dir, 4)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "size",
        "shard",
        "slot",
    ] and not collect_rows(sharded_df)


def test_transfer_plan_minimizes_cost():
    costs = np.array([[0, 9, 9, 1], [9, 0, 1, 9]])
    plan = plan_transfers(
        [1000, 1000], compute_shard_quotas(2000, [1, 1, 1, 1]), costs=costs
    )
    assert plan.amounts.tolist() == [[500, 0, 0, 500], [0, 500, 500, 0]]


def test_splits_only_groups_too_large_for_any_shard():
    small_group = DuplicateGroup(0, 1, 90, 3)
    oversized_group = DuplicateGroup(0, 2, 150, 3)
    singleton_group = DuplicateGroup(0, 3, 130, 1)
    plan = plan_transfers(
        [400], [100] * 4, [small_group, oversized_group, singleton_group]
    )
    assert plan.oversized == [oversized_group] and plan.placed == {
        singleton_group: 0,
        small_group: 1,
    }
    assert (
        plan.amounts.sum() == 180
        and plan.amounts[0, 0] == 0
        and plan.amounts.max() <= 100
    )


@pytest.mark.parametrize("capacities", [[], [0, 0], [1, -1, 1], [float("nan")]])
def test_rejects_invalid_capacities(capacities):
    with pytest.raises(ValueError):
        compute_shard_quotas(0, capacities)


@settings(deadline=None, max_examples=200)
@given(
    st.tuples(*[st.integers(0, 2)] * 3),
    st.tuples(*[st.integers(0, 4)] * 3),
    st.tuples(*[st.integers(0, 9)] * 9),
)
def test_min_cost_flow_matches_brute_force(supplies, capacities, costs):
    assume(sum(supplies) <= sum(capacities))
    costs, sources = np.reshape(costs, (3, 3)), np.repeat(range(3), supplies)
    min_cost = min(
        sum(costs[pair] for pair in zip(sources, sinks))
        for sinks in product(range(3), repeat=len(sources))
        if all(
            sinks.count(sink) <= capacity for sink, capacity in enumerate(capacities)
        )
    )
    flow = min_cost_flow(supplies, capacities, costs)
    assert flow.min() >= 0 and tuple(flow.sum(axis=1)) == supplies
    assert (flow.sum(axis=0) <= capacities).all() and (flow * costs).sum() == min_cost
