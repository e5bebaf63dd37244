import math
import re
from collections import Counter

from pytest import approx

from stockwright.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from stockwright.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_df,
    make_random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import group_rows, collect_rows, read_parquet_rows

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_target_sizes(sizes, weights, total_ratio=1.5, max_repeats=2):
    capped = set()
    while True:
        remaining_budget = total_ratio * sum(sizes.values()) - sum(
            max_repeats * sizes[name] for name in capped
        )
        scale = remaining_budget / (
            sum(weights[name] for name in sizes.keys() - capped) or 1
        )
        over_cap = {
            name
            for name in sizes.keys() - capped
            if scale * weights[name] > max_repeats * sizes[name]
        }
        if not over_cap:
            return {
                n: max_repeats * sizes[n] if n in capped else scale * weights[n]
                for n in sizes
            }
        capped |= over_cap


def assert_follows_cycled_weights(rows):
    rows_by_source = group_rows(rows, "source")
    names = sorted(rows_by_source, key=lambda name: (name is None, name))
    sizes = {
        name: sum(count_words(row["text"]) for row in rows_by_source[name])
        for name in names
    }
    targets = expected_target_sizes(
        sizes, {name: [5, 2, 1][rank % 3] for rank, name in enumerate(names)}
    )
    for name, source_rows in rows_by_source.items():
        sampling_rate = round(targets[name] / (sizes[name] or 1), 9)
        for row in source_rows:
            assert (row["size"], row["source_size"]) == (
                count_words(row["text"]),
                sizes[name],
            )
            assert row["target"] == approx(targets[name])
            assert row["copies"] in (
                math.floor(sampling_rate),
                math.ceil(sampling_rate),
            )
        sampled_words = sum(row["size"] * row["copies"] for row in source_rows)
        assert abs(sampled_words - targets[name]) <= max(
            row["size"] for row in source_rows
        )


def build_corpus():
    names = ["b", "b", "b", "B", "a", "é", "\uffff", "🙂", "", None]
    rows = [
        (index, make_random_text(index, index % 37), names[index % 10])
        for index in range(900)
    ]
    rows += [(*row, "a") for row in EDGE_CASE_TEXTS]
    return [
        *rows,
        (900, None, "wordless"),
        (901, make_random_text(1, 20_000), "one long text"),
    ]


def test_sources_meet_targets_regardless_of_partitioning(spark, many_partitions):
    docs = with_conflicting_columns(
        make_df(spark, build_corpus(), SOURCE_DOCS_SCHEMA),
        "size",
        "Copies",
        "document",
        "weight",
    )
    weights = assign_cyclic_weights(docs, [5, 2, 1])
    plan_rows = collect_rows(plan_mix(docs, weights))
    assert to_sorted_tuples(plan_rows, "doc_id", "text", "source") == to_sorted_tuples(
        build_corpus()
    )
    assert_follows_cycled_weights(plan_rows)
    assert_conflicting_columns_preserved(plan_rows)

    mixed_df = mix_sources(docs.repartition(2), weights)
    expected = [row for row in plan_rows for _ in range(row["copies"])]
    assert mixed_df.columns == docs.columns
    assert to_sorted_tuples(
        collect_rows(mixed_df), "doc_id", "text"
    ) == to_sorted_tuples(expected, "doc_id", "text")


def test_invalid_weights_exclude_sources_and_seed_changes_sample(spark):
    docs = make_df(
        spark,
        [(index, "two words", "abcde"[index % 5]) for index in range(200)],
        SOURCE_DOCS_SCHEMA,
    )
    weight_rows = [
        ("a", 1.0),
        ("a", 3.0),
        ("b", 1.0),
        ("c", -1.0),
        ("d", math.nan),
        ("absent", 9.0),
    ]
    weights = make_df(spark, weight_rows, WEIGHTS_SCHEMA)
    first_sample, second_sample = (
        collect_rows(mix_sources(docs, weights, total_ratio=0.2, seed=seed))
        for seed in (1, 2)
    )
    assert Counter(row["source"] for row in first_sample) == {"a": 30, "b": 10}
    assert len(first_sample) == len(second_sample) and to_sorted_tuples(
        first_sample
    ) != to_sorted_tuples(second_sample)


def test_sampling_uses_total_word_count_of_duplicate_rows(spark):
    # If ordered by individual row size, a 50% sample would select all duplicated rows or none.
    rows = [
        (n, make_random_text(n, n), "a")
        for n in range(1, 41)
        for _ in range(10 if n % 2 else 1)
    ]
    docs = make_df(spark, rows, SOURCE_DOCS_SCHEMA)
    plan_rows = collect_rows(
        plan_mix(docs, assign_cyclic_weights(docs, [1]), total_ratio=0.5)
    )
    sampled_words = sum(row["size"] * row["copies"] for row in plan_rows)
    assert abs(sampled_words - plan_rows[0]["target"]) <= 39 * 10


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [], SOURCE_DOCS_SCHEMA)
    assert collect_rows(plan_mix(docs, assign_cyclic_weights(docs, [1]))) == []


def test_source_mix_query_follows_weights_on_sample_data(spark, sample_data):
    docs_by_id = group_rows(read_parquet_rows(sample_data, "documents"), "doc_id")
    rows = [
        docs_by_id.pop(row["doc_id"])[0] | row
        for row in collect_rows(source_mix(spark, sample_data))
    ]
    assert not docs_by_id and all(
        row["taken"] == row["size"] * row["copies"] for row in rows
    )
    assert_follows_cycled_weights(rows)


def test_uses_systematic_sampling_with_one_offset_per_source(spark, many_partitions):
    rows = [(n, "word " * (n // 2 + 1), "ab"[n % 2]) for n in range(80)]
    weights = make_df(spark, [("a", 11.0), ("b", 5.0)], WEIGHTS_SCHEMA)
    plan_rows = collect_rows(
        plan_mix(
            make_df(spark, rows[::-1], SOURCE_DOCS_SCHEMA), weights, total_ratio=1.0
        )
    )
    for source, rate_numerator in [("a", 11), ("b", 5)]:
        sorted_rows = sorted(
            group_rows(plan_rows, "source")[source], key=lambda row: row["size"]
        )
        valid_copy_counts = [
            [
                (offset + rate_numerator * (n + 1)) // 8
                - (offset + rate_numerator * n) // 8
                for n in range(40)
            ]
            for offset in range(8)
        ]
        assert [row["copies"] for row in sorted_rows] in valid_copy_counts
