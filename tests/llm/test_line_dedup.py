import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm.deletion_variants import (
    generate_deletion_variants,
    is_within_edits,
)
from stockwright.llm.line_dedup import dedup_lines
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_df,
    make_random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def expected_deduplicated_docs(rows, max_edits):
    seen_lines, result = set(), []
    for doc_id, text in sorted(rows):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            if not line.strip():
                kept_lines.append(line)
                continue
            if all(
                edit_distance(line, seen_line) > max_edits for seen_line in seen_lines
            ):
                kept_lines.append(line)
            seen_lines.add(line)
        result.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return result


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removes_only_lines_within_max_edits_of_an_earlier_line(
    spark, many_partitions, max_edits
):
    rng = random.Random(max_edits)
    lines = [
        "",
        " ",
        "a",
        "é🙂",
        "aaaaaaa",
        *(make_random_text(seed, 3, "abé🙂") for seed in range(25)),
    ]
    for _ in range(150):
        line = rng.choice(lines)
        position = rng.randint(0, len(line))
        lines.append(
            line[:position]
            + rng.choice(["", "a", "🙂", "xy"])
            + line[position + rng.randint(0, 2) :]
        )
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=5)))
        for doc_id in rng.sample(range(99), 40)
    ]
    actual = collect_rows(dedup_lines(make_df(spark, rows), max_edits))
    expected = expected_deduplicated_docs(rows, max_edits)
    assert to_sorted_tuples(
        actual, "doc_id", "text", "n_lines", "n_removed"
    ) == to_sorted_tuples(expected)


def test_handles_edge_case_documents(spark):
    long_line = make_random_text(1, 20_000)
    cases = [
        ((1, None), (None, 0, 0)),
        ((2, ""), ("", 1, 0)),
        ((3, "first line\n\nfirst line\n"), ("first line\n\n", 4, 1)),
        ((3, "first line\n\nfirst line\n"), ("first line\n\n", 4, 1)),
        ((None, "first lime\nonly here"), ("only here", 2, 1)),
        ((4, long_line), (long_line, 1, 0)),
        ((5, long_line[:70_000] + long_line[70_001:]), ("", 1, 1)),
        ((5, "another text under that id"), ("another text under that id", 1, 0)),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [row for row, _ in cases]), "n_lines", "line", "id_hash"
    )
    actual = collect_rows(dedup_lines(docs))
    expected = [(row[0], *result) for row, result in cases]
    assert to_sorted_tuples(
        actual, "doc_id", "text", "n_lines", "n_removed"
    ) == to_sorted_tuples(expected)
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(dedup_lines(make_df(spark, []))) == []


@settings(deadline=None, max_examples=400)
@given(st.text("ab🙂", max_size=6), st.text("ab🙂", max_size=6), st.integers(0, 3))
def test_deletion_variants_match_iff_within_max_edits(left, right, max_edits):
    def list_variants(line):
        groups = generate_deletion_variants(line, max_edits)
        return [
            (key, set(gaps))
            for keys, all_gaps in groups
            for key, gaps in zip(keys, all_gaps)
        ]

    right_variants = list_variants(right)
    has_match = any(
        left_key == right_key and len(left_gaps | right_gaps) <= max_edits
        for left_key, left_gaps in list_variants(left)
        for right_key, right_gaps in right_variants
    )
    is_near_duplicate = edit_distance(left, right) <= max_edits
    assert has_match == is_within_edits(left, right, max_edits) == is_near_duplicate
