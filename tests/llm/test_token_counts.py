import random

from stockwright.llm.token_counts import apply_edits, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    assert_conflicting_columns_preserved,
    make_df,
    make_random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_rows

EDITS_SCHEMA = "doc_id bigint, start bigint, end bigint, inserted string"


def edited(text, edits):
    """Apply edits one character at a time, assuming each starts within the text."""
    insertions = sorted({(start, inserted) for _, start, _, inserted in edits})
    result = ""
    for position in range(len(text) + 1):
        result += "".join(
            inserted for start, inserted in insertions if start == position
        )
        if not any(start <= position < end for _, start, end, _ in edits):
            result += text[position : position + 1]
    return result


def test_persisted_trees_stay_correct_across_edit_batches(spark, encode, tmp_path):
    rng = random.Random(0)

    def make_edge_case_text(max_fragments):
        return "".join(
            rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments))
        )

    def make_random_edit(doc_id):
        start = rng.randint(0, len(texts[doc_id]))
        end = start + rng.choice([0, 0, 1, 2, 9, 150])
        return doc_id, start, end, make_edge_case_text(rng.choice([0, 1, 2, 50]))

    texts = {doc_id: make_edge_case_text(120) for doc_id in range(400)}
    counts_df = count_tokens(make_df(spark, list(texts.items())), leaf_bytes=6)
    for batch in range(3):
        edits = {
            doc_id: [make_random_edit(doc_id) for _ in range(doc_id % 5)]
            for doc_id in texts
        }
        edits_df = make_df(
            spark,
            [edit for doc_edits in edits.values() for edit in doc_edits],
            EDITS_SCHEMA,
        )
        path = str(tmp_path / str(batch))
        apply_edits(counts_df, edits_df, leaf_bytes=6).write.parquet(path)
        counts_df = spark.read.parquet(path)
        texts = {doc_id: edited(text, edits[doc_id]) for doc_id, text in texts.items()}
        expected = [(doc_id, text, len(encode(text))) for doc_id, text in texts.items()]
        assert to_sorted_tuples(
            collect_rows(counts_df), "doc_id", "text", "n_tokens"
        ) == to_sorted_tuples(expected)


def test_long_text_is_reencoded_incrementally_after_edit(spark, encode):
    text = make_random_text(1, 50_000)
    edits_df = make_df(spark, [(1, 100_000, 100_005, "NEW")], EDITS_SCHEMA)
    (row,) = collect_rows(
        apply_edits(count_tokens(make_df(spark, [(1, text)])), edits_df)
    )
    assert row["n_tokens"] == len(encode(text[:100_000] + "NEW" + text[100_005:]))
    assert 0 < row["n_reencoded"] < 600


def test_handles_edge_case_documents_and_edits(spark, encode):
    edits = [
        (9001, 5, 9, "from null"),
        (9003, 0, 99, None),
        (9004, -3, None, "b"),
        (9004, 0, 0, "a"),
        (9004, 0, 0, "a"),
        (9004, 2**40, 1, "!"),
        (9005, 3, 13, ""),
        (9005, 8, 24, ""),
        (9006, None, 5, "ignored"),
        (None, 0, 5, "ignored"),
        (12345, 0, 5, "ignored"),
    ]
    edited_texts = {
        9001: "from null",
        9003: "",
        9004: "abone!",
        9005: "the word for word",
    }
    texts = [
        (doc_id, edited_texts.get(doc_id, text)) for doc_id, text in EDGE_CASE_TEXTS
    ]
    counts_df = count_tokens(
        with_conflicting_columns(
            make_df(spark, EDGE_CASE_TEXTS), "n_tokens", "n_reencoded", "edits"
        )
    )
    actual = collect_rows(apply_edits(counts_df, make_df(spark, edits, EDITS_SCHEMA)))
    expected = [(doc_id, text, len(encode(text))) for doc_id, text in texts]
    assert to_sorted_tuples(actual, "doc_id", "text", "n_tokens") == to_sorted_tuples(
        expected
    )
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            apply_edits(
                count_tokens(make_df(spark, [])), make_df(spark, [], EDITS_SCHEMA)
            )
        )
        == []
    )
