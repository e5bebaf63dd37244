import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockwright.llm.packing import PackingSettings, balance_steps, pack_documents
from stockwright.llm.queries import packed_pieces
from stockwright.llm.windows import Piece, fill_windows
from stockwright.llm.word_bpe import DEFAULT_FILE, WordBpe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    make_df,
    make_random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import group_rows, collect_rows, read_parquet_rows

SMALL_SETTINGS = PackingSettings(
    tiers=(16, 64, 256), step_tokens=1024, pool_bytes=40_000
)

# Also cover characters affected by lowercasing or Unicode composition, and separator fragments.
BOUNDARY_FRAGMENTS = [
    *EDGE_CASE_FRAGMENTS,
    "\u0301",
    "e",
    "Σ",
    "İ",
    "[",
    "]",
    "[ ]",
    "<|startoftext|>",
    "\x00",
]
JOINED_TEXTS = st.lists(st.sampled_from([*BOUNDARY_FRAGMENTS, "\r"]), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def whole_ids(definition):
    """Return a reference encoder that uses the tokenizers library and appends the EOS token ID."""
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def by_word(definition) -> WordBpe:
    return WordBpe(definition)


def count_packed_tokens(pieces: list[dict]) -> Counter:
    """Count packed tokens by (document ID, document length, position in document, token ID)."""
    return Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )


def count_expected_tokens(rows: list[tuple], tokenize) -> Counter:
    documents = [(doc_id, tokenize(text)) for doc_id, text in rows]
    return Counter(
        (doc_id, len(ids), position, token)
        for doc_id, ids in documents
        for position, token in enumerate(ids)
    )


def check_contiguous_length(pieces: list[dict], position_column: str) -> int:
    """Assert that the pieces are non-empty and contiguous from 0, and return their total length."""
    end = 0
    for piece in sorted(pieces, key=lambda piece: piece[position_column]):
        assert piece[position_column] == end and piece["length"] > 0
        end += piece["length"]
    return end


@settings(deadline=None, max_examples=400)
@given(st.lists(JOINED_TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(by_word, whole_ids, texts):
    ids, lengths = by_word.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
    assert actual == [whole_ids(text)[:-1] for text in texts]


def test_long_windows_are_filled_from_shorter_tiers():
    assert list(fill_windows([21, 11, 6, 3, 3], (4, 8, 16))) == [
        (16, [Piece(16, 0, 0)]),
        (16, [Piece(11, 1, 0), Piece(5, 0, 16)]),
        (8, [Piece(6, 2, 0), Piece(2, 4, 0)]),
        (4, [Piece(3, 3, 0), Piece(1, 4, 2)]),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 70), max_size=40), st.sets(st.integers(1, 32), min_size=1)
)
def test_every_token_is_packed_once_and_only_last_window_needs_padding(lengths, tiers):
    windows = list(fill_windows(lengths, sorted(tiers)))
    tokens = [
        (piece.document, piece.start + offset)
        for _, pieces in windows
        for piece in pieces
        for offset in range(piece.length)
    ]
    assert sorted(tokens) == [
        (doc, position) for doc, n in enumerate(lengths) for position in range(n)
    ]
    padding = [size - sum(piece.length for piece in pieces) for size, pieces in windows]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0
    assert {size for size, _ in windows} <= tiers


def test_edge_case_rows_round_trip_regardless_of_input_order(
    spark, tmp_path, whole_ids
):
    rows = [
        (n, make_random_text(n, 1 + n % [3, 3, 3, 19, 19, 89][n % 6]))
        for n in range(900)
    ]
    rows += [*EDGE_CASE_TEXTS, (1000, make_random_text(0, 9000))]
    packed = pack_documents(
        with_conflicting_columns(make_df(spark, rows), "pool", "lot", "ids"),
        str(tmp_path / "a"),
        2,
        None,
        SMALL_SETTINGS,
    )
    pieces = collect_rows(packed.pieces())
    sequences = collect_rows(packed.sequences())
    assert count_packed_tokens(pieces) == count_expected_tokens(rows, whole_ids)
    assert {row["tier"] for row in sequences} == set(SMALL_SETTINGS.tiers)
    assert all(
        check_contiguous_length(row["pieces"], "offset") == row["n_tokens"]
        for row in sequences
    )
    padded_per_pool = Counter(
        row["sequence_id"] >> 32 for row in sequences if row["n_tokens"] < row["tier"]
    )
    assert (
        len({row["sequence_id"] >> 32 for row in sequences}) > 1
        and max(padded_per_pool.values()) == 1
    )
    packed_reversed = pack_documents(
        make_df(spark, rows[::-1]), str(tmp_path / "b"), 2, None, SMALL_SETTINGS
    )
    assert to_sorted_tuples(collect_rows(packed_reversed.pieces())) == to_sorted_tuples(
        pieces
    )


def test_training_rows_include_padding_and_document_boundaries(
    spark, output_dir, whole_ids
):
    packed = pack_documents(
        make_df(spark, [(1, "a b c"), (2, None)]), output_dir, 2, None, SMALL_SETTINGS
    )
    (row,) = collect_rows(packed.training_rows(pad_id=70_000))
    assert np.frombuffer(row["ids"], "<u4").tolist() == [
        *whole_ids("a b c"),
        2,
        *[70_000] * 11,
    ]
    assert (row["step"], row["tier"], row["boundaries"]) == (0, 16, [0, 4, 5])


def test_duplicate_rows_are_distributed_across_pools(spark, output_dir, encode):
    duplicates_df = spark.range(0, 3000, 1, 6).selectExpr(
        "7 AS doc_id", "'So so' AS text"
    )
    byte_bpe_path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = collect_rows(
        pack_documents(
            duplicates_df, output_dir, 9, byte_bpe_path, SMALL_SETTINGS
        ).pieces()
    )
    assert count_packed_tokens(pieces) == count_expected_tokens(
        [(7, "So so")] * 3000, lambda t: [*encode(t), 9]
    )
    assert len({piece["sequence_id"] >> 32 for piece in pieces}) > 1


def test_steps_are_single_tier_and_balanced_by_size_and_cost(spark, many_partitions):
    rng = np.random.default_rng(1)
    rows = [(n, [16, 64][n % 2], int(rng.integers(1, 4096))) for n in range(501)]
    sequences = make_df(spark, rows, "sequence_id bigint, tier bigint, cost bigint")
    assignments = collect_rows(
        balance_steps(sequences, 1024).join(sequences, "sequence_id")
    )
    assert len(assignments) == 501 and sorted(group_rows(assignments, "step")) == list(
        range(4 + 16)
    )
    for tier, tier_rows in group_rows(assignments, "tier").items():
        steps = group_rows(tier_rows, "step").values()
        sizes = [*map(len, steps)]
        costs = [sum(row["cost"] for row in step) for step in steps]
        assert len(steps) == tier // 4 and max(sizes) * tier <= 1024
        assert max(sizes) - min(sizes) <= 1 and max(costs) - min(costs) < 4096


def test_empty_input_returns_no_sequences(spark, output_dir):
    packed = pack_documents(make_df(spark, []), output_dir, 2)
    assert not collect_rows(packed.pieces()) and not collect_rows(packed.steps())


@pytest.mark.parametrize(
    "change", [{"tiers": ()}, {"tiers": (8, 4)}, {"step_tokens": 100}]
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        PackingSettings(**change)


def test_packs_sample_data_with_few_splits_and_little_padding(
    spark, sample_data, whole_ids
):
    pieces = collect_rows(packed_pieces(spark, sample_data))
    tokens_by_doc = {
        row["doc_id"]: whole_ids(row["text"])
        for row in read_parquet_rows(sample_data, "documents")
    }
    pieces_by_doc = group_rows(pieces, "doc_id")
    assert {
        doc_id: check_contiguous_length(doc_pieces, "start")
        for doc_id, doc_pieces in pieces_by_doc.items()
    } == {doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()}
    for piece in pieces:
        doc_tokens = tokens_by_doc[piece["doc_id"]]
        piece_tokens = np.array(doc_tokens[piece["start"] :][: piece["length"]], "<u4")
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (
            zlib.crc32(piece_tokens.tobytes()),
            len(doc_tokens),
        )
    sequences = group_rows(pieces, "sequence_id").values()
    padding = [
        sequence[0]["tier"] - check_contiguous_length(sequence, "offset")
        for sequence in sequences
    ]
    assert min(padding) == 0 and sum(padding) < 0.001 * sum(
        map(len, tokens_by_doc.values())
    )
    oversplit_docs = [
        doc_id
        for doc_id, doc_pieces in pieces_by_doc.items()
        if len(doc_pieces) > np.ceil(len(tokens_by_doc[doc_id]) / 4096)
    ]
    assert len(oversplit_docs) < 0.1 * len(tokens_by_doc)
