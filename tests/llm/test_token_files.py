import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm import byte_bpe
from stockwright.llm.byte_bpe import ByteBpe, read_tokenizer_definition
from stockwright.llm.queries import token_file_index
from stockwright.llm.range_coder import CorruptBlockError, decode_block, encode_block
from stockwright.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    make_df,
    make_random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_parquet_rows


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(read_tokenizer_definition())


@settings(deadline=None, max_examples=500)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(bpe, encode, texts):
    ids, lengths = bpe.encode(pa.array(texts, pa.string()))
    assert ids.tolist() == [token for text in texts for token in encode(text)]
    assert lengths.tolist() == [len(encode(text)) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(bpe, encode, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 2000)
    for text in [make_random_text(seed % 3, 40) for seed in range(7)]:
        assert bpe.encode(pa.array([text]))[0].tolist() == encode(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 200_000) | st.integers(0, 2), min_size=1),
    st.integers(1, 300),
)
def test_blocks_round_trip(ids, repeats):
    ids = np.tile(np.array(ids, np.uint32), repeats)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_compression_uses_every_context_order():
    rng = np.random.default_rng(0)

    def measure_bits_per_token(ids):
        block = encode_block(np.array(ids, np.uint32))
        assert decode_block(block).tolist() == list(ids)
        return 8 * len(block) / len(ids)

    assert 6 < measure_bits_per_token(rng.integers(64, size=60_000)) < 6.6
    assert measure_bits_per_token(np.minimum(rng.geometric(0.5, 60_000), 63)) < 2.7
    # One token of context predicts the next in the first repeating pattern; the second needs two.
    assert measure_bits_per_token(np.tile(rng.permutation(64), 1001)) < 1
    assert measure_bits_per_token(np.tile(rng.integers(64, size=601), 100)) < 2.5


def test_rejects_corrupt_blocks():
    # Simulate corruption with bit flips and truncation.
    block = encode_block(np.arange(1000, dtype=np.uint32))
    bit_flipped_blocks = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in (0, 5, 30, 900)
    ]
    for corrupt_block in [*bit_flipped_blocks, block[:-4], b""]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_token_files_round_trip_all_documents_in_id_order(
    spark, many_partitions, encode, output_dir
):
    rows = [
        (doc_id, make_random_text(doc_id, doc_id % 50)) for doc_id in range(200, 0, -1)
    ]
    rows += [
        (0, make_random_text(0, 30_000)),
        (201, "x" * 50_000),
        (202, "a\n\n<|endoftext|> b"),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "part")
    write_token_files(docs, output_dir, end_id=2, block_tokens=5000)
    actual = sorted(
        collect_rows(read_token_files(spark, output_dir)), key=lambda row: row["start"]
    )
    decoded = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in actual
    ]
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        (doc_id, encode(text) + [2]) for doc_id, text in rows
    )
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row["doc_id"] for row in actual] == [*non_null_doc_ids, None, None]
    lengths = [len(ids) for _, ids in decoded]
    assert [(row["start"], row["n_tokens"]) for row in actual] == list(
        zip(accumulate(lengths, initial=0), lengths)
    )
    blocks = pq.read_table(output_dir)["blocks"].to_pylist()
    assert len(blocks) > 1 and max(map(len, blocks)) > 1


def test_empty_input_returns_no_rows(spark, output_dir):
    write_token_files(make_df(spark, []), output_dir, end_id=2)
    assert collect_rows(read_token_files(spark, output_dir)) == []


def test_token_file_index_query_matches_reference_tokenizer(spark, sample_data, encode):
    expected, start = [], 0
    for row in sorted(
        read_parquet_rows(sample_data, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*encode(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_file_index(spark, sample_data).collect()) == expected
