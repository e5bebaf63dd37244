"""Byte-level BPE tokenization with the ``tokenizers`` library, encoding each distinct word once.

The tokenizer splits text into pre-tokens and only merges within them. Whitespace followed by a
visible character always starts a new pre-token, regardless of what precedes it. Splitting a text
there and encoding the chunks therefore yields the same token ids as encoding the whole text.
"""

import json
import os
from array import array
from collections.abc import Callable
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stockwright.llm.texts import lengths_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"

# Each encode call rehashes the cached words, so batch this much text to amortize the cost.
ENCODE_BYTES = 1 << 23

_REMEMBERED_BYTES = 1 << 26
_WORDS_PER_BATCH = 256
_PUNCTUATION = ".,"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def read_tokenizer_definition(tokenizer_file: str | None = None) -> str:
    """The text of a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Other kinds of tokenizer are refused.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    definition = path.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [config["normalizer"], config["truncation"], config["padding"]]
    unsupported += [
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    for token in config["added_tokens"]:
        has_delimiter = any(
            char.isspace() or char in _PUNCTUATION for char in token["content"]
        )
        unsupported += [has_delimiter, token["lstrip"], token["rstrip"]]
    if pre_tokenizer.get("type") != "ByteLevel" or any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str | None
) -> Callable[[], "ByteBpe"]:
    """Broadcast the tokenizer definition and return a getter for the Python worker's tokenizer.

    The broadcast size is bounded by the vocabulary. A worker retains its copy of a broadcast while
    its tasks use it, so the tokenizer stored in that copy keeps its word cache across tasks.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": read_tokenizer_definition(tokenizer_file)}
    )

    def get_tokenizer() -> ByteBpe:
        if "definition" in broadcast.value:
            # Each task has one core, so the library's thread pool would only waste time and memory.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast.value["tokenizer"] = ByteBpe(broadcast.value.pop("definition"))
        return broadcast.value["tokenizer"]

    return get_tokenizer


class ByteBpe:
    """Encoder for arrays of non-null texts, with a bounded word cache shared across calls."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._is_visible = np.zeros(256, bool)
        self._is_visible[0x21:0x7F] = self._is_visible[0xC0:] = True
        self._is_visible[_UNICODE_SPACE_LEAD_BYTES] = False
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            # Special tokens are extracted first, so whitespace before one is treated as trailing.
            self._is_visible[token.content.encode()[0]] = False
            self._token_bytes[token_id] = len(token.content.encode())
        self._words = self._word_ids = pa.array([], pa.large_binary())

    def split(self, texts: pa.Array, chunk_bytes: int) -> tuple[pa.Array, np.ndarray]:
        """Split texts before whitespace into chunks of about ``chunk_bytes``, on pre-token bounds.

        Also returns the index of each text's first chunk, followed by the total chunk count.
        """
        data, offsets = _to_bytes_and_offsets(texts)
        splits = np.flatnonzero(self._word_starts(data, offsets))
        relative_pos = splits - np.repeat(
            offsets[:-1], np.diff(np.searchsorted(splits, offsets))
        )
        splits = np.union1d(
            splits[np.diff(relative_pos // chunk_bytes, prepend=0) > 0], offsets
        )
        return _to_binary_array(data, splits).cast(pa.large_string()), np.searchsorted(
            splits, offsets
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data, offsets = _to_bytes_and_offsets(texts)
        splits = self._word_cuts(data, offsets)
        id_bytes, id_offsets = _to_bytes_and_offsets(
            self._ids_of(_to_binary_array(data, splits))
        )
        pa.default_memory_pool().release_unused()
        return (
            id_bytes.view(np.uint32),
            np.diff(id_offsets[np.searchsorted(splits, offsets)]) // 4,
        )

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = self._word_starts(data, offsets)
        # A period or comma after a letter also starts a pre-token; splitting there adds cache hits.
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        is_boundary[1:-1] |= is_letter[:-1] & _matches_any_char(data[1:], _PUNCTUATION)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of whitespace bytes followed by a visible character in the same text."""
        is_start = np.zeros(len(data) + 1, bool)
        is_visible = np.frombuffer(data[1:].tobytes().translate(self._is_visible), bool)
        is_start[:-2] = _matches_any_char(data[:-1], " \n") & is_visible
        is_start[offsets - 1] = False
        return is_start

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, tokenizing only the cache misses."""
        if not len(words):
            return words
        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            self._words = self._word_ids = pa.array([], pa.large_binary())
        dict_encoded = (
            pa.chunked_array([self._words, words]).dictionary_encode().chunks[-1]
        )
        new_ids = self._encode_each(dict_encoded.dictionary[len(self._words) :])
        word_ids = pa.concat_arrays([self._word_ids, new_ids])
        self._words, self._word_ids = dict_encoded.dictionary, word_ids
        return self._word_ids.take(dict_encoded.indices)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Run the underlying tokenizer and return each word's token ids as bytes.

        Words that start a pre-token in any context are concatenated to reduce tokenizer calls. The
        cumulative byte lengths of the tokens then identify where each word's ids end.
        """
        data, offsets = _to_bytes_and_offsets(words)
        can_concat = self._word_starts(data, offsets)[offsets]
        can_concat[::_WORDS_PER_BATCH] = False
        batches = (
            _to_binary_array(data, offsets[~can_concat])
            .cast(pa.large_string())
            .to_pylist()
        )
        ids = array("I")
        for batch in batches:
            ids.extend(
                self._tokenizer.encode_batch_fast([batch], add_special_tokens=False)[
                    0
                ].ids
            )
        ids = np.asarray(ids)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return _to_binary_array(ids, 4 * token_offsets)


def _matches_any_char(data: np.ndarray, characters: str) -> np.ndarray:
    return reduce(np.logical_or, (data == ord(character) for character in characters))


def _to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets."""
    values = pc.cast(values, pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
