"""Wrapper for a ``tokenizers`` BPE tokenizer that drops whitespace and marks word endings.

Tokens never span whitespace or a letter-punctuation boundary. Encoding a text word by word thus
gives the same ids as encoding it whole, and each distinct word needs to be encoded only once.
"""

import json
import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from stockwright.llm.byte_bpe import ByteBpe, read_tokenizer_definition

DEFAULT_FILE = "word_bpe_49k.json"

# Normalizer and pre-tokenizer settings that allow words to be encoded independently.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Cannot occur inside a word, since a space before a visible character starts the next word.
_SEPARATOR = "[ ]"
_WORDS_PER_BATCH = 256


class WordBpe(ByteBpe):
    """Splits and caches words like :class:`ByteBpe`. A separator token delimits each word's ids."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._tokenizer.add_special_tokens([_SEPARATOR])
        self._separator_id = self._tokenizer.token_to_id(_SEPARATOR)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.large_string())
        id_buffer = array("I")
        for start in range(0, len(texts), _WORDS_PER_BATCH):
            batch = _SEPARATOR.join(
                [*texts[start : start + _WORDS_PER_BATCH].to_pylist(), ""]
            )
            id_buffer.extend(
                self._tokenizer.encode_batch_fast([batch], add_special_tokens=False)[
                    0
                ].ids
            )
        ids = np.asarray(id_buffer)
        separator_indices = np.flatnonzero(ids == self._separator_id)
        offsets = 4 * np.concatenate(
            [[0], separator_indices - np.arange(len(separator_indices))]
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.delete(ids, separator_indices)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None
) -> Callable[[], ByteBpe]:
    """Return a getter for the Python worker's encoder, whose word cache persists across tasks.

    The file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``, defines a word-level or plain
    byte-level BPE tokenizer. It is broadcast; its size is bounded by the vocabulary.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    definition = path.read_text(encoding="utf-8")
    if _encodes_words_independently(json.loads(definition)):
        encoder_cls = WordBpe
    else:
        encoder_cls, definition = ByteBpe, read_tokenizer_definition(str(path))
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> ByteBpe:
        if "definition" in broadcast.value:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast.value["encoder"] = encoder_cls(broadcast.value.pop("definition"))
        return broadcast.value["encoder"]

    return get_encoder


def _encodes_words_independently(config: dict) -> bool:
    pre_tokenizer, *_ = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and pre_tokenizer.get("pattern") == {"Regex": _PRE_TOKEN_PATTERN}
        and not (config["truncation"] or config["padding"])
        and not any(
            set(token["content"]) & set(" \n.,") for token in config["added_tokens"]
        )
    )
