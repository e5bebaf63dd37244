"""Sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stockwright.llm.texts import lengths_to_offsets, iter_text_slices


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each non-null text's ``width``-word shingles.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than ``width`` words
    produces one shingle, and a text with no words produces none.
    """
    coefficients = _hash_words([str(position) for position in range(width)]) | 1
    shingle_sets = []
    for rows in iter_text_slices(texts):
        for hashes in _tokenize_and_hash(texts[rows]):
            if len(hashes):
                shingles = np.sort(np.correlate(hashes, coefficients[: len(hashes)]))
                hashes = shingles[np.append(True, shingles[1:] != shingles[:-1])]
            shingle_sets.append(hashes)
    return shingle_sets


def _tokenize_and_hash(texts: pa.Array) -> list[np.ndarray]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().dictionary_encode().filter(is_word)
    hashes = _hash_words(words.dictionary.to_numpy(zero_copy_only=False))[
        words.indices.to_numpy()
    ]
    text_indexes = tokens.value_parent_indices().filter(is_word).to_numpy()
    return np.split(
        hashes,
        lengths_to_offsets(np.bincount(text_indexes, minlength=len(texts)))[1:-1],
    )


def _hash_words(words) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, map(str.encode, words))
    return np.fromiter(digests, np.uint64, len(words)).view(np.int64)
