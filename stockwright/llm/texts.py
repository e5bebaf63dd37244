"""Texts as column expressions and as Arrow arrays."""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Array kernels need many times their input in memory, so they take this much text at a time.
SLICE_BYTES = 1 << 21


def text_or_empty() -> Column:
    """The ``text`` column with null as the empty text and bytes that are no UTF-8 as U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of non-null texts with about ``n_bytes`` each. No text is cut."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    even_bytes = starts[-1] // max(round(starts[-1] / n_bytes), 1) + 1
    firsts = np.flatnonzero(np.diff(starts[:-1] // even_bytes, prepend=-1))
    return (
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(texts)])
    )
