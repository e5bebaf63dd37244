"""Identify languages by character n-gram rank order, following Cavnar and Trenkle (1994)."""

import logging
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.llm.texts import text_or_empty, iter_text_slices
from stockwright.sources.outputs import OutputFolder

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# An n-gram of up to three code points is packed into one 63-bit integer.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHARS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class LanguageProfiles:
    """The most frequent n-grams of each language, as parallel arrays sorted by n-gram."""

    languages: list[str]
    size: int
    ngrams: np.ndarray
    language_of: np.ndarray
    rank_of: np.ndarray

    def closest(self, ranked_ngrams: np.ndarray) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance, and its score.

        Each n-gram contributes the difference between its document and profile ranks, capped at
        ``size``, or ``size`` if it is not in the profile. The score is 1 - distance / max distance.
        """
        starts = np.searchsorted(self.ngrams, ranked_ngrams, "left")
        n_entries = np.searchsorted(self.ngrams, ranked_ngrams, "right") - starts
        doc_ranks = np.repeat(np.arange(len(ranked_ngrams)), n_entries)
        entries = (
            np.arange(len(doc_ranks))
            + (starts + n_entries - np.cumsum(n_entries))[doc_ranks]
        )
        rank_scores = np.maximum(
            self.size - np.abs(self.rank_of[entries] - doc_ranks), 0
        )
        scores = np.bincount(
            self.language_of[entries], rank_scores, len(self.languages)
        )
        best = scores.argmax()
        return self.languages[best], scores[best] / (self.size * len(ranked_ngrams))


def learn_profiles(labelled: DataFrame, profile_size: int = 1000) -> LanguageProfiles:
    """Build ranked 1- to 3-gram profiles from all rows that have a ``text`` and a ``lang``.

    Only the profiles are collected to the driver. More than ``MAX_LANGUAGES`` languages raises a
    ``ValueError``. Frequency ties are broken by n-gram length, then by code point.
    """
    alphabet = _build_alphabet()

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                chunk = batch[row_slice].to_pandas()
                for lang, texts in chunk.groupby("lang")["text"]:
                    ngrams, counts = count_ngrams(" ".join(texts), alphabet)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "ngram": ngrams,
                            "count": counts,
                        }
                    )

    texts = labelled.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    counts = texts.mapInArrow(
        count_batch_ngrams, "lang string, ngram bigint, count bigint"
    )
    by_frequency = Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
    entries = (
        counts.groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "ngram", F.row_number().over(by_frequency).alias("rank"))
        .where(F.col("rank") <= profile_size)
        .limit(MAX_LANGUAGES * profile_size + 1)
        .toArrow()
        .sort_by("ngram")
    )
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    ngrams = entries["ngram"].to_numpy()
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(
        languages.tolist(), profile_size, ngrams, language_indices, ranks
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, document_ngrams: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, using only the ``text`` column.

    N-grams are counted over the whole text, and the ``document_ngrams`` most frequent are compared
    with each profile. Ties resolve to the first language in code point order. Texts that are null
    or have no letters get ``und`` with score 0, as do all texts if no language was learned.
    """
    alphabet = _build_alphabet()

    def predict(text: str) -> tuple[str, float]:
        if not profiles.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text, alphabet)
        return profiles.closest(
            ngrams[np.argsort(-counts, kind="stable")[:document_ngrams]]
        )

    @F.arrow_udf("lang string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = [predict(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    result_df = docs.withColumn("lang_pred", predict_batch(text_or_empty()))
    pred = F.col("lang_pred")
    return result_df.withColumn("score", pred["score"]).withColumn(
        "lang_pred", pred["lang"]
    )


def drop_unidentified(
    docs: DataFrame,
    profiles: LanguageProfiles,
    output: OutputFolder | None = None,
    median_fraction: float = 0.5,
) -> DataFrame:
    """Drop rows with no identified language or an unusually low score; return the rest unchanged.

    Larger alphabets give lower and more variable scores, so each language has its own
    ``min_score``. It is computed from reference texts: those predicted as that language and, if
    there is a ``lang`` column, also labelled as it. A text is rejected if its score is 0, or is
    both at most ``median_fraction`` of the reference median and at least three interquartile ranges
    below the first quartile. Languages without reference texts use the lowest of the other minimums.

    Rejected rows are written to ``rejected_languages`` in ``output``: the whole ``row``, with its
    ``lang_pred``, ``score``, ``min_score`` and a ``reject_reason`` of no_letters or low_score.
    Raises ``ValueError`` instead if any text contains letters but no language was learned.
    """
    if (
        not profiles.languages
        and not docs.where(text_or_empty().rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError("No language was learned: no text with letters has a lang")
    label = (
        F.col("lang").cast("string")
        if "lang" in docs.columns
        else F.lit(None).cast("string")
    )
    packed = docs.select("text", label.alias("label"), F.struct("*").alias("row"))
    scratch = OutputFolder(docs.sparkSession)
    scored = scratch.write_table(
        "scored", identify_language(packed, profiles).drop("text")
    )

    language = F.col("lang_pred")
    reference_df = (
        scored.where(language == F.col("label")) if "lang" in docs.columns else scored
    )
    min_score = _minimum_score(
        reference_df.where(language != UNDETERMINED), median_fraction
    )
    reason = F.when(language == UNDETERMINED, "no_letters")
    reason = reason.when(F.col("score") <= min_score, "low_score")
    flagged = scored.drop("label").withColumns(
        {"min_score": min_score, "reject_reason": reason}
    )
    output = output or scratch
    rejected = output.write_table(
        "rejected_languages", flagged.dropna(subset="reject_reason")
    )
    logger.info(
        "%d documents were rejected and written to %s", rejected.count(), output.path
    )
    return flagged.where(F.col("reject_reason").isNull()).select("row.*")


def _minimum_score(reference_df: DataFrame, median_fraction: float) -> Column:
    """Return the score threshold for each row's predicted language.

    Scores are rounded to bound the state of the percentile aggregation.
    """
    rounded = F.round("score", 3)
    quartiles = reference_df.groupBy("lang_pred").agg(
        F.percentile(rounded, [0.25, 0.5, 0.75])
    )
    thresholds = {
        language: max(min(median_fraction * median, q1 - 3 * (q3 - q1)), 0.0)
        for language, (q1, median, q3) in quartiles.collect()
    }
    default_threshold = F.lit(min(thresholds.values(), default=0.0))
    if not thresholds:
        return default_threshold
    threshold_map = F.map_from_arrays(
        F.lit([*thresholds]), F.lit([*thresholds.values()])
    )
    return F.coalesce(threshold_map[F.col("lang_pred")], default_threshold)


def count_ngrams(text: str, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct character 1- to 3-grams in ascending order, and their counts.

    Words are padded with a space on each side, and n-grams never span two words.
    """
    codes = alphabet[np.frombuffer(f" {text}  ".encode("utf-32-le"), np.uint32)]
    partial_counts = []
    for start in range(0, len(codes) - 2, _CHARS_PER_BATCH):
        chunk = codes[start : start + _CHARS_PER_BATCH + 2].astype(np.int64)
        first = chunk[:-2]
        second = chunk[1:-1]
        third = chunk[2:]
        bigrams = first << _CODE_POINT_BITS | second
        trigrams = bigrams << _CODE_POINT_BITS | third
        first_in_word = first != _SPACE
        second_in_word = second != _SPACE
        chunk_ngrams = [
            first[first_in_word],
            bigrams[first_in_word | second_in_word],
            trigrams[second_in_word],
        ]
        partial_counts.append(
            np.unique(np.concatenate(chunk_ngrams), return_counts=True)
        )
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


@cache
def _build_alphabet() -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to a space."""
    chars = map(chr, range(sys.maxunicode + 1))
    folded = (
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in chars
    )
    return np.fromiter(map(ord, folded), np.uint32)
