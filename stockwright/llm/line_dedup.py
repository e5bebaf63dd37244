"""Deduplicate lines by edit distance, using a self-join on deletion variants."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.llm.deletion_variants import (
    generate_deletion_variants,
    is_within_edits,
)
from stockwright.llm.frames import checkpoint, fingerprint, join_lookup
from stockwright.llm.texts import lengths_to_offsets

_DOCUMENT_KEYS = ["id_hash", "text_hash"]
_READING_ORDER = ["no_id", "doc_id", *_DOCUMENT_KEYS, "line_no"]
_VARIANTS_PER_BATCH = 1 << 18


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove every line of ``text`` that is within edit distance ``max_edits`` of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then position. An earlier
    line counts as a match even if it is also removed. Blank lines are always kept. Adds the columns
    ``n_lines`` and ``n_removed``. A null text has no lines and stays null. Rows with the same id
    and text are one document and get the same result; texts that share an id are ordered by hash.

    A candidate line of n characters generates about n ** max_edits deletion variants.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    id_counts = docs.groupBy(_document_keys()["id_hash"].alias("id_hash")).count()
    first_occurrences = checkpoint(_find_first_occurrences(docs, max_edits))
    candidates = checkpoint(
        _with_text(_find_candidate_lines(first_occurrences), docs, id_counts)
    )
    duplicates = _verify_candidate_pairs(
        _find_candidate_pairs(candidates, max_edits), candidates, max_edits
    )
    retained = first_occurrences.join(duplicates, "line_id", "left_anti").groupBy(
        *_DOCUMENT_KEYS
    )
    retained = checkpoint(retained.agg(F.collect_list("line_no").alias("n_removed")))
    return _rebuild_texts(join_lookup(docs, _document_keys(), retained, id_counts))


def _document_keys() -> dict[str, Column]:
    return {"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64("text")}


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _find_first_occurrences(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return the first occurrence and segment hashes of each distinct non-blank line."""
    keyed = docs.select("doc_id", "text").withColumns(_document_keys())
    lines = keyed.select(
        F.col("doc_id").isNull().alias("no_id"),
        *["doc_id", *_DOCUMENT_KEYS],
        F.posexplode(F.split(F.make_valid_utf8("text"), "\n")).alias("line_no", "line"),
    )
    non_blank = lines.filter(~_is_blank(F.col("line"))).withColumn(
        "length", F.length("line")
    )
    occurrences = non_blank.select(
        fingerprint(F.col("line")).alias("line_key"),
        F.struct(*_READING_ORDER, _segment_hashes(max_edits).alias("segments")).alias(
            "place"
        ),
    )
    first_occurrences = occurrences.groupBy("line_key").agg(
        F.min("place").alias("place")
    )
    return first_occurrences.select(
        F.monotonically_increasing_id().alias("line_id"), "place.*"
    )


def _segment_hashes(max_edits: int) -> Column:
    """Return segment hashes such that lines within ``max_edits`` share one (Li et al., 2011).

    At least one of the shorter line's ``max_edits + 1`` segments is unaffected by the edits. Each
    line hashes its own segments and every substring that could match a segment of a shorter line.
    """
    hashes = []
    for length_diff in range(max_edits + 1):
        length = F.greatest(F.col("length") - length_diff, F.lit(0))
        bounds = [
            F.floor(length * float(i) / (max_edits + 1)) for i in range(max_edits + 2)
        ]
        for n_before in range(max_edits + 1):
            n_after = max_edits - n_before
            start = bounds[n_before]
            size = bounds[n_before + 1] - bounds[n_before]
            for shift in range(
                max(-n_before, length_diff - n_after),
                min(n_before, length_diff + n_after) + 1,
            ):
                segment = F.substr("line", start + shift + 1, size)
                hashes.append(F.xxhash64(length, F.lit(n_before), segment))
    return F.array_distinct(F.array(*hashes))


def _find_candidate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that share a segment hash with another line, ranked in reading order."""
    by_segment = lines.select(
        "line_id", F.explode("segments").alias("segment")
    ).groupBy("segment")
    segment_counts = by_segment.agg(
        F.min("line_id").alias("line_id"), F.count("*").alias("n_lines")
    )
    unique_counts = (
        segment_counts.filter(F.col("n_lines") == 1).groupBy("line_id").count()
    )
    total_counts = lines.select(
        "line_id", *_READING_ORDER, F.size("segments").alias("n_segments")
    )
    candidates = total_counts.join(unique_counts, "line_id", "left").filter(
        F.zeroifnull("count") < F.col("n_segments")
    )
    ordered = checkpoint(candidates).orderBy(*_READING_ORDER)
    return ordered.withColumn("rank", F.monotonically_increasing_id())


def _with_text(
    candidates: DataFrame, docs: DataFrame, id_counts: DataFrame
) -> DataFrame:
    doc_candidates = candidates.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_list(F.struct("line_no", "line_id", "rank")).alias("wanted")
    )
    joined = join_lookup(
        docs.select("doc_id", "text"), _document_keys(), doc_candidates, id_counts
    )
    matched = joined.filter(F.col("wanted").isNotNull()).withColumn(
        "lines", F.split("text", "\n")
    )
    lines = matched.select("lines", F.inline("wanted")).select(
        "rank", "line_id", F.make_valid_utf8(F.get("lines", "line_no")).alias("line")
    )
    return lines.distinct()


def _find_candidate_pairs(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Pair each line's ``rank`` with the ranks of ``earlier`` lines that share a deletion variant.

    Lines that produce a variant with the same deletion positions (``gaps``) are interchangeable, so
    only the earliest is joined. Because lines are distinct, the number of rows per variant is
    bounded by its length and the alphabet size.
    """

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _generate_variant_batches(batches, max_edits)

    schema = "rank bigint, variant bigint, gaps array<int>"
    variants = candidates.select("rank", "line").mapInArrow(generate_variants, schema)
    variant_window = Window.partitionBy("variant")
    is_shared = F.min("rank").over(variant_window) < F.max("rank").over(variant_window)
    shared_variants = checkpoint(
        variants.withColumn("is_shared", is_shared).filter("is_shared")
    )
    earliest = shared_variants.groupBy(
        "variant", F.col("gaps").alias("other_gaps")
    ).agg(F.min("rank").alias("earlier"))
    pairs = shared_variants.join(earliest, "variant").filter(
        F.col("earlier") < F.col("rank")
    )
    candidate_pairs = pairs.filter(
        F.size(F.array_union("gaps", "other_gaps")) <= max_edits
    )
    return candidate_pairs.select("rank", "earlier").distinct()


def _generate_variant_batches(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    chunks, n_variants = [], 0
    for batch in batches:
        for rank, line in zip(batch["rank"].to_pylist(), batch["line"].to_pylist()):
            for hashes, gaps in generate_deletion_variants(line, max_edits):
                chunks.append((rank, hashes, gaps.ravel(), *gaps.shape))
                n_variants += len(hashes)
                if n_variants >= _VARIANTS_PER_BATCH:
                    yield _build_variant_batch(chunks)
                    chunks, n_variants = [], 0
    if chunks:
        yield _build_variant_batch(chunks)


def _build_variant_batch(chunks: list[tuple]) -> pa.RecordBatch:
    ranks, hashes, gaps, n_variants, n_gaps = zip(*chunks)
    gap_offsets = lengths_to_offsets(np.repeat(n_gaps, n_variants))
    return pa.record_batch(
        {
            "rank": np.repeat(ranks, n_variants),
            "variant": np.concatenate(hashes),
            "gaps": pa.ListArray.from_arrays(gap_offsets, np.concatenate(gaps)),
        }
    )


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``line_id`` of each candidate confirmed as a duplicate by its edit distance."""

    @F.arrow_udf("boolean")
    def is_near_duplicate(lines: pa.Array, earlier_lines: pa.Array) -> pa.Array:
        pairs = zip(lines.to_pylist(), earlier_lines.to_pylist())
        return pa.array(
            [is_within_edits(*pair, max_edits) for pair in pairs], pa.bool_()
        )

    earlier = candidates.select(
        F.col("rank").alias("earlier"), F.col("line").alias("other")
    )
    pairs = candidate_pairs.join(earlier, "earlier").join(candidates, "rank")
    return pairs.filter(is_near_duplicate("line", "other")).select("line_id")


def _rebuild_texts(docs: DataFrame) -> DataFrame:
    """Rebuild each text from its retained and blank lines.

    ``n_lines`` and ``n_removed`` temporarily hold arrays, to avoid column name collisions.
    """
    lines = F.col("n_lines")
    retained = F.col("n_removed")
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
    )
    text = F.array_join(
        F.transform(retained, lambda line_no: F.get(lines, line_no)), "\n"
    )
    return (
        docs.withColumn("n_lines", F.coalesce(F.split("text", "\n"), F.array()))
        .withColumn(
            "n_removed",
            F.sort_array(F.concat(F.coalesce(retained, F.array()), blank_indices)),
        )
        .withColumns(
            {
                "text": F.when(F.col("text").isNotNull(), text),
                "n_lines": F.size(lines).cast("bigint"),
                "n_removed": (F.size(lines) - F.size(retained)).cast("bigint"),
            }
        )
    )
