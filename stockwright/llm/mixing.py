"""Mix sources to target weights by systematic sampling, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.frames import (
    checkpoint,
    fingerprint,
    running_sum,
    salted_join,
    join_lookup,
)
from stockwright.operators.ranking import with_global_rank

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Expected copy counts are fixed-point with this many fractional bits, so their sums are exact.
_FRACTION_BITS = 24


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order (nulls last)."""
    ranked = with_global_rank(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank", 0
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", F.get(weights, F.col("rank") % len(cycle)).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_ratio: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target`` and ``copies`` to each document.

    A budget of ``total_ratio`` times the corpus word count is split across sources by ``weights``
    (source, weight). Each target is capped at ``max_repeats`` times the source's size, and the
    excess is redistributed by weight. Within a source, expected copy counts are accumulated in size
    order from one random offset, and a document gets one copy for each integer boundary that its
    interval crosses. Its copy count is therefore the expected value rounded up or down, and a
    source deviates from its target by at most the size of its largest document.

    A null text has size 0, and a null source is treated like any other. A source with no words or
    no positive weight is not sampled; one listed twice uses its larger weight. Rows with the same
    id, source and text are sampled together, as one document with their combined word count. The
    sample depends only on the rows and ``seed``.
    """
    if total_ratio < 0 or max_repeats < 0:
        raise ValueError("total_ratio and max_repeats must not be negative")
    doc_key = fingerprint(F.col("doc_id"), F.col("source"), F.col("text"))
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast(
        "bigint"
    )
    doc_sizes = docs.select(
        doc_key.alias("document"), _source_key(), word_count.alias("size")
    )
    distinct_docs = checkpoint(doc_sizes.groupBy(*doc_sizes.columns).count())
    sources = _with_targets(
        _join_source_weights(distinct_docs, weights), total_ratio, max_repeats
    )
    targets = sources.select("source_key", "source_size", "target")
    sampled = _sample_documents(
        salted_join(distinct_docs, targets, ["source_key"], sources), seed
    )
    plan = sampled.select("document", "size", "source_size", "target", "copies")
    return join_lookup(docs, {"document": doc_key}, plan, distinct_docs)


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each row unchanged, repeated by the copy count that :func:`plan_mix` assigns it."""
    nested = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    plan = plan_mix(nested, weights, **options)
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _source_key() -> Column:
    return fingerprint(F.col("source")).alias("source_key")


def _join_source_weights(distinct_docs: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = distinct_docs.groupBy("source_key").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size"),
        F.count("*").alias("count"),
    )
    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.max(weight).alias("weight")
    )
    return checkpoint(
        sizes.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    )


def _with_targets(
    sources: DataFrame, total_ratio: float, max_repeats: float
) -> DataFrame:
    """Add ``target``, raising the words per unit of weight until uncapped sources fill the budget."""
    cap = F.col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = cap <= F.col("weight") * scale
        remaining = F.sum("source_size") * total_ratio - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        scale_df = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        )
        next_scale = scale_df.first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * scale))
        scale = next_scale


def _sample_documents(docs: DataFrame, seed: int) -> DataFrame:
    scale = 1 << _FRACTION_BITS
    sampling_rate = F.zeroifnull(F.try_divide("target", "source_size"))
    with_expected = docs.withColumn(
        "expected", F.rint(sampling_rate * scale).cast("bigint")
    )
    order_by = [
        F.col("size") * F.col("count"),
        F.xxhash64(F.lit(seed), "document"),
        "document",
    ]
    cumulative = running_sum(
        with_expected, "source_key", order_by, "expected", "expected_so_far"
    )
    end = F.col("expected_so_far") + F.pmod(
        F.xxhash64(F.lit(seed), "source_key"), F.lit(scale)
    )
    start = end - F.col("expected")
    n_copies = F.shiftright(end, _FRACTION_BITS) - F.shiftright(start, _FRACTION_BITS)
    return cumulative.withColumn("copies", n_copies.cast("int"))
