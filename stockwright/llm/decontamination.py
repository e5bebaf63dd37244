"""Detect benchmark contamination with a prefix-filtered join, using only DataFrame operations.

Each window of a benchmark item is a set of word shingles, and a match must contain all of them.
With shingles ordered by corpus frequency, the prefix filter therefore needs only the rarest one.
Only its occurrences are joined, then filtered by length and position, and finally verified.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.frames import checkpoint, fingerprint, salted_join, join_lookup
from stockwright.llm.texts import ascii_lower

# Matches runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"
SHINGLE_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_tokens: int = 4_000_000,
) -> DataFrame:
    """Annotate each document with its overlap with the items in ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Matching is ASCII case-insensitive, and every word in a matched window counts as a hit. Adds
    ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word offsets, end exclusive), ``item_ids``
    (sorted strings) and ``contaminated``.

    Null texts have no words and never match on either side. Duplicate item ids are listed once;
    items with a null id can match but are not listed. Up to ``max_broadcast_tokens`` 8-byte shingle
    hashes are broadcast to prefilter the corpus before the shuffle. Larger benchmarks skip the
    prefilter and produce the same result.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    text_key = fingerprint(F.col("text"))
    texts = docs.select(text_key.alias("text_key"), _words().alias("words"))
    windows = checkpoint(_build_benchmark_windows(benchmark, window_words))
    widths = [row.width for row in windows.select("width").distinct().collect()]
    shingles = _explode_shingles(
        texts.withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
    )
    prefixes = checkpoint(
        _select_rarest_shingles(windows, shingles, max_broadcast_tokens)
    )
    probes = _prefilter_shingles(shingles, prefixes, max_broadcast_tokens)
    hits = checkpoint(
        _aggregate_matches(_find_window_occurrences(probes, prefixes, window_words))
    )
    with_word_counts = docs.withColumn("n_words", F.size(_words()).cast("bigint"))
    key_counts = texts.groupBy("text_key").count()
    annotated = join_lookup(with_word_counts, {"text_key": text_key}, hits, key_counts)
    return annotated.withColumn("contaminated", F.col("n_hit").isNotNull()).withColumns(
        {
            "n_hit": F.zeroifnull("n_hit"),
            "hit_spans": F.coalesce("hit_spans", F.array()),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    packed = docs.select("text", F.struct("*").alias("row"))
    annotated = find_contamination(packed, benchmark, **options)
    return annotated.filter(~F.col("contaminated")).select("row.*")


def _words() -> Column:
    return F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0)


def _normalize_phrase(words: Column) -> Column:
    return ascii_lower(F.array_join(words, " "))


def _explode_start_positions(width: Column | int) -> Column:
    """Generate one row per zero-based start of a ``width``-word window, and always at least one."""
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window with the ids of the items containing it and its shingle width."""
    items = benchmark.select(F.col("item_id").cast("string"), _words().alias("words"))
    window = F.slice("words", F.col("start") + 1, window_words)
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", _explode_start_positions(window_words))
        .select("item_id", _normalize_phrase(window).alias("phrase"))
        .groupBy("phrase")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("words", F.split("phrase", " "))
        .withColumn("width", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    )


def _explode_shingles(texts: DataFrame) -> DataFrame:
    """Explode texts into ``width``-word shingles, adding ``position`` and a hashed ``token``.

    Unicode lowercasing is much cheaper than ASCII-only lowercasing and can only add candidates.
    """
    words = (
        F.when(
            F.col("width") > offset, F.lower(F.get("words", F.col("position") + offset))
        )
        for offset in range(SHINGLE_WORDS)
    )
    with_positions = texts.withColumn(
        "position", _explode_start_positions(F.col("width"))
    )
    return with_positions.withColumn("token", F.xxhash64(*words))


def _prefilter_shingles(
    shingles: DataFrame, targets: DataFrame, max_tokens: int
) -> DataFrame:
    """Semi-join shingles to the tokens in ``targets``, unless there are too many to broadcast."""
    tokens = targets.select("token").distinct()
    if tokens.count() > max_tokens:
        return shingles
    return shingles.join(F.broadcast(tokens), "token", "left_semi")


def _select_rarest_shingles(
    windows: DataFrame, corpus: DataFrame, max_tokens: int
) -> DataFrame:
    """Select each window's rarest shingle, dropping windows with a shingle not in the corpus."""
    shingles = _explode_shingles(windows)
    counts = (
        _prefilter_shingles(corpus.select("token"), shingles, max_tokens)
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(
        F.zeroifnull("count").alias("count"), "token", F.col("position").alias("offset")
    )
    return (
        shingles.join(counts, "token", "left")
        .groupBy("phrase", F.size("words").alias("length"))
        .agg(F.min(sort_key).alias("rarest"), F.first("item_ids").alias("item_ids"))
        .select("phrase", "length", "item_ids", "rarest.*")
        .filter(F.col("count") > 0)
    )


def _find_window_occurrences(
    shingles: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Find matching spans. Each shingle carries only the context needed to verify a window."""
    context_start = F.greatest(
        F.col("position") - max(window_words - SHINGLE_WORDS, 0), F.lit(0)
    )
    context_length = F.col("position") - context_start + window_words
    probes = shingles.select(
        "text_key",
        "token",
        "position",
        F.size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, context_length).alias("context"),
    )
    token_counts = prefixes.select("token", "count").distinct()
    candidates = salted_join(probes, prefixes.drop("count"), ["token"], token_counts)
    start = F.col("position") - F.col("offset")
    end = start + F.col("length")
    passage = F.slice("context", start - F.col("context_start") + 1, F.col("length"))
    in_bounds = (start >= 0) & (end <= F.col("n_words"))
    verified = candidates.filter(
        F.when(in_bounds, _normalize_phrase(passage)) == F.col("phrase")
    )
    return verified.select(
        "text_key",
        "item_ids",
        F.struct(start.alias("start"), end.alias("end")).alias("span"),
    )


def _aggregate_matches(occurrences: DataFrame) -> DataFrame:
    """Aggregate to one row per contaminated text, merging overlapping and adjacent spans."""
    matches = occurrences.groupBy("text_key").agg(
        F.collect_set("span").alias("spans"),
        F.collect_set("item_ids").alias("item_ids"),
    )
    span_positions = F.transform(
        "spans", lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    hits = F.col("hit")
    starts = F.filter(
        hits, lambda pos, index: ~F.get(hits, index - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        hits, lambda pos, index: ~F.get(hits, index + 1).eqNullSafe(pos + 1)
    )
    merged_spans = F.zip_with(
        starts,
        ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
    return matches.withColumn("hit", _sorted_union(span_positions)).select(
        "text_key",
        F.size(hits).cast("bigint").alias("n_hit"),
        merged_spans.alias("hit_spans"),
        _sorted_union(F.col("item_ids")).alias("item_ids"),
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))
