"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, since its upper bitmaps would be all ones.
Instead, sets are partitioned into tiles of bounded size, each with its own tree, and Spark
co-locates only the parts of tiles that may contain a link. No filter causes false negatives:

1. Exclude texts with too many shingles that occur in no other text.
2. Deduplicate identical texts and reduce each set to its shared shingles, rarest first.
3. Traverse each dense cluster's trees against its centre; the close sets form a core.
4. Prefix filtering: pair each set with the tiles where its prefix overlaps that of a set outside
   its core.
5. Traverse the trees of each tile pair together and reduce their links to a spanning forest.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.components import (
    LINK_SUMMARY_SCHEMA,
    group_duplicates,
    summarize_links,
)
from stockwright.llm.crowds import (
    CORE_MEMBER_SCHEMA,
    NO_CORE,
    share_no_core,
    select_pivots,
    summarize_core_links,
    with_cores,
)
from stockwright.llm.frames import (
    checkpoint,
    fingerprint,
    running_sum,
    salted_join,
    join_lookup,
)
from stockwright.llm.shingles import compute_shingle_sets
from stockwright.llm.signature_tree import build_tree, join_trees, build_token_bitmaps
from stockwright.llm.texts import text_or_empty

SETS_PER_TILE = 512

# The prefilter samples this multiple of the fraction of shingles that must be proven unique.
_SCREEN_MARGIN = 1.5
# Number of shingles that a set in a dense cluster uses to look up its pivot.
_ANCHORS = 8
_SIMILARITY_SORT_KEYS = ["core", "min_hash", "n_shingles", "node"]


def jaccard_join(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    tile_shingles: int = 1 << 18,
    crowd_size: int = SETS_PER_TILE,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets are at least ``percent`` Jaccard-similar.

    Adds ``n_shingles``, ``n_links`` (number of other rows linked directly) and ``component_id``
    (the smallest id in the connected component, null if there is none). A text shorter than
    ``width`` words is a single shingle. Texts that are null or have no words are never linked.
    Duplicate rows link like any other identical texts.

    Each task holds two tiles of about ``tile_shingles`` shingles each. In a cluster of more than
    ``crowd_size`` near-duplicates, those within half the threshold distance of the centre are
    processed in linear time; the rest are compared with the whole cluster. Neither setting affects
    the result. If ``count_links`` is false, ``n_links`` is omitted and all texts that link to one
    central text, such as pages from the same template, are processed in linear time.
    """
    groups = _group_similar_texts(
        docs, percent, width, tile_shingles, crowd_size, count_links
    )
    count_cols = ["n_links"] if count_links else []
    lookup_df = groups.select("key", "n_shingles", *count_cols, "component_id")
    key_counts = groups.select("key", F.col("copies").alias("count"))
    result_df = join_lookup(docs, {"key": _text_key()}, lookup_df, key_counts)
    doc_id = F.col("doc_id").cast("bigint")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        doc_id
    )
    return result_df.withColumn("component_id", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    tile_shingles: int = 1 << 18,
    crowd_size: int = SETS_PER_TILE,
) -> DataFrame:
    """Keep one unchanged row with the smallest id from each :func:`jaccard_join` component.

    Texts without words are not duplicates of each other, so one row is kept per id with such a
    text. Link counts are not needed, so a cluster's core includes every text linked to its pivot.
    """
    groups = _group_similar_texts(
        docs, percent, width, tile_shingles, crowd_size, count_links=False
    )
    doc_id = F.col("doc_id")
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    key = F.when(has_words, _text_key()).otherwise(fingerprint(F.col("text"), doc_id))
    by_key = docs.select(
        "doc_id", key.alias("key"), F.struct("*").alias("row")
    ).groupBy("key")
    deduplicated = by_key.agg(
        F.min_by("row", F.struct(doc_id.isNull(), doc_id)).alias("row")
    )
    return deduplicated.join(groups.filter(~F.col("leads")), "key", "left_anti").select(
        "row.*"
    )


def _text_key() -> Column:
    return fingerprint(text_or_empty())


def _group_similar_texts(
    docs: DataFrame,
    percent: int,
    width: int,
    tile_shingles: int,
    crowd_size: int,
    count_links: bool,
) -> DataFrame:
    """Return each distinct text's group. ``n_links`` is valid only if ``count_links`` is true."""
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width positive")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    isolated_texts = checkpoint(_find_isolated_texts(texts, percent, width))
    sets = checkpoint(_build_distinct_sets(texts, isolated_texts, width))
    postings = sets.select(
        "node", "copies", "n_shingles", F.explode("shingles").alias("shingle")
    )
    counts = checkpoint(postings.groupBy("shingle").count().filter(F.col("count") > 1))
    shared = checkpoint(_collect_shared_shingles(postings, counts, percent, crowd_size))
    clustered = shared.filter(F.size("anchors") > 0)
    unclustered = shared.filter(F.size("anchors") == 0).withColumn(
        "core", F.lit(NO_CORE)
    )
    members = checkpoint(
        _find_core_members(clustered, counts, percent, tile_shingles, count_links)
    )
    assigned = (
        with_cores(clustered, members).unionByName(unclustered).drop("anchors", "merit")
    )
    tiles = checkpoint(_assign_tiles(assigned, tile_shingles))

    def join_cell(cell: pa.Table) -> pa.Table:
        return _join_cell(cell, percent)

    cells = _cell_members(tiles, counts, percent).groupBy("low_tile", "high_tile")
    nodes = sets.drop("shingles").withColumn("linkable", F.col("n_shingles") > 0)
    links = cells.applyInArrow(join_cell, LINK_SUMMARY_SCHEMA).unionByName(
        summarize_core_links(members)
    )
    return checkpoint(group_duplicates(nodes, links))


def _sample_shingles(text: Column, width: int, fraction: float = 1.0) -> Column:
    """Return a text's set ``size`` and ``shingles`` in the lowest ``fraction`` of hash space."""
    max_hash = min(int(fraction * 2**64), 2**64) - 2**63 - 1

    @F.arrow_udf("size bigint, shingles array<bigint>")
    def sample_batch(texts: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(texts, width)
        sizes = pa.array(map(len, sets), pa.int64())
        sampled = pa.array(
            [hashes[hashes <= max_hash] for hashes in sets], pa.list_(pa.int64())
        )
        return pa.StructArray.from_arrays([sizes, sampled], ["size", "shingles"])

    return sample_batch(text)


def _find_isolated_texts(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Find texts with so many unique shingles that they can link only to exact duplicates.

    The check counts every occurrence of the shingles in one part of the hash range. Texts for
    which that sample is inconclusive proceed to the join.
    """
    sampled = _sample_shingles(
        F.col("text"), width, _SCREEN_MARGIN * (100 - percent) / 100
    )
    postings = texts.select(*_text_hash(), sampled.alias("found")).select(
        "text_hash",
        "text_bytes",
        "found.size",
        F.explode("found.shingles").alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("text_hash").alias("text_hash"),
        F.max("text_hash").alias("other_hash"),
        F.min("text_bytes").alias("text_bytes"),
        F.min("size").alias("lone_size"),
    )
    unique_shingles = shingle_stats.filter(F.col("text_hash") == F.col("other_hash"))
    counts = unique_shingles.groupBy("text_hash", "text_bytes", "lone_size").count()
    return counts.filter(
        100 * F.col("count") > (100 - percent) * F.col("lone_size")
    ).drop("count")


def _text_hash() -> tuple[Column, Column]:
    return F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias(
        "text_bytes"
    )


def _build_distinct_sets(
    texts: DataFrame, isolated_texts: DataFrame, width: int
) -> DataFrame:
    """Assign each distinct text a node id and compute its shingles unless it is isolated.

    Duplicates are combined map-side, then matched with ``isolated_texts`` in the same shuffle.
    """
    combined = texts.select("*", *_text_hash()).unionByName(
        isolated_texts, allowMissingColumns=True
    )
    distinct = combined.groupBy("text_hash", "text_bytes").agg(
        F.min("doc_id").alias("first_id"),
        F.count("text").alias("copies"),
        F.first("text", ignorenulls=True).alias("text"),
        F.max("lone_size").alias("lone_size"),
    )
    candidate_text = F.when(F.col("lone_size").isNull(), F.col("text")).otherwise("")
    return distinct.withColumn("found", _sample_shingles(candidate_text, width)).select(
        F.monotonically_increasing_id().alias("node"),
        _text_key().alias("key"),
        "first_id",
        "copies",
        F.coalesce("lone_size", "found.size").alias("n_shingles"),
        "found.shingles",
    )


def _prefix_length(percent: int) -> Column:
    """Return the length of the shared-shingle prefix (rarest first) that any match must overlap."""
    return (
        F.size("shingles") - F.ceil(F.col("n_shingles") * percent / 100).cast("int") + 1
    )


def _collect_shared_shingles(
    postings: DataFrame, counts: DataFrame, percent: int, crowd_size: int
) -> DataFrame:
    """Return the candidate sets, reduced to the shingles they share with other sets.

    A set whose prefix includes frequent shingles (in more than ``crowd_size`` sets) gets
    ``anchors``: the lowest hashes in the rarer half of its frequent shingles. Its ``merit`` is
    proportional to its cosine similarity to the mean set.
    """
    shared = salted_join(postings, counts, ["shingle"], counts).filter(
        F.col("count").isNotNull()
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    sets = shared.groupBy("node", "copies", "n_shingles").agg(
        by_rarity.alias("shingles"),
        F.count_if(F.col("count") <= crowd_size).cast("int").alias("n_rare"),
        (F.sum("count") / F.sqrt("n_shingles")).alias("merit"),
    )
    n_rare = F.col("n_rare")
    half_size = F.when(
        _prefix_length(percent) > n_rare, F.ceil((F.size("shingles") - n_rare) / 2)
    )
    rarer_half = F.slice("shingles", n_rare + 1, half_size.otherwise(0).cast("int"))
    anchors = F.slice(F.sort_array(rarer_half), 1, _ANCHORS)
    annotated = sets.withColumns(
        {"min_hash": F.array_min("shingles"), "anchors": anchors}
    )
    return annotated.filter(_prefix_length(percent) > 0).drop("n_rare")


def _tile_weight(tile_shingles: int) -> Column:
    """Return the tile capacity that a set uses, in shingles."""
    return F.greatest(F.size("shingles"), F.lit(tile_shingles // SETS_PER_TILE))


def _find_core_members(
    clustered: DataFrame,
    counts: DataFrame,
    percent: int,
    tile_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Find the sets close to their cluster's centre, which is replicated to each of its tiles.

    Counting links requires all members to link to each other, so they must be within half the
    threshold distance of the cluster's majority set. Otherwise, linking to the pivot is enough.
    """
    entries = clustered.select("node", "merit", F.explode("anchors").alias("shingle"))
    assigned = checkpoint(
        clustered.join(select_pivots(entries, ["shingle"], counts), "node")
    )
    n_tiles = F.least(
        F.ceil(F.sum(_tile_weight(tile_shingles)) / tile_shingles), F.count("*")
    )
    cores = assigned.groupBy("core").agg(
        n_tiles.alias("n_tiles"), F.count("*").alias("count")
    )
    candidates = salted_join(assigned, cores, ["core"], cores)
    if count_links:
        centres, core_percent = _build_majority_sets(candidates), (100 + percent) / 2
    else:
        pivots = clustered.withColumnRenamed("node", "core")
        centres, core_percent = pivots.join(cores, "core"), percent
    assigned_tile = F.pmod(F.xxhash64("node"), F.col("n_tiles")).alias("tile")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("tile")
    cells = candidates.select(
        *_SIMILARITY_SORT_KEYS, "copies", "shingles", assigned_tile
    ).unionByName(
        centres.select("core", "n_shingles", "shingles", all_tiles),
        allowMissingColumns=True,
    )

    def filter_near_centre(cell: pa.Table) -> pa.Table:
        return _filter_near_centre(cell, core_percent)

    return cells.groupBy("core", "tile").applyInArrow(
        filter_near_centre, CORE_MEMBER_SCHEMA
    )


def _build_majority_sets(candidates: DataFrame) -> DataFrame:
    """Collect the shingles that occur in more than half of each core's candidate sets.

    A majority set is always smaller than twice the mean size of those sets.
    """
    shingles = candidates.select(
        "core", "n_tiles", "count", F.explode("shingles").alias("shingle")
    )
    votes = shingles.groupBy(*shingles.columns).agg(F.count("*").alias("votes"))
    majority = votes.filter(2 * F.col("votes") > F.col("count")).groupBy(
        "core", "n_tiles"
    )
    return majority.agg(
        F.collect_list("shingle").alias("shingles"), F.count("*").alias("n_shingles")
    )


def _assign_tiles(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Partition sets into tiles, sorting similar sets together. Oversized sets get a tile each."""
    weight = _tile_weight(tile_shingles)
    weighted = sets.withColumns({"room": weight, "is_huge": weight > tile_shingles})
    cumulative = running_sum(
        weighted, "is_huge", _SIMILARITY_SORT_KEYS, "room", "filled"
    )
    shared_tile = F.floor(F.col("filled") / tile_shingles)
    tile = F.when(F.col("is_huge"), -1 - F.col("node")).otherwise(shared_tile)
    return cumulative.select(*sets.columns, tile.alias("tile"))


def _cell_members(tiles: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """Replicate each set to every cell that pairs its tile with a tile that may contain a match.

    Sets with the same tile, core and minimum hash probe as one group, using the union of their
    prefixes. Each core has its own index of tiles, which excludes the core's own sets.
    """
    group_keys = ["tile", "core", "min_hash"]
    prefix = F.explode(F.slice("shingles", 1, _prefix_length(percent)))
    prefixes = tiles.select(*group_keys, "n_shingles", prefix.alias("shingle")).groupBy(
        "shingle", *group_keys
    )
    probes = prefixes.agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")
    )
    prefix_index = probes.groupBy(
        "shingle", F.col("tile").alias("other_tile"), F.col("core").alias("other_core")
    ).agg(F.min("least").alias("other_least"), F.max("most").alias("other_most"))
    core_probes = (
        probes.filter(F.col("core") != NO_CORE).select("shingle", "core").distinct()
    )
    core_index = salted_join(prefix_index, core_probes, ["shingle"], counts).filter(
        "core != other_core"
    )
    combined_index = prefix_index.withColumn("core", F.lit(NO_CORE)).unionByName(
        core_index
    )
    candidate_tiles = (
        salted_join(probes, combined_index, ["shingle", "core"], counts)
        .filter(100 * F.col("other_most") >= percent * F.col("least"))
        .filter(100 * F.col("most") >= percent * F.col("other_least"))
        .groupBy(*group_keys)
        .agg(F.collect_set("other_tile").alias("other_tiles"))
    )
    members = tiles.join(candidate_tiles, group_keys).withColumn(
        "other_tile", F.explode("other_tiles")
    )
    return members.select(
        F.least("tile", "other_tile").alias("low_tile"),
        F.greatest("tile", "other_tile").alias("high_tile"),
        *["tile", *_SIMILARITY_SORT_KEYS, "copies", "shingles"],
    )


def _join_cell(cell: pa.Table, percent: int) -> pa.Table:
    """Join the sets of two tiles, or self-join a single tile."""
    cell = cell.sort_by(
        [(name, "ascending") for name in ["tile", *_SIMILARITY_SORT_KEYS]]
    )
    left_rows, right_rows = (
        np.flatnonzero(cell["tile"].to_numpy() == cell[side].to_numpy())
        for side in ["low_tile", "high_tile"]
    )
    left_idx, right_idx = _find_similar_pairs(cell, left_rows, right_rows, percent)
    cores = cell["core"].to_numpy()
    no_shared_core = share_no_core(cores[left_idx], cores[right_idx])
    return summarize_links(cell, left_idx[no_shared_core], right_idx[no_shared_core])


def _filter_near_centre(cell: pa.Table, percent: float) -> pa.Table:
    """Keep a tile's sets at least ``percent`` similar to the centre (the row with a null node)."""
    cell = cell.sort_by([(name, "ascending") for name in _SIMILARITY_SORT_KEYS])
    is_centre = cell["node"].is_null().to_numpy()
    _, match_idx = _find_similar_pairs(
        cell, np.flatnonzero(is_centre), np.flatnonzero(~is_centre), percent
    )
    return cell.select(["node", "copies", "core"]).take(match_idx)


def _find_similar_pairs(
    cell: pa.Table, left_rows: np.ndarray, right_rows: np.ndarray, percent: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar left/right pairs by traversing a tree over each side."""
    sets = cell["shingles"].combine_chunks()
    sizes = cell["n_shingles"].to_numpy()
    bitmaps = build_token_bitmaps(
        sets.flatten().to_numpy(), sets.value_parent_indices().to_numpy(), len(sets)
    )
    left = build_tree(bitmaps[left_rows], sizes[left_rows])
    right = (
        left
        if np.array_equal(left_rows, right_rows)
        else build_tree(bitmaps[right_rows], sizes[right_rows])
    )
    left_idx, right_idx = join_trees(left, right, percent)
    return left_rows[left_idx], right_rows[right_idx]
