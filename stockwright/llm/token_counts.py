"""Count tokens and update the counts incrementally after edits, without re-encoding whole texts.

Each document has a segment tree in a regular column, which can be persisted alongside its text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stockwright.llm.byte_bpe import ENCODE_BYTES, ByteBpe, broadcast_tokenizer
from stockwright.llm.count_tree import CountTree, Leaf
from stockwright.llm.frames import join_lookup
from stockwright.llm.texts import text_or_empty, iter_text_slices

LEAF_BYTES = 256

_COUNT_TREE_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "tree": _COUNT_TREE_TYPE, "n_reencoded": pa.int64()}
)
# A leaf boundary depends on the two characters that follow it.
_CONTEXT = 2


@dataclass
class _EditRegion:
    """Adjacent leaves affected by edits, with their character range and the sorted edits."""

    nodes: range
    start: int
    end: int
    edits: list[dict]

    def edited(self, text: str) -> str:
        parts, cursor = [], self.start
        for edit in self.edits:
            parts += [text[cursor : edit["start"]], edit["inserted"]]
            cursor = max(cursor, edit["end"])
        return "".join([*parts, text[cursor : self.end]])


def count_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Add ``n_tokens`` and the ``count_tree`` for :func:`apply_edits`. A null text has 0 tokens."""
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    @F.arrow_udf(from_arrow_type(_COUNT_TREE_TYPE))
    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = get_tokenizer()
        for texts in batches:
            trees = [
                CountTree.of(leaves) for leaves in _build_leaves(texts, bpe, leaf_bytes)
            ]
            yield pa.array(
                [(tree.chars, tree.tokens) for tree in trees], _COUNT_TREE_TYPE
            )

    return docs.withColumn("count_tree", build_trees(text_or_empty())).withColumn(
        "n_tokens", _root_token_count()
    )


def apply_edits(
    counted_docs: DataFrame,
    edits: DataFrame,
    tokenizer_file: str | None = None,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Apply edits to the ``text`` of counted documents and update ``count_tree`` and ``n_tokens``.

    An edit (doc_id, start, end, inserted) replaces the characters in ``[start, end)``, using
    zero-based offsets into the original text. Only leaves that overlap an edit or its two
    characters of context are re-encoded; ``n_reencoded`` is their character count.

    Out-of-range offsets are clamped. Overlapping deletions are merged, insertions at the same
    offset are applied in code point order, and duplicate edits are applied once. A null ``end``
    deletes nothing and a null ``inserted`` inserts nothing. Edits with a null ``start`` or an
    unmatched id are ignored, and each edit applies to every row with its id. A null text is treated
    as empty and stays null if nothing is inserted.
    """
    get_tokenizer = broadcast_tokenizer(counted_docs.sparkSession, tokenizer_file)

    @F.arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def apply_patches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        bpe = get_tokenizer()
        for columns in batches:
            for rows in iter_text_slices(columns[0], ENCODE_BYTES):
                yield _edit_texts(
                    *(column[rows].to_pylist() for column in columns), bpe, leaf_bytes
                )

    id_hash = F.xxhash64(F.col("doc_id").cast("bigint"))
    id_counts = counted_docs.groupBy(id_hash.alias("id_hash")).count()
    # Reuse the output column n_reencoded for the edits, then the result, to avoid name collisions.
    patches = _build_patches(edits).select(
        id_hash.alias("id_hash"), F.col("edits").alias("n_reencoded")
    )
    result = F.col("n_reencoded")
    stays_null = F.col("text").isNull() & (result["text"] == "")
    return (
        join_lookup(
            counted_docs.drop("n_reencoded"), {"id_hash": id_hash}, patches, id_counts
        )
        .withColumn(
            "n_reencoded", apply_patches(text_or_empty(), "count_tree", "n_reencoded")
        )
        .withColumns(
            {"text": F.when(~stays_null, result["text"]), "count_tree": result["tree"]}
        )
        .withColumns(
            {"n_tokens": _root_token_count(), "n_reencoded": result["n_reencoded"]}
        )
    )


def _root_token_count() -> Column:
    return F.col("count_tree.tokens")[1].cast("bigint")


def _build_patches(edits: DataFrame) -> DataFrame:
    """Group edits into a sorted list per document, merging those with equal start and insertion."""
    start = F.greatest(F.col("start").cast("bigint"), F.lit(0))
    valid_edits = edits.where(
        F.col("doc_id").isNotNull() & F.col("start").isNotNull()
    ).select(
        "doc_id",
        start.alias("start"),
        F.greatest(F.col("end").cast("bigint"), start).alias("end"),
        F.coalesce(F.make_valid_utf8("inserted"), F.lit("")).alias("inserted"),
    )
    merged = valid_edits.groupBy("doc_id", "start", "inserted").agg(
        F.max("end").alias("end")
    )
    sorted_edits = F.sort_array(F.collect_list(F.struct("start", "inserted", "end")))
    return merged.groupBy("doc_id").agg(sorted_edits.alias("edits"))


def _build_leaves(
    texts: pa.Array, bpe: ByteBpe, leaf_bytes: int
) -> Iterator[list[Leaf]]:
    """Yield each text's leaves as (character count, token count) pairs."""
    for rows in iter_text_slices(texts, ENCODE_BYTES):
        chunks, offsets = bpe.split(texts[rows], leaf_bytes)
        char_counts = pc.utf8_length(chunks).to_numpy()
        leaves = list(zip(char_counts.tolist(), bpe.encode(chunks)[1].tolist()))
        yield from (leaves[start:end] for start, end in pairwise(offsets.tolist()))


def _find_edit_regions(tree: CountTree, edits: list[dict]) -> list[_EditRegion]:
    regions: list[_EditRegion] = []
    for edit in edits:
        first_leaf, start = tree.locate(edit["start"] - _CONTEXT)
        last_leaf, last_start = tree.locate(edit["end"])
        if not regions or first_leaf >= regions[-1].nodes.stop:
            regions.append(_EditRegion(range(first_leaf, first_leaf), start, start, []))
        region = regions[-1]
        region.nodes = range(region.nodes.start, max(region.nodes.stop, last_leaf + 1))
        region.end = max(region.end, last_start + tree.chars[last_leaf])
        region.edits.append(edit)
    return regions


def _edit_texts(
    texts: list[str],
    stored_trees: list[dict],
    patches: list,
    bpe: ByteBpe,
    leaf_bytes: int,
) -> pa.Array:
    """Apply edits to multiple documents, re-encoding their affected regions as one batch."""
    trees = [CountTree(**tree) for tree in stored_trees]
    doc_regions = [
        _find_edit_regions(tree, edits or []) for tree, edits in zip(trees, patches)
    ]
    chunks = [
        region.edited(text)
        for text, regions in zip(texts, doc_regions)
        for region in regions
    ]
    reencoded = zip(
        chunks, _build_leaves(pa.array(chunks, pa.large_string()), bpe, leaf_bytes)
    )
    rows = []
    for text, tree, regions in zip(texts, trees, doc_regions):
        parts, replacements, cursor = [], [], 0
        for region, (chunk, leaves) in zip(regions, islice(reencoded, len(regions))):
            parts += [text[cursor : region.start], chunk]
            replacements.append((region.nodes, leaves))
            cursor = region.end
        tree.replace(replacements)
        n_reencoded = sum(map(len, parts[1::2]))
        rows.append(
            ("".join([*parts, text[cursor:]]), (tree.chars, tree.tokens), n_reencoded)
        )
    return pa.array(rows, _EDIT_RESULT_TYPE)
