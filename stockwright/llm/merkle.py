"""Build a Merkle manifest with one root hash per corpus and an inclusion proof per document.

Each source has a tree over its documents, and a top-level tree combines the sources' subroots. A
parent is the SHA-256 of its children's digests as lowercase hex. Proofs are built by pointer
jumping: each node stores the siblings on the path to an ancestor, and a self-join appends that
ancestor's path, doubling the distance covered. Ten billion documents need five such joins.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.frames import ROWS_PER_SLICE, checkpoint, running_sum, salted_join
from stockwright.operators.lookup import salted_lookup_join

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Limit on the bottom-level nodes collected into one row. Sets how many levels one shuffle builds.
_BLOCK_NODES = 256

# Tree names preserve source sort order: "" for a null source, otherwise "s" plus the source.
_SOURCE_MARK, _TOP_TREE = "s", "top"


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    texts = [F.col(name).cast("string") for name in fields]
    prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(part, F.lit("-")) for part in prefixed)), 256)


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fanout: int = 3
) -> DataFrame:
    """Return one row per document with doc_id, source, position, leaf, subroot, root and proof.

    Within a source, leaves are sorted by ``doc_id`` (nulls last), then digest; ``position`` is the
    zero-based index. Subroots are sorted by source (nulls first). Each group of ``fanout``
    consecutive nodes gets a parent until one node remains; the last group may be smaller. ``proof``
    lists the ``left`` and ``right`` siblings at each level up to the root, as 32 bytes each.

    Null and the empty string hash differently, and texts are never truncated. Duplicate rows get
    separate leaves. Only ``fields`` are hashed. Empty input returns no rows.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    tree = F.coalesce(
        F.concat(F.lit(_SOURCE_MARK), F.col("source").cast("string")), F.lit("")
    )
    leaves = docs.select(
        tree.alias("tree"),
        F.col("doc_id").cast("bigint"),
        leaf_hash(fields).alias("digest"),
        # Tiebreaker that lets duplicate rows spread across range partitions.
        F.monotonically_increasing_id().alias("copy"),
    )
    leaf_order = [F.asc_nulls_last("doc_id"), "digest", "copy"]
    source_nodes = _build_tree_nodes(
        _with_index(checkpoint(leaves), leaf_order), fanout
    )
    subroots = source_nodes.filter("is_root").withColumn("tree", F.lit(_TOP_TREE))
    subroots = checkpoint(_with_index(checkpoint(subroots), ["node"]))
    top_nodes = _build_tree_nodes(subroots, fanout)

    # Link each subroot to its leaf in the top-level tree. This hop adds no siblings to the proof.
    subroot_links = subroots.withColumns(
        {"ancestor": _node_key(F.lit(0), F.col("index")), "subroot": F.unhex("digest")}
    )
    tree_links = source_nodes.filter(~F.col("is_root")).unionByName(top_nodes)
    pointers = tree_links.unionByName(
        subroot_links.drop("tree", "index"), allowMissingColumns=True
    )
    (source_height,) = subroots.agg(F.zeroifnull(F.max("node.level"))).first()
    root, top_height = top_nodes.filter("is_root").select(
        "digest", "node.level"
    ).first() or ("", 0)
    paths = _apply_pointer_jumping(
        pointers.drop("is_root"), source_height + 1 + top_height, fanout
    )
    tree_name = F.col("node.tree")
    return paths.filter((tree_name != _TOP_TREE) & (F.col("node.level") == 0)).select(
        "doc_id",
        F.when(
            tree_name != "", F.substr(tree_name, F.lit(len(_SOURCE_MARK) + 1))
        ).alias("source"),
        F.col("node.index").alias("position"),
        F.col("digest").alias("leaf"),
        _to_hex(F.col("subroot")).alias("subroot"),
        F.lit(root).alias("root"),
        F.col("segment").alias("proof"),
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf hash and its inclusion proof."""

    def hash_parent(digest: Column, level: Column) -> Column:
        return F.sha2(
            F.concat(_to_hex(level["left"]), digest, _to_hex(level["right"])), 256
        )

    return F.aggregate(proof, leaf, hash_parent)


def proof_to_hex(proof: Column) -> Column:
    """Concatenate a proof's sibling hashes as hex, level by level and from left to right."""
    levels = F.transform(
        proof, lambda level: _to_hex(F.concat(level["left"], level["right"]))
    )
    return F.array_join(levels, "")


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each document's manifest row, with ``folded_root`` and ``verified`` added.

    A document is verified if its current hash and the stored proof reproduce the stored root. If
    several manifest rows share its id, the first with a matching leaf hash is used, falling back to
    the first for that id. An id missing from the manifest gets nulls and fails verification.
    """
    # Wrap the id in a struct to make the join key null-safe.
    doc_key = F.struct(F.col("doc_id").cast("bigint").alias("id"))
    entry_key = F.struct("source", "position")
    doc_hashes = checkpoint(
        docs.select(doc_key.alias("owner"), leaf_hash(fields).alias("found"))
    )
    entries = manifest.withColumns({"owner": doc_key, "entry": entry_key}).drop(
        "doc_id"
    )
    skewed_keys = checkpoint(
        doc_hashes.groupBy("owner").count().filter(F.col("count") > ROWS_PER_SLICE)
    )

    leaf_groups = entries.groupBy("owner", F.col("leaf").alias("found"))
    first_by_leaf = leaf_groups.agg(F.min("entry").alias("own"))
    first_by_id = first_by_leaf.groupBy("owner").agg(F.min("own").alias("first"))
    matched = salted_join(doc_hashes, first_by_leaf, ["owner", "found"], skewed_keys)
    resolved = salted_join(matched, first_by_id, ["owner"], skewed_keys).select(
        "owner", "found", F.coalesce("own", "first").alias("entry")
    )
    with_proofs = salted_join(resolved, entries, ["owner", "entry"], skewed_keys)
    with_roots = with_proofs.withColumns(
        {
            "doc_id": F.col("owner.id"),
            "folded_root": compute_root_from_proof(F.col("found"), F.col("proof")),
        }
    )
    is_verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    return with_roots.select(
        *manifest.columns, "folded_root", is_verified.alias("verified")
    )


def audit_corpus(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return a ``finding`` for each ``doc_id`` that fails an audit against the trusted ``root``.

    An id is ``added`` or ``removed`` if it has more or fewer rows than in the manifest, and
    otherwise ``changed`` if any of its rows fails verification. Rewriting the manifest therefore
    cannot hide a modified document. A document deleted from both is detectable only from the root
    of a rebuilt manifest. All null ids count as one id. An unchanged corpus returns no rows.
    """
    checked = verify_documents(docs, manifest.withColumn("root", F.lit(root)), fields)
    actual = checked.select("doc_id", F.lit(1).alias("surplus"), "verified")
    expected = manifest.select(
        "doc_id", F.lit(-1).alias("surplus"), F.lit(True).alias("verified")
    )
    finding = (
        F.when(F.sum("surplus") > 0, "added")
        .when(F.sum("surplus") < 0, "removed")
        .when(~F.bool_and("verified"), "changed")
    )
    findings = (
        actual.unionByName(expected).groupBy("doc_id").agg(finding.alias("finding"))
    )
    return findings.dropna(subset="finding")


def _apply_pointer_jumping(pointers: DataFrame, depth: int, fanout: int) -> DataFrame:
    """Double each pointer's stride until it spans ``depth`` hops. The root points to itself."""
    level = F.col("node.level")
    is_top = F.col("node.tree") == _TOP_TREE
    for stride in (1 << i for i in range((depth - 1).bit_length())):
        pointers = checkpoint(pointers)
        ancestors = pointers.filter(is_top | (level > 0)).select(
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "segment", "subroot").alias("onward"),
        )
        # Prune the levels that leaf pointers skip in all remaining iterations.
        active = pointers.filter(is_top | (level % (2 * stride) == 0))
        if fanout**stride <= _BLOCK_NODES:
            joined = active.join(ancestors, "ancestor")
        else:
            joined = salted_lookup_join(
                active, ancestors, ["ancestor"], "node", _BLOCK_NODES
            )
        pointers = joined.withColumns(
            {
                "ancestor": F.col("onward.ancestor"),
                "segment": F.concat("segment", "onward.segment"),
                "subroot": F.coalesce("subroot", "onward.subroot"),
            }
        ).drop("onward")
    return pointers


def _with_index(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    numbered = running_sum(
        df.withColumn("one", F.lit(1)), "tree", order_by, "one", "index"
    )
    return numbered.withColumn("index", F.col("index") - 1).drop("one")


def _build_tree_nodes(base_nodes: DataFrame, fanout: int) -> DataFrame:
    """Build all tree nodes from leaf rows with the columns tree, index, digest and doc_id."""
    height = max(int(math.log(_BLOCK_NODES, fanout)), 1)
    stages = []
    while not (stages and base_nodes.isEmpty()):
        blocks = checkpoint(_build_subtree_blocks(base_nodes, fanout, height))
        stages.append(blocks.withColumn("base", F.lit(height * len(stages))))
        base_nodes = blocks.filter(_has_several_nodes(F.lit(height - 1))).select(
            "tree",
            F.col("block").alias("index"),
            F.col("levels")[height][0].alias("digest"),
            F.lit(None).cast("bigint").alias("doc_id"),
        )
    return _build_parent_pointers(reduce(DataFrame.unionByName, stages), fanout, height)


def _build_subtree_blocks(base_nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """Return one row per subtree of the given height, with all of its digests in ``levels``."""

    def append_parent_level(levels: Column, _: Column) -> Column:
        children = F.element_at(levels, -1)
        starts = F.sequence(F.lit(1), F.size(children), F.lit(fanout))
        parents = F.transform(
            starts,
            lambda start: F.sha2(
                F.array_join(F.slice(children, start, fanout), ""), 256
            ),
        )
        return F.concat(levels, F.array(parents))

    block = F.call_function("div", F.col("index"), F.lit(fanout**height)).alias("block")
    members = F.sort_array(F.collect_list(F.struct("index", "digest", "doc_id"))).alias(
        "members"
    )
    base_level = F.array("members.digest").cast("array<array<string>>")
    levels = F.aggregate(
        F.array_repeat(F.lit(0), height), base_level, append_parent_level
    )
    blocks = base_nodes.groupBy("tree", block).agg(members)
    return blocks.select("tree", "block", "members.doc_id", levels.alias("levels"))


def _has_several_nodes(local_level: Column) -> Column:
    """Check whether a block's level has more than one node across the whole tree.

    Blocks fill in order, so this is always true for blocks after the first.
    """
    return (F.col("block") > 0) | (F.size(F.get("levels", local_level)) > 1)


def _build_parent_pointers(blocks: DataFrame, fanout: int, height: int) -> DataFrame:
    """Return one row per node, with its parent as ``ancestor`` and its siblings as ``segment``."""
    local_level = F.col("step")
    local_index = F.col("place")
    levels = blocks.select(
        "*", F.posexplode(F.slice("levels", 1, height)).alias("step", "digests")
    )
    valid_levels = levels.filter(
        (local_level == 0) | _has_several_nodes(local_level - 1)
    )
    nodes = valid_levels.select("*", F.posexplode("digests").alias("place", "digest"))

    widths = F.lit([fanout ** (height - i) for i in range(height)])
    level = F.col("base") + local_level
    index = F.col("block") * F.get(widths, local_level) + local_index
    is_root = (F.col("block") == 0) & (F.size("digests") == 1)
    parent = _node_key(level + 1, F.call_function("div", index, F.lit(fanout)))
    n_left = local_index % fanout
    sibling_spans = {
        "left": (local_index - n_left + 1, n_left),
        "right": (local_index + 2, fanout - 1 - n_left),
    }
    siblings = (
        F.unhex(F.array_join(F.slice("digests", *span), "")).alias(side)
        for side, span in sibling_spans.items()
    )
    return nodes.select(
        _node_key(level, index).alias("node"),
        F.when(is_root, _node_key(level, index)).otherwise(parent).alias("ancestor"),
        F.array_repeat(F.struct(*siblings), (~is_root).cast("int")).alias("segment"),
        "digest",
        F.when(level == 0, F.get("doc_id", local_index)).alias("doc_id"),
        is_root.alias("is_root"),
    )


def _node_key(level: Column, index: Column) -> Column:
    return F.struct("tree", level.alias("level"), index.alias("index"))


def _to_hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))
