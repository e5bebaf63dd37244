"""Connected components of a similarity graph, computed per task and then across the cluster."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.frames import checkpoint, salted_join

LINK_SUMMARY_SCHEMA = "node bigint, parent bigint, n_links bigint"


def summarize_links(members: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate the links between rows of ``members`` (node, copies) to one row per linked node.

    ``n_links`` sums the copies of the node's neighbours, and ``parent`` is the smallest node in its
    local component. Task output therefore grows with the number of nodes rather than pairs.
    """
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_links = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    parents = nodes.copy()
    while (parents[left] != parents[right]).any():
        np.minimum.at(parents, src, parents[dst])
    return pa.table({"node": nodes, "parent": parents, "n_links": n_links}).filter(
        n_links > 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` (node, parent) with its minimum reachable node, ``component``.

    Follows Liu and Tarjan (2019). Each iteration links a node to the minimum parent of its minimum
    parent and rewires its other edges to their endpoints' parents. Path lengths halve until every
    component is a star. Self-loops and edges with a null endpoint are ignored.
    """
    links = _canonicalize_edges(edges, F.col("node"), F.col("parent"))
    while True:
        parent_nodes = links.select(F.col("parent").alias("node"))
        by_node = links.unionByName(parent_nodes, allowMissingColumns=True).groupBy(
            "node"
        )
        nodes = checkpoint(
            by_node.agg(F.min("parent").alias("lowest"), F.count("*").alias("count"))
        )
        labels = nodes.select("node", F.coalesce("lowest", "node").alias("component"))
        if not nodes.filter(F.col("lowest").isNotNull() & (F.col("count") > 1)).count():
            return labels
        parent_counts = nodes.select(F.col("node").alias("parent"), "count")
        links = salted_join(links, labels.toDF("node", "own"), ["node"], nodes)
        links = salted_join(
            links, labels.toDF("parent", "above"), ["parent"], parent_counts
        )
        new_src = F.when(F.col("parent") == F.col("own"), F.col("node")).otherwise(
            F.col("own")
        )
        links = checkpoint(_canonicalize_edges(links, new_src, F.col("above")))


def group_duplicates(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``leads`` to distinct items using link summaries.

    Each item (node, key, first_id, copies, linkable) represents ``copies`` identical rows, which
    link to each other if it is ``linkable``. ``leads`` marks each component's representative: the
    item with the smallest id, with ties broken by key.
    """
    summaries = checkpoint(summaries)
    link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(summaries.select("node", "parent"))
    labelled = checkpoint(
        items.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "key")
    leaders = labelled.groupBy("component").agg(
        F.min(sort_key).alias("leader"), F.count("*").alias("count")
    )
    exact_duplicate_links = F.when(F.col("linkable"), F.col("copies") - 1).otherwise(0)
    return salted_join(labelled, leaders.drop("count"), ["component"], leaders).select(
        *items.columns,
        (F.zeroifnull("n_links") + exact_duplicate_links).alias("n_links"),
        F.col("leader.first_id").alias("component_id"),
        (F.col("leader.key") == F.col("key")).alias("leads"),
    )


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Return the distinct edges, each directed from its larger to its smaller endpoint."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    return edges.filter(src != dst).select(*endpoints).distinct()
