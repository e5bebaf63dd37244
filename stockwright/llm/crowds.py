"""Count links within dense near-duplicate clusters without pairwise comparisons.

Jaccard and angular distance satisfy the triangle inequality, so all items within half the distance
threshold of a pivot link to each other. This clique is called a *core*. Its internal link count
follows from its size, so the similarity join only compares its members with items outside it.
Pivot selection affects performance but never correctness.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.frames import salted_join

NO_CORE = -1
CORE_MEMBER_SCHEMA = "node bigint, copies bigint, core bigint"


def select_pivots(
    entries: DataFrame, keys: Sequence[str], key_counts: DataFrame
) -> DataFrame:
    """Select one candidate ``core`` for each node in ``entries`` (node, merit, keys).

    A core is identified by its pivot: the node with the highest ``merit`` among those that share a
    key with the given node, including the node itself.
    """
    pivots = entries.groupBy(*keys).agg(F.max(F.struct("merit", "node")).alias("best"))
    candidates = salted_join(entries.select("node", *keys), pivots, keys, key_counts)
    return candidates.groupBy("node").agg(F.max("best")["node"].alias("core"))


def with_cores(items: DataFrame, members: DataFrame) -> DataFrame:
    """Add a ``core`` column, defaulting to ``NO_CORE`` for items not in ``members``."""
    return items.join(members.select("node", "core"), "node", "left").fillna(
        {"core": NO_CORE}
    )


def summarize_core_links(members: DataFrame) -> DataFrame:
    """Return a link summary (node, parent, n_links) that treats each core as fully connected."""
    cores = members.groupBy("core").agg(
        F.min("node").alias("parent"),
        F.sum("copies").alias("total"),
        F.count("*").alias("count"),
    )
    return salted_join(members, cores, ["core"], cores).select(
        "node", "parent", (F.col("total") - F.col("copies")).alias("n_links")
    )


def share_no_core(cores: np.ndarray, other_cores: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs that share no core and must still be compared by the join."""
    return (cores != other_cores) | (cores == NO_CORE)
