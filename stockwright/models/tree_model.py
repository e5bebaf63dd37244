"""A tree model together with the category dictionary that it was trained with."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockwright.models.trees import Tree, trees_from_table, trees_to_table
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.tables import read_table


@dataclass(frozen=True)
class TreeModel:
    """Trees and category codes, saved together since codes depend on the training categories."""

    trees: list[Tree]
    dictionary: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeModel":
        """Load a saved model, rejecting mismatched trees and codes left by an interrupted save."""
        trees_df, codes_df = (
            read_table(spark, folder, name) for name in ["boosted_trees", "saved_codes"]
        )
        if _get_model_id(trees_df, "tree_id") != _get_model_id(codes_df, "category"):
            raise ValueError(
                f"{folder} holds trees and codes of different models; train again"
            )
        return cls(trees_from_table(trees_df), codes_df.withMetadata("category", {}))

    def save(self, output: OutputFolder) -> None:
        """Write ``boosted_trees`` (splits, leaf values and covers) and ``saved_codes``."""
        metadata = {"model_id": uuid.uuid4().hex}
        trees_df = trees_to_table(output.spark, self.trees).coalesce(1)
        output.write_table(
            "saved_codes", self.dictionary.withMetadata("category", metadata)
        )
        output.write_table("boosted_trees", trees_df.withMetadata("tree_id", metadata))


def _get_model_id(df: DataFrame, column: str) -> str | None:
    return df.schema[column].metadata.get("model_id")
