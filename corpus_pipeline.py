"""Pipeline that turns raw documents into training shards.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input schema. Null and empty texts have no language, so the first
stage drops them. See each later operator for how it handles such texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from stockwright.llm.decontamination import drop_contaminated
from stockwright.llm.frames import read_corpus_table
from stockwright.llm.jaccard_join import drop_near_duplicates
from stockwright.llm.language_id import drop_unidentified, learn_profiles
from stockwright.llm.mixing import assign_cyclic_weights, mix_sources
from stockwright.llm.queries import N_SHARDS, SOURCE_WEIGHTS
from stockwright.llm.sharding import shard_documents
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.scratch import new_run_folder


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    output: OutputFolder | None = None,
) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Rejected rows are written to ``rejected_languages`` with a reason. Raises an error if the
    corpus has no labels.
    """
    return drop_unidentified(docs, learn_profiles(docs), output)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, Jaccard threshold 0.75)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents to size-balanced shards and add ``size``, ``shard`` and ``slot``."""
    return shard_documents(docs, new_run_folder(spark), N_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", write_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes ``<stage>.parquet`` as input for the next."""
    output = OutputFolder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"output": output} if stage is keep_known_languages else {}
        docs = output.write_table(name, stage(spark, docs, sf_dir, **stage_kwargs))
    return docs
