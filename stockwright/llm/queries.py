"""Queries that run the corpus operators on a data directory's tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.decontamination import find_contamination
from stockwright.llm.embedding_dedup import dedup_embeddings
from stockwright.llm.frames import read_corpus_table
from stockwright.llm.jaccard_join import jaccard_join
from stockwright.llm.language_id import identify_language, learn_profiles
from stockwright.llm.line_dedup import dedup_lines
from stockwright.llm.mixing import assign_cyclic_weights, plan_mix
from stockwright.llm.packing import pack_documents
from stockwright.llm.token_files import read_token_files, write_token_files
from stockwright.llm.url_filter import UrlRule, fit_url_model, classify_urls
from stockwright.sources.scratch import new_run_folder

END_ID = 2
N_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines within one edit of an earlier line."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return dedup_lines(docs).select("doc_id", "text", "n_lines", "n_removed")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors linked by cosine similarity >= 0.95, and mark one per cluster as kept."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return dedup_embeddings(embeddings).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by Jaccard similarity >= 0.75 over five-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(docs, count_links=False).select(
        "doc_id", "n_shingles", "component_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count when sources are mixed with weights 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams shared with benchmark items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a model trained on labelled URLs.

    ``labelled`` has the columns ``url`` and ``verdict``, and defaults to the ``url_labels`` table.
    """
    if labelled is None:
        labelled = read_corpus_table(spark, data_dir, "url_labels")
    pages = read_corpus_table(spark, data_dir, "pages")
    classified = classify_urls(pages, fit_url_model(labelled), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and return an index."""
    path = output_dir or new_run_folder(spark)
    write_token_files(read_corpus_table(spark, data_dir, "documents"), path, END_ID)
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of up to 4,096 tokens, and return each piece's location."""
    docs = read_corpus_table(spark, data_dir, "documents")
    packed = pack_documents(docs, output_dir or new_run_folder(spark), END_ID)
    pieces = packed.pieces().withColumn("ids_crc32", F.crc32("ids"))
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return pieces.join(packed.steps(), "sequence_id").select(*columns, "tier", "step")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_language(docs, learn_profiles(docs.filter(~_is_held_out())))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
