"""Write a corpus as range-coded token ids sorted by ``doc_id``, and read it back.

Parquet is only a container format, used so that Spark commits the files safely on any file system.
Each row is a record of whole documents: their ids, lengths and encoded token blocks. ``part`` is
the ``doc_id`` range partition, and ``part_start`` is the record's token offset in that partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.llm.byte_bpe import ENCODE_BYTES, ByteBpe, broadcast_tokenizer
from stockwright.llm.range_coder import decode_block, encode_block
from stockwright.llm.texts import lengths_to_offsets, text_or_empty, iter_text_slices

_RECORD_SCHEMA = (
    "part_start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "blocks array<binary>"
)
# Blocks are already compressed. Rows are large, so check the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 1 << 23,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize every text, append ``end_id`` and write the ids to the new folder ``path``.

    Documents are sorted by ``doc_id`` ascending, nulls last; rows with duplicate ids are all
    written, ordered by text hash. A null or empty text produces only ``end_id``. Each file holds one
    shuffle partition and each block about ``block_tokens`` tokens, so a long text spans blocks.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _records(
            _tokenize_batches(batches, get_tokenizer(), end_id), block_tokens
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    records = sorted_texts.mapInArrow(encode_partition, _RECORD_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    records.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds its token ids as little-endian
    unsigned 32-bit integers. A corrupt block fails the read.
    """
    records = spark.read.schema(f"{_RECORD_SCHEMA}, part int").parquet(path)
    # One row per file.
    part_sizes = records.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    part_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    with_offsets = records.join(
        F.broadcast(part_sizes.select("part", part_offset.alias("before"))), "part"
    )
    start = F.col("before") + F.col("part_start")
    return with_offsets.select(
        start.alias("start"), "doc_ids", "lengths", "blocks"
    ).mapInArrow(
        _decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], bpe: ByteBpe, end_id: int
) -> Iterator[tuple]:
    """Yield (doc ids, token counts, tokens) for each chunk of documents."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], ENCODE_BYTES):
            tokens, lengths = bpe.encode(batch["text"][rows])
            yield batch["doc_id"][rows], lengths + 1, np.insert(
                tokens, np.cumsum(lengths), end_id
            )


def _records(chunks: Iterator[tuple], block_tokens: int) -> Iterator[pa.RecordBatch]:
    buffer, part_start, n_tokens = [], 0, 0
    for chunk in chunks:
        buffer.append(chunk)
        n_tokens += len(chunk[-1])
        if n_tokens >= block_tokens:
            yield _encode_record(buffer, part_start, block_tokens)
            buffer = []
            part_start = part_start + n_tokens
            n_tokens = 0
    if buffer:
        yield _encode_record(buffer, part_start, block_tokens)


def _encode_record(
    chunks: list[tuple], part_start: int, block_tokens: int
) -> pa.RecordBatch:
    doc_ids, lengths, tokens = zip(*chunks)
    tokens = np.concatenate(tokens)
    blocks = np.array_split(tokens, max(len(tokens) // block_tokens, 1))
    return pa.record_batch(
        {
            "part_start": [part_start],
            "n_tokens": [len(tokens)],
            "doc_ids": pa.array(
                [pa.concat_arrays(doc_ids).to_pylist()], pa.list_(pa.int64())
            ),
            "lengths": [np.concatenate(lengths)],
            "blocks": [[encode_block(block) for block in blocks]],
        }
    )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, blocks in zip(*batch.columns):
            tokens = np.concatenate([decode_block(block) for block in blocks.as_py()])
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(tokens)]
            ids = pa.Array.from_buffers(pa.large_binary(), len(doc_ids), buffers)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": ids.cast(pa.binary()),
                }
            )
