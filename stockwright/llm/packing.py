"""Pack documents into training sequences of several context lengths, and batch them into steps.

Documents are hash-partitioned into pools of a few megabytes, so each pool reflects the corpus's
distribution of lengths and sources. Each pool is tokenized and packed independently, and its token
ids are written without another shuffle. Steps are then balanced by sequence cost across the corpus.
"""

import math
import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.byte_bpe import ENCODE_BYTES, ByteBpe
from stockwright.llm.frames import ROWS_PER_SLICE, running_sum
from stockwright.llm.texts import lengths_to_offsets, text_or_empty, iter_text_slices
from stockwright.llm.windows import fill_windows
from stockwright.llm.word_bpe import broadcast_encoder
from stockwright.operators.lookup import MAX_SALTED_KEYS

_PIECE_SCHEMA = (
    "doc_id: bigint, start: bigint, length: bigint, offset: bigint, doc_tokens: bigint"
)
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, tier bigint, n_tokens bigint, cost bigint, "
    f"pieces array<struct<{_PIECE_SCHEMA}>>, ids binary"
)
_STEP_SCHEMA = "sequence_id bigint, step bigint"

# Per-row overhead added when sizing pools, so that many empty texts cannot overload one pool.
_ROW_BYTES = 64
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 1 << 24,
    "parquet.compression.codec.zstd.level": 1,
}


@dataclass(frozen=True)
class PackingSettings:
    """Context lengths (tiers), tokens per training step, and target pool size in bytes."""

    tiers: tuple[int, ...] = (512, 1024, 2048, 4096)
    step_tokens: int = 1 << 20
    pool_bytes: int = 1 << 22

    def __post_init__(self):
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("tiers must be positive and ascending")
        if self.step_tokens < self.tiers[-1] or self.pool_bytes < 1:
            raise ValueError(
                "A step must hold the largest tier, and pool_bytes be positive"
            )


DEFAULT_PACKING = PackingSettings()


class PackedCorpus:
    """Reader for the ``sequences`` and ``steps`` tables stored under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.sequences_path = posixpath.join(path, "sequences")
        self.steps_path = posixpath.join(path, "steps")

    def sequences(self) -> DataFrame:
        """Return one row per sequence, with its ``tier``, ``pieces`` and unpadded token ``ids``.

        Token ids are little-endian unsigned 32-bit integers. ``cost`` is the sum of squared piece
        lengths, which models the cost of intra-document attention.
        """
        return self.spark.read.schema(_SEQUENCE_SCHEMA).parquet(self.sequences_path)

    def steps(self) -> DataFrame:
        """Return the ``step`` of each ``sequence_id``, consecutive from 0, shorter tiers first."""
        return self.spark.read.schema(_STEP_SCHEMA).parquet(self.steps_path)

    def pieces(self) -> DataFrame:
        """Return each piece with its document ``start``, sequence ``offset`` and token ``ids``."""
        exploded = self.sequences().select(
            "sequence_id", "tier", "ids", F.inline("pieces")
        )
        byte_offset, n_bytes = (
            (4 * F.col(name)).cast("int") for name in ["offset", "length"]
        )
        return exploded.withColumn("ids", F.substring("ids", byte_offset + 1, n_bytes))

    def training_rows(self, pad_id: int) -> DataFrame:
        """Return each sequence with its training ``step`` and ``ids`` padded to the tier length.

        ``boundaries`` holds 0 and the end offset of each piece. Attention is restricted to the span
        between consecutive boundaries, and all ids after the last boundary are padding.
        """
        n_bytes = (4 * F.col("tier")).cast("int")
        padding = F.lit(pad_id.to_bytes(4, "little"))
        with_steps = self.sequences().join(self.steps(), "sequence_id")
        return with_steps.select(
            *["step", "sequence_id", "tier"],
            F.rpad("ids", n_bytes, padding).alias("ids"),
            F.array_append("pieces.offset", F.col("n_tokens")).alias("boundaries"),
        )


def pack_documents(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    settings: PackingSettings = DEFAULT_PACKING,
) -> PackedCorpus:
    """Tokenize each text, append ``end_id``, and write sequences and steps to a new ``path``.

    Every token belongs to exactly one piece. At most one sequence per pool is shorter than its
    tier. A step holds sequences of one tier, and a tier's steps are nearly equal in size and cost.

    A null or empty text produces only ``end_id``, and a long text spans several sequences.
    Duplicate rows and rows with a null id are all packed. Only ``doc_id`` and ``text`` are read.
    Ties in length are broken by id, so the result depends only on the rows, unless an id has more
    than ``ROWS_PER_SLICE`` rows: such skewed ids are salted by input partition.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, get_encoder(), end_id, settings.tiers)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    pools = _assign_pools(texts, settings.pool_bytes).groupBy("pool")
    corpus = PackedCorpus(docs.sparkSession, path)
    pools.applyInArrow(pack, _SEQUENCE_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(corpus.sequences_path)
    balance_steps(corpus.sequences(), settings.step_tokens).write.parquet(
        corpus.steps_path
    )
    return corpus


def balance_steps(sequences: DataFrame, step_tokens: int) -> DataFrame:
    """Assign each tier's sequences to steps by descending cost, in serpentine round-robin order.

    Steps within a tier differ in size by at most one sequence, and in cost by at most the cost of
    one sequence.
    """
    costs = sequences.select("sequence_id", "tier", "cost", F.lit(1).alias("one"))
    ranked = running_sum(costs, "tier", [F.desc("cost"), "sequence_id"], "one", "rank")
    step, first_step = F.lit(None).cast("bigint"), 0
    for tier, count in sorted(costs.groupBy("tier").count().collect()):
        n_steps = math.ceil(count / (step_tokens // tier))
        cycle_index = (F.col("rank") - 1) % (2 * n_steps)
        assigned_step = first_step + F.least(cycle_index, 2 * n_steps - 1 - cycle_index)
        step = F.when(F.col("tier") == tier, assigned_step).otherwise(step)
        first_step += n_steps
    return ranked.select("sequence_id", step.alias("step"))


def _assign_pools(texts: DataFrame, pool_bytes: int) -> DataFrame:
    """Add each row's ``pool`` and a row hash, ``lot``, that orders rows with the same id."""
    (total_bytes,) = texts.agg(
        F.sum(F.octet_length("text").cast("bigint") + _ROW_BYTES)
    ).first()
    n_pools = max(round((total_bytes or 0) / pool_bytes), 1)
    row_hash = F.xxhash64(
        "doc_id", "text", F.when(_has_skewed_id(texts), F.spark_partition_id())
    )
    return texts.withColumn("lot", row_hash).withColumn(
        "pool", F.pmod("lot", F.lit(n_pools))
    )


def _has_skewed_id(texts: DataFrame) -> Column:
    counts = texts.groupBy(F.xxhash64("doc_id").alias("id_hash")).count()
    skewed_ids = counts.filter(F.col("count") > ROWS_PER_SLICE).orderBy(
        F.desc("count"), "id_hash"
    )
    return F.xxhash64("doc_id").isin(
        [row.id_hash for row in skewed_ids.take(MAX_SALTED_KEYS)]
    )


def _pack_pool(
    pool: pa.Table, encoder: ByteBpe, end_id: int, tiers: Sequence[int]
) -> pa.Table:
    pool = pool.sort_by([("doc_id", "ascending"), ("lot", "ascending")])
    encoded = _tokenize_texts(pool["text"].combine_chunks(), encoder, end_id)
    tokens, doc_lengths = map(np.concatenate, zip(*encoded))
    sizes, windows = zip(*fill_windows(doc_lengths.tolist(), tiers))
    lengths, doc_indices, starts = np.array(
        [piece for window in windows for piece in window]
    ).T

    piece_offsets = lengths_to_offsets([*map(len, windows)])
    output_offsets = lengths_to_offsets(lengths)
    sequence_offsets = output_offsets[piece_offsets]
    input_offsets = lengths_to_offsets(doc_lengths)[doc_indices] + starts
    ids = np.concatenate(
        [tokens[i : i + n] for i, n in zip(input_offsets.tolist(), lengths.tolist())]
    )
    pieces = {
        "doc_id": pool["doc_id"].take(doc_indices).combine_chunks(),
        "start": starts,
        "length": lengths,
        "offset": output_offsets[:-1]
        - np.repeat(sequence_offsets[:-1], np.diff(piece_offsets)),
        "doc_tokens": doc_lengths[doc_indices],
    }
    id_buffers = [None, pa.py_buffer(4 * sequence_offsets), pa.py_buffer(ids)]
    return pa.table(
        {
            "sequence_id": (pool["pool"][0].as_py() << 32) + np.arange(len(windows)),
            "tier": sizes,
            "n_tokens": np.diff(sequence_offsets),
            "cost": np.add.reduceat(lengths**2, piece_offsets[:-1]),
            "pieces": pa.ListArray.from_arrays(
                piece_offsets.astype(np.int32),
                pa.record_batch(pieces).to_struct_array(),
            ),
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(sizes), id_buffers
            ).cast("binary"),
        }
    )


def _tokenize_texts(texts: pa.Array, encoder: ByteBpe, end_id: int) -> Iterator[tuple]:
    """Yield the concatenated token ids and per-document token counts for each batch of texts."""
    for batch_slice in iter_text_slices(texts, ENCODE_BYTES):
        tokens, lengths = encoder.encode(texts[batch_slice])
        yield np.insert(tokens, np.cumsum(lengths), end_id), lengths + 1
