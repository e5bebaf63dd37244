"""Parallel reader for multiline CSV files, whose quoted fields may contain line breaks.

Spark's built-in reader uses one task per multiline file, because a task that starts mid-file cannot
tell whether it is inside quotes. This reader scans the file as lines, using normal input splits:

1. Scan each split to find its final quote state for both initial states: outside and inside quotes.
2. Run a prefix scan over these summaries (generalised quote parity) to resolve the initial states.
3. Assemble lines into records within each split. Only records that span splits are shuffled.

Records end in LF or CRLF. A quote opens a field only at its start, so ``12" pot`` is plain text.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions.columns import evaluate_once
from stockwright.sources.schemas import Schema, arrow_schema, to_ddl
from stockwright.sources.scratch import materialize

# Longer records fail the read. The usual cause is an unclosed quote consuming the rest of the file.
MAX_RECORD_BYTES = 16 << 20

_QUOTED_PATTERN = r'(?:[^"]|"")*'
_UNQUOTED_PATTERN = r'(?:[^",][^,]*)?'
_OPEN_FIELD_PATTERN = (
    rf'(?:(?:"{_QUOTED_PATTERN}")?{_UNQUOTED_PATTERN},)*"{_QUOTED_PATTERN}'
)

# Match lines that end inside quotes, when starting outside and inside quotes respectively.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"^{_OPEN_FIELD_PATTERN}$",
    rf'^{_QUOTED_PATTERN}(?:"{_UNQUOTED_PATTERN},{_OPEN_FIELD_PATTERN})?$',
)

_SPLIT_COLUMNS = ["file", "start", "length", "is_whole_file"]
_OUTCOME_TYPE = (
    "struct<ends_inside:boolean,has_record_end:boolean,head:binary,tail:binary>"
)
_SPLIT_SCAN_SCHEMA = dict.fromkeys(_SPLIT_COLUMNS[:3], "bigint") | {
    "if_outside": _OUTCOME_TYPE,
    "if_inside": _OUTCOME_TYPE,
}
_RECORD_TOO_LONG_MESSAGE = "A CSV record is longer than {} bytes; is a quote left open?"


def read_records(
    spark: SparkSession,
    path: str,
    types: Schema | None = None,
    encoding: str = "UTF-8",
    max_record_bytes: int = MAX_RECORD_BYTES,
    **options: str,
) -> DataFrame:
    """Read a CSV file, or a folder of CSV files with the same header, at any split size.

    Column names come from the header, and columns not in ``types`` are strings. ``options`` are
    passed to Spark's CSV parser. Empty lines are skipped, and a header mismatch fails the job.
    """
    options = {"escape": '"', **options}
    multiline_reader = spark.read.options(
        **options, header=True, multiLine=True, enforceSchema=False, encoding=encoding
    )
    # An LF inside a column name makes Spark treat the header's CRLF as LF, leaving a trailing CR.
    names = (name.removesuffix("\r") for name in multiline_reader.csv(path).columns)
    schema = {name: (types or {}).get(name, "string") for name in names}
    text = spark.read.text(path, lineSep="\n")
    if len(text.columns) > 1:
        # The extra columns are partition columns. Partitioned tables already have task-sized files.
        return multiline_reader.schema(to_ddl(schema)).csv(path)
    decoded = evaluate_once(_decode_record(F.col("record"), encoding))
    records = _records(text, max_record_bytes).withColumn("record", decoded)
    header_check = F.when(F.col("is_header"), _validate_header(list(schema)))
    is_data = header_check.otherwise(F.col("record") != "")
    parsed = records.filter(is_data).select(
        F.from_csv("record", to_ddl(schema), options).alias("row")
    )
    return parsed.select("row.*")


def _records(text: DataFrame, max_bytes: int) -> DataFrame:
    """Return each ``record`` as bytes, including its line ending, with an ``is_header`` flag."""
    # Files below this size are never split, so the size filter avoids reading them in the pre-scan.
    sql_conf = text.sparkSession._jconf
    min_split_bytes = min(
        sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes()
    )
    large_files = text.filter(
        text.metadataColumn("_metadata")["file_size"] > min_split_bytes
    )
    if large_files.isEmpty():
        return _records_within_splits(
            _lines(text).withColumn("starts_inside", F.lit(False)), max_bytes
        )
    splits = materialize(
        _resolve_quote_states(
            _scan_splits(_lines(large_files).filter("NOT is_whole_file"), max_bytes)
        )
    )
    # Safe to broadcast: one small row per split, less than Spark's own scheduling metadata.
    start_states = F.broadcast(splits.select(*_SPLIT_COLUMNS[:3], "starts_inside"))
    local_records = _records_within_splits(
        _lines(text).join(start_states, _SPLIT_COLUMNS[:3], "left"), max_bytes
    )
    return local_records.unionByName(_records_across_splits(splits, max_bytes))


def _lines(text: DataFrame) -> DataFrame:
    metadata = text.metadataColumn("_metadata")
    return text.select(
        F.xxhash64(metadata["file_path"]).alias("file"),
        metadata["file_block_start"].alias("start"),
        metadata["file_block_length"].alias("length"),
        (metadata["file_block_length"] == metadata["file_size"]).alias("is_whole_file"),
        F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("line"),
    )


def _scan_splits(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Return one row per split with its outcome for both initial quote states."""
    schema = arrow_schema(_SPLIT_SCAN_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, chunks in _group_by_split(batches):
            assemblers = {
                "if_outside": _RecordAssembler(False, max_bytes),
                "if_inside": _RecordAssembler(True, max_bytes),
            }
            for chunk in chunks:
                end_states = _line_end_quote_states(chunk)
                for assembler in assemblers.values():
                    assembler.feed(chunk, end_states)
            outcomes = {
                case: assembler.outcome() for case, assembler in assemblers.items()
            }
            yield pa.RecordBatch.from_pylist([split | outcomes], schema)

    return lines.mapInArrow(scan_partition, to_ddl(_SPLIT_SCAN_SCHEMA))


def _resolve_quote_states(scanned_splits: DataFrame) -> DataFrame:
    """Resolve ``starts_inside`` for each split and select the matching outcome.

    A split preserves the quote state, flips it, or resets it to a fixed value. The state after a
    split is therefore the value of the last reset, inverted once for each subsequent flip.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    if_outside = F.col("if_outside.ends_inside")
    if_inside = F.col("if_inside.ends_inside")
    resets = F.when(if_outside == if_inside, if_outside.cast("int") + F.col("flips"))
    ends_inside = (
        F.zeroifnull(F.last(resets, True).over(file_window)) + F.col("flips")
    ) % 2 == 1
    outcome = F.when(F.col("starts_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    return (
        scanned_splits.withColumn(
            "flips", F.count_if(if_outside & ~if_inside).over(file_window)
        )
        .withColumn("ends_inside", ends_inside)
        .withColumn("starts_inside", F.lag("ends_inside", 1, False).over(file_window))
        .withColumn("outcome", outcome)
        .select(*_SPLIT_COLUMNS[:3], "starts_inside", "outcome.*")
    )


def _records_within_splits(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Assemble the records that start and end in the same split."""

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split, chunks in _group_by_split(batches):
            header_pending = split["start"] == 0
            for records in _assemble_records(split, chunks, max_bytes):
                is_header = np.zeros(len(records), bool)
                if header_pending:
                    has_text = pc.match_substring_regex(records, r"[^\r\n]")
                    is_header[pc.indices_nonzero(has_text).to_numpy()[:1]] = True
                    header_pending = not is_header.any()
                yield pa.record_batch({"record": records, "is_header": is_header})

    return lines.mapInArrow(assemble_partition, "record binary, is_header boolean")


def _assemble_records(
    split: dict, chunks: Iterator[pa.Array], max_bytes: int
) -> Iterator[pa.Array]:
    if split["starts_inside"] is None and not split["is_whole_file"]:
        raise RuntimeError(
            "A CSV file or its splits changed after its survey; read it again"
        )
    assembler = _RecordAssembler(bool(split["starts_inside"]), max_bytes)
    for chunk in chunks:
        records = assembler.feed(chunk, _line_end_quote_states(chunk))
        if assembler.overflowed:
            raise ValueError(_RECORD_TOO_LONG_MESSAGE.format(max_bytes))
        yield records
    if split["is_whole_file"] and assembler.tail:
        yield pa.array([assembler.tail])


def _records_across_splits(splits: DataFrame, max_bytes: int) -> DataFrame:
    """Assemble records from a split's tail, any splits with no record end, and the next head."""
    end_count = F.count_if("has_record_end").over(
        Window.partitionBy("file").orderBy("start")
    )
    boundary_ids = {
        "head": F.col("ends") - F.col("has_record_end").cast("int"),
        "tail": F.col("ends"),
    }
    size_error = F.raise_error(_RECORD_TOO_LONG_MESSAGE.format(max_bytes))
    fragment_structs = (
        F.struct(
            boundary_id.alias("seam"), F.coalesce(column, size_error).alias("fragment")
        )
        for column, boundary_id in boundary_ids.items()
    )
    fragments = splits.withColumn("ends", end_count).select(
        "file", "start", F.inline(F.array(*fragment_structs))
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "fragment")))[
        "fragment"
    ]
    record = F.aggregate(sorted_fragments, F.lit(b""), lambda acc, x: F.concat(acc, x))
    grouped = fragments.filter(F.length("fragment") > 0).groupBy("file", "seam")
    return grouped.agg(record.alias("record")).select(
        F.when(F.length("record") > max_bytes, size_error)
        .otherwise(F.col("record"))
        .alias("record"),
        (F.col("seam") == 0).alias("is_header"),
    )


def _decode_record(record: Column, encoding: str) -> Column:
    terminator_length = F.when(F.endswith(record, F.lit(b"\r\n")), 2).otherwise(1)
    content = F.substring(record, F.lit(1), F.length(record) - terminator_length)
    if encoding == "UTF-8":
        return F.make_valid_utf8(content.cast("string"))
    return F.decode(content, encoding)


def _validate_header(names: list[str]) -> Column:
    """Return an expression that is false if the header matches ``names`` and raises otherwise."""
    fields = F.from_csv(
        "record", to_ddl(dict.fromkeys(names, "string")), {"escape": '"'}
    )
    header = (
        F.coalesce(fields[name], F.lit(f"_c{index}"))
        for index, name in enumerate(names)
    )
    error_message = F.concat(
        F.lit(f"A CSV header differs from {','.join(names)}: "), "record"
    )
    return F.when(
        F.array(*header) != F.lit(names), F.raise_error(error_message)
    ).otherwise(False)


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Yield the metadata and consecutive chunks of lines for each split in a partition."""

    def iter_chunks() -> Iterator[tuple[dict, pa.Array]]:
        for batch in filter(len, batches):
            changes = np.diff(
                [batch["file"].to_numpy(), batch["start"].to_numpy()]
            ).any(axis=0)
            for start, end in pairwise(
                [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
            ):
                (split,) = batch.drop_columns("line").slice(start, 1).to_pylist()
                yield split, batch["line"][start:end].cast(pa.binary())

    for split, group in groupby(iter_chunks(), itemgetter(0)):
        yield split, map(itemgetter(1), group)


def _line_end_quote_states(lines: pa.Array) -> np.ndarray:
    """Return whether each line ends inside quotes when starting outside (row 0) or inside (row 1)."""
    has_quote = pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)
    end_states = np.repeat([[False], [True]], len(lines), axis=1)
    quoted = lines.filter(has_quote)
    for states, pattern in zip(end_states, _ENDS_IN_QUOTES_PATTERNS):
        states[has_quote] = pc.match_substring_regex(quoted, pattern).to_numpy(
            zero_copy_only=False
        )
    return end_states


class _RecordAssembler:
    """Assembles the lines of one split into records.

    ``head`` is the end of a record that began in an earlier split, and ``tail`` is the trailing
    incomplete record. Both are discarded once any record exceeds the size limit.
    """

    def __init__(self, starts_inside: bool, max_bytes: int):
        self._starts_inside = self._inside = starts_inside
        self._max_bytes = max_bytes
        self._has_record_end = self.overflowed = False
        self.head = self.tail = b""

    def feed(self, lines: pa.Array, end_states: np.ndarray) -> pa.Array:
        """Consume the next chunk of lines and return the completed records."""
        if_outside, if_inside = end_states
        flips = np.cumsum(if_outside & ~if_inside)
        resets = np.concatenate(
            [[self._inside], (if_outside + flips)[if_outside == if_inside]]
        )
        in_quotes = (resets[np.cumsum(if_outside == if_inside)] + flips) % 2 == 1
        self._inside = bool(in_quotes[-1])

        offsets = np.frombuffer(
            lines.buffers()[1], np.int32, len(lines) + 1, 4 * lines.offset
        )
        data = (
            self.tail
            + lines.buffers()[2][int(offsets[0]) : int(offsets[-1])].to_pybytes()
        )
        record_offsets = np.concatenate(
            [[0], offsets[1:][~in_quotes] - offsets[0] + len(self.tail)]
        )
        self.overflowed |= bool(
            np.diff(record_offsets, append=len(data)).max() > self._max_bytes
        )
        self.tail = b"" if self.overflowed else data[record_offsets[-1] :]
        if len(record_offsets) > 1 and not self._has_record_end:
            self._has_record_end = True
            if self._starts_inside:
                self.head, record_offsets = (
                    data[: record_offsets[1]],
                    record_offsets[1:],
                )
        buffers = [
            None,
            pa.py_buffer(record_offsets.astype(np.int32)),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(record_offsets) - 1, buffers)

    def outcome(self) -> dict:
        fragments = {} if self.overflowed else {"head": self.head, "tail": self.tail}
        return {
            "ends_inside": self._inside,
            "has_record_end": self._has_record_end,
            **fragments,
        }
