"""Read Latin-1 order exports from disk or from a table of binary file contents."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import MONTH_FIRST
from stockwright.sources.csv_records import read_records
from stockwright.sources.schemas import TABLE_SCHEMAS, require_columns

ENCODING = "ISO-8859-1"

# Maps each order line column to its CSV header in an export.
HEADERS = {
    "category": "Category Name",
    "order_ts": "order date (DateOrders)",
    "quantity": "Order Item Quantity",
    "sales": "Sales",
    "discount_rate": "Order Item Discount Rate",
    "late_delivery_risk": "Late_delivery_risk",
}
ITEM_ID_HEADERS = ("Order Item Id", "Line Ref")

_INTEGER_PATTERN = r"\A-?\d+\z"
_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"

# The quantifiers are possessive so that a field of any length matches without backtracking.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_FIELD_AND_COMMA_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'


@dataclass(frozen=True)
class ExportFormat:
    """Format options for a shop's order exports.

    ``time_format`` is month_first, iso, day_first or a Spark datetime pattern.
    Set ``single_line_records`` only if no field contains a carriage return or a line feed. It
    skips the extra pass that finds record boundaries in large files.
    """

    time_format: str = MONTH_FIRST
    single_line_records: bool = False


DEFAULT_EXPORT_FORMAT = ExportFormat()


def read_order_csv(
    spark: SparkSession, path: str, export: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> DataFrame:
    """Read typed order lines from an export file, or a folder of exports with the same header.

    An item id column, if present, becomes ``order_item_id``. Extra columns remain strings and keep
    their original headers.
    """
    if export.single_line_records:
        csv_options = {
            "header": True,
            "encoding": ENCODING,
            "escape": '"',
            "enforceSchema": False,
        }
        records = spark.read.csv(path, **csv_options)
    else:
        records = read_records(spark, path, encoding=ENCODING)
    require_columns(path, records.columns, HEADERS.values())
    raw_cols = {
        header: F.col(f"`{header.replace('`', '``')}`") for header in records.columns
    }
    typed_cols = _typed_columns(lambda name: raw_cols.pop(HEADERS[name]))
    if header := next(filter(raw_cols.__contains__, ITEM_ID_HEADERS), None):
        typed_cols.append(
            cast_field(raw_cols.pop(header), "bigint").alias("order_item_id")
        )
    return records.select(*typed_cols, *raw_cols.values())


def read_landing_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream exports from a landing folder as ``order_files`` rows."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = spark.readStream.format("binaryFile").schema(schema).load(path)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.col("content").alias("file_bytes"),
    )


def parse_order_files(files: DataFrame) -> DataFrame:
    """Parse the exports in ``file_bytes`` into typed order lines, each with its ``file_id``.

    Column positions come from each file's header, and a missing required column fails the job.
    Missing fields and unparseable numbers become nulls; no record is dropped.
    """
    files_with_header = _with_records_and_header(files)
    positions = [
        (F.array_position("header", header) - 1).cast("int").alias(name)
        for name, header in HEADERS.items()
    ]
    records = (
        files_with_header.select(
            "file_id",
            F.struct(*positions).alias("positions"),
            _data_records().alias("body"),
        )
        # A plain explode adds an emptiness check that would make Spark split each file twice.
        .withColumn("record", F.explode_outer("body"))
        .filter(F.col("record").isNotNull())
        .withColumn("fields", _split_fields(F.col("record")))
    )
    raw_lines = records.select(
        "file_id",
        *(
            _unquote(F.get("fields", F.col("positions")[name])).alias(name)
            for name in HEADERS
        ),
    )
    return raw_lines.select("file_id", *_typed_columns(F.col))


def parse_raw_records(files: DataFrame) -> DataFrame:
    """Return each record's string ``fields`` with its file's ``header`` (``record_no`` 0)."""
    indexed_record = F.posexplode_outer("records").alias("record_no", "record")
    records = (
        _with_records_and_header(files)
        .select("file_id", "header", indexed_record)
        .dropna(subset="record")
    )
    fields = F.transform(_split_fields(F.col("record")), _unquote)
    return records.withColumn("fields", fields).drop("record")


def _with_records_and_header(files: DataFrame) -> DataFrame:
    records = F.regexp_extract_all(
        F.decode("file_bytes", ENCODING), F.lit(_RECORD_PATTERN), 0
    )
    split_files = files.select("file_id", records.alias("records"))
    return split_files.withColumn(
        "header", F.transform(_split_fields(F.get("records", 0)), _unquote)
    )


def _split_fields(record: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _data_records() -> Column:
    """Return the records after the header, failing the job if a required column is missing."""
    missing_headers = F.array_except(F.lit(list(HEADERS.values())), "header")
    error_message = F.format_string(
        "order file %s lacks the needed columns: %s",
        "file_id",
        F.array_join(missing_headers, ", "),
    )
    data_records = F.slice("records", 2, F.size("records"))
    return F.when(F.size(missing_headers) > 0, F.raise_error(error_message)).otherwise(
        data_records
    )


def _typed_columns(get_raw_col: Callable[[str], Column]) -> list[Column]:
    return [
        cast_field(get_raw_col(name), TABLE_SCHEMAS["order_lines"][name]).alias(name)
        for name in HEADERS
    ]


def cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``.

    Empty fields become null, as do numbers that overflow or are not in plain decimal notation.
    """
    if data_type == "string":
        return F.nullif(text, F.lit(""))
    pattern = _DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(data_type))
