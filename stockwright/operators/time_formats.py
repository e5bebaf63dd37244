"""Detect the timestamp format of each export and parse its order timestamps."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import evaluate_once
from stockwright.functions.dates import TIME_PATTERNS, parse_order_time
from stockwright.operators.lookup import salted_lookup_join
from stockwright.sources.scratch import materialize


def detect_time_formats(
    lines: DataFrame, export_col: str, candidates: Iterable[str] = TIME_PATTERNS
) -> DataFrame:
    """Return each export's line ``count`` and the ``time_format`` that parses the most lines.

    Ties go to the format listed first. The format is null if no candidate parses any line.
    """
    scores = (
        F.struct(
            F.count(parse_order_time("order_ts", name)).alias("fits"),
            F.lit(-index).alias("precedence"),
            F.lit(name).alias("name"),
        )
        for index, name in enumerate(candidates)
    )
    best_match = F.greatest(*scores)
    time_format = F.when(best_match["fits"] > 0, best_match["name"]).alias(
        "time_format"
    )
    return lines.groupBy(export_col).agg(F.count("*").alias("count"), time_format)


def parse_by_export(
    lines: DataFrame, export_col: str, time_format: str = ""
) -> DataFrame:
    """Add ``order_time``, parsed with ``time_format`` if given or the export's detected format."""
    if time_format:
        formats = [time_format]
        with_format = lines.withColumn("time_format", F.lit(time_format))
    else:
        formats = TIME_PATTERNS
        detected = materialize(detect_time_formats(lines, export_col))
        with_format = salted_lookup_join(
            lines, detected.drop("count"), [export_col], "order_ts", key_counts=detected
        )
    return parse_by_named_format(with_format, formats)


def parse_by_named_format(lines: DataFrame, formats: Iterable[str]) -> DataFrame:
    """Add ``order_time``, parsed with each line's ``time_format``, which must be in ``formats``."""
    parse_exprs = (
        F.when(F.col("time_format") == name, parse_order_time("order_ts", name))
        for name in formats
    )
    return lines.withColumn("order_time", evaluate_once(F.coalesce(*parse_exprs)))


def malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("order_time").isNull() & (F.col("order_ts") != ""))


def parsing_report(parsed: DataFrame, export_col: str) -> DataFrame:
    """Report parsed, missing and malformed timestamp counts and the time range of each export."""
    has_raw_ts = F.coalesce("order_ts", F.lit("")) != ""
    return parsed.groupBy(export_col, "time_format").agg(
        F.count("order_time").alias("parsed_lines"),
        F.count_if(~has_raw_ts).alias("missing_lines"),
        F.count_if(has_raw_ts & F.col("order_time").isNull()).alias("malformed_lines"),
        F.count_distinct(F.col("order_time").cast("date")).alias("order_days"),
        F.min("order_time").alias("first_order_time"),
        F.max("order_time").alias("last_order_time"),
    )
