"""Split order lines into incremental loads by load timestamp."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LOAD_COUNT = 3


@dataclass(frozen=True)
class Load:
    """A batch of order lines that are applied together, named by a hash of its content."""

    lines: DataFrame

    @cached_property
    def name(self) -> str:
        return f"lines-{content_digest(self.lines)}"


def content_digest(df: DataFrame) -> str:
    """Return a short digest of all rows, independent of row order and file layout."""
    hashes = row_hash(df, df.columns).cast("decimal(38)")
    row_count, hash_sum = df.agg(F.count("*"), F.sum(hashes)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def row_hash(df: DataFrame, columns: list[str]) -> Column:
    values = [df[f"`{name}`"] for name in columns]
    return F.xxhash64(*values, *(value.isNull() for value in values))


def split_into_loads(lines: DataFrame, count: int = DEFAULT_LOAD_COUNT) -> list[Load]:
    """Split the lines into ``count`` loads covering equal ``loaded_at`` intervals, oldest first."""
    min_ts, max_ts = lines.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if min_ts is None:
        return []
    end_times = sorted(
        {min_ts + (max_ts - min_ts) * i / count for i in range(1, count + 1)}
    )
    loaded_at = F.col("loaded_at")
    start_filters = [
        F.lit(True),
        *(loaded_at > _timestamp_ntz_literal(end) for end in end_times),
    ]
    return [
        Load(lines.filter(start_filter & (loaded_at <= _timestamp_ntz_literal(end))))
        for start_filter, end in zip(start_filters, end_times)
    ]


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
