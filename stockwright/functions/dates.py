"""Order timestamp parsing and calendar features, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.columns import ColumnOrName, as_column

MONTH_FIRST = "month_first"
ISO = "iso"
DAY_FIRST = "day_first"

# Patterns for timestamps such as "3/7/2024 9:05", "2024-03-07 09:05:00" and "7/3/2024 9:05".
_SLASH_TIMESTAMP_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4} (?:[01]?\d|2[0-3]):[0-5]\d\z"
TIME_PATTERNS = {
    MONTH_FIRST: _SLASH_TIMESTAMP_PATTERN,
    ISO: r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z",
    DAY_FIRST: _SLASH_TIMESTAMP_PATTERN,
}
SATURDAY = 5


def parse_order_time(text: ColumnOrName, time_format: str = MONTH_FIRST) -> Column:
    """Parse an order timestamp as ``timestamp_ntz``, returning null if it is invalid.

    ``time_format`` is month_first, iso, day_first or a Spark pattern such as ``dd.MM.yyyy HH:mm``.
    """
    text = as_column(text)
    if time_format not in TIME_PATTERNS:
        # Only the JSON parser accepts a pattern, needs no time zone and never raises on bad input.
        options = {"timestampNTZFormat": time_format}
        return F.from_json(F.to_json(F.array(text)), "array<timestamp_ntz>", options)[0]
    iso = text if time_format == ISO else _slash_timestamp_to_iso(text, time_format)
    return F.when(text.rlike(TIME_PATTERNS[time_format]), iso.try_cast("timestamp_ntz"))


def _slash_timestamp_to_iso(text: Column, time_format: str) -> Column:
    year = F.substring_index(F.substring_index(text, " ", 1), "/", -1)
    first = F.substring_index(text, "/", 1)
    second = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    month, day = (first, second) if time_format == MONTH_FIRST else (second, first)
    return F.concat_ws(
        " ", F.concat_ws("-", year, month, day), F.substring_index(text, " ", -1)
    )


def month_start(date: ColumnOrName) -> Column:
    return F.trunc(date, "month")


def month_number(date: ColumnOrName) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return 12 * F.year(date) + F.month(date) - 1


def calendar_parts(date: ColumnOrName) -> dict[str, Column]:
    """Return the calendar features of a date. Monday is day 0 and weeks are ISO weeks."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "day_of_week": F.weekday(date),
        "week_of_year": F.weekofyear(date),
        "is_weekend": (F.weekday(date) >= SATURDAY).cast("int"),
    }
