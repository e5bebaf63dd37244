"""Tests for raw exports with arbitrary columns and timestamp formats. All exports are synthetic."""

import csv
import io
import re
import shutil
from datetime import datetime

import pytest
from stockwright.functions.dates import parse_order_time
from stockwright.plans import ingest
from tests import brute_force
from tests.awkward_tables import EXPORT_HEADER, write_tables
from tests.support import day, read_parquet_rows


@pytest.mark.parametrize(
    "time_format, valid, invalid",
    [
        ("iso", "2021-03-14 02:30:00", ["2021-3-14 02:30:00", "2021-02-29 02:30:00"]),
        ("day_first", "14/3/2021 2:30", ["3/14/2021 2:30", "14/3/2021 24:00"]),
        (
            "dd.MM.yyyy HH:mm",
            "14.03.2021 02:30",
            ["31.02.2021 02:30", '"', "2021-03-14 02:30:00"],
        ),
    ],
)
def test_parses_only_valid_timestamps_in_given_format(
    spark, time_format, valid, invalid
):
    df = spark.createDataFrame(
        [(text,) for text in [valid, None, "", *invalid]], "text string"
    )
    parsed = [
        row[0] for row in df.select(parse_order_time("text", time_format)).collect()
    ]
    assert parsed == [datetime(2021, 3, 14, 2, 30), *[None] * (len(invalid) + 2)]


@pytest.fixture(scope="module")
def iso_data(awkward_data, tmp_path_factory) -> str:
    """Copy the edge-case tables, converting valid order timestamps to ISO and the rest to null."""
    data_dir = shutil.copytree(awkward_data, tmp_path_factory.mktemp("iso") / "tables")
    lines = read_parquet_rows(awkward_data, "order_lines")
    for line in lines:
        order_ts = brute_force.order_time(line["order_ts"])
        line["order_ts"] = order_ts and order_ts.isoformat(" ")
    return write_tables(
        data_dir, {"order_lines": [tuple(line.values()) for line in lines]}
    )


def test_parses_each_export_with_best_matching_time_format(
    spark, tmp_path, output_dir, caplog
):
    exports = {
        1: ["1/2/2021 9:00", None],
        2: ["2/1/2021 9:00", "13/1/2021 9:00", "14/1/2021 9:00", "1/15/2021 9:00"],
        3: ["2021-01-02 09:00:00", ""],
        4: ["02.01.2021 09:00"],
    }
    lines = [
        (
            0,
            0,
            order_ts,
            "Tents",
            0,
            "",
            1,
            1.0,
            0.0,
            0,
            None,
            datetime(2021, month, 20),
        )
        for month, timestamps in exports.items()
        for order_ts in timestamps
    ]
    data_dir = write_tables(tmp_path, {"order_lines": lines})
    report = sorted(ingest.order_time_formats(spark, data_dir, output_dir).collect())
    assert [row[1:6] for row in report] == [
        ("month_first", 1, 1, 0, 1),
        ("day_first", 3, 0, 1, 3),
        ("iso", 1, 1, 0, 1),
        (None, 0, 0, 1, 0),
    ]
    quantity_by_date = {
        row["order_date"]: row["quantity"]
        for row in read_parquet_rows(output_dir, "daily_demand")
    }
    assert quantity_by_date == {day(1): 3, day(12): 1, day(13): 1}
    quarantined = {
        row["order_ts"] for row in read_parquet_rows(output_dir, "malformed_times")
    }
    assert quarantined == {"1/15/2021 9:00", "02.01.2021 09:00"}
    assert "2021-04-01" in caplog.text
    explicit_format_df = ingest.order_time_formats(
        spark, data_dir, time_format="dd.MM.yyyy HH:mm"
    )
    assert [row.parsed_lines for row in sorted(explicit_format_df.collect())] == [
        0,
        0,
        0,
        1,
    ]


def test_raw_export_profile_matches_csv_reader_reference(spark, data, output_dir):
    texts = (
        (file["file_bytes"] or b"").decode("latin-1")
        for file in read_parquet_rows(data, "order_files")
    )
    records = [
        record
        for text in texts
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]
    expected = []
    for position, column in enumerate(EXPORT_HEADER.split(","), start=1):
        values = [record[column] for record in records if record[column]]
        numbers = [
            float(value)
            for value in values
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
        ]
        row = [
            position,
            column,
            len(records),
            len(records) - len(values),
            len(set(values)),
        ]
        for typed_values in [
            numbers,
            list(filter(None, map(brute_force.order_time, values))),
        ]:
            row += [
                len(typed_values),
                min(typed_values, default=None),
                max(typed_values, default=None),
            ]
        expected.append(tuple(row))
    assert (
        sorted(ingest.raw_export_profile(spark, data, output_dir).collect()) == expected
    )
    assert len(read_parquet_rows(output_dir, "export_preview")) == 5
