import csv
import io
from pathlib import Path
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stockwright.functions.dates import parse_order_time
from stockwright.operators.rollup import roll_up
from stockwright.plans import ingest
from stockwright.plans.inventory import inventory_plan
from stockwright.sources.order_exports import (
    HEADERS,
    ExportFormat,
    parse_order_files,
    read_order_csv,
)
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.tables import read_table
from tests import brute_force
from tests.awkward_tables import (
    EXPORT_HEADER,
    MALFORMED_TIMES,
    VALID_TIMES,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    read_csv_folder,
    day,
    run_sql_statement,
    read_parquet_rows,
)

FILES_SCHEMA = "file_id bigint, file_bytes binary"


def expected_records(data_dir: str) -> list[dict]:
    return [
        {"file_id": file["file_id"], **line}
        for file in read_parquet_rows(data_dir, "order_files")
        for line in brute_force.parse_export_lines(file["file_bytes"])
    ]


def test_order_times_are_parsed_strictly(spark):
    timestamps = [None, "", *VALID_TIMES, *MALFORMED_TIMES]
    timestamps += [
        f"{m}/{d}/{y} 0:00"
        for y in [1900, 2000, 2023]
        for m in range(14)
        for d in range(33)
    ]
    df = spark.createDataFrame([(text,) for text in timestamps], "text string")
    parsed = df.select(parse_order_time("text")).toArrow().column(0).to_pylist()
    assert parsed == [brute_force.order_time(text) for text in timestamps]


def test_read_order_files_matches_reference_csv_parser(spark, data):
    assert_same_rows(ingest.read_order_files(spark, data), expected_records(data))


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    header=st.permutations([*HEADERS.values(), "Other"]),
    records=st.lists(
        st.lists(st.text('a1-.,"\\\r\n \xe9', max_size=5), max_size=9), min_size=30
    ),
    ending=st.sampled_from(["\n", "\r\n"]),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_arbitrary_csv_is_parsed_by_header(spark, header, records, ending, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending, quoting=quoting).writerows(
        [header, *records]
    )
    content = buffer.getvalue().encode("latin-1")
    lines_df = parse_order_files(
        spark.createDataFrame([(1, content)], FILES_SCHEMA)
    ).drop("file_id")
    assert_same_rows(lines_df, brute_force.parse_export_lines(content))


@pytest.mark.parametrize("records", ["", "1,North,Tents\n"])
def test_header_missing_required_column_raises(spark, records):
    content = f"{EXPORT_HEADER.replace('Sales', 'Turnover')}\n{records}".encode()
    with pytest.raises(
        PySparkException, match="order file 7 lacks the needed columns: Sales"
    ):
        parse_order_files(spark.createDataFrame([(7, content)], FILES_SCHEMA)).count()


def test_missing_required_column_or_table_raises(spark, awkward_data, tmp_path):
    lines_df = read_table(spark, awkward_data, "order_lines").drop("sales", "market")
    lines_df.write.parquet(str(tmp_path / "order_lines.parquet"))
    with pytest.raises(
        ValueError, match="order_lines lacks the needed columns: sales$"
    ):
        ingest.daily_demand(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="demand_history"):
        inventory_plan(spark, str(tmp_path))


@pytest.mark.parametrize("category_header", ["category", "Category Name"])
def test_csv_table_is_read_by_header_and_must_be_unambiguous(
    spark, tmp_path, category_header
):
    content = f"yhat,note,ds,{category_header}\n1.5,x,2021-01-01,NA\n"
    (tmp_path / "seasonal_forecasts.csv").write_text(content)
    assert read_table(spark, str(tmp_path), "seasonal_forecasts").collect() == [
        ("NA", day(0), 1.5)
    ]
    write_tables(tmp_path, {"seasonal_forecasts": []})
    with pytest.raises(ValueError, match="keep only one"):
        read_table(spark, str(tmp_path), "seasonal_forecasts")


def test_read_order_csv_decodes_latin_1(spark, tmp_path):
    content = f'{EXPORT_HEADER}\r\n1,N," Caf\xe9, 2""","a\nb\\",1/1/2021 9:05,3,x,0.5,1\r\n2,N\r\n'
    path = tmp_path / "orders.csv"
    path.write_bytes(content.encode("latin-1"))
    lines_df = read_order_csv(spark, str(path))
    assert lines_df.columns == [*HEADERS, "order_item_id", "Shop Area", "Buyer Note"]
    assert_same_rows(
        lines_df.select(*HEADERS), brute_force.parse_export_lines(path.read_bytes())
    )


@pytest.mark.parametrize("partition_bytes", [5000, 10**8])
@pytest.mark.parametrize(
    "note, single_line", [('"a ""b"""', True), ('"a\nb"', False), ("a\rb", False)]
)
def test_export_parsing_is_independent_of_partition_size(
    spark, tmp_path, partition_bytes, note, single_line
):
    notes = [note * (i % 100 == 70) for i in range(900)]
    records = [
        f'{n},N,"Caf\xe9",{text},1/1/2021 9:05,{n},1,0,1'
        for n, text in enumerate(notes)
    ]
    path = tmp_path / "orders.csv"
    path.write_bytes("\r\n".join([EXPORT_HEADER, *records]).encode("latin-1"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", partition_bytes)
    lines_df = read_order_csv(
        session, str(path), ExportFormat(single_line_records=single_line)
    )
    assert (lines_df.rdd.getNumPartitions() > 1) == (partition_bytes == 5000)
    expected = [("Caf\xe9", "1/1/2021 9:05", i, 1.0, 0.0, 1) for i in range(900)]
    assert sorted(lines_df.select(*HEADERS).collect()) == expected


def test_write_csv_rejects_null_sentinel_string(spark, output_dir):
    with pytest.raises(Exception, match="U\\+FFFF"):
        OutputFolder(spark, output_dir).write_csv(
            "names", spark.sql("SELECT '\\uFFFF' AS name")
        )


def test_file_rollup_matches_line_rollup_and_quarantines_invalid_records(
    spark, data, output_dir, tmp_path
):
    records = expected_records(data)
    measures = ["quantity", "sales", "discount_rate", "late_delivery_risk"]
    lines = [
        (0, 0, r["order_ts"], r["category"], 0, "", *map(r.get, measures))
        for r in records
    ]
    expected = run_sql_statement(
        write_tables(tmp_path, {"order_lines": lines}), "daily_demand"
    )

    assert_same_rows(
        ingest.order_files_to_daily_demand(spark, data, output_dir), expected
    )

    valid_records = [
        r for r in records if r["category"] and brute_force.order_time(r["order_ts"])
    ]
    rejected = read_parquet_rows(output_dir, "rejected_records")
    assert len(rejected) == len(records) - len(valid_records)
    assert {row["reject_reason"] for row in rejected} >= {
        "missing_time",
        "malformed_time",
    }
    assert read_table(spark, output_dir, "demand_history").count() == len(expected)


def test_roll_up_averages_per_line_and_does_not_fill_date_gaps(spark):
    lines_df = spark.createDataFrame(
        [
            ("a", "1/1/2021 0:00", 1, 10.0, 0.0, 0),
            ("a", "01/01/2021 23:59", 3, 30.0, 0.2, 1),
            ("a", "1/5/2021 9:00", None, float("nan"), None, None),
        ],
        "category string, order_ts string, quantity bigint, sales double, discount_rate double,"
        "late_delivery_risk int",
    )
    assert sorted(roll_up(lines_df).collect()) == [
        ("a", day(0), 4, 40.0, 0.1, 0.5),
        ("a", day(4), 0, 0.0, None, None),
    ]


def test_malformed_times_are_quarantined_or_fail_in_strict_mode(
    spark, awkward_data, output_dir
):
    ingest.parse_order_dates(spark, awkward_data, output_dir)
    quarantined = {
        row["order_ts"] for row in read_parquet_rows(output_dir, "malformed_times")
    }
    assert quarantined == set(MALFORMED_TIMES)
    with pytest.raises(ValueError, match="malformed time"):
        ingest.parse_order_dates(spark, awkward_data, strict=True)


def test_union_of_accepted_and_rejected_lines_equals_input(
    spark, awkward_data, output_dir
):
    ingest.order_line_validation(spark, awkward_data, output_dir)
    lines = read_parquet_rows(awkward_data, "order_lines")
    output_rows = read_parquet_rows(output_dir, "accepted_lines") + read_parquet_rows(
        output_dir, "rejected_lines"
    )
    assert_same_rows(
        [{name: row[name] for name in lines[0]} for row in output_rows], lines
    )


@pytest.mark.parametrize("job", [ingest.daily_demand, ingest.daily_csv_round_trip])
def test_rerun_overwrites_only_its_own_output(
    spark, sample_data, awkward_data, output_dir, job
):
    job(spark, sample_data, output_dir)
    unrelated_file = Path(output_dir) / "notes.txt"
    unrelated_file.write_text("keep me")
    assert_same_rows(
        job(spark, awkward_data, output_dir),
        run_sql_statement(awkward_data, job.__name__),
    )
    assert unrelated_file.exists()
    assert len(list(Path(output_dir).glob("_replaced/*/*/_SUCCESS"))) == 1


def test_failed_write_preserves_previous_output(spark, output_dir):
    output = OutputFolder(spark, output_dir)
    output.write_table("numbers", spark.range(3))
    with pytest.raises(Exception, match="on purpose"):
        output.write_table(
            "numbers", spark.range(3).filter(F.raise_error("on purpose").isNull())
        )
    assert len(read_parquet_rows(output_dir, "numbers")) == 3


def test_output_is_readable_after_interrupted_overwrite(spark, output_dir):
    output = OutputFolder(spark, output_dir)
    query_template = "SELECT '{}' category, 0 category_code"
    output.write_table("saved_codes", spark.sql(query_template.format("old")))

    def move_old_output_or_fail(name, new_name):
        if name != "saved_codes.parquet":
            raise InterruptedError
        OutputFolder.move(output, name, new_name)

    with patch.object(output, "move", move_old_output_or_fail), pytest.raises(
        InterruptedError
    ):
        output.write_table("saved_codes", spark.sql(query_template.format("new")))
    assert read_table(spark, output_dir, "saved_codes").collect() == [("new", 0)]


def test_export_is_sorted_and_readable_outside_spark(spark, awkward_data, output_dir):
    ingest.daily_csv_round_trip(spark, awkward_data, output_dir)
    exported = read_csv_folder(output_dir, "daily_export")
    history = read_parquet_rows(awkward_data, "demand_history")
    expected_keys = sorted(
        (row["category"], row["order_date"].isoformat()) for row in history
    )
    assert list(zip(exported.category, exported.order_date)) == expected_keys
