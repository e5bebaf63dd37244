"""A CSV file split across tasks yields the same records as a sequential read. All data is synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from stockwright.sources.csv_records import read_records
from stockwright.sources.order_exports import HEADERS, read_order_csv
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, run_sql_statement, read_parquet_rows

CSV_FRAGMENTS = [
    "a",
    "é",
    "東",
    " ",
    ",",
    ",",
    '"',
    '"',
    "\n",
    "\n",
    "\r\n",
    "\\",
    "#",
    '","',
]


def session_with_partition_bytes(spark, partition_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", partition_bytes)
    return session


def random_csv(seed: int, num_records: int, line_ending: str) -> str:
    """Generate three-column CSV text interspersed with blank lines and unquoted inch marks."""
    rng, buffer = random.Random(seed), io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_ending)
    writer.writerow(["id", "first\nnote", "second"])
    for record_id in range(num_records):
        notes = (
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 1, 2, 5, 60])))
            for _ in range(2)
        )
        writer.writerow([record_id, *notes])
        bare_quote_lines = [f'-{record_id},12" pot,size 9"{line_ending}', '0,6",\n']
        buffer.write(rng.choice(["", "", "", line_ending, *bare_quote_lines]))
    return buffer.getvalue().removesuffix(line_ending)


def parse_csv_records(text: str) -> list[tuple]:
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return sorted(
        (tuple(field or None for field in record) for record in records), key=repr
    )


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize(
    "partition_bytes, count, ending",
    [(7, 6, "\r\n"), (53, 50, "\n"), (997, 600, "\r\n"), (10**8, 600, "\n")],
)
def test_records_are_independent_of_split_size(
    spark, tmp_path, partition_bytes, count, ending
):
    text = random_csv(partition_bytes, count, ending)
    path = tmp_path / "notes.csv"
    path.write_bytes(text.encode())
    session = session_with_partition_bytes(spark, partition_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 11)
    df = read_records(session, str(path))
    assert df.columns == ["id", "first\nnote", "second"]
    assert collect_sorted_tuples(df) == parse_csv_records(text)


def test_large_file_is_split_into_balanced_partitions(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_bytes(random_csv(0, 20_000, "\n").encode())
    df = read_records(
        session_with_partition_bytes(spark, path.stat().st_size // 12), str(path)
    )
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) >= 12 and max(partition_sizes) < sum(partition_sizes) / 10
    )


def test_reads_directory_of_split_unsplit_compressed_and_empty_files(spark, tmp_path):
    texts = [
        random_csv(seed, count, "\n")
        for seed, count in enumerate([300, 200, 2, 0, 300])
    ]
    for index, text in enumerate([*texts[:-1], ""]):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(texts[-1].encode()))
    expected = sorted(
        (record for text in texts for record in parse_csv_records(text)), key=repr
    )
    assert (
        collect_sorted_tuples(
            read_records(session_with_partition_bytes(spark, 3000), str(tmp_path))
        )
        == expected
    )


def test_reads_export_with_field_spanning_multiple_splits(
    spark, awkward_data, tmp_path
):
    files = read_parquet_rows(awkward_data, "order_files")
    content = max((file["file_bytes"] or b"" for file in files), key=len)
    (tmp_path / "orders.csv").write_bytes(content)
    lines_df = read_order_csv(
        session_with_partition_bytes(spark, 9000), str(tmp_path / "orders.csv")
    )
    assert_same_rows(lines_df.select(*HEADERS), brute_force.parse_export_lines(content))


def test_split_daily_csv_preserves_edge_case_category_names(
    spark, awkward_data, output_dir
):
    history_df = read_table(spark, awkward_data, "demand_history")
    OutputFolder(spark, output_dir).write_csv("demand_history", history_df.coalesce(1))
    actual_df = read_table(
        session_with_partition_bytes(spark, 20_000), output_dir, "demand_history"
    )
    assert_same_rows(actual_df, run_sql_statement(awkward_data, "daily_csv_round_trip"))


@pytest.mark.parametrize("partition_bytes", [400, 10**8])
def test_unterminated_quote_raises_clear_error(spark, tmp_path, partition_bytes):
    (tmp_path / "notes.csv").write_text('id,note\n1,"open\n' + "2,plain\n" * 300)
    session = session_with_partition_bytes(spark, partition_bytes)
    with pytest.raises(Exception, match="longer than 1000 bytes"):
        read_records(session, str(tmp_path), max_record_bytes=1000).collect()


def test_mismatched_headers_raise_clear_error(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,note\n1,a\n")
    (tmp_path / "two.csv").write_text("note,id\nb,2\n")
    with pytest.raises(Exception, match="A CSV header differs"):
        read_records(spark, str(tmp_path)).count()
