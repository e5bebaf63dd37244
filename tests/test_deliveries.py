"""Each delivery is ingested exactly once, in any timestamp format. All test data is synthetic."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from stockwright.catalog import all_jobs
from stockwright.sources import deliveries
from stockwright.sources.order_exports import read_landing_stream
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.stored_table import TableLayout
from stockwright.streaming.exports import live_export_demand
from tests.awkward_tables import EXPORT_HEADER, make_edge_case_tables, write_tables
from tests.support import day
from tests.test_restarts import stopped_at_commit

JOBS = all_jobs()


def line(
    item_id: int, quantity: int, order_ts: str = "1/2/2021 9:05", hour: int = 0
) -> tuple:
    return (
        item_id,
        1,
        order_ts,
        "Tents",
        1,
        "N",
        quantity,
        1.0,
        0.0,
        0,
        None,
        datetime(2021, 1, 3, hour),
    )


def export(*timestamps: str) -> bytes:
    return "\n".join(
        [EXPORT_HEADER, *(f"1,N,Tents,,{order_ts},1,2,0,1" for order_ts in timestamps)]
    ).encode()


@pytest.fixture
def deliver(spark, tmp_path_factory, output_dir):
    """Provide a function that ingests named files from a new directory and returns total units."""

    def ingest_files(files: dict[str, list[tuple]], **options) -> int:
        data_dir = tmp_path_factory.mktemp("offer")
        (data_dir / "order_lines.parquet").mkdir()
        for name, lines in files.items():
            staging_dir = Path(
                write_tables(tmp_path_factory.mktemp("file"), {"order_lines": lines})
            )
            shutil.copy(
                staging_dir / "order_lines.parquet",
                data_dir / "order_lines.parquet" / name,
            )
        job = JOBS["daily_demand_incremental"]
        return job(spark, str(data_dir), output_dir, **options).first().quantity

    return ingest_files


@pytest.mark.parametrize("broadcast_files", [0, 10])
def test_deduplicates_deliveries_but_keeps_identical_lines_across_deliveries(
    deliver, monkeypatch, broadcast_files
):
    monkeypatch.setattr(deliveries, "MAX_BROADCAST_FILES", broadcast_files)
    first = line(1, 1)
    duplicate = line(2, 10)
    last = line(3, 100)
    assert deliver({"night": [first, duplicate]}) == 11
    assert deliver({"night": [duplicate, last]}) == 121
    assert deliver({"night": [duplicate, first]}) == 121
    assert (
        deliver({"night": [duplicate, last], "other night": [duplicate, last]}) == 231
    )


def test_cumulative_export_adds_only_new_lines_and_logs_overlap(deliver, caplog):
    first = line(1, 1)
    duplicate = line(2, 10)
    last = line(3, 100)
    assert deliver({"monday": [first, duplicate]}) == 11
    assert (
        deliver({"all 1": [duplicate, first, duplicate], "all 2": [duplicate, last]})
        == 131
    )
    assert "restate 1 earlier deliveries, whose 2 lines" in caplog.text
    assert deliver({"friday": [first, duplicate, last]}, cumulative=False) == 242


def test_interrupted_ingestion_resumes_with_different_load_count(deliver):
    lines = [line(hour, 10**hour, hour=hour) for hour in range(4)]
    with stopped_at_commit(2, committed=True):
        deliver({"night": lines}, loads=4)
    assert deliver({"night": lines}, loads=2) == 1111


@pytest.mark.parametrize(
    "name, units",
    [
        ("amended_orders_replan", "total_quantity"),
        ("daily_demand_incremental", "quantity"),
        ("stream_daily_demand", "quantity"),
        ("stream_order_files", "quantity"),
        ("stream_top_categories", "total_quantity"),
    ],
)
def test_aggregates_iso_orders_when_format_is_set_and_warns_otherwise(
    spark, tmp_path, caplog, name, units
):
    order_ts = "2021-01-02 09:05:00"
    model_tables = ["boosted_trees", "saved_codes"]
    tables = {table: make_edge_case_tables()[table] for table in model_tables} | {
        "order_lines": [line(1, 1, order_ts)],
        "order_files": [(1, "a.csv", datetime(2021, 1, 3), export(order_ts))],
    }
    data_dir = write_tables(tmp_path, tables)
    assert [
        row[units] for row in JOBS[name](spark, data_dir, time_format="iso").collect()
    ] == [1]
    assert "format" not in caplog.text
    assert sum(row[units] for row in JOBS[name](spark, data_dir).collect()) == 0
    assert "a time in the format month_first" in caplog.text


def test_landing_exports_are_aggregated_once_with_per_file_time_format(
    spark, tmp_path, output_dir, caplog
):
    batches = [
        {"a.csv": export("1/2/2021 9:05", "1/2/2021 9:05", "2021-01-09 09:05:00")},
        {
            "a.csv": export("1/2/2021 9:05", "1/2/2021 9:05", "2021-01-09 09:05:00"),
            "b.csv": export(
                "2021-01-02 09:05:00", "2021-01-03 09:05:00", "1/9/2021 9:05", ""
            ),
            "c.csv": export("31/1/2021 9:05"),
        },
    ]
    for batch_id, files in enumerate(batches):
        (tmp_path / f"landing/{batch_id}").mkdir(parents=True)
        for name, content in files.items():
            (tmp_path / f"landing/{batch_id}" / name).write_bytes(content)
        landing_stream = read_landing_stream(spark, str(tmp_path / "landing/*"))
        totals_df = live_export_demand(
            landing_stream, OutputFolder(spark, output_dir)
        ).catch_up()
    counts_df = totals_df.select("order_date", "line_count", "delivery_count")
    assert sorted(counts_df.collect()) == [(day(1), 3, 2), (day(2), 1, 1)]
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantined_records/*/part=all")
    assert sorted(quarantined_df.select("file_name", "reject_reason").collect()) == [
        ("a.csv", "malformed_time"),
        ("b.csv", "malformed_time"),
        ("b.csv", "missing_time"),
        ("c.csv", "malformed_time"),
    ]
    assert (
        caplog.text.count("could be parsed") == caplog.text.count("export c.csv") == 1
    )


@pytest.mark.parametrize("commit", [2, 3])
def test_restarted_stream_processes_each_export_exactly_once(
    spark, tmp_path, output_dir, commit
):
    exports = [("a", ["2/1/2021 9:05"])] * 3 + [
        ("a", ["2/1/2021 9:06"]),
        ("b", ["2/1/2021 9:05"]),
    ]
    files = [
        (n, name, datetime(2021, 1, 3), export(*timestamps))
        for n, (name, timestamps) in enumerate(exports)
    ]
    data_dir = write_tables(tmp_path, {"order_files": files})
    job = JOBS["stream_export_demand"]
    with stopped_at_commit(commit, committed=True):
        job(spark, data_dir, output_dir, time_format="day_first", batches=2)
    result_df = job(spark, data_dir, output_dir, time_format="day_first", batches=2)
    assert result_df.collect() == [("Tents", day(1), 3, 6.0, 0.0, 1.0, 3, 3)]


def test_upserting_new_items_does_not_rewrite_existing_partitions(
    spark, tmp_path_factory, output_dir
):
    def upsert(item_ids: range, items_per_part: int = 10):
        tables = {"order_lines": [line(item_id, 1) for item_id in item_ids]}
        data_dir = write_tables(tmp_path_factory.mktemp("load"), tables)
        return JOBS["order_lines_upsert"](
            spark, data_dir, output_dir, layout=TableLayout(items_per_part)
        )

    old_files = set(upsert(range(0, 1250, 10)).inputFiles())
    updated_df = upsert(range(1250, 1280))
    assert (
        len(old_files) == 125
        and old_files < set(updated_df.inputFiles())
        and updated_df.count() == 155
    )
    with pytest.raises(ValueError, match="not divided into parts of 20-items"):
        upsert(range(1), items_per_part=20)
