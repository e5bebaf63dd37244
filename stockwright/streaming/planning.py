"""Streaming jobs that update stock plans from daily demand and serve plan requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.stock import DEFAULT_POLICY, StockPolicy
from stockwright.operators.requests import serve_plans
from stockwright.operators.stock_plans import demand_summary, plan_stock
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.scratch import cached, materialize
from stockwright.sources.stored_table import AppendTable, StoredTable
from stockwright.sources.tables import read_quantities, read_table
from stockwright.streaming.runner import (
    DEFAULT_BATCH_COUNT,
    LiveTable,
    create_live_table,
    replay,
)


def live_stock_plans(
    daily_demand: DataFrame, output: OutputFolder, policy: StockPolicy = DEFAULT_POLICY
) -> LiveTable:
    """Upsert plans into ``live_stock_plans``. Per-category state is count, sum and dispersion."""
    plans = plan_stock(
        demand_summary(daily_demand), ["category", "observed_days"], policy
    )
    table = StoredTable(output, "live_stock_plans", plans.schema)

    def process_batch(updated_plans: DataFrame, batch_name: str) -> None:
        table.upsert(updated_plans, ["category"], batch_name)

    return create_live_table(plans, table, process_batch, state_mode="update")


def live_plan_answers(
    requests: DataFrame,
    daily_demand: DataFrame,
    output: OutputFolder,
    policy: StockPolicy = DEFAULT_POLICY,
) -> LiveTable:
    """Append one answer per request to ``plan_answers``, using a static daily demand history.

    Retries keep the original request timestamp, so deduplication only needs to read the date
    partitions present in the batch.
    """
    summary = materialize(demand_summary(daily_demand))
    schema = serve_plans(requests, summary, policy).schema
    epoch_day = F.unix_date(F.col("requested_at").cast("date"))
    answers = AppendTable(output, "plan_answers", schema, epoch_day)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        answered = answers.read_parts_of(batch)
        with cached(
            batch.distinct().join(answered, "request_id", "left_anti")
        ) as unanswered:
            answers.write(serve_plans(unanswered, summary, policy), batch_name)

    return create_live_table(requests, answers, process_batch)


def stream_inventory_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    policy: StockPolicy = DEFAULT_POLICY,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Incrementally update each category's stock plan from a stream of daily demand."""
    output = OutputFolder(spark, output_dir)
    daily_demand = replay(
        read_quantities(spark, data_dir), output, "daily_quantities", batches
    )
    return live_stock_plans(daily_demand, output, policy).catch_up()


def stream_plan_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    policy: StockPolicy = DEFAULT_POLICY,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Answer each streamed stock-plan request exactly once, using the stored demand history."""
    output = OutputFolder(spark, output_dir)
    request_log = read_table(spark, data_dir, "plan_requests")
    requests = replay(request_log, output, "plan_requests", batches)
    answers = live_plan_answers(
        requests, read_quantities(spark, data_dir), output, policy
    )
    return answers.catch_up().drop("requested_at")
