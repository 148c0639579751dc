"""Streaming jobs that update the medallion layers and the sales table by reusing the batch load code."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans import bronze, current, refresh, silver
from tillhouse.sale_entry import register
from tillhouse.sale_entry.lookups import Lookups
from tillhouse.session import run_in_parallel
from tillhouse.sources.extract import Sources
from tillhouse.storage import Lake
from tillhouse.storage.incremental import fold
from tillhouse.streaming import runner
from tillhouse.streaming.runner import INTERVAL, TriggerInterval


def start_refresh(
    lake: Lake,
    sources: Sources,
    interval: TriggerInterval = INTERVAL,
    retry: refresh.Retry = refresh.Retry(),
    rules: silver.Rules = silver.CLEANING_RULES,
) -> StreamingQuery:
    """Process each micro-batch of the four sources through bronze, silver and gold, logging each stage.

    A stage that exhausts its retries stops the job before the batch is committed, so a restart reprocesses it.
    """

    def process_batch(batch: Sources) -> None:
        refresh.raise_on_failure(refresh.refresh(lake, lambda: batch, retry, rules))

    return runner.start_combined_stream(
        lake, "refresh", sources, process_batch, interval
    )


def start_raw_sales(
    lake: Lake, sale_records: DataFrame, interval: TriggerInterval = INTERVAL
) -> StreamingQuery:
    """Append sales to the bronze `sales` table, dropping duplicates however late they arrive."""
    return runner.start(
        lake, "raw_sales", sale_records, partial(bronze.load, lake, "sales"), interval
    )


def start_current_customers(
    lake: Lake,
    customer_feed: DataFrame,
    interval: TriggerInterval = INTERVAL,
    rules: silver.Rules = silver.CLEANING_RULES,
) -> StreamingQuery:
    """Maintain the latest cleaned record for each customer in the silver `current_customers` table."""

    def process_batch(batch: DataFrame) -> None:
        cleaned = rules["customers"](bronze.exclude_erased_customers(lake, batch))
        rejected = batch.filter(F.col("customer_id").isNull()).withColumn(
            "reason", F.lit("no_customer_id")
        )
        writes = [
            partial(
                fold,
                lake.silver("current_customers"),
                cleaned,
                ["customer_id"],
                current.customers,
            ),
            partial(
                lake.rejected("customers").insert_new,
                rejected.dropDuplicates(["record_no"]),
                ["record_no"],
            ),
        ]
        run_in_parallel(lake.spark, writes)

    return runner.start(
        lake, "current_customers", customer_feed, process_batch, interval
    )


def start_registration(
    lake: Lake,
    requests: DataFrame,
    lookups: Lookups,
    interval: TriggerInterval = INTERVAL,
) -> StreamingQuery:
    """Register each request exactly once as it arrives; later batches get higher sale ids."""
    process_batch = partial(register.register, lake, lookups=lookups.materialized())
    return runner.start(lake, "registration", requests, process_batch, interval)
