"""Sessionization and double-submit detection for the stream of sale requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import MICROS_PER_SECOND, seconds_between, time_bucket
from tillhouse.operators import running
from tillhouse.sale_entry.requests import each_once
from tillhouse.session import materialize
from tillhouse.storage import Lake, Table
from tillhouse.storage.incremental import aggregate_changes
from tillhouse.streaming import runner
from tillhouse.streaming.runner import INTERVAL, TriggerInterval

VISIT_GAP_SECONDS = 30 * 60
DOUBLE_SUBMIT_SECONDS = 10

_PURCHASE_COLUMNS = ("customer_name", "product_name", "quantity")


def start_customer_visits(
    lake: Lake, requests: DataFrame, interval: TriggerInterval = INTERVAL
) -> StreamingQuery:
    """Sessionize each customer's requests into the `customer_visits` mart. A late request may merge two visits."""
    seen = lake.state("visit_requests")

    def process_batch(batch: DataFrame) -> None:
        _remember(seen, batch.dropna(subset="customer_name").drop("product_name"))
        aggregate_changes(
            lake.gold("customer_visits"),
            seen,
            ["customer_name"],
            visit_pieces,
            joined_visits,
        )

    return runner.start(lake, "customer_visits", requests, process_batch, interval)


def start_double_submits(
    lake: Lake, requests: DataFrame, interval: TriggerInterval = INTERVAL
) -> StreamingQuery:
    """Upsert requests that repeat a purchase within `DOUBLE_SUBMIT_SECONDS` into the `double_submits` mart.

    A request can only affect results in its own time bucket and the next, and those depend on nothing earlier than
    the preceding bucket. A late request may shorten a gap but never widen it, so results are never retracted.
    """
    seen = lake.state("submit_requests")
    mart = lake.gold("double_submits")

    def process_batch(batch: DataFrame) -> None:
        bucket = time_bucket(F.col("requested_at"), DOUBLE_SUBMIT_SECONDS)
        bucketed = batch.dropna(subset=_PURCHASE_COLUMNS).withColumn("slot", bucket)
        _remember(seen, bucketed)
        lookup_keys = bucketed.withColumn(
            "slot", F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
        )
        candidates = seen.near(lookup_keys, [*_PURCHASE_COLUMNS, "slot"], span="slot")
        duplicates = double_submits(candidates)
        if mart.exists():
            duplicates = materialize(duplicates)
            duplicates = duplicates.subtract(
                mart.near(duplicates, ["request_id"], span="request_id")
            )
        mart.upsert(duplicates, ["request_id"], span="request_id")

    return runner.start(lake, "double_submits", requests, process_batch, interval)


def visit_pieces(requests: DataFrame) -> DataFrame:
    """Pre-aggregate deduplicated requests by customer and time bucket. Each group falls within one visit.

    This limits skew: `joined_visits` has at most 48 rows per customer per day to sort.
    """
    event_time = F.col("requested_at")
    partial_visits = requests.groupBy(
        "customer_name", time_bucket(event_time, VISIT_GAP_SECONDS).alias("slot")
    ).agg(
        F.min(event_time).alias("started_at"),
        F.max(event_time).alias("ended_at"),
        F.count("*").alias("requests"),
        F.sum(F.greatest("quantity", F.lit(0))).alias("units"),
    )
    return partial_visits.drop("slot")


def joined_visits(pieces: DataFrame) -> DataFrame:
    """Merge a customer's full or partial visits that overlap or are at most `VISIT_GAP_SECONDS` apart."""
    window = Window.partitionBy("customer_name").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    visits = (
        pieces.withColumn("pause", seconds_between(previous_end, F.col("started_at")))
        .withColumn(
            "visit_no", F.count_if(F.col("pause") > VISIT_GAP_SECONDS).over(window)
        )
        .groupBy("customer_name", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.sum("units").alias("units"),
        )
    )
    return visits.drop("visit_no")


def double_submits(requests: DataFrame) -> DataFrame:
    """Return requests that repeat a purchase within `DOUBLE_SUBMIT_SECONDS`. Expects deduplicated input."""
    order_by = ["requested_at", "request_id"]
    with_previous = running.with_running(
        requests,
        order_by,
        by=_PURCHASE_COLUMNS,
        before=running.previous_non_null(F.struct(*order_by)),
    )
    gap = seconds_between(F.col("before.requested_at"), F.col("requested_at"))
    return with_previous.filter(gap <= DOUBLE_SUBMIT_SECONDS).select(
        "request_id",
        F.col("before.request_id").alias("previous_request_id"),
        (gap * MICROS_PER_SECOND).cast("long").alias("gap_micros"),
    )


def _remember(seen: Table, requests: DataFrame) -> None:
    seen.insert_new(each_once(requests), ["request_id"], span="request_id")
