"""Streaming recovery tests: each job stops after every delivery and replays a batch after a simulated crash."""

import uuid
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.shop import NOON, customer, product, request, sale, stock_count
from tests.support import to_arrow_table, frame, collect_rows, collect_values
from tillhouse.plans import silver
from tillhouse.sources.extract import SCHEMAS, Extract
from tillhouse.storage import Lake, Table
from tillhouse.streaming import form_activity, inputs, layers, live_marts, runner
from tillhouse.streaming.runner import AVAILABLE_NOW


class StreamHarness:
    """Writes test files to landing folders and restarts a streaming job for each delivery."""

    def __init__(
        self, lake: Lake, start: Callable[..., StreamingQuery], *tables: str, **options
    ):
        self._lake = lake
        self._start = start
        self._options = options
        self._folders = {table: Path(lake.root).with_name(table) for table in tables}
        for folder in self._folders.values():
            folder.mkdir()

    def deliver(self, **rows: list[tuple]) -> None:
        for table, records in rows.items():
            pq.write_table(
                to_arrow_table(records, SCHEMAS[table]),
                self._folders[table] / f"{uuid.uuid4()}.parquet",
            )
        streams = [
            inputs.read_landing_stream(self._lake.spark, str(folder), table)
            for table, folder in self._folders.items()
        ]
        self._start(
            self._lake, *streams, **self._options, interval=AVAILABLE_NOW
        ).awaitTermination()

    def deliver_and_crash(self, **rows: list[tuple]) -> None:
        """Write the batch to the tables, fail before Spark commits it to the checkpoint, then restart the job."""
        original_start = runner.start

        def start_with_failure(lake, name, stream, batch_handler, *args, **kwargs):
            def process_then_fail(batch):
                batch_handler(batch)
                raise OSError("power cut")

            return original_start(
                lake, name, stream, process_then_fail, *args, **kwargs
            )

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(runner, "start", start_with_failure)
            self.deliver(**rows)
        self.deliver()


def _written_after_first_batch(table: Table, column: str) -> list:
    return collect_values(table.changes(since=1), column)


@pytest.fixture
def products(spark):
    return silver.CLEANING_RULES["products"](
        frame(spark, "product_feed", product(1, 1), product(2, 2))
    )


def test_table_replay_streams_all_rows_in_multiple_batches(spark, lake, small_extract):
    extract = Extract(spark, small_extract)
    batch_sizes = []
    stream = inputs.replayed(extract, "sale_records")
    runner.start(
        lake,
        "count",
        stream,
        lambda batch: batch_sizes.append(batch.count()),
        AVAILABLE_NOW,
    ).awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (
        3,
        extract.read("sale_records").count(),
    )


def test_raw_sales_are_deduplicated_across_batches(lake):
    job = StreamHarness(lake, layers.start_raw_sales, "sale_records")
    job.deliver(sale_records=[sale(1), sale(None)])
    job.deliver_and_crash(
        sale_records=[sale(1, load_id=9), sale(None, load_id=9), sale(1, quantity=2)]
    )
    assert collect_rows(lake.bronze("sales").read(), "sale_id", "quantity") == [
        (None, 1),
        (1, 1),
        (1, 2),
    ]
    assert _written_after_first_batch(lake.bronze("sales"), "quantity") == [2]


def test_out_of_order_customer_record_does_not_overwrite_newer_record(lake):
    job = StreamHarness(lake, layers.start_current_customers, "customer_feed")
    job.deliver(
        customer_feed=[
            customer(5, 1, "new"),
            customer(6, 2, "old"),
            customer(9, 3, "only"),
        ]
    )
    job.deliver_and_crash(
        customer_feed=[customer(4, 1, "old"), customer(7, 2, "new"), customer(8, None)]
    )
    assert collect_values(lake.silver("current_customers").read(), "region") == [
        "New",
        "New",
        "Only",
    ]
    assert collect_values(lake.rejected("customers").read(), "record_no") == [8]
    assert _written_after_first_batch(
        lake.silver("current_customers"), "customer_id"
    ) == [1, 2]


def test_late_sale_updates_hourly_revenue(lake, products):
    job = StreamHarness(
        lake, live_marts.start_hourly_revenue, "sale_records", products=products
    )
    job.deliver(
        sale_records=[
            sale(1),
            sale(2, product_id=99),
            sale(4, quantity=2, sale_date="2025-01-06 10:00:00"),
        ]
    )
    job.deliver_and_crash(
        sale_records=[sale(1), sale(3, quantity=3, sale_date="2025-01-05 10:59:59")]
    )
    hourly_rows = collect_rows(
        lake.gold("hourly_revenue").read(), "category", "sale_count", "units", "revenue"
    )
    assert hourly_rows == [(None, 1, 1, 2.5), ("Toys", 1, 2, 5.0), ("Toys", 2, 4, 10.0)]
    assert _written_after_first_batch(lake.gold("hourly_revenue"), "units") == [1, 4]


def test_available_stock_reflects_sales_and_recounts(lake, products):
    job = StreamHarness(
        lake,
        live_marts.start_stock_available,
        "sale_records",
        "stock_feed",
        products=products,
    )
    stock_counts = [stock_count(0, "K-2", 9), stock_count(1, "K-1", 100)]
    job.deliver(
        sale_records=[sale(0, product_id=2), sale(1, quantity=3)],
        stock_feed=stock_counts,
    )
    job.deliver_and_crash(
        sale_records=[sale(2, quantity=5)], stock_feed=[stock_count(2, "K-1", 7)]
    )
    assert collect_rows(lake.gold("live_stock").read()) == [
        ("K-1", 8, 7, -1, True),
        ("K-2", 1, 9, 8, False),
    ]
    assert _written_after_first_batch(lake.gold("live_stock"), "sku") == ["K-1"]


def test_sold_product_is_permanently_removed_from_unsold_products(lake):
    job = StreamHarness(
        lake, live_marts.start_unsold_products, "product_feed", "sale_records"
    )
    job.deliver(
        product_feed=[product(0, 9), product(1, 1), product(2, 2)],
        sale_records=[sale(1, product_id=3)],
    )
    assert collect_values(lake.gold("live_unsold_products").read(), "product_id") == [
        1,
        2,
        9,
    ]
    job.deliver_and_crash(
        product_feed=[product(3, 1), product(4, 2, "new"), product(5, 3)],
        sale_records=[sale(2)],
    )
    assert collect_rows(
        lake.gold("live_unsold_products").read(), "product_id", "sku"
    ) == [(2, "new"), (9, "K-9")]
    assert _written_after_first_batch(
        lake.gold("live_unsold_products"), "product_id"
    ) == [2]


def test_late_request_merges_two_visits(lake):
    job = StreamHarness(lake, form_activity.start_customer_visits, "sale_requests")
    job.deliver(
        sale_requests=[
            request(0, customer_name="Ib"),
            request(1),
            request(2, seconds=3600),
        ]
    )
    assert lake.gold("customer_visits").read().count() == 3
    job.deliver_and_crash(
        sale_requests=[request(1), request(3, seconds=1800, quantity=-4)]
    )
    expected_visits = [
        ("Ib", NOON, NOON, 1, 1),
        ("Ona", NOON, NOON.replace(hour=13), 3, 2),
    ]
    assert collect_rows(lake.gold("customer_visits").read()) == expected_visits
    assert _written_after_first_batch(
        lake.gold("customer_visits"), "customer_name"
    ) == ["Ona"]


def test_late_request_updates_double_submits(lake):
    job = StreamHarness(lake, form_activity.start_double_submits, "sale_requests")
    job.deliver(
        sale_requests=[
            request(1, seconds=5),
            request(2, seconds=15),
            request(3, seconds=34),
        ]
    )
    assert collect_rows(lake.gold("double_submits").read()) == [(2, 1, 10_000_000)]
    job.deliver_and_crash(
        sale_requests=[
            request(1, seconds=5),
            request(4, seconds=9),
            request(5, seconds=26),
        ]
    )
    assert collect_rows(lake.gold("double_submits").read()) == [
        (2, 4, 6_000_000),
        (3, 5, 8_000_000),
        (4, 1, 4_000_000),
    ]
    version = lake.gold("double_submits").version()
    job.deliver(sale_requests=[request(6, seconds=35)])
    assert collect_rows(lake.gold("double_submits").changes(version)) == [
        (6, 3, 1_000_000)
    ]
