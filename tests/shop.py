"""Row factories for record-level tests on a small shop dataset. All people and addresses are fictional."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame
from tillhouse.sources.extract import SOURCE_TABLES

NOON = datetime(2025, 10, 1, 12)


def customer(
    record_no: int, customer_id: int | None, region: str = "velm", load_id: int = 1
) -> tuple:
    return (
        record_no,
        load_id,
        customer_id,
        f"Customer {customer_id}",
        "a@x.test",
        "f",
        "1990-01-02",
        region,
        "Docks",
    )


def product(
    record_no: int, product_id: int | None, sku: str | None = None, load_id: int = 1
) -> tuple:
    return (
        record_no,
        load_id,
        product_id,
        f"Product {product_id}",
        sku or f"K-{product_id}",
        "toys",
        "Wood",
        "Ib",
        2024,
    )


def stock_count(record_no: int, sku: str, units: int, load_id: int = 1) -> tuple:
    return (
        record_no,
        load_id,
        f"id-{sku}",
        sku,
        "North",
        units,
        1.5,
        "2025-01-01T00:00:00Z",
    )


def sale(
    sale_id: int | None,
    customer_id: int = 1,
    product_id: int = 1,
    quantity: int = 1,
    sale_date: str = "2025-01-05 10:00:00",
    load_id: int = 1,
) -> tuple:
    return sale_id, customer_id, product_id, quantity, 2.5, sale_date, load_id


def request(
    request_id: int,
    seconds: float = 0,
    customer_name: str | None = "Ona",
    quantity: int = 1,
) -> tuple:
    return (
        request_id,
        NOON + timedelta(seconds=seconds),
        customer_name,
        "Kite",
        quantity,
    )


def sources(spark: SparkSession, **rows: Sequence[tuple]) -> dict[str, DataFrame]:
    """Build the four source DataFrames for a refresh. Omitted sources are empty."""
    return {
        name: frame(spark, table, *rows.get(name, ()))
        for name, table in SOURCE_TABLES.items()
    }
