"""Queries that run each streaming job to completion on a replayed extract and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import bronze, current
from tillhouse.plans.silver import DIRECT_CASE_RULES
from tillhouse.plans.views import RetailData
from tillhouse.session import run_in_parallel, materialize, sized_tasks
from tillhouse.sources.extract import SOURCE_TABLES, Extract
from tillhouse.storage import Lake
from tillhouse.streaming import form_activity, layers, live_marts
from tillhouse.streaming.inputs import replayed
from tillhouse.streaming.runner import AVAILABLE_NOW


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the four sources incrementally through all layers and return the sales mart."""
    data = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    streams = _replay_tables(data, *SOURCE_TABLES.values())
    sources = dict(zip(SOURCE_TABLES, streams, strict=True))
    with sized_tasks(data.read("sale_records")):
        layers.start_refresh(
            lake, sources, AVAILABLE_NOW, rules=DIRECT_CASE_RULES
        ).awaitTermination()
    mart = lake.gold("sales").read().drop("change_kind")
    return mart.select(*bronze.record_fields(mart))


def stream_bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales into the bronze layer, dropping duplicates however late they arrive."""
    data = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    with sized_tasks(data.read("sale_records")):
        layers.start_raw_sales(
            lake, replayed(data, "sale_records"), AVAILABLE_NOW
        ).awaitTermination()
    return lake.bronze("sales").read().select(*current.SALE_FIELDS, "hash_key")


def stream_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer, regardless of arrival order."""
    lake = Lake.scratch(spark)
    feed = replayed(Extract(spark, data_dir), "customer_feed")
    layers.start_current_customers(
        lake, feed, AVAILABLE_NOW, DIRECT_CASE_RULES
    ).awaitTermination()
    detail_columns = [
        "customer",
        "email",
        "gender",
        "birth_date",
        "region",
        "neighborhood",
    ]
    return (
        lake.silver("current_customers")
        .read()
        .select("customer_id", "record_no", *detail_columns)
    )


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by event-time hour and category for a dashboard, including late-arriving sales."""
    data = RetailData(spark, data_dir)
    lake = Lake.scratch(spark)
    products = materialize(data.products.select("product_id", "category"))
    live_marts.start_hourly_revenue(
        lake, replayed(data, "sale_records"), products, AVAILABLE_NOW
    ).awaitTermination()
    return lake.gold("hourly_revenue").read()


def stream_stock_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales and stock counts to flag oversold SKUs before the next refresh."""
    data = RetailData(spark, data_dir)
    lake = Lake.scratch(spark)
    sales, stock = _replay_tables(data, "sale_records", "stock_feed")
    products = materialize(data.products.select("product_id", "sku"))
    live_marts.start_stock_available(
        lake, sales, stock, products, AVAILABLE_NOW
    ).awaitTermination()
    return lake.gold("live_stock").read()


def stream_unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream products and sales to list unsold products without waiting for a refresh."""
    lake = Lake.scratch(spark)
    products, sales = _replay_tables(
        Extract(spark, data_dir), "product_feed", "sale_records"
    )
    live_marts.start_unsold_products(
        lake, products, sales, AVAILABLE_NOW
    ).awaitTermination()
    return lake.gold("live_unsold_products").read()


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests at most 30 minutes apart into visits, since the form accepts one product at a time."""
    lake = Lake.scratch(spark)
    requests = replayed(Extract(spark, data_dir), "sale_requests")
    form_activity.start_customer_visits(
        lake, requests, AVAILABLE_NOW
    ).awaitTermination()
    return lake.gold("customer_visits").read()


def stream_double_submits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests that repeat a purchase within ten seconds as likely accidental double submits."""
    lake = Lake.scratch(spark)
    requests = replayed(Extract(spark, data_dir), "sale_requests")
    form_activity.start_double_submits(lake, requests, AVAILABLE_NOW).awaitTermination()
    return lake.gold("double_submits").read()


def _replay_tables(data: Extract, *names: str) -> list[DataFrame]:
    return run_in_parallel(
        data.spark, [partial(replayed, data, name) for name in names]
    )
