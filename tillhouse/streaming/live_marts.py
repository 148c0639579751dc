"""Marts updated directly from the streams, for consumers that cannot wait for a full refresh."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.money import line_amount
from tillhouse.plans import bronze, current, marts, silver
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.extract import Sources
from tillhouse.storage import Lake, Table
from tillhouse.storage.incremental import fold, aggregate_changes
from tillhouse.streaming import runner
from tillhouse.streaming.runner import INTERVAL, TriggerInterval

_HOURLY_METRICS = ("sale_count", "units", "revenue")


def start_hourly_revenue(
    lake: Lake,
    sale_records: DataFrame,
    products: DataFrame,
    interval: TriggerInterval = INTERVAL,
) -> StreamingQuery:
    """Maintain sale count, units and revenue by shop-local hour and category in the `hourly_revenue` mart."""

    def summarize(sales: DataFrame) -> DataFrame:
        hour_start = F.concat(F.substring("sale_date", 1, 13), F.lit(":00:00")).cast(
            "timestamp_ntz"
        )
        return (
            current.with_sale_dates(sales)
            .join(products.select("product_id", "category"), "product_id", "left")
            .select(
                hour_start, "category", F.lit(1).cast("long"), "quantity", line_amount()
            )
            .toDF("hour_start", "category", *_HOURLY_METRICS)
        )

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hour_start", "category").agg(
            *[sum_or_zero(name).alias(name) for name in _HOURLY_METRICS]
        )

    def process_batch(batch: DataFrame) -> None:
        seen = _append_unseen_sales(
            lake.state("hourly_sales"),
            batch,
            "product_id",
            "quantity",
            "price",
            "sale_date",
        )
        aggregate_changes(
            lake.gold("hourly_revenue"), seen, ["hour_start"], summarize, combine
        )

    return runner.start(lake, "hourly_revenue", sale_records, process_batch, interval)


def start_stock_available(
    lake: Lake,
    sale_records: DataFrame,
    stock_feed: DataFrame,
    products: DataFrame,
    interval: TriggerInterval = INTERVAL,
) -> StreamingQuery:
    """Maintain each SKU's available stock and `oversold` flag in the `live_stock` mart."""
    units_sold = lake.state("live_units_sold")
    stock_counts = lake.state("live_stock_counts")

    def summarize(sales: DataFrame) -> DataFrame:
        per_product = marts.units_sold(sales).join(
            products.dropna(subset="sku"), "product_id"
        )
        return per_product.select("sku", F.col("quantity").alias("amount"))

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("sku").agg(F.sum("amount").alias("amount"))

    def update_units_sold(batch: DataFrame) -> None:
        seen = _append_unseen_sales(
            lake.state("live_stock_sales"), batch, "product_id", "quantity"
        )
        aggregate_changes(units_sold, seen, ["sku"], summarize, combine)

    def process_batch(batch: Sources) -> None:
        update_stock_counts = partial(
            fold, stock_counts, batch["stock"], ["sku"], current.stock
        )
        run_in_parallel(
            lake.spark,
            [partial(update_units_sold, batch["sales"]), update_stock_counts],
        )
        _update_live_stock(lake.gold("live_stock"), units_sold, stock_counts)

    return runner.start_combined_stream(
        lake,
        "live_stock",
        {"sales": sale_records, "stock": stock_feed},
        process_batch,
        interval,
    )


def start_unsold_products(
    lake: Lake,
    product_feed: DataFrame,
    sale_records: DataFrame,
    interval: TriggerInterval = INTERVAL,
) -> StreamingQuery:
    """Maintain the products with no sales in the `live_unsold_products` mart.

    State is only one small row per product, so this uses a streaming aggregation backed by Spark's state store. It
    emits the products updated by each micro-batch, and only inserts, deletes and changed rows are written.
    """
    mart = lake.gold("live_unsold_products")
    key = ["product_id"]
    events = product_feed.unionByName(
        sale_records.select("product_id"), allowMissingColumns=True
    )
    latest = [
        F.max_by(name, "record_no").alias(name)
        for name in ("sk_u", "product", "category")
    ]
    is_sale = F.col("record_no").isNull()
    states = (
        events.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(*latest, F.bool_or(is_sale).alias("sold"))
    )

    def process_batch(batch: DataFrame) -> None:
        updated = materialize(silver.CLEANING_RULES["products"](batch))
        unsold = updated.filter(~F.col("sold")).drop("sold")
        if mart.exists():
            mart.delete(updated.filter("sold"), key)
            unsold = unsold.subtract(mart.near(unsold, key))
        mart.upsert(unsold.hint("rebalance"), key)

    return runner.start(
        lake,
        "live_unsold_products",
        states,
        process_batch,
        interval,
        output_mode="update",
    )


def _append_unseen_sales(seen: Table, sale_records: DataFrame, *columns: str) -> Table:
    """Append sales not already in `seen`, keeping only the columns the job needs, and return the table."""
    sales = bronze.build_raw_records("sales", sale_records).select(
        *bronze.HASH_KEY, "sale_id", *columns
    )
    seen.insert_new(sales, bronze.HASH_KEY, span="sale_id")
    return seen


def _update_live_stock(mart: Table, units_sold: Table, stock_counts: Table) -> None:
    """Upsert the SKUs whose units sold or stock counts have changed since the mart was last written."""
    sold_skus = units_sold.changes(mart.progress("sold")).select("sku")
    changed_skus = sold_skus.union(
        stock_counts.changes(mart.progress("counts")).select("sku")
    )
    stock_totals = marts.total_stock_by_sku(stock_counts.near(changed_skus, ["sku"]))
    rows = marts.with_available(
        units_sold.near(changed_skus, ["sku"]).join(stock_totals, "sku")
    )
    oversold = F.coalesce(F.col("available") < 0, F.lit(False))
    mart.upsert(
        rows.withColumn("oversold", oversold),
        ["sku"],
        {"sold": units_sold.version(), "counts": stock_counts.version()},
    )
