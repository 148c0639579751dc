"""History queries that run against an extract."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.history import versions
from tillhouse.history.unsold import UnsoldHistory
from tillhouse.plans import bronze, silver
from tillhouse.plans.views import RetailData
from tillhouse.session import run_in_parallel
from tillhouse.sources.extract import Extract, load_ids
from tillhouse.storage import Lake

_ID_COLUMNS = {
    "customers": "customer_id",
    "products": "product_id",
    "stock": "object_id",
}


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's contact details from full snapshots."""
    feed = RetailData(spark, data_dir, silver.DIRECT_CASE_RULES).cleaned("customers")
    return versions.build_scd2_history(
        feed, "customer_id", ["email", "region", "neighborhood"]
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's SKU, name and category, for interpreting older documents."""
    feed = RetailData(spark, data_dir).cleaned("products")
    return versions.build_scd2_history(
        feed, "product_id", ["sku", "product", "category"]
    )


def source_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive snapshots of each feed, which is the only way to detect deletions."""
    changes = [
        versions.diff_loads(feed, _ID_COLUMNS[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, feed in Extract(spark, data_dir).sources(*_ID_COLUMNS).items()
    ]
    return reduce(DataFrame.union, changes)


def unsold_products_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the snapshot of unsold products for each load, to show time to first sale."""
    data = RetailData(spark, data_dir)
    lake = Lake.scratch(spark)
    products = data.cleaned("products")
    snapshot = lake.gold("unsold_products")
    archive = lake.gold("unsold_history")
    history = UnsoldHistory(products, data.sale_records)
    archive.create(
        "load_id bigint, product_id bigint, sku string, listed_load_id bigint"
    )
    for load_id in load_ids([products, data.sale_records]):
        snapshot.replace(bronze.with_load_id(history.after(load_id), load_id))
        archive.append(snapshot.read())
    return archive.read()
