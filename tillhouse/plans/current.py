"""Current-state views: deduplicated sales and the latest record for each customer, product and stock position.

Source deletes are not propagated, so an entity keeps its latest record even if it is missing from later loads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.times import parse_local_time
from tillhouse.operators.keyed import last_per_key

SALE_FIELDS = ("sale_id", "customer_id", "product_id", "quantity", "price", "sale_date")


def sales(sale_records: DataFrame) -> DataFrame:
    """Deduplicate sales and add `first_load_id`. `sale_id` is not a unique key: different sales may share one."""
    return sale_records.groupBy(*SALE_FIELDS).agg(
        F.min("load_id").alias("first_load_id")
    )


def with_sale_dates(df: DataFrame) -> DataFrame:
    """Parse `sale_date` into `sold_at`, `sale_day` and `sale_month` in shop-local time, dropping unparseable rows."""
    day = F.col("sold_at").cast("date")
    return (
        df.withColumn("sold_at", evaluate_once(parse_local_time(F.col("sale_date"))))
        .filter(F.col("sold_at").isNotNull())
        .withColumns({"sale_day": day, "sale_month": F.trunc(day, "month")})
    )


def latest_day(df: DataFrame) -> Column:
    """Return the latest parseable sale date in `df` as a scalar subquery."""
    return df.agg(F.max(parse_local_time(F.col("sale_date"))).cast("date")).scalar()


def filter_paid_sales(df: DataFrame) -> DataFrame:
    """Keep sales with a positive quantity and price, excluding returns, free items and rows where either is null."""
    return df.filter((F.col("quantity") > 0) & (F.col("price") > 0))


def customers(records: DataFrame) -> DataFrame:
    return last_per_key(
        records.filter(F.col("customer_id").isNotNull()), ["customer_id"]
    )


def products(records: DataFrame) -> DataFrame:
    return last_per_key(records.filter(F.col("product_id").isNotNull()), ["product_id"])


def stock(records: DataFrame) -> DataFrame:
    """Return the latest stock record per SKU and warehouse, treating a null warehouse as its own location."""
    return last_per_key(
        records.filter(F.col("sku").isNotNull()), ["sku", "warehouse_location"]
    )
