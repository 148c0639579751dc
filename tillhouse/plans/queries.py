"""Refresh jobs that load an extract into a new scratch lake and return the stored result."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.hashing import record_hash
from tillhouse.operators.keyed import aggregate_by_key
from tillhouse.plans import (
    bronze,
    current,
    custom,
    erasure,
    marts,
    sale_types,
    silver,
    undeclared,
)
from tillhouse.plans.run_log import BRONZE
from tillhouse.plans.views import RetailData
from tillhouse.session import run_in_parallel, materialize, materialize_parquet
from tillhouse.sources.extract import (
    Extract,
    Sources,
    last_load_id,
    load_ids,
    split_at_last_load,
)
from tillhouse.storage import Lake

SELL_THROUGH_SQL = """
WITH catalog AS (
    SELECT product_id, max_by(brand, record_no) AS brand, max_by(model_year, record_no) AS model_year
    FROM silver_products
    WHERE product_id IS NOT NULL
    GROUP BY product_id
), sold AS (
    SELECT product_id, sum(quantity) AS units FROM silver_sales GROUP BY product_id
)
SELECT brand, model_year, count(*) AS products, count(sold.product_id) AS sold_products,
       coalesce(sum(units), 0) AS units, count(sold.product_id) / count(*) AS sold_share
FROM catalog LEFT JOIN sold ON sold.product_id = catalog.product_id
GROUP BY brand, model_year
"""

# Partition column for parallel reads of each published mart.
_SPLIT_BY = {"sales": "merge_key", "stock": "merge_key", "unsold_products": "record_no"}


def bronze_api_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers from API responses into bronze, skipping invalid responses."""
    return _load_bronze_endpoint(spark, data_dir, "customers")


def bronze_api_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products from API responses into bronze, skipping invalid responses."""
    return _load_bronze_endpoint(spark, data_dir, "products")


def bronze_stock_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of a stock export into bronze, converting document IDs of any type to strings."""
    lake = Lake.scratch(spark)
    bronze.load_stock_export(
        lake, Extract(spark, data_dir).read("stock_export"), load_id=1
    )
    df = bronze.with_lineage(lake, "stock", lake.bronze("stock").read())
    return df.select(*bronze.record_fields(df), "copies", "hash_key")


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify duplicate source customer records by the hash that bronze uses as its merge key."""
    feed_df = Extract(spark, data_dir).read("customer_feed")
    hashed_df = feed_df.select(
        "record_no", record_hash(bronze.record_fields(feed_df)).alias("hash_key")
    )
    counts_df = aggregate_by_key(
        hashed_df,
        ["hash_key"],
        F.min("record_no").alias("first_record_no"),
        F.count("*").alias("copies"),
    )
    return hashed_df.join(counts_df, "hash_key", "left").select(
        "record_no", "hash_key", "first_record_no", "copies"
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the normalized column name of each JSON key to catch collisions before they fail a load."""
    return undeclared.key_names(
        undeclared.parse_valid_responses(Extract(spark, data_dir).read("api_responses"))
    )


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the endpoints' records with schema evolution and return the schema history."""
    lake = Lake.scratch(spark)
    responses_df = undeclared.parse_valid_responses(
        Extract(spark, data_dir).read("api_responses")
    )
    return undeclared.schema_history(
        lake, undeclared.store_endpoints(lake, responses_df)
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all customer versions into silver, normalizing region case and parsing birth dates for grouping."""
    return _load_silver_table(spark, data_dir, "customers")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all product versions into silver, with normalized category case and `sku` as the join key to stock."""
    return _load_silver_table(spark, data_dir, "products")


def silver_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stock counts into silver, dropping document IDs, which are only meaningful in the source system."""
    return _load_silver_table(spark, data_dir, "stock")


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load string-typed sales into silver with numeric types, quarantining rows that cannot be cast losslessly."""
    lake = Lake.scratch(spark)
    raw_df = Extract(spark, data_dir).read("sale_texts")
    deduped_df = raw_df.groupBy(*current.SALE_FIELDS).agg(
        F.min("row_no").alias("row_no")
    )
    silver.store(
        lake,
        "sales",
        materialize(
            deduped_df.withColumn("hash_key", record_hash(current.SALE_FIELDS))
        ),
    )
    return lake.silver("sales").read().select("row_no", *current.SALE_FIELDS)


def sales_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each failed numeric cast in the string-typed sales, with its reason, for the source owner to fix."""
    return sale_types.cast_errors(
        Extract(spark, data_dir).read("sale_texts"), row_key="row_no"
    )


def gold_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales mart used by most reports: each sale joined to its current customer and product."""
    data = RetailData(spark, data_dir)
    mart = Lake.scratch(spark).gold("sales")
    sales = bronze.build_raw_records("sales", data.sale_records)
    mart.upsert(marts.sales_mart(sales, data.customers, data.products), bronze.HASH_KEY)
    return mart.read().drop("row_id")


def gold_stock_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mart of available units per SKU: total stock minus total units sold."""
    mart = Lake.scratch(spark).gold("stock")
    mart.upsert(_stock_available(Extract(spark, data_dir).sources()), ["sku"])
    return mart.read()


def gold_stock_by_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each warehouse could have fulfilled each sale on its own, ignoring all other sales."""
    data = RetailData(spark, data_dir)
    return marts.stock_by_sale(data.sales, data.products, data.stock)


def gold_stock_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mart of each SKU's latest stock count minus its latest sale, for shops that recount after every sale."""
    data = RetailData(spark, data_dir)
    mart = Lake.scratch(spark).gold("stock")
    mart.upsert(
        marts.stock_after_last_sale(data.sale_records, data.products, data.stock),
        ["sku"],
    )
    return mart.read()


def gold_unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mart of all records for products with no sales, as candidates for delisting."""
    data = RetailData(spark, data_dir)
    mart = Lake.scratch(spark).gold("unsold_products")
    mart.replace(
        marts.unsold_products(
            data.sale_records, _product_records(data.read("product_feed"))
        )
    )
    return mart.read().drop("hash_key", "row_id")


def sql_defined_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a SQL-defined mart of the share of products with at least one sale, by brand and model year."""
    lake = _build_silver_lake(
        spark, Extract(spark, data_dir).sources("sales", "products")
    )
    return custom.store_sql_mart(lake, "sell_through", SELL_THROUGH_SQL).read()


def custom_table_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a user-defined email table in each of the three write modes to show how they differ."""

    def normalize_emails(customers: DataFrame) -> DataFrame:
        valid_df = customers.filter(F.col("customer_id").isNotNull())
        return valid_df.select(
            "record_no", "customer_id", F.lower(F.trim("email")).alias("email")
        )

    lake = Lake.scratch(spark)
    feed_df = Extract(spark, data_dir).read("customer_feed")
    batches = _split_by_load(feed_df)

    def load_batches(write_mode: str) -> DataFrame:
        custom_table = custom.CustomTable(
            f"emails_{write_mode}", normalize_emails, write_mode, key=["customer_id"]
        )
        for batch_df in batches:
            custom_table.load(lake, batch_df)
        return (
            custom_table.table(lake)
            .read()
            .select(F.lit(write_mode).alias("write_mode"), "*")
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, [partial(load_batches, mode) for mode in custom.WRITE_MODES]
        ),
    )


def _load_bronze_endpoint(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    lake = Lake.scratch(spark)
    bronze.load_responses(
        lake, endpoint, Extract(spark, data_dir).read("api_responses")
    )
    df = bronze.with_lineage(lake, endpoint, lake.bronze(endpoint).read())
    return df.select(
        *bronze.record_fields(df), "copies", "first_load_id", "last_load_id", "hash_key"
    )


def _load_silver_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake = Lake.scratch(spark)
    bronze.run(lake, Extract(spark, data_dir).sources(name))
    silver.update_table(lake, name)
    df = bronze.with_lineage(lake, name, lake.silver(name).read())
    return df.select(
        "record_no",
        F.col("last_load_id").alias("load_id"),
        *bronze.record_fields(df),
        "hash_key",
    )


def _build_silver_lake(spark: SparkSession, sources: Sources) -> Lake:
    """Create a scratch lake with bronze and silver tables loaded from `sources`."""
    lake = Lake.scratch(spark)
    bronze.run(lake, sources)
    silver.run(lake)
    return lake


def _split_by_load(df: DataFrame) -> list[DataFrame]:
    return [df.filter(F.col("load_id") == load_id) for load_id in load_ids([df])] or [
        df
    ]


def _product_records(product_feed: DataFrame) -> DataFrame:
    return silver.CLEANING_RULES["products"](
        bronze.build_raw_records("products", product_feed)
    )


def _stock_available(sources: Sources) -> DataFrame:
    products = silver.CLEANING_RULES["products"](current.products(sources["products"]))
    return marts.stock_available(
        current.sales(sources["sales"]), products, current.stock(sources["stock"])
    )
