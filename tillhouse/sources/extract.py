"""Reader for extracts: directories with one Parquet table per input from the retailer's source systems.

A *load* is one read of the sources, and `load_id` increases over time. The three feeds contain every record from
every load, each with a unique arrival sequence number, `record_no`.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "sale_records": "sale_id bigint, customer_id bigint, product_id bigint, quantity bigint, price double, "
    "sale_date string, load_id bigint",
    "customer_feed": "record_no bigint, load_id bigint, customer_id bigint, customer string, email string, "
    "gender string, birth_date string, region string, neighborhood string",
    "product_feed": "record_no bigint, load_id bigint, product_id bigint, product string, sk_u string, "
    "category string, sub_category string, brand string, model_year bigint",
    "stock_feed": "record_no bigint, load_id bigint, object_id string, sku string, warehouse_location string, "
    "current_stock bigint, unit_cost_price double, last_update_timestamp string",
    "sale_requests": "request_id bigint, requested_at timestamp_ntz, customer_name string, product_name string, "
    "quantity bigint",
    "price_list": "line_no bigint, product_id bigint, product_name string, price double",
    "customer_list": "line_no bigint, customer_id bigint, customer_name string",
    "api_responses": "response_id bigint, load_id bigint, endpoint string, url string, http_status int, body string",
    "stock_export": "line_no bigint, doc_json string",
    "lookup_files": "file_id bigint, list_name string, file_bytes binary",
    "sale_texts": "row_no bigint, sale_id string, customer_id string, product_id string, quantity string, "
    "price string, sale_date string",
    "run_log": "id bigint, step string, status string, message string, execution_time timestamp_ntz",
}

# Maps each raw-layer table to its source table in the extract.
SOURCE_TABLES = {
    "customers": "customer_feed",
    "products": "product_feed",
    "stock": "stock_feed",
    "sales": "sale_records",
}

# Raw payload tables, which cost far more to parse than Spark estimates from their compressed size.
_PAYLOAD_TABLES = ("api_responses", "stock_export", "lookup_files")

Sources = Mapping[str, DataFrame]


class Extract:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        parallelism = self.spark.sparkContext.defaultParallelism
        if name in _PAYLOAD_TABLES and df.rdd.getNumPartitions() < parallelism:
            return df.repartition(parallelism)
        return df

    def sources(self, *names: str) -> dict[str, DataFrame]:
        """Read the named refresh sources, defaulting to all four."""
        return {name: self.read(SOURCE_TABLES[name]) for name in names or SOURCE_TABLES}

    def lookup_files(self, list_name: str) -> DataFrame:
        """Return the CSV files for the 'customers' or 'products' lookup."""
        return self.read("lookup_files").filter(F.col("list_name") == list_name)


def load_ids(dfs: Iterable[DataFrame]) -> list[int]:
    """Return the distinct load IDs across all DataFrames, in ascending order."""
    return sorted(row.load_id for row in _all_load_ids(dfs).distinct().collect())


def last_load_id(dfs: Iterable[DataFrame]) -> int | None:
    return _all_load_ids(dfs).agg(F.max("load_id")).first()[0]


def split_at_last_load(sources: Sources) -> tuple[Sources, Sources]:
    """Split the sources into rows from earlier loads and rows from the latest load."""
    latest_load_id = F.lit(last_load_id(sources.values()))
    return (
        {
            name: df.filter(F.col("load_id") < latest_load_id)
            for name, df in sources.items()
        },
        {
            name: df.filter(F.col("load_id") == latest_load_id)
            for name, df in sources.items()
        },
    )


def _all_load_ids(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [df.select("load_id") for df in dfs])
