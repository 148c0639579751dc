"""Sale entry jobs, each of which runs on an extract."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import bronze
from tillhouse.plans.current import SALE_FIELDS
from tillhouse.plans.views import RetailData
from tillhouse.sale_entry import export, list_care, stock_check
from tillhouse.session import scratch_folder
from tillhouse.sources.extract import Extract, last_load_id
from tillhouse.storage import Lake


def request_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a lookup name for each rejected name that differs from it only in case, whitespace or Unicode form."""
    return _check_both_lookups(Extract(spark, data_dir), list_care.name_suggestions)


def ambiguous_request_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested names that map to multiple ids, whose sales may be attributed to the wrong id."""
    return _check_both_lookups(Extract(spark, data_dir), list_care.ambiguous_names)


def export_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all sales to CSV, newest first, and read the export back to show its contents."""
    folder = scratch_folder(spark, "export")
    export.export_sales(RetailData(spark, data_dir).sales, folder)
    return export.read_export(spark, folder)


def _check_both_lookups(
    extract: Extract, check: Callable[[DataFrame, DataFrame, str], DataFrame]
) -> DataFrame:
    requests = extract.read("sale_requests")
    customer_results = check(requests, extract.read("customer_list"), "customer")
    return customer_results.union(
        check(requests, extract.read("price_list"), "product")
    )
