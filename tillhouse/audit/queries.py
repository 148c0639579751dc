"""Audit queries. All run on an extract; those that do not need the original source records also run on a lake."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.audit import (
    catalog,
    identities,
    profile,
    rejections,
    run_health,
    sale_ids,
    sales,
)
from tillhouse.plans import sale_types
from tillhouse.plans.views import retail_data
from tillhouse.sources.extract import SOURCE_TABLES


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revenue excluded from the mart because a sale's customer or product is missing or unknown."""
    data = retail_data(spark, data_dir)
    return sales.orphans(data.sale_records, data.customers, data.products)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly source row counts against the sum of duplicates, orphans and mart rows."""
    data = retail_data(spark, data_dir)
    return sales.reconcile_row_counts(
        data.read("sale_records"), data.customers, data.products
    )


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly sales completeness after each load to determine when a month can be closed."""
    return sales.month_completeness(retail_data(spark, data_dir).sales)


def superseded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find superseded versions of edited sales, which cause double counting in the mart."""
    return sales.superseded(retail_data(spark, data_dir).sales)


def sale_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sale times to UTC, flagging local times that are ambiguous or nonexistent due to DST."""
    return sales.convert_times_to_utc(retail_data(spark, data_dir).sales)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: prices over three times, or under a third of, the product's median."""
    return sales.price_outliers(retail_data(spark, data_dir).sale_records)


def sale_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the sale ID sequence, which may indicate data loss."""
    return sale_ids.gaps(retail_data(spark, data_dir).sale_records)


def sale_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose replacements for null or duplicate sale IDs so that `sale_id` can be used as a unique key."""
    return sale_ids.assign_replacement_ids(retail_data(spark, data_dir).sale_records)


def catalog_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the catalog, price list and stock for products that cannot be sold or counted correctly."""
    data = retail_data(spark, data_dir)
    return catalog.find_inconsistencies(
        data.products, data.read("price_list"), data.read("stock_feed")
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column per load to help detect data drift."""
    data = retail_data(spark, data_dir)
    profiles = [
        profile.profile_columns(data.read(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in SOURCE_TABLES.values()
    ]
    return reduce(DataFrame.union, profiles)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts by person to avoid double counting and duplicate mailings."""
    return identities.resolve_identities(retail_data(spark, data_dir).customers)


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the run log by day and stage to track refresh duration and reliability."""
    return run_health.summarize_daily_health(retail_data(spark, data_dir).log)


def refresh_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each refresh outage and how long the marts were stale."""
    return run_health.find_outages(retail_data(spark, data_dir).log)
