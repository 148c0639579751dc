"""Report entry points. Each runs on an extract or, unless it needs the raw source records, on a lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.silver import DIRECT_CASE_RULES
from tillhouse.plans.views import retail_data
from tillhouse.reports import (
    allocation,
    baskets,
    customers,
    estimates,
    inventory,
    monthly,
    products,
    revenue,
)
from tillhouse.sources.extract import last_load_id
from tillhouse.storage import Lake


def daily_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series per region with a rolling 7-day total, for charting."""
    return revenue.daily_by_region(
        retail_data(spark, data_dir, DIRECT_CASE_RULES).sales_mart
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the sales mart over the product hierarchy, from brand to grand total, for drill-down."""
    return revenue.rollup(retail_data(spark, data_dir).sales_mart)


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold per region and month, for local assortment planning."""
    data = retail_data(spark, data_dir, DIRECT_CASE_RULES)
    return revenue.top_products_by_region(data.sales_mart, data.products)


def revenue_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue by customer gender and age at the time of purchase."""
    data = retail_data(spark, data_dir)
    return revenue.by_age_and_gender(data.sales, data.customers, data.products)


def restate_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate stored monthly totals for a late-arriving load and report the number of sales added to each."""
    records = retail_data(spark, data_dir).sale_records
    summary = monthly.summary_table(Lake.scratch(spark))
    latest_load_id = last_load_id([records]) or 0
    monthly.build_summary(summary, records.filter(F.col("load_id") < latest_load_id))
    previous_version = summary.version()
    monthly.restate(summary, records, since_load_id=latest_load_id)
    return monthly.with_added_sales(summary, previous_version)


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price history from sales, since the price list keeps no history."""
    return products.price_periods(retail_data(spark, data_dir).sales)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products into the top 80% of revenue (A), the next 15% (B) and the rest (C)."""
    return products.abc_classes(retail_data(spark, data_dir).sales)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers by recency, frequency and monetary value quintiles, for customer targeting."""
    return customers.rfm_scores(retail_data(spark, data_dir).sales)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each cohort of first-time buyers."""
    return customers.cohort_retention(retail_data(spark, data_dir).sale_records)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently co-purchased product pairs and their lift, for cross-selling."""
    return baskets.pair_association_rules(
        baskets.basket_items(retail_data(spark, data_dir).sale_records)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product combinations of any size that occur in at least ten baskets, as candidate bundles."""
    return baskets.frequent_itemsets(
        baskets.basket_items(retail_data(spark, data_dir).sale_records)
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank on the co-purchase graph to identify those that drive other sales."""
    return baskets.copurchase_rank(
        baskets.basket_items(retail_data(spark, data_dir).sale_records)
    )


def sale_margin_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's margin using the unit cost as of the sale rather than the current cost."""
    data = retail_data(spark, data_dir)
    return inventory.sale_margins(data.sales, data.products, data.read("stock_feed"))


def warehouse_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each warehouse's stock at cost and report the value tied up in dead stock."""
    data = retail_data(spark, data_dir)
    return inventory.warehouse_value(data.sale_records, data.products, data.stock)


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's days of cover at the last four weeks' sales rate, and the units to order for the next four."""
    data = retail_data(spark, data_dir)
    return inventory.stock_cover(data.sales, data.products, data.stock)


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each warehouse's inbound units, outbound units and stock-outs from consecutive stock counts."""
    return inventory.movements(retail_data(spark, data_dir).read("stock_feed"))


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each SKU's stock changes against its sales to identify deliveries and shrinkage."""
    data = retail_data(spark, data_dir)
    return inventory.reconcile_stock(data.sales, data.products, data.read("stock_feed"))


def stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay sales against stock to show what a point-of-sale stock check would have refused."""
    data = retail_data(spark, data_dir)
    return allocation.allocate(data.sales, data.products, data.stock)


def approx_buyers_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product with an HLL sketch, which is much cheaper than an exact count."""
    return estimates.buyers_by_product(retail_data(spark, data_dir).sale_records)


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a buyer sketch per category and day, then merge them into rolling 30-day distinct buyer estimates."""
    data = retail_data(spark, data_dir)
    sketches = Lake.scratch(spark).gold("daily_buyers")
    sketches.replace(estimates.daily_buyer_sketches(data.sale_records, data.products))
    return estimates.rolling_buyers(sketches.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 sale amounts per category without sorting."""
    data = retail_data(spark, data_dir)
    return estimates.amount_quantiles(data.sales, data.products)


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each load's most frequent products in a single pass; these are also the hot keys that skew its joins."""
    return estimates.hot_products(retail_data(spark, data_dir).read("sale_records"))
