"""Approximate aggregates using bounded-size sketches, which merge map-side regardless of group size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import line_amount
from tillhouse.plans.current import with_sale_dates

# 2^13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
HLL_LOG_REGISTERS = 13

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# The count error is at most 3.5 / TRACKED_PRODUCTS of the total row count.
TRACKED_PRODUCTS = 10_000


def buyers_by_product(sales: DataFrame) -> DataFrame:
    """Estimate the number of distinct customers who bought each product."""
    buyers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LOG_REGISTERS))
    return (
        sales.dropna(subset=["product_id", "customer_id"])
        .groupBy("product_id")
        .agg(buyers.alias("buyers"))
    )


def daily_buyer_sketches(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of customers per category and day, mergeable over any date range."""
    return (
        with_sale_dates(sales.dropna(subset="customer_id"))
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("category", "sale_day")
        .agg(F.hll_sketch_agg("customer_id", HLL_LOG_REGISTERS).alias("buyers"))
    )


def rolling_buyers(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct customers per category over the trailing `days`, for each day that has a sketch."""
    window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("sale_day"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("buyers").over(window))
    return sketches.select("category", "sale_day", estimate.alias(f"buyers_{days}d"))


def amount_quantiles(
    sales: DataFrame, products: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return approximate sale amount percentiles, one row per category and percentile (`pct`)."""
    amounts = sales.dropna(subset=["quantity", "price"]).join(
        products.select("product_id", "category"), "product_id"
    )
    quantiles = F.percentile_approx(
        line_amount(), [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    per_category = amounts.groupBy("category").agg(
        F.count("*").alias("sale_count"), quantiles.alias("amount")
    )
    with_percentiles = per_category.withColumn("pct", F.lit(list(percentiles)))
    return with_percentiles.select(
        "category", "sale_count", F.inline(F.arrays_zip("pct", "amount"))
    ).select("category", "pct", "sale_count", "amount")


def hot_products(sale_records: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return each load's heavy hitters: products estimated to account for at least `min_share` of its rows.

    With the default, every product above 0.5% is found and none below 0.4% is reported.
    """
    k = int(1 / (min_share - 3.5 / TRACKED_PRODUCTS)) + 1
    top_k = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(k), F.lit(TRACKED_PRODUCTS)
    )
    valid_records = sale_records.dropna(subset="product_id")
    per_load = valid_records.groupBy("load_id").agg(
        F.count("*").alias("load_rows"), top_k.alias("top")
    )
    product_counts = per_load.select(
        "load_id", F.inline("top").alias("product_id", "estimated_rows"), "load_rows"
    )
    return product_counts.filter(
        F.col("estimated_rows") >= min_share * F.col("load_rows")
    )
