"""Estimate the own-price elasticity of monthly product demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.current import with_sale_dates, filter_paid_sales
from tillhouse.reports.products import usual_prices


def estimate_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the least-squares slope of log units on log price for each category, with product fixed effects.

    Both variables are centred on the product's mean, so only within-product variation is used. The slope is then a
    ratio of per-product sums, so the fit needs two aggregations and no iteration.
    """
    monthly_prices = usual_prices(
        with_sale_dates(filter_paid_sales(sales)), ["product_id", "sale_month"]
    )
    x, y = F.log("price"), F.log("quantity")
    product_stats = monthly_prices.groupBy("product_id").agg(
        F.count("*").alias("months"),
        (F.min(x) < F.max(x)).alias("repriced"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_sxx(y, x).alias("sxx"),
    )
    return (
        product_stats.filter("repriced")
        .join(products, "product_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("products"),
            F.sum("months").alias("observations"),
            F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )
