"""Entry points that train and evaluate each model on an extract or a data lake."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    categories,
    demand,
    elasticity,
    recommendations,
    repeat_purchase,
    segments,
)
from tillhouse.plans.views import retail_data


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly units per product for order planning, alongside actuals for the last four weeks."""
    return demand.forecast(retail_data(spark, data_dir).sales)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten previously unpurchased products per customer and flag those bought in the 90-day holdout."""
    return recommendations.recommend(retail_data(spark, data_dir).sales)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which customers will buy again within 90 days, so that win-back campaigns can target the rest."""
    return repeat_purchase.predict(retail_data(spark, data_dir).sale_records)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase behaviour, for targeted campaigns."""
    return segments.segment_customers(retail_data(spark, data_dir).sales)


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name and brand, to impute missing values and flag likely errors."""
    return categories.impute(retail_data(spark, data_dir).products)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's percentage change in units sold for a one percent price increase."""
    data = retail_data(spark, data_dir)
    return elasticity.estimate_by_category(data.sales, data.products)
