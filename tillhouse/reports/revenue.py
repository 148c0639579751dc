"""Revenue reports on the sales mart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.money import line_amount
from tillhouse.operators.keyed import with_own_shuffle
from tillhouse.plans.current import with_sale_dates
from tillhouse.session import materialize_in_small_tasks, materialize

_HIERARCHY = ("category", "sub_category", "brand")


def daily_by_region(mart: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Return sale counts and revenue per region for every day in the mart's date range, with a trailing total."""
    daily = (
        with_sale_dates(mart)
        .groupBy("region", "sale_day")
        .agg(F.count("*").alias("sale_count"), sum_or_zero("amount").alias("revenue"))
    )
    daily = materialize(daily)
    all_days = daily.agg(F.sequence(F.min("sale_day"), F.max("sale_day"))).scalar()
    date_spine = (
        daily.select("region")
        .distinct()
        .select("region", F.explode(all_days).alias("sale_day"))
    )
    window = (
        Window.partitionBy("region")
        .orderBy("sale_day")
        .rowsBetween(1 - trailing_days, Window.currentRow)
    )
    return (
        daily.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("region", "sale_day")
        .agg(
            sum_or_zero("sale_count").alias("sale_count"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn(f"revenue_{trailing_days}d", F.sum("revenue").over(window))
    )


def rollup(mart: DataFrame) -> DataFrame:
    """Roll up sales, exact distinct buyers, units and revenue by category, sub-category and brand, with all subtotals.

    `group_level` is the number of columns that a row is grouped by. Sales are pre-aggregated per buyer and brand
    before the rollup expands them to the four levels.
    """
    per_buyer = mart.groupBy(*_HIERARCHY, "customer_id").agg(
        F.count("*").alias("sales"),
        F.sum("quantity").alias("quantity"),
        F.sum("amount").alias("amount"),
    )
    totals = per_buyer.rollup(*_HIERARCHY).agg(
        (len(_HIERARCHY) - F.bit_count(F.grouping_id())).alias("group_level"),
        F.sum("sales").alias("sale_count"),
        F.count_distinct("customer_id").alias("buyers"),
        sum_or_zero("quantity").alias("units"),
        sum_or_zero("amount").alias("revenue"),
    )
    return materialize_in_small_tasks(
        totals.select(
            "group_level", *_HIERARCHY, "sale_count", "buyers", "units", "revenue"
        )
    )


def top_products_by_region(
    mart: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` products by units sold for each region and month.

    Spark limits each group to its top rows before the shuffle, and product names are joined only to the final top N.
    """
    units = (
        with_sale_dates(mart)
        .groupBy("region", "sale_month", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    window = Window.partitionBy("region", "sale_month").orderBy(
        F.desc("units"), "product_id"
    )
    ranked = units.filter(F.col("units") > 0).withColumn(
        "place", F.row_number().over(window)
    )
    top_products = ranked.filter(F.col("place") <= top_n).join(
        products.select("product_id", "product"), "product_id"
    )
    return top_products.select(
        "region", "sale_month", "place", "product_id", "product", "units"
    )


def by_age_and_gender(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate the mart's sales, buyers and revenue by customer gender and ten-year age band as of the sale date."""
    demographics = customers.select(
        "customer_id", "gender", F.col("birth_date").cast("date")
    )
    matched_sales = with_sale_dates(sales).join(
        products.select("product_id"), "product_id"
    )
    enriched_sales = with_own_shuffle(
        matched_sales.join(demographics, "customer_id"), ["customer_id"]
    )
    age = _completed_years(F.col("birth_date"), F.col("sale_day"))
    return enriched_sales.groupBy((age - age % 10).alias("age_band"), "gender").agg(
        F.count("*").alias("sale_count"),
        F.count_distinct("customer_id").alias("buyers"),
        sum_or_zero(line_amount()).alias("revenue"),
    )


def _completed_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in whole years, or null before birth. In non-leap years, 29 February birthdays fall on 1 March."""
    before_birthday = F.month(as_of) * 100 + F.day(as_of) < F.month(
        birth_date
    ) * 100 + F.day(birth_date)
    return F.when(
        birth_date <= as_of,
        F.year(as_of) - F.year(birth_date) - before_birthday.cast("int"),
    )
