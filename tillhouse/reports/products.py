"""Product reports: ABC classification by revenue, and price history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import line_cents
from tillhouse.operators import running
from tillhouse.plans.current import with_sale_dates, filter_paid_sales
from tillhouse.session import materialize


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and classify each by the cumulative revenue share of the products ranked above it."""
    revenue = materialize(
        filter_paid_sales(sales)
        .dropna(subset="product_id")
        .groupBy("product_id")
        .agg(F.sum(line_cents()).alias("revenue_cents"))
    )
    ranked = running.with_running(
        revenue,
        [F.desc("revenue_cents"), "product_id"],
        place=running.total(F.lit(1)),
        cumulative_cents=running.total(F.col("revenue_cents")),
    )
    total_cents = revenue.agg(F.sum("revenue_cents")).scalar().cast("decimal(20,0)")
    preceding_cents = (F.col("cumulative_cents") - F.col("revenue_cents")).cast(
        "decimal(20,0)"
    )
    abc_class = F.when(preceding_cents * 100 < total_cents * a_percent, "A").when(
        preceding_cents * 100 < total_cents * b_percent, "B"
    )
    return ranked.withColumn("abc_class", abc_class.otherwise("C"))


def usual_prices(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's modal `price` (the lowest on ties) and total `quantity`."""
    per_price = sales.groupBy(*keys, "price").agg(
        F.count("*").alias("sales"), F.sum("quantity").alias("quantity")
    )
    modal_price = F.min(F.struct(-F.col("sales"), "price"))["price"]
    return per_price.groupBy(*keys).agg(
        modal_price.alias("price"), F.sum("quantity").alias("quantity")
    )


def price_periods(sales: DataFrame) -> DataFrame:
    """Group each product's consecutive selling days at the same modal price into periods, with the previous price."""
    daily_prices = usual_prices(
        with_sale_dates(sales.dropna(subset=["product_id", "price"])),
        ["product_id", "sale_day"],
    )
    window = Window.partitionBy("product_id").orderBy("sale_day")
    price_changed = ~F.col("price").eqNullSafe(F.col("price_before"))
    periods = (
        daily_prices.withColumn("price_before", F.lag("price").over(window))
        .withColumn("period", F.count_if(price_changed).over(window))
        .groupBy("product_id", "period")
        .agg(
            F.min("sale_day").alias("first_day"),
            F.max("sale_day").alias("last_day"),
            F.count("*").alias("selling_days"),
            F.min("price").alias("price"),
            F.min_by("price_before", "sale_day").alias("previous_price"),
        )
    )
    return periods.drop("period")
