"""Forecast weekly demand per product.

A product's *rate* is its exponentially weighted sales per week times its geometric mean quantity, which is robust to
occasional bulk orders. The model learns the median ratio of actual weekly units to that rate across all products and
earlier cutoff dates. The median minimises absolute error, and it is computed per log-scale band of the rate because
slow-moving products have zero sales in most weeks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.models.holdout import with_days_ago
from tillhouse.session import materialize

HALF_LIFE_WEEKS = 8


def forecast(sales: DataFrame, weeks: int = 4) -> DataFrame:
    """Forecast units per product for each of the last `weeks` weeks from earlier sales. Also return the actual
    units sold and a naive baseline: the units sold in the last training week."""
    valid_sales = sales.filter(
        F.col("product_id").isNotNull() & (F.col("quantity") > 0)
    )
    weekly_sales = (
        with_days_ago(valid_sales)
        .groupBy("product_id", F.floor(F.col("days_ago") / 7).alias("weeks_ago"))
        .agg(
            F.count("*").alias("sales"),
            F.sum("quantity").alias("units"),
            F.sum(F.log("quantity")).alias("log_units"),
        )
    )
    snapshots = materialize(_build_cutoff_snapshots(weekly_sales, weeks))

    training = snapshots.filter(F.col("cutoff") > weeks).select(
        "band", "rate", F.explode("following").alias("units")
    )
    ratios = training.groupBy("band").agg(
        F.percentile_approx(F.try_divide("units", "rate"), 0.5).alias("multiple")
    )
    # Safe to broadcast: with two bands per power of two, the range of a double allows only a few thousand bands.
    holdout = snapshots.filter(F.col("cutoff") == weeks).join(
        F.broadcast(ratios), "band", "left"
    )
    return holdout.select(
        "*", F.posexplode("following").alias("index", "actual_units")
    ).select(
        "product_id",
        (F.col("index") + 1).alias("week_no"),
        "actual_units",
        "baseline_units",
        (F.col("rate") * F.coalesce("multiple", F.lit(1.0))).alias("forecast_units"),
    )


def _build_cutoff_snapshots(weekly_sales: DataFrame, weeks: int) -> DataFrame:
    """For each cutoff and product sold by then, return its point-in-time rate and its units in the `following` weeks.

    Cutoffs are `weeks` apart and go back to the product's first sale, so each later week is used as a target once.
    """
    oldest_week = F.max("weeks_ago").over(Window.partitionBy("product_id"))
    age = F.col("weeks_ago") - F.col("cutoff")
    is_history = age >= 0
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    # Weeks before a product's first sale do not count as zero-demand weeks.
    weighted_weeks = (1 - F.pow(decay, F.max(F.when(is_history, age)) + 1)) / (
        1 - decay
    )
    sales_per_week = (
        F.sum(F.when(is_history, F.col("sales") * F.pow(decay, age))) / weighted_weeks
    )
    geomean_quantity = F.exp(
        F.sum(F.when(is_history, F.col("log_units")))
        / F.sum(F.when(is_history, F.col("sales")))
    )
    units = [
        sum_or_zero(F.when(age == -week, F.col("units"))) for week in range(weeks + 1)
    ]
    return (
        weekly_sales.withColumn("oldest", F.greatest(oldest_week, F.lit(weeks)))
        .withColumn(
            "cutoff", F.explode(F.sequence(F.lit(weeks), "oldest", F.lit(weeks)))
        )
        .groupBy("product_id", "cutoff")
        .agg(
            (sales_per_week * geomean_quantity).alias("rate"),
            units[0].alias("baseline_units"),
            F.array(*units[1:]).alias("following"),
        )
        .filter(F.col("rate").isNotNull())
        .withColumn("band", F.floor(2 * F.log2("rate")))
    )
