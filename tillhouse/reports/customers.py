"""Customer reports: RFM scores and monthly cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import line_cents
from tillhouse.operators.ranks import with_rank_bands
from tillhouse.plans.current import with_sale_dates, filter_paid_sales
from tillhouse.session import materialize


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 (worst quintile) to 5."""
    per_customer = materialize(
        with_sale_dates(filter_paid_sales(sales).dropna(subset="customer_id"))
        .groupBy("customer_id")
        .agg(
            F.max("sale_day").alias("last_day"),
            F.count_distinct("sale_day").alias("purchase_days"),
            F.sum(line_cents()).alias("spend_cents"),
        )
    )
    scored = with_rank_bands(
        per_customer,
        bands=5,
        r_score=F.unix_date("last_day").cast("long"),
        f_score=F.col("purchase_days"),
        m_score=F.col("spend_cents"),
    )
    recency = F.datediff(
        per_customer.agg(F.max("last_day")).scalar(), "last_day"
    ).alias("recency_days")
    return scored.select(
        "customer_id",
        recency,
        "purchase_days",
        "spend_cents",
        "r_score",
        "f_score",
        "m_score",
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return the monthly retention of each first-purchase cohort, through the last month in the data.

    Duplicate rows do not affect the result, so `sales` may be the raw records.
    """
    purchases = with_sale_dates(sales.dropna(subset="customer_id"))
    customer_months = purchases.groupBy("customer_id").agg(
        F.collect_set("sale_month").alias("months")
    )
    active_counts = materialize(
        customer_months.select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("sale_month"),
        )
        .groupBy("cohort_month", "sale_month")
        .count()
    )
    month_range = F.sequence(
        "cohort_month",
        active_counts.agg(F.max("sale_month")).scalar(),
        F.expr("INTERVAL 1 MONTH"),
    )
    cohorts = active_counts.select("cohort_month").distinct()
    month_spine = cohorts.select(
        "*", F.posexplode(month_range).alias("months_later", "sale_month")
    )
    # Every customer in a cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = (
        F.max("count").over(Window.partitionBy("cohort_month")).alias("cohort_size")
    )
    return (
        month_spine.join(active_counts, ["cohort_month", "sale_month"], "left")
        .select(
            "cohort_month",
            "months_later",
            cohort_size,
            F.zeroifnull("count").alias("active_customers"),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )
