"""An incrementally maintained summary table per product and month that handles late-arriving and duplicate sales."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.money import line_amount
from tillhouse.plans import current
from tillhouse.session import materialize
from tillhouse.storage import Lake, Table

_KEY = ["product_id", "sale_month"]


def summary_table(lake: Lake) -> Table:
    return lake.table("gold", "monthly_revenue", partition_by=["sale_month"])


def build_summary(summary: Table, sale_records: DataFrame) -> int:
    """Rebuild the summary from all records and return the number of rows written."""
    return summary.replace(
        _aggregate_monthly_totals(sale_records)
        .drop("newest_load_id")
        .hint("rebalance", "sale_month")
    )


def restate(summary: Table, sale_records: DataFrame, since_load_id: int) -> int:
    """Overwrite the month partitions with new sales from `since_load_id` onward and return the number of rows written.

    Each month is fully recomputed rather than incremented, so applying a load is idempotent.
    """
    new_records = current.with_sale_dates(
        sale_records.filter(F.col("load_id") >= since_load_id)
    )
    # Compare as strings to avoid parsing the dates of all other months.
    in_affected_month = F.substring("sale_date", 1, 7).isin(
        [month.isoformat()[:7] for month in _collect_months(new_records)]
    )
    totals = materialize(
        _aggregate_monthly_totals(sale_records.filter(in_affected_month))
    )
    changed_months = _collect_months(
        totals.filter(F.col("newest_load_id") >= since_load_id)
    )
    updates = totals.filter(
        F.col("sale_month")
        .cast("string")
        .isin([month.isoformat() for month in changed_months])
    )
    return summary.upsert(
        updates.drop("newest_load_id").hint("rebalance", "sale_month"), ["sale_month"]
    )


def with_added_sales(summary: Table, since_version: int) -> DataFrame:
    """Return the summary with the number of sales added to each row since table version `since_version`."""
    previous = summary.read(since_version).select(
        *_KEY, F.col("sale_count").alias("count_before")
    )
    joined = summary.read().join(previous, _KEY, "left")
    return joined.withColumn(
        "added_sales", F.col("sale_count") - F.zeroifnull("count_before")
    ).drop("count_before")


def _aggregate_monthly_totals(sale_records: DataFrame) -> DataFrame:
    sales = current.with_sale_dates(
        current.sales(sale_records.filter(F.col("product_id").isNotNull()))
    )
    return sales.groupBy(*_KEY).agg(
        F.count("*").alias("sale_count"),
        sum_or_zero("quantity").alias("units"),
        sum_or_zero(line_amount()).alias("revenue"),
        F.max("first_load_id").alias("newest_load_id"),
    )


def _collect_months(df: DataFrame) -> list[date]:
    return [row.sale_month for row in df.select("sale_month").distinct().collect()]
