"""Audits for orphaned, late-arriving and double-counted sales, and for suspect timestamps and prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.money import line_amount
from tillhouse.functions.times import (
    SHOP_TIMEZONE,
    parse_local_time,
    to_utc,
    classify_local_time,
)
from tillhouse.operators import running
from tillhouse.operators.keyed import (
    broadcast_if_small,
    aggregate_by_key,
    with_own_shuffle,
)
from tillhouse.plans import current
from tillhouse.plans.current import SALE_FIELDS
from tillhouse.session import materialize, materialize_parquet


def orphans(
    sale_records: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return sales dropped by the mart's joins, labeling each foreign key as 'missing', 'unknown' or 'ok'.

    Deduplication runs last so that it shuffles only the orphaned rows.
    """
    state_cols = ["customer_state", "product_state"]
    orphan_records = _with_reference_status(sale_records, customers, products).filter(
        ~F.col("in_mart")
    )
    sales = orphan_records.groupBy(*SALE_FIELDS, *state_cols).agg(
        F.min("load_id").alias("load_id")
    )
    return sales.select(
        *SALE_FIELDS, line_amount().alias("amount"), "load_id", *state_cols
    )


def reconcile_row_counts(
    sale_records: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Break down each month's source row count into duplicates, mart rows and orphans."""
    sales = sale_records.groupBy(*SALE_FIELDS).agg(F.count("*").alias("copies"))
    month = F.trunc(parse_local_time(F.col("sale_date")).cast("date"), "month")
    in_mart = F.col("in_mart")
    return (
        _with_reference_status(sales, customers, products)
        .groupBy(month.alias("sale_month"))
        .agg(
            F.sum("copies").alias("source_rows"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            F.count_if(in_mart).alias("mart_sales"),
            F.count_if(~in_mart).alias("orphans"),
            sum_or_zero(F.when(in_mart, line_amount())).alias("mart_revenue"),
            sum_or_zero(F.when(~in_mart, line_amount())).alias("orphan_revenue"),
        )
    )


def month_completeness(sales: DataFrame) -> DataFrame:
    """Return new sales and revenue per month and load, with the cumulative share of the month's sales as `known`."""
    by_month_and_load = current.with_sale_dates(sales).groupBy(
        "sale_month", F.col("first_load_id").alias("load_id")
    )
    load_totals = by_month_and_load.agg(
        F.count("*").alias("new_sales"), sum_or_zero(line_amount()).alias("new_revenue")
    )
    month_window = Window.partitionBy("sale_month")
    total = F.sum("new_sales")
    return load_totals.withColumn(
        "known", total.over(month_window.orderBy("load_id")) / total.over(month_window)
    )


def superseded(sales: DataFrame) -> DataFrame:
    """Return sales superseded by an edited version with the same ID and timestamp in a later load.

    An edit changes the row hash, so the mart keeps both versions and overstates revenue by the old version's `amount`.
    """
    key_cols = ["sale_id", "sale_date"]
    keyed_sales = sales.dropna(subset=key_cols).withColumnRenamed(
        "first_load_id", "load_id"
    )
    load_ranges = aggregate_by_key(
        keyed_sales,
        key_cols,
        F.min("load_id").alias("oldest"),
        F.max("load_id").alias("edit_load_id"),
    )
    edited = keyed_sales.join(
        load_ranges.filter(F.col("oldest") < F.col("edit_load_id")), key_cols
    )
    outdated = edited.filter(F.col("load_id") < F.col("edit_load_id"))
    return outdated.select(
        *SALE_FIELDS, line_amount().alias("amount"), "load_id", "edit_load_id"
    )


def convert_times_to_utc(sales: DataFrame, timezone: str = SHOP_TIMEZONE) -> DataFrame:
    """Convert sale times to UTC, flagging local times that are ambiguous or nonexistent due to DST."""
    local_time = F.col("sold_at")
    return (
        sales.withColumn("sold_at", parse_local_time(F.col("sale_date")))
        .withColumn("time_kind", classify_local_time(local_time, timezone))
        .withColumn(
            "sold_at_utc",
            F.when(F.col("time_kind") != "skipped", to_utc(local_time, timezone)),
        )
        .select(*SALE_FIELDS, "time_kind", "sold_at_utc")
    )


def median_prices(sales: DataFrame) -> DataFrame:
    """Compute the exact median price per product, using the lower median when the sale count is even."""
    histogram = materialize(
        sales.dropna(subset=["product_id", "price"])
        .groupBy("product_id", "price")
        .count()
    )
    totals = aggregate_by_key(histogram, ["product_id"], F.sum("count").alias("sales"))
    cumulative = running.with_running(
        histogram, ["price"], by=["product_id"], up_to=running.total(F.col("count"))
    )
    upper_half = cumulative.join(totals, "product_id").filter(
        2 * F.col("up_to") >= F.col("sales")
    )
    medians = upper_half.filter(2 * (F.col("up_to") - F.col("count")) < F.col("sales"))
    return medians.select("product_id", F.col("price").alias("median_price"))


def price_outliers(sale_records: DataFrame, factor: float = 3) -> DataFrame:
    """Return sales priced more than `factor` times above or below the product median, e.g. from a misplaced decimal."""
    price = F.col("price")
    median = F.col("median_price")
    direction = F.when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    medians = materialize_parquet(median_prices(current.sales(sale_records)))
    return (
        with_own_shuffle(sale_records.join(medians, "product_id"), ["product_id"])
        .select(*SALE_FIELDS, median, direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
        .distinct()
    )


def _with_reference_status(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a status column for each foreign key and an `in_mart` flag.

    Joining to the unknown IDs instead of the known ones avoids shuffling sales, provided they fit in a broadcast.
    """
    result = sales
    for entity, dimension in (("customer", customers), ("product", products)):
        id_col = f"{entity}_id"
        state_col = f"{entity}_state"
        referenced_ids = aggregate_by_key(sales.dropna(subset=id_col), [id_col])
        unknown_ids = broadcast_if_small(
            materialize(
                referenced_ids.join(dimension.select(id_col), id_col, "left_anti")
            )
        )
        joined = result.join(
            unknown_ids.withColumn(state_col, F.lit("unknown")), id_col, "left"
        )
        default_state = F.when(F.col(id_col).isNull(), "missing").otherwise("ok")
        result = joined.withColumn(state_col, F.coalesce(state_col, default_state))
    in_mart = (F.col("customer_state") == "ok") & (F.col("product_state") == "ok")
    return with_own_shuffle(result, ["customer_id", "product_id"]).withColumn(
        "in_mart", in_mart
    )
