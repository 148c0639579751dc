"""Gap detection and repair for sale IDs, which should be consecutive and unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.bits import bits_below, highest, run_starts, single_bit
from tillhouse.operators import running
from tillhouse.operators.keyed import aggregate_by_key
from tillhouse.plans import current
from tillhouse.session import materialize

# Sort order that determines which sale keeps a duplicated ID and how the others are renumbered.
_PRECEDENCE_COLUMNS = (
    "sale_id",
    "load_id",
    "sale_date",
    "customer_id",
    "product_id",
    "quantity",
    "price",
)


def gaps(sale_records: DataFrame) -> DataFrame:
    """Return the ranges of missing IDs between the minimum and maximum sale ID.

    IDs are packed into 64-bit bitmaps on the map side to reduce the number of rows shuffled and sorted.
    """
    sale_id = F.col("sale_id")
    bitmaps = (
        sale_records.filter(sale_id.isNotNull())
        .groupBy(sale_id.bitwiseAND(~63).alias("base"))
        .agg(
            F.bit_or(single_bit(sale_id.bitwiseAND(63))).alias("bits"),
            F.max(sale_id).alias("top"),
        )
    )
    bitmaps = running.with_running(
        bitmaps, ["base"], top_before=running.previous_non_null(F.col("top"))
    )

    bits, bit_index = F.col("bits"), F.col("place")
    starts = bitmaps.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
    starts = starts.filter(F.getbit(run_starts(bits), bit_index) == 1)
    previous_id = F.coalesce(
        F.col("base") + highest(bits_below(bits, bit_index)), F.col("top_before")
    )
    gap_start = previous_id + 1
    gap_end = F.try_subtract(F.col("base") + bit_index, F.lit(1))
    return (
        starts.select(gap_start.alias("first_missing"), gap_end.alias("last_missing"))
        .filter(F.col("first_missing") <= F.col("last_missing"))
        .withColumn(
            "missing_ids",
            F.try_add(F.try_subtract("last_missing", "first_missing"), F.lit(1)),
        )
    )


def assign_replacement_ids(sale_records: DataFrame) -> DataFrame:
    """Return sales whose ID is null or used by an earlier sale, each with a `new_sale_id` above the current maximum."""
    max_id = sale_records.agg(F.max("sale_id")).first()[0]
    duplicate_ids = aggregate_by_key(
        sale_records, ["sale_id"], F.count("*").alias("rows")
    ).filter(F.col("rows") > 1)
    candidates = sale_records.join(duplicate_ids, "sale_id", "left_semi").unionByName(
        sale_records.filter("sale_id IS NULL")
    )
    sales = materialize(
        current.sales(candidates).withColumnRenamed("first_load_id", "load_id")
    )

    sort_key = F.struct(
        *[
            expr
            for name in _PRECEDENCE_COLUMNS
            for expr in (F.col(name).isNull(), F.col(name))
        ]
    )
    first_per_id = aggregate_by_key(sales, ["sale_id"], F.min(sort_key).alias("keeper"))
    to_renumber = (
        sales.join(first_per_id, "sale_id", "left")
        .filter(~F.col("keeper").eqNullSafe(sort_key))
        .drop("keeper")
    )
    sort_order = [F.asc_nulls_last(name) for name in _PRECEDENCE_COLUMNS]
    renumbered = running.number_rows(
        to_renumber, sort_order, "new_sale_id", start=(max_id or 0) + 1
    )
    return renumbered.select("new_sale_id", *current.SALE_FIELDS, "load_id")
