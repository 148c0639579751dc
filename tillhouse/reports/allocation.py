"""Simulate stock allocation to find the sales that a point-of-sale stock check would have refused.

Each SKU's sales form a time-ordered queue. A sale is filled if the remaining stock covers its full quantity;
otherwise it is refused, and later, smaller sales may still be filled. Each decision depends on all earlier ones, so
short queues are processed sequentially. A long queue is never collected into one task: running totals allocate it in
parallel until less than half of its stock remains, and this repeats on the remaining sales, for at most 63 rounds.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.operators import running
from tillhouse.operators.keyed import (
    find_hot_keys,
    aggregate_by_key,
    split_by_keys,
    with_own_shuffle,
)
from tillhouse.plans.current import with_sale_dates
from tillhouse.session import IntermediateTables, materialize_parquet

# Maximum queue length processed sequentially in a single task (a few megabytes).
SHORT_QUEUE_THRESHOLD = 100_000

# Sales that tie on the first four columns are interchangeable; the last is only a salt to spread large groups of ties.
_QUEUE_ORDER = ("sold_at", "no_id", "sale_id", "quantity", "spread")


def allocate(
    sales: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    short_queue: int = SHORT_QUEUE_THRESHOLD,
) -> DataFrame:
    """Return each SKU's opening and closing stock, filled and refused sale counts, and first refusal time."""
    opening_stock = aggregate_by_key(
        stock, ["sku"], sum_or_zero("current_stock").alias("opening_stock")
    )
    product_stock = products.select("product_id", "sku").join(opening_stock, "sku")
    pending = (
        with_sale_dates(sales.filter(F.col("quantity") > 0))
        .join(product_stock, "product_id")
        .withColumns(
            {
                "no_id": F.col("sale_id").isNull(),
                "spread": F.hash("customer_id", "product_id", "price"),
            }
        )
        .select(
            "sku", "opening_stock", F.col("opening_stock").alias("left"), *_QUEUE_ORDER
        )
    )
    round_outcomes = []
    with IntermediateTables(sales.sparkSession) as intermediates:
        pending = intermediates.write(pending)
        while True:
            hot_skus = find_hot_keys(pending, ["sku"], short_queue)
            short_queues, long_queues = split_by_keys(pending, hot_skus, ["sku"])
            if hot_skus.isEmpty():
                break
            queued = intermediates.write(_with_queue_positions(long_queues))
            partial_outcome, still_pending = _run_allocation_round(queued)
            round_outcomes.append(
                intermediates.write(_walk(short_queues).unionByName(partial_outcome))
            )
            pending = intermediates.advance(
                pending, still_pending.select(*pending.columns)
            )
            intermediates.free(queued)
        outcomes = materialize_parquet(
            reduce(DataFrame.unionByName, round_outcomes, _walk(short_queues))
        )

    return outcomes.groupBy("sku", "opening_stock").agg(
        F.sum("filled").alias("filled_sales"),
        F.sum("refused").alias("refused_sales"),
        (F.col("opening_stock") - sum_or_zero("units")).alias("closing_stock"),
        F.min("first_refused").cast("string").alias("first_refused_at"),
    )


def _walk(pending: DataFrame) -> DataFrame:
    """Allocate stock for short queues by folding over each SKU's sorted sales."""

    def allocate_sale(acc: Column, sale: Column) -> Column:
        filled = F.struct(
            acc.units + sale.quantity, acc.filled + 1, acc.refused, acc.first_refused
        )
        refused = F.struct(
            acc.units,
            acc.filled,
            acc.refused + 1,
            F.coalesce(acc.first_refused, sale.sold_at),
        )
        can_fill = sale.quantity <= F.col("left") - acc.units
        return F.when(can_fill, filled.cast(outcome_schema)).otherwise(
            refused.cast(outcome_schema)
        )

    outcome_schema = "struct<units:bigint, filled:bigint, refused:bigint, first_refused:timestamp_ntz>"
    initial = F.struct(F.lit(0), F.lit(0), F.lit(0), F.lit(None)).cast(outcome_schema)
    queue = F.sort_array(F.collect_list(F.struct(*_QUEUE_ORDER)))
    allocated = pending.groupBy("sku", "opening_stock", "left").agg(
        F.aggregate(queue, initial, allocate_sale).alias("outcome")
    )
    return allocated.select("sku", "opening_stock", "outcome.*")


def _with_queue_positions(pending: DataFrame) -> DataFrame:
    """Add each sale's queue position (`place`) and the stock `on_hand` if only earlier `small` sales were filled."""
    is_small = F.col("quantity") <= F.shiftright("left", 1)
    small_units = F.when(is_small, F.col("quantity")).otherwise(0)
    position = running.total(F.lit(1))
    cumulative_units = running.total(small_units.cast("decimal(28,0)"))
    queued = running.with_running(
        pending, _QUEUE_ORDER, by=["sku"], place=position, taken=cumulative_units
    )
    return queued.withColumns(
        {"small": is_small, "on_hand": F.col("left") - F.col("taken") + small_units}
    )


def _run_allocation_round(queued: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Allocate each queue up to its cutoff and return the partial outcome and the sales still pending.

    A sale is small if it needs at most half of the stock. Small sales are filled and large ones refused until the
    cutoff: the first small sale that cannot be filled or the first large one that can. Either leaves less than half.
    """
    quantity = F.col("quantity")
    is_small = F.col("small")
    on_hand = F.col("on_hand")
    can_fill = quantity <= on_hand
    remaining = (on_hand - F.when(can_fill, quantity).otherwise(0)).alias("left")
    cutoffs = aggregate_by_key(
        queued.filter(can_fill != is_small),
        ["sku"],
        F.min(F.struct("place", remaining)).alias("turn"),
    )
    with_cutoff = with_own_shuffle(queued.join(cutoffs, "sku", "left"), ["sku"])

    after_cutoff = F.coalesce(F.col("place") > F.col("turn.place"), F.lit(False))
    is_pending = after_cutoff & (quantity <= F.col("turn.left"))
    is_filled = can_fill & ~after_cutoff
    outcome = (
        with_cutoff.filter(~is_pending)
        .groupBy("sku", "opening_stock")
        .agg(
            F.sum(F.when(is_filled, quantity)).alias("units"),
            F.count_if(is_filled).alias("filled"),
            F.count_if(~is_filled).alias("refused"),
            F.min(F.when(~is_filled, F.col("sold_at"))).alias("first_refused"),
        )
    )
    return outcome, with_cutoff.filter(is_pending).withColumn(
        "left", F.col("turn.left").cast("long")
    )
