"""Weighted PageRank on an item graph, where an edge's weight is the number of groups its two items share.

Edges are never materialised. Score contributions are summed per group and distributed to the group's other items,
so the cost of an iteration is linear in the number of membership rows, regardless of group size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.keyed import (
    MAX_BROADCAST_IDS,
    aggregate_by_key,
    with_own_shuffle,
)
from tillhouse.session import IntermediateTables, materialize, shuffle_partitions

# Up to this many items, scores are broadcast and summed within partitions, provided every group fits in one task.
MAX_BROADCAST_ITEMS = MAX_BROADCAST_IDS // 2

_ROWS_PER_TASK = 50_000


def pagerank(
    members: DataFrame,
    group: Sequence[str],
    iterations: int,
    damping: float,
    few_items: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Return the PageRank `score` of each item with an edge, given distinct rows of the `group` columns and `item`."""
    with IntermediateTables(members.sparkSession) as intermediates:
        return materialize(
            _iterate_pagerank(
                intermediates, members, list(group), iterations, damping, few_items
            )
        )


def _iterate_pagerank(
    intermediates: IntermediateTables,
    members: DataFrame,
    group: list[str],
    iterations: int,
    damping: float,
    few_items: int,
) -> DataFrame:
    group_sizes = aggregate_by_key(members, group, (F.count("*") - 1).alias("others"))
    linked = intermediates.write(
        members.join(group_sizes.filter(F.col("others") > 0), group)
    )
    weight = F.sum("others").alias("weight")
    group_stats = F.count("*").alias("groups"), F.max("others").alias("most")
    weights = intermediates.write(linked.groupBy("item").agg(weight, *group_stats))
    item_count, row_count, max_group_neighbours = weights.agg(
        F.count("*"), F.sum("groups"), F.max("most")
    ).first()
    if not item_count:
        return weights.select("item", F.lit(0.0).alias("score"))

    with_totals = _group_totals_by_join
    if item_count <= few_items and max_group_neighbours < _ROWS_PER_TASK:
        linked = _repartition_and_persist(linked, group, row_count)
        with_totals = _group_totals_by_window
    score = (1 - damping) / item_count + damping * F.sum(
        F.col("total") - F.col("share")
    )
    scores = intermediates.advance(
        weights, weights.withColumn("score", F.lit(1 / item_count))
    )
    try:
        for _ in range(iterations):
            shares = scores.select(
                "item", (F.col("score") / F.col("weight")).alias("share")
            )
            per_item = with_totals(linked, shares, group).groupBy("item")
            scores = intermediates.advance(
                scores, per_item.agg(weight, score.alias("score"))
            )
    finally:
        linked.unpersist()
    return scores.select("item", "score")


def _repartition_and_persist(
    linked: DataFrame, group: list[str], row_count: int
) -> DataFrame:
    num_partitions = min(
        math.ceil(row_count / _ROWS_PER_TASK), shuffle_partitions(linked.sparkSession)
    )
    return (
        linked.repartition(num_partitions, *group)
        .sortWithinPartitions(*group)
        .persist()
    )


def _group_totals_by_window(
    linked: DataFrame, shares: DataFrame, group: list[str]
) -> DataFrame:
    return linked.join(F.broadcast(shares), "item").withColumn(
        "total", F.sum("share").over(Window.partitionBy(*group))
    )


def _group_totals_by_join(
    linked: DataFrame, shares: DataFrame, group: list[str]
) -> DataFrame:
    contributions = with_own_shuffle(linked.join(shares, "item"), ["item"])
    return contributions.join(
        aggregate_by_key(contributions, group, F.sum("share").alias("total")), group
    )
