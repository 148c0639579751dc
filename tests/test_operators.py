"""Compare the generic operators with brute-force results, using low thresholds to exercise the hot-key paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import frame, sort_rows, collect_rows
from tillhouse.operators import centrality, cooccurrence, keyed, running
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.components import connected_components
from tillhouse.operators.ranks import with_rank_bands

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


def test_last_per_key_keeps_latest_row_including_nulls(spark):
    df = frame(
        spark,
        "key int, value string, record_no int",
        (1, "old", 1),
        (1, None, 2),
        (None, "keyless", 3),
    )
    assert collect_rows(keyed.last_per_key(df, ["key"])) == [
        (None, "keyless", 3),
        (1, None, 2),
    ]


def test_running_aggregates_match_window_functions(spark, chance):
    keys = [0, 0, 0, 1, 2, None]
    mostly_null = [None] * 30 + [3, -1]
    records = [
        (chance.choice(keys), step, chance.choice(mostly_null)) for step in range(400)
    ]
    df = frame(spark, "key int, step int, value bigint", *records)
    value = F.col("value")
    columns = {
        "total": running.total(value),
        "known": running.last_non_null(value),
        "before": running.previous_non_null(value),
    }

    window = Window.partitionBy("key").orderBy("step")
    expected = df.select(
        "*",
        F.zeroifnull(F.sum(value).over(window)),
        F.last(value, ignorenulls=True).over(window),
        F.last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert collect_rows(
        running.with_running(df, ["step"], by=["key"], **columns)
    ) == collect_rows(expected)


def test_rows_are_numbered_in_order_without_gaps(spark, chance):
    values = chance.sample(range(10_000), 500)
    numbered = running.number_rows(
        frame(spark, "value int", *zip(values)), [F.desc("value")], "id", start=11
    )
    assert collect_rows(numbered, "id", "value") == list(
        enumerate(sorted(values, reverse=True), start=11)
    )


def test_rank_bands_use_count_of_strictly_lower_values(spark, chance):
    values = [chance.choice([1, chance.randrange(50)]) for _ in range(103)]
    banded = with_rank_bands(
        frame(spark, "value bigint", *zip(values)), 5, band=F.col("value")
    )
    assert collect_rows(banded) == sorted(
        (value, 1 + 5 * sum(v < value for v in values) // 103) for value in values
    )


def test_as_of_join_finds_latest_change_for_normal_and_hot_keys(spark, chance):
    changes = [("busy", time, time * 10) for time in range(5, 60, 2)] + [
        ("quiet", 10, 1),
        ("quiet", 30, 2),
    ]
    rows = [
        (chance.choice(["busy", "busy", "quiet", "other", None]), chance.randrange(70))
        for _ in range(300)
    ]

    def get_value_as_of(key, time):
        matches = [
            value
            for change_key, valid_from, value in changes
            if change_key == key and valid_from <= time
        ]
        return matches[-1] if matches else None

    inputs = frame(spark, "key string, time int", *rows), frame(
        spark, "key string, time int, cost int", *changes
    )
    joined = as_of_join(*inputs, "key", "time", "cost", short_history=3)
    assert collect_rows(joined) == sort_rows(
        (*row, get_value_as_of(*row)) for row in rows
    )


def test_connected_components_handles_chain_and_star_graphs(spark, chance):
    chain = chance.sample(range(60), 60)
    star = range(100, 140)
    edges = [*pairwise(chain), *[(120, node) for node in star], (500, 500)]
    actual = connected_components(frame(spark, "node bigint, other bigint", *edges))
    assert collect_rows(actual) == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in star[1:]
    ]


@pytest.fixture
def groups(chance) -> list[list[int]]:
    """Generate small groups, plus more large groups than fit in one bitmask block."""
    sizes = [30, *[12] * 11, *[5] * 66, *[chance.randint(1, 4) for _ in range(60)]]
    return [chance.sample(range(-5, 45), size) for size in sizes] + [[99]]


@pytest.fixture
def members(spark, groups):
    return frame(
        spark,
        "basket int, item bigint",
        *[(idx, item) for idx, items in enumerate(groups) for item in items],
    )


@pytest.fixture
def shared(groups) -> Counter:
    return Counter(pair for items in groups for pair in combinations(sorted(items), 2))


@pytest.mark.parametrize("min_groups", [1, 3])
def test_frequent_pairs_are_exact_across_bitmask_and_tiled_groups(
    members, shared, min_groups
):
    pairs = cooccurrence.frequent_pairs(members, ["basket"], min_groups, tile=4)
    assert collect_rows(pairs) == sorted(
        (*pair, count) for pair, count in shared.items() if count >= min_groups
    )


def test_partner_counts_are_exact_across_bitmask_and_tiled_groups(members, shared):
    expected = Counter(item for pair in shared for item in pair)
    assert (
        dict(collect_rows(cooccurrence.partner_counts(members, ["basket"], tile=4)))
        == expected
    )


def test_finds_pair_occurrences_in_small_and_large_groups(
    spark, groups, members, shared
):
    pairs = [(high, low) for (low, high), count in shared.items() if count >= 3]
    actual = cooccurrence.find_pair_occurrences(
        members, ["basket"], frame(spark, "item bigint, other bigint", *pairs), tile=4
    )
    expected = [
        (idx, *pair)
        for idx, items in enumerate(groups)
        for pair in pairs
        if set(pair) <= set(items)
    ]
    assert collect_rows(actual, "basket", "item", "other") == sorted(expected)


def test_large_group_avoids_pair_explosion(spark):
    large_group = spark.range(200_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    members = large_group.union(frame(spark, "basket int, item bigint", (1, 4), (1, 5)))
    assert collect_rows(
        cooccurrence.frequent_pairs(members, ["basket"], min_groups=2)
    ) == [(4, 5, 2)]
    assert collect_rows(
        cooccurrence.partner_counts(members, ["basket"]).select("partners").distinct()
    ) == [(199_999,)]


@pytest.mark.parametrize("few_items", [0, 1000])
def test_pagerank_matches_power_iteration_over_explicit_edges(
    members, shared, few_items
):
    edges = defaultdict(Counter)
    for (low, high), weight in shared.items():
        edges[low][high] = edges[high][low] = weight
    scores = dict.fromkeys(edges, 1 / len(edges))
    for _ in range(3):
        contribs = {item: score / edges[item].total() for item, score in scores.items()}
        incoming = {
            item: sum(
                contribs[neighbor] * weight for neighbor, weight in edges[item].items()
            )
            for item in edges
        }
        scores = {item: 0.15 / len(edges) + 0.85 * incoming[item] for item in edges}

    actual = centrality.pagerank(
        members, ["basket"], iterations=3, damping=0.85, few_items=few_items
    )
    assert dict(collect_rows(actual)) == pytest.approx(scores, rel=1e-12)
