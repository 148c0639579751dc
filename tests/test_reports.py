"""Test behavior the SQL definitions do not cover: hot-key paths, partition rewrites and approximation error."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.shop import sale
from tests.support import frame, collect_rows, collect_values
from tillhouse.plans import current
from tillhouse.plans.views import RetailData
from tillhouse.reports import (
    allocation,
    baskets,
    estimates,
    inventory,
    monthly,
    queries,
)


def test_long_queue_allocation_matches_sequential_allocation(spark, many_partitions):
    rng = random.Random(5)
    opening_stock = {"hot": 40, "warm": 9, "empty": -2, "short": 4}
    skus = list(opening_stock)
    queued_skus = [rng.choice(skus[:3]) for _ in range(200)] + ["short"] * 3
    sales = [
        sale(
            sale_id,
            1,
            skus.index(sku),
            rng.choice([1, 2, 5, 11, 30]),
            f"2025-01-05 10:{sale_id // 4:02}:00",
        )
        for sale_id, sku in enumerate(queued_skus)
    ]

    def allocate_sequentially(sku: str) -> tuple:
        remaining = opening_stock[sku]
        filled = 0
        rejected_dates = []
        for _, _, _, quantity, _, sale_date, _ in (
            row for row in sales if skus[row[2]] == sku
        ):
            if quantity <= remaining:
                remaining = remaining - quantity
                filled = filled + 1
            else:
                rejected_dates.append(sale_date)
        return (
            sku,
            opening_stock[sku],
            filled,
            len(rejected_dates),
            remaining,
            min(rejected_dates, default=None),
        )

    products = frame(spark, "product_id bigint, sku string", *enumerate(skus))
    stock = frame(spark, "sku string, current_stock bigint", *opening_stock.items())
    allocated = allocation.allocate(
        frame(spark, "sale_records", *sales), products, stock, short_queue=3
    )
    assert collect_rows(allocated) == sorted(map(allocate_sequentially, skus))


def test_frequent_itemsets_have_no_size_limit(spark):
    purchases = {1: [2, 10, 11, 30], 2: [2, 10, 11, 30, 99], 3: [2, 10]}
    sales = [
        sale(None, buyer, item) for buyer, items in purchases.items() for item in items
    ]
    itemsets = baskets.frequent_itemsets(
        baskets.basket_items(frame(spark, "sale_records", *sales)), min_baskets=2
    )
    counts = dict(collect_rows(itemsets, "product_ids", "baskets"))
    assert (len(counts), counts["2,10"], counts["2,10,11,30"]) == (11, 3, 2)


def test_restate_rewrites_only_months_with_new_sales_and_is_idempotent(spark, lake):
    january = "2025-01-05 10:00:00"
    february = "2025-02-05 10:00:00"
    initial_sales = [sale(1, sale_date=january), sale(2, sale_date=february)]
    late = sale(3, sale_date=january, load_id=2)
    duplicate = sale(2, sale_date=february, load_id=2)
    summary = monthly.summary_table(lake)
    monthly.build_summary(summary, frame(spark, "sale_records", *initial_sales))
    for _ in range(2):
        monthly.restate(
            summary,
            frame(spark, "sale_records", *initial_sales, late, duplicate),
            since_load_id=2,
        )
    assert collect_values(summary.changes(since=1), "sale_month") == [date(2025, 1, 1)]
    assert collect_rows(summary.read(), "sale_month", "sale_count") == [
        (date(2025, 1, 1), 2),
        (date(2025, 2, 1), 1),
    ]


def test_restate_preserves_files_in_unaffected_partitions(spark, lake):
    initial_sales = [
        sale(month, sale_date=f"2025-0{month}-05 10:00:00") for month in (1, 2, 3)
    ]
    march_sales = [
        sale(item, product_id=item, sale_date="2025-03-05 10:00:00", load_id=2)
        for item in range(10, 40)
    ]
    summary = monthly.summary_table(lake)
    monthly.build_summary(summary, frame(spark, "sale_records", *initial_sales))
    old_files = set(summary.read().inputFiles())
    monthly.restate(
        summary,
        frame(spark, "sale_records", *initial_sales, *march_sales),
        since_load_id=2,
    )
    assert (
        old_files & set(summary.read().inputFiles())
        == {file for file in old_files if "2025-03" not in file}
        != set()
    )
    assert summary.read().count() == 33


def test_transfers_and_missing_counts_are_not_reported_as_shrinkage(spark):
    counts = [
        (1, 1, "North", 100),
        (2, 2, "North", 40),
        (3, 2, "South", 60),
        (4, 3, "North", 35),
        (5, 4, "South", 58),
    ]
    stock = frame(
        spark,
        "record_no bigint, load_id bigint, warehouse_location string, current_stock bigint",
        *counts,
    )
    sales = frame(
        spark, "product_id bigint, first_load_id bigint, quantity bigint", (1, 3, 5)
    )
    products = frame(spark, "product_id bigint, sku string", (1, "K"))
    actual = inventory.reconcile_stock(
        sales, products, stock.withColumn("sku", F.lit("K"))
    )
    assert collect_rows(actual, "load_id", "unexplained_units") == [
        (2, 0),
        (3, 0),
        (4, -2),
    ]


@pytest.fixture(scope="module")
def busy_sales(spark):
    """Generate enough distinct customers, products and amounts to put every sketch in estimation mode."""
    day = F.date_add(F.lit(date(2025, 1, 1)), (F.col("id") % 45).cast("int"))
    return spark.range(200_000).select(
        F.pmod(F.xxhash64("id"), F.lit(60_000)).alias("customer_id"),
        F.floor(F.exp(F.rand(1) * 13)).alias("product_id"),
        F.lit(2).alias("quantity"),
        F.randn(2).alias("price"),
        F.concat(day.cast("string"), F.lit(" 10:00:00")).alias("sale_date"),
        (F.col("id") % 2).alias("load_id"),
    )


@pytest.fixture(scope="module")
def few_products(spark):
    return frame(
        spark,
        "product_id bigint, category string",
        (1, "Toys"),
        (2, "Toys"),
        (3, None),
        (900, "Rare"),
    )


def _assert_close_counts(estimated: dict, exact: dict) -> None:
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_buyers_by_product_are_within_five_percent(busy_sales):
    exact = busy_sales.groupBy("product_id").agg(F.count_distinct("customer_id"))
    _assert_close_counts(
        dict(collect_rows(estimates.buyers_by_product(busy_sales))),
        dict(collect_rows(exact)),
    )


def test_rolling_buyers_count_a_returning_customer_once(busy_sales, few_products):
    day = F.substring("sale_date", 1, 10).cast("date")
    purchases = busy_sales.join(few_products, "product_id", "left").select(
        "category", day.alias("day"), "customer_id"
    )
    exploded = purchases.withColumn(
        "day", F.explode(F.sequence("day", F.date_add("day", 29)))
    )
    exact = {
        row[:2]: row[2]
        for row in collect_rows(
            exploded.groupBy("category", "day").agg(F.count_distinct("customer_id"))
        )
    }
    category_days = collect_rows(purchases.select("category", "day").distinct())

    estimated = estimates.rolling_buyers(
        estimates.daily_buyer_sketches(busy_sales, few_products)
    )
    _assert_close_counts(
        {row[:2]: row[2] for row in collect_rows(estimated)},
        {key: exact[key] for key in category_days},
    )


def test_amount_quantiles_are_observed_values_within_rank_tolerance(
    busy_sales, few_products
):
    amounts = busy_sales.join(few_products, "product_id").groupBy("category")
    amounts = dict(
        collect_rows(
            amounts.agg(
                F.sort_array(F.collect_list(F.col("quantity") * F.col("price")))
            )
        )
    )
    quantiles = collect_rows(estimates.amount_quantiles(busy_sales, few_products))
    expected_groups = [
        (category, pct, len(amounts[category]))
        for category in amounts
        for pct in (50, 90, 99)
    ]
    assert [row[:3] for row in quantiles] == expected_groups
    for category, pct, count, amount in quantiles:
        low_rank = bisect_left(amounts[category], amount)
        high_rank = bisect_right(amounts[category], amount)
        assert (
            low_rank < high_rank
            and 100 * low_rank / count <= pct + 0.2
            and 100 * high_rank / count >= pct - 0.2
        )


def test_detects_all_hot_products_with_counts_within_tolerance(busy_sales):
    exact = {
        row[:2]: row[2]
        for row in collect_rows(busy_sales.groupBy("load_id", "product_id").count())
    }
    estimated = {
        row[:2]: row[2] for row in collect_rows(estimates.hot_products(busy_sales))
    }
    assert {key for key, count in exact.items() if count >= 500} <= estimated.keys()
    assert all(
        exact[key] >= 400 and abs(count - exact[key]) <= 100
        for key, count in estimated.items()
    )


def test_buyer_estimates_are_within_tolerance_on_extract(spark, medium_extract):
    sales = RetailData(spark, medium_extract).sale_records.dropna(
        subset=["product_id", "customer_id"]
    )
    exact = sales.groupBy("product_id").agg(F.count_distinct("customer_id"))
    _assert_close_counts(
        dict(collect_rows(queries.approx_buyers_by_product(spark, medium_extract))),
        dict(collect_rows(exact)),
    )


def test_rolling_buyers_from_stored_sketches_are_within_tolerance(spark, small_extract):
    data = RetailData(spark, small_extract)
    sales = current.with_sale_dates(data.sales.dropna(subset="customer_id")).join(
        data.products, "product_id", "left"
    )
    purchases = collect_rows(sales, "category", "sale_day", "customer_id")
    exact = {
        (category, day): len(
            {
                buyer
                for cat, sale_day, buyer in purchases
                if cat == category and 0 <= (day - sale_day).days < 30
            }
        )
        for category, day in {purchase[:2] for purchase in purchases}
    }
    estimated = collect_rows(queries.approx_rolling_buyers(spark, small_extract))
    _assert_close_counts({row[:2]: row[2] for row in estimated}, exact)


def test_amount_quantiles_are_within_tolerance_on_extract(spark, small_extract):
    data = RetailData(spark, small_extract)
    by_category = data.sales.join(data.products, "product_id").groupBy("category")
    amounts = dict(
        collect_rows(
            by_category.agg(
                F.sort_array(F.collect_list(F.col("quantity") * F.col("price")))
            )
        )
    )
    quantiles = collect_rows(queries.approx_amount_quantiles(spark, small_extract))
    assert len(quantiles) == 3 * len(amounts)
    for category, pct, count, amount in quantiles:
        low_rank = bisect_left(amounts[category], amount)
        high_rank = bisect_right(amounts[category], amount)
        assert (
            count == len(amounts[category])
            and low_rank - 1 <= pct * count / 100 <= high_rank + 1
        )


def test_hot_products_are_within_tolerance_on_extract(spark, small_extract):
    sales = collect_rows(
        RetailData(spark, small_extract).sale_records.dropna(subset="product_id"),
        "load_id",
        "product_id",
    )
    rows_per_load = Counter(load_id for load_id, _ in sales)
    shares = {
        key: count / rows_per_load[key[0]] for key, count in Counter(sales).items()
    }
    actual = set(
        collect_rows(
            queries.approx_hot_products(spark, small_extract), "load_id", "product_id"
        )
    )
    assert (
        {key for key in shares if shares[key] >= 0.005}
        <= actual
        <= {key for key in shares if shares[key] >= 0.004}
    )
