"""Evaluate the models on held-out dates and labels."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.shop import sale
from tests.support import frame, collect_rows
from tillhouse.models import (
    categories,
    demand,
    queries,
    recommendations,
    repeat_purchase,
    segments,
)
from tillhouse.models.holdout import with_days_ago
from tillhouse.plans.views import RetailData


def test_forecast_beats_last_week_and_zero_baselines(spark, medium_extract):
    forecasts = queries.demand_forecast(spark, medium_extract).toPandas()
    forecast_error, last_week_error, zero_error = (
        (forecasts.actual_units - pred).abs().sum()
        for pred in (forecasts.forecast_units, forecasts.baseline_units, 0)
    )
    assert forecast_error < min(last_week_error, zero_error)
    assert (
        np.isfinite(forecasts.forecast_units).all()
        and (forecasts.forecast_units >= 0).all()
    )


def test_recommendations_beat_popularity_baseline(spark, medium_extract):
    sales = with_days_ago(
        RetailData(spark, medium_extract).sale_records.dropna(
            subset=["customer_id", "product_id"]
        )
    )
    purchased, holdout = defaultdict(set), set()
    for customer_id, product_id, days_ago in collect_rows(
        sales, "customer_id", "product_id", "days_ago"
    ):
        if days_ago >= 90:
            purchased[customer_id].add(product_id)
        else:
            holdout.add((customer_id, product_id))
    buyer_counts = Counter(
        product_id for products in purchased.values() for product_id in products
    )
    popular = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    baseline = {
        (buyer, item)
        for buyer in purchased
        for item in [p for p in popular if p not in purchased[buyer]][:10]
    }

    actual = collect_rows(queries.product_recommendations(spark, medium_extract))
    assert [row[:2] for row in actual] == [
        (buyer, rank) for buyer in sorted(purchased) for rank in range(1, 11)
    ]
    assert all(
        item not in purchased[buyer] and hit == ((buyer, item) in holdout)
        for buyer, _, item, hit in actual
    )
    assert sum(hit for *_, hit in actual) > 1.2 * len(baseline & holdout)


def test_top_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_RANKS_PER_BLOCK", 4)
    purchased = {buyer: set(range(0, 40, buyer)) for buyer in range(1, 9)} | {
        9: set(range(38))
    }
    buyers = Counter(item for items in purchased.values() for item in items)
    group_counts = Counter(item % 3 for items in purchased.values() for item in items)

    def get_top_products(buyer: int) -> list[int]:
        affinity = Counter(item % 3 for item in purchased[buyer])
        scores = {
            p: buyers[p]
            * (affinity[p % 3] / (group_counts[p % 3] / group_counts.total()) + 3)
            for p in buyers
        }
        return sorted(buyers.keys() - purchased[buyer], key=lambda p: (-scores[p], p))[
            :5
        ]

    purchases = frame(
        spark,
        "customer_id bigint, product_id bigint",
        *[(c, p) for c in purchased for p in purchased[c]]
    )
    groups = frame(
        spark,
        "product_id bigint, buyers bigint, group int",
        *[(p, n, p % 3) for p, n in buyers.items()]
    )
    actual = collect_rows(
        recommendations.recommend_top_products(purchases, groups, 5),
        "customer_id",
        "place",
        "product_id",
    )
    assert actual == [
        (buyer, rank, p)
        for buyer in purchased
        for rank, p in enumerate(get_top_products(buyer), start=1)
    ]


def test_repeat_purchase_model_meets_minimum_auc(spark, medium_extract):
    customers = queries.repeat_purchase_model(spark, medium_extract).toPandas()
    retained, churned = (
        customers.probability[customers.bought_again == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(retained[:, None] - churned).mean() + 1) / 2 >= 0.8
    assert customers.probability.between(0, 1).all()


def test_segments_are_compact(spark, medium_extract):
    customers = queries.customer_segments(spark, medium_extract).toPandas()
    log_rfm = np.log1p(
        customers[["recency_days", "sale_count", "spend"]].to_numpy(dtype=float)
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = customers.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (points**2).sum()


def test_imputation_recovers_most_known_categories(spark, medium_extract):
    products = queries.category_imputation(spark, medium_extract).toPandas()
    labelled = products.dropna(subset="known_category")
    majority_baseline = labelled.known_category.value_counts(normalize=True).max()
    assert (labelled.known_category == labelled.predicted_category).mean() > max(
        0.5, majority_baseline
    )
    assert products.predicted_category.isin(labelled.known_category).all()


def test_own_category_does_not_leak_into_prediction(spark):
    rows = [(1, "Kite", None, "toys"), (2, "Kite", None, " BATH "), (3, None, None, "")]
    products = frame(
        spark, "product_id bigint, product string, brand string, category string", *rows
    )
    assert collect_rows(categories.impute(products)) == [
        (1, "Toys", "Bath"),
        (2, "Bath", "Toys"),
        (3, None, "Bath"),
    ]


@pytest.mark.parametrize(
    ("model", "held_out_days", "columns"),
    [
        (demand.forecast, 28, ["product_id", "week_no", "forecast_units"]),
        (recommendations.recommend, 90, ["customer_id", "place", "product_id"]),
        (repeat_purchase.predict, 90, ["customer_id", "probability"]),
    ],
)
def test_held_out_sales_do_not_leak_into_predictions(
    spark, small_extract, model, held_out_days, columns
):
    sales = RetailData(spark, small_extract).sales.dropna().where("quantity > 0")
    held_out = F.col("days_ago") < held_out_days
    overrides = {
        name: F.when(held_out, 1).otherwise(F.col(name))
        for name in ("customer_id", "product_id", "quantity")
    }
    altered = with_days_ago(sales).withColumns(overrides).select(*sales.columns)
    np.testing.assert_allclose(
        collect_rows(model(altered), *columns),
        collect_rows(model(sales), *columns),
        rtol=1e-6,
    )


def test_models_handle_single_training_sale(spark):
    sales = frame(
        spark, "sale_records", sale(1, sale_date="2024-01-05 10:00:00"), sale(2)
    )
    assert collect_rows(segments.segment_customers(sales), "segment") == [(0,)]
    assert collect_rows(
        repeat_purchase.predict(sales), "customer_id", "bought_again"
    ) == [(1, True)]
    assert collect_rows(demand.forecast(sales), "week_no", "actual_units") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
    ]
    assert collect_rows(recommendations.recommend(sales)) == []


def _days_ago(days: int) -> str:
    return str(datetime(2025, 9, 30) - timedelta(days=days))


def test_repeat_purchase_trains_on_short_history_and_warns_without_history(
    spark, caplog
):
    # One-time customers purchased most recently, so recency alone would rank them above repeat customers.
    sale_dates = [_days_ago(days) for days in (149, 140, 130, 110, 0)]
    repeat_sales = [
        sale(None, buyer, sale_date=sale_date)
        for buyer in range(10)
        for sale_date in sale_dates
    ]
    one_time_sales = [
        sale(None, buyer, sale_date=_days_ago(121 if buyer < 20 else 91))
        for buyer in range(10, 30)
    ]
    scores = repeat_purchase.predict(
        frame(spark, "sale_records", *repeat_sales, *one_time_sales)
    ).toPandas()
    assert (
        scores.probability[scores.bought_again].min()
        > scores.probability[~scores.bought_again].max()
    )
    assert not caplog.records
    repeat_purchase.predict(frame(spark, "sale_records", sale(1)))
    assert "Nothing tells" in caplog.text


def test_forecast_builds_snapshot_for_every_cutoff(spark):
    schema = "product_id int, weeks_ago long, sales long, units long, log_units double"
    weekly = frame(spark, schema, (1, 74, 1, 1, 0.0))
    assert collect_rows(demand._build_cutoff_snapshots(weekly, 4), "cutoff") == [
        (weeks,) for weeks in range(4, 75, 4)
    ]
