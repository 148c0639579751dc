"""Predict repeat-purchase probability with logistic regression on customer recency and frequency features.

To avoid leaking the holdout period, the model is trained one horizon earlier: features are computed as of that cutoff
and labels come from the following horizon. If the history is too short for that, it is split in half, and the
probability learned for the shorter window is compounded to the full horizon.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.holdout import with_days_ago
from tillhouse.session import materialize

_LOOKBACK_DAYS = (30, 90, 180)

logger = logging.getLogger(__name__)


def predict(sales: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Return the `probability` of a purchase in the last `horizon_days`, and the actual outcome, for each customer
    seen before that period. Duplicates in `sales` do not affect the result."""
    purchase_days = materialize(
        with_days_ago(sales.dropna(subset="customer_id"))
        .select("customer_id", "days_ago")
        .distinct()
    )
    history_days = (
        (purchase_days.agg(F.max("days_ago")).first()[0] or 0) + 1 - horizon_days
    )
    training_days = max(min(horizon_days, history_days // 2), 1)
    fitted_probability = _fit_probability_expr(
        materialize(
            _build_features_at_cutoff(
                purchase_days, horizon_days + training_days, training_days, horizon_days
            )
        )
    )
    probability = 1 - F.pow(1 - fitted_probability, horizon_days / training_days)
    scoring_df = _build_features_at_cutoff(
        purchase_days, horizon_days, horizon_days, horizon_days
    )
    return scoring_df.select(
        "customer_id", "bought_again", probability.alias("probability")
    )


def _fit_probability_expr(training_df: DataFrame) -> Column:
    customer_count, returning_count = training_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if returning_count in (0, customer_count):
        logger.warning(
            "Nothing tells returning customers from others: %d of %d came back",
            returning_count,
            customer_count,
        )
        return F.lit((returning_count + 1) / (customer_count + 2))
    examples = training_df.select(
        array_to_vector("features"), F.col("bought_again").cast("double")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        examples.toDF("features", "label")
    )
    terms = [
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_features_at_cutoff(
    purchase_days: DataFrame, cutoff: int, label_days: int, horizon_days: int
) -> DataFrame:
    """Build features as of `cutoff` days ago for each customer seen by then, labelled from the next `label_days`."""
    age = F.col("days_ago") - cutoff
    observed_age = F.when(age >= 0, age)
    recency = F.min(observed_age)
    tenure = F.max(observed_age)
    visits = F.count(observed_age)
    # Expected number of visits since the last one, at the customer's historical visit rate.
    missed_visits = recency * visits / (tenure - recency + horizon_days)
    features = [
        recency,
        tenure,
        visits,
        missed_visits,
        *[F.count_if(observed_age < days) for days in _LOOKBACK_DAYS],
    ]
    return (
        purchase_days.groupBy("customer_id")
        .agg(
            recency.alias("recency"),
            F.array(*[F.log1p(feature) for feature in features]).alias("features"),
            F.bool_or(age.between(-label_days, -1)).alias("bought_again"),
        )
        .filter(F.col("recency").isNotNull())
    )
