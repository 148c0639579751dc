"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import line_amount
from tillhouse.plans.current import with_sale_dates, filter_paid_sales
from tillhouse.session import materialize

_RFM_COLUMNS = ("recency_days", "sale_count", "spend")


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return the RFM metrics and `segment` of each customer with a paid sale.

    The metrics are long-tailed and have different units, so they are log-transformed and standardised first.
    """
    totals = materialize(
        with_sale_dates(filter_paid_sales(sales).dropna(subset="customer_id"))
        .groupBy("customer_id")
        .agg(
            F.max("sale_day").alias("last_day"),
            F.count("*").alias("sale_count"),
            F.sum(line_amount()).alias("spend"),
        )
    )
    latest_day = totals.agg(F.unix_date(F.max("last_day"))).first()[0]
    customers = totals.withColumn(
        "recency_days", F.lit(latest_day).cast("int") - F.unix_date("last_day")
    )
    single_segment_df = customers.select(
        "customer_id", *_RFM_COLUMNS, F.lit(0).alias("segment")
    )
    if latest_day is None:
        return single_segment_df

    log_features_df = customers.withColumn(
        "logs", array_to_vector(F.array(*[F.log1p(name) for name in _RFM_COLUMNS]))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True).fit(
        log_features_df
    )
    if not any(scaler.std):
        # Spark's k-means fails on a single distinct point.
        return single_segment_df
    scaled_df = scaler.transform(log_features_df)
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(scaled_df)
    return model.transform(scaled_df).select("customer_id", *_RFM_COLUMNS, "segment")
