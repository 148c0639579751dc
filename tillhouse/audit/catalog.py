"""Consistency checks across the product source, the sale form's price list and the stock collection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keyed import first_per_key, aggregate_by_key


def find_inconsistencies(
    products: DataFrame, price_list: DataFrame, stock_records: DataFrame
) -> DataFrame:
    """Return one row per `issue` and `subject`, where `subject` is a product ID or SKU cast to string."""
    price_lines = first_per_key(
        price_list.filter(F.col("product_id").isNotNull()),
        ["product_id"],
        order="line_no",
    )
    stocked_skus = aggregate_by_key(
        stock_records.dropna(subset="sku"), ["sku"]
    ).withColumn("stocked", F.lit(True))

    in_catalog = F.col("record_no").isNotNull()
    in_price_list = F.col("line_no").isNotNull()
    product_issues = _find_issues(
        products.join(stocked_skus, "sku", "left").join(
            price_lines, "product_id", "full"
        ),
        subject="product_id",
        not_priced=in_catalog & F.col("price").isNull(),
        not_in_catalog=~in_catalog,
        name_differs=in_catalog
        & in_price_list
        & ~F.col("product").eqNullSafe(F.col("product_name")),
        no_stock=in_catalog & F.col("stocked").isNull(),
    )
    sku_issues = _find_issues(
        products.dropna(subset="sku")
        .groupBy("sku")
        .count()
        .join(stocked_skus, "sku", "full"),
        subject="sku",
        stock_without_product=F.col("count").isNull(),
        shared_sku=F.col("count") > 1,
    )
    return product_issues.union(sku_issues)


def _find_issues(df: DataFrame, subject: str, **conditions: Column) -> DataFrame:
    issues = F.array(
        *[F.when(condition, issue) for issue, condition in conditions.items()]
    )
    return df.select(
        F.explode(issues).alias("issue"), F.col(subject).cast("string").alias("subject")
    ).dropna()
