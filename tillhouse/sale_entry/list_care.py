"""Maintenance checks for the sale form's lookup tables: near matches, ambiguous names and changes between versions.

A lookup has the columns `line_no`, `<thing>_id` and `<thing>_name`, where `thing` is 'customer' or 'product'.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keyed import first_per_key


def name_suggestions(requests: DataFrame, lines: DataFrame, thing: str) -> DataFrame:
    """For each unmatched request name, suggest the first entry differing only in case, whitespace or Unicode form."""
    entries = _select_lookup_entries(lines, thing)
    normalized_name = F.collate(
        F.trim(F.regexp_replace("name", r"[\s\p{Z}]+", " ")), "UNICODE_CI"
    )
    unmatched = (
        _count_requests_by_name(requests, thing)
        .join(entries, "name", "left_anti")
        .withColumn("loose", normalized_name)
    )
    candidates = entries.select(
        normalized_name.alias("loose"),
        "line_no",
        "id",
        F.col("name").alias("listed_name"),
    )
    return unmatched.join(
        first_per_key(candidates, ["loose"], order="line_no"), "loose"
    ).select(
        F.lit(thing).alias("list_name"),
        "name",
        "requests",
        "listed_name",
        F.col("id").alias("listed_id"),
    )


def ambiguous_names(requests: DataFrame, lines: DataFrame, thing: str) -> DataFrame:
    """Return requested names that map to multiple ids. Sale entry resolves all their requests to `chosen_id`."""
    aggregations = [
        F.count_distinct("id").alias("listed_ids"),
        F.min_by("id", "line_no").alias("chosen_id"),
    ]
    ambiguous = (
        _select_lookup_entries(lines, thing)
        .groupBy("name")
        .agg(*aggregations)
        .filter(F.col("listed_ids") > 1)
    )
    return (
        _count_requests_by_name(requests, thing)
        .join(ambiguous, "name")
        .select(F.lit(thing).alias("list_name"), "*")
    )


def price_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the product names that resolve differently between two versions of `Lookups.products`.

    `change_kind` is 'added', 'removed', 'reassigned' to another id, or 'repriced'.
    """

    def prefix_columns(products: DataFrame, prefix: str) -> DataFrame:
        return products.withColumnsRenamed(
            {"product_id": f"{prefix}_product_id", "price": f"{prefix}_price"}
        )

    change_kind = (
        F.when(F.col("old_product_id").isNull(), "added")
        .when(F.col("new_product_id").isNull(), "removed")
        .when(F.col("old_product_id") != F.col("new_product_id"), "reassigned")
        .when(~F.col("old_price").eqNullSafe(F.col("new_price")), "repriced")
    )
    joined = prefix_columns(old, "old").join(
        prefix_columns(new, "new"), "product_name", "full"
    )
    return joined.withColumn("change_kind", change_kind).filter(
        F.col("change_kind").isNotNull()
    )


def _select_lookup_entries(lines: DataFrame, thing: str) -> DataFrame:
    return lines.select(
        "line_no",
        F.col(f"{thing}_id").alias("id"),
        F.col(f"{thing}_name").alias("name"),
    ).dropna()


def _count_requests_by_name(requests: DataFrame, thing: str) -> DataFrame:
    return requests.groupBy(F.col(f"{thing}_name").alias("name")).agg(
        F.count_distinct("request_id").alias("requests")
    )
