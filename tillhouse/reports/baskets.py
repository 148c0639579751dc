"""Market basket analysis. A basket is the set of products that one customer buys on one day."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import centrality, cooccurrence
from tillhouse.operators.keyed import aggregate_by_key
from tillhouse.plans.current import with_sale_dates
from tillhouse.session import (
    IntermediateTables,
    run_in_parallel,
    materialize,
    materialize_parquet,
)

BASKET_KEY = ("customer_id", "sale_day")


def basket_items(sales: DataFrame) -> DataFrame:
    """Return one row per basket and product id (`item`). Duplicates in `sales` do not affect the result."""
    purchases = with_sale_dates(sales.dropna(subset=["customer_id", "product_id"]))
    return materialize_parquet(
        purchases.select(*BASKET_KEY, F.col("product_id").alias("item")).distinct()
    )


def pair_association_rules(baskets: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with confidence in both directions and lift."""
    item_counts = aggregate_by_key(baskets, ["item"], F.count("*"))
    total_baskets = baskets.agg(F.count_distinct(*BASKET_KEY)).scalar()
    confidence = F.col("baskets") / F.col("with_a")
    return (
        cooccurrence.frequent_pairs(baskets, BASKET_KEY, min_baskets)
        .toDF("product_a", "product_b", "baskets")
        .join(item_counts.toDF("product_a", "with_a"), "product_a")
        .join(item_counts.toDF("product_b", "with_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "baskets",
            confidence.alias("confidence_ab"),
            (F.col("baskets") / F.col("with_b")).alias("confidence_ba"),
            (confidence / (F.col("with_b") / total_baskets)).alias("lift"),
        )
    )


def frequent_itemsets(baskets: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Return every itemset of two or more products that occurs in at least `min_baskets` baskets.

    Itemsets grow by one product per iteration, as in Zaki's Eclat: two frequent itemsets that differ only in their
    last product form a candidate if those products are a frequent pair, and it is checked against the first itemset's
    baskets. Support is counted before anything is written, so only occurrences of frequent itemsets are materialized.
    """
    with IntermediateTables(baskets.sparkSession) as intermediates:
        pairs = intermediates.write(
            cooccurrence.frequent_pairs(baskets, BASKET_KEY, min_baskets)
        )
        results = [
            pairs.select(
                F.array("low", "high").alias("products"),
                F.col("shared").alias("baskets"),
            )
        ]
        edges = intermediates.write(_orient_by_degree(pairs))
        paired_items = pairs.select(
            F.explode(F.array("low", "high")).alias("item")
        ).distinct()
        pruned = baskets.join(paired_items, "item", "left_semi")
        itemset_cols = F.array("item").alias("head"), F.col("other").alias("item")
        itemsets = edges.select(*itemset_cols)
        occurrences = intermediates.write(
            cooccurrence.find_pair_occurrences(pruned, BASKET_KEY, edges).select(
                *BASKET_KEY, *itemset_cols
            )
        )
        while True:
            extended = _extend_itemsets(occurrences, itemsets, edges)
            support = extended.groupBy("head", "item").agg(
                F.count("*").alias("baskets")
            )
            itemsets = intermediates.write(
                support.filter(F.col("baskets") >= min_baskets)
            )
            if itemsets.isEmpty():
                break
            results.append(
                itemsets.select(F.array_append("head", F.col("item")), "baskets")
            )
            occurrences = intermediates.advance(
                occurrences, extended.join(itemsets, ["head", "item"], "left_semi")
            )

        product_ids = F.array_join(
            F.sort_array("products").cast("array<string>"), ","
        ).alias("product_ids")
        all_itemsets = reduce(DataFrame.union, results)
        return materialize_parquet(
            all_itemsets.select(
                product_ids, F.size("products").alias("set_size"), "baskets"
            )
        )


def copurchase_rank(
    baskets: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the degree (`neighbours`) and PageRank `score` of each product that shares a basket with another."""
    jobs = [
        partial(centrality.pagerank, baskets, BASKET_KEY, iterations, damping),
        lambda: materialize(cooccurrence.partner_counts(baskets, BASKET_KEY)),
    ]
    scores, degrees = run_in_parallel(baskets.sparkSession, jobs)
    return scores.join(degrees, "item").select(
        F.col("item").alias("product_id"),
        F.col("partners").alias("neighbours"),
        "score",
    )


def _orient_by_degree(pairs: DataFrame) -> DataFrame:
    """Orient each frequent pair as an edge from the lower-degree `item` to the `other`.

    This bounds each item's out-degree by the square root of twice the number of pairs, regardless of basket size.
    """
    edges = (
        pairs.select("low", "high")
        .toDF("item", "other")
        .union(pairs.select("high", "low"))
    )
    degrees = aggregate_by_key(
        edges, ["item"], F.struct(F.count("*"), "item").alias("rank")
    )
    ranked = edges.join(degrees, "item").join(
        degrees.toDF("other", "other_rank"), "other"
    )
    return ranked.filter(F.col("rank") < F.col("other_rank")).select("item", "other")


def _extend_itemsets(
    occurrences: DataFrame, itemsets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return occurrences of the candidates generated from frequent `itemsets` (a `head` prefix and a last `item`).

    Itemsets are extended only along the degree-oriented `edges`, so the many that end in a best seller are not
    each joined with all of its neighbours.
    """
    item_to_other = {"item": "other"}
    extensions = itemsets.select("head", "item").join(edges, "item")
    candidates = extensions.join(
        itemsets.withColumnsRenamed(item_to_other), ["head", "other"], "left_semi"
    )
    candidate_rows = occurrences.join(candidates, ["head", "item"])
    matched = candidate_rows.join(
        occurrences.withColumnsRenamed(item_to_other),
        [*BASKET_KEY, "head", "other"],
        "left_semi",
    )
    return matched.select(
        *BASKET_KEY,
        F.array_append("head", F.col("item")).alias("head"),
        F.col("other").alias("item")
    )
