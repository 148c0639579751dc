"""Recommend products that a customer has not yet bought, using cluster-based collaborative filtering.

Products are clustered into a few groups that tend to share buyers. A product's score for a customer is its buyer
count times the customer's affinity for its group. No product pairs are computed, and each customer's top-k is exact
because the ranking within a group is the same for all customers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.models.holdout import with_days_ago
from tillhouse.operators import running
from tillhouse.operators.keyed import aggregate_by_key
from tillhouse.session import IntermediateTables, materialize_parquet

GROUPS = 16
CLUSTERING_ITERATIONS = 3

# Pseudo-count of average purchases added to each customer, to smooth affinities for short purchase histories.
PRIOR_PURCHASES = 3

_PURCHASE_KEY = ["customer_id", "product_id"]

# Maximum candidates one task generates per customer and group. Also the number of top ranks broadcast per group.
_RANKS_PER_BLOCK = 10_000


def recommend(sales: DataFrame, places: int = 10, held_out_days: int = 90) -> DataFrame:
    """Recommend the top `places` unpurchased products per customer from sales before the last `held_out_days`,
    and flag those bought during the holdout period. Duplicate rows in `sales` do not affect the result.
    """
    dated = with_days_ago(sales.dropna(subset=_PURCHASE_KEY))
    purchases = materialize_parquet(
        dated.groupBy(*_PURCHASE_KEY).agg(
            (F.max("days_ago") < held_out_days).alias("held_out")
        )
    )
    training = purchases.filter(~F.col("held_out")).select(*_PURCHASE_KEY)
    recommendations = recommend_top_products(
        training, cluster_products(training), places
    )
    evaluated = recommendations.join(
        purchases.filter("held_out"), _PURCHASE_KEY, "left"
    )
    return evaluated.select(
        "customer_id", "place", "product_id", F.col("held_out").isNotNull().alias("hit")
    )


def cluster_products(purchases: DataFrame) -> DataFrame:
    """Return each product's `buyers` count and assigned `group`, given distinct customer and product id pairs.

    Groups are initialised by hashing the product id. Each iteration reassigns a product to the group that is most
    over-represented in its buyers' other purchases, relative to all purchases.
    """
    buyers = F.count("*").alias("buyers")
    initial_group = F.pmod(F.hash("product_id"), F.lit(GROUPS)).alias("group")
    other_counts = [
        F.col("owned")[group] - (F.col("group") == group).cast("int")
        for group in range(GROUPS)
    ]
    votes = [F.sum(count / F.col("purchases")) for count in other_counts]
    with IntermediateTables(purchases.sparkSession) as tables:
        groups = tables.write(
            purchases.groupBy("product_id").agg(buyers, initial_group)
        )
        for _ in range(CLUSTERING_ITERATIONS):
            shares = _group_purchase_shares(groups)
            if len(shares) < 2:
                break
            affinities = [
                F.struct(votes[group] / share, F.lit(group).alias("id"))
                for group, share in shares.items()
            ]
            joined = purchases.join(groups, "product_id")
            per_product = joined.join(
                _build_customer_profiles(joined), "customer_id"
            ).groupBy("product_id")
            groups = tables.advance(
                groups,
                per_product.agg(buyers, F.greatest(*affinities)["id"].alias("group")),
            )
        return materialize_parquet(groups)


def recommend_top_products(
    purchases: DataFrame, groups: DataFrame, places: int
) -> DataFrame:
    """Return each customer's top `places` unpurchased products by `score`, with the rank in `place`."""
    shares = _group_purchase_shares(groups)
    share = F.get(F.lit([shares.get(group, 1.0) for group in range(GROUPS)]), "group")
    score = F.col("buyers") * (F.col("owned") / share + PRIOR_PURCHASES)
    sort_keys = [F.desc("buyers"), "product_id"]
    ranked = materialize_parquet(
        running.with_running(
            groups, sort_keys, by=["group"], rank=running.total(F.lit(1))
        )
    )
    candidates = _generate_candidates(
        materialize_parquet(
            _build_customer_profiles(purchases.join(groups, "product_id"))
        ),
        ranked,
        score,
        places,
    )
    unpurchased = candidates.join(purchases, _PURCHASE_KEY, "left_anti")
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    )
    return unpurchased.select(
        "customer_id", rank.alias("place"), "product_id", "score"
    ).filter(F.col("place") <= places)


def _generate_candidates(
    profiles: DataFrame, ranked: DataFrame, score: Column, places: int
) -> DataFrame:
    """Return the candidate products for each customer's top `places`, with their `score`.

    A group's first `depth` ranks contain at least `places` products that the customer has not bought. Later ranks can
    therefore be pruned, as can products in any group that score below the product at that depth.

    Nearly all customers need only the top ranks of each group, which are broadcast. The rest are joined in blocks.
    """
    top_ranked = F.broadcast(ranked.filter(F.col("rank") <= _RANKS_PER_BLOCK))
    customer_groups = (
        profiles.repartition("customer_id")
        .select("customer_id", F.posexplode("owned").alias("group", "owned"))
        .withColumn("depth", F.col("owned") + places)
        .join(
            top_ranked.select("group", F.col("rank").alias("depth"), "buyers"),
            ["group", "depth"],
            "left",
        )
        .withColumn(
            "to_beat",
            F.zeroifnull(F.max(score).over(Window.partitionBy("customer_id"))),
        )
        .drop("buyers")
    )

    def score_blocks(blocks: DataFrame, products: DataFrame) -> DataFrame:
        ranks = F.sequence(
            "start", F.least(F.col("start") + (_RANKS_PER_BLOCK - 1), F.col("depth"))
        )
        candidates = blocks.withColumn("rank", F.explode(ranks)).join(
            products, ["group", "rank"]
        )
        return candidates.filter(score >= F.col("to_beat")).select(
            *_PURCHASE_KEY, score.alias("score")
        )

    tail_starts = F.sequence(
        F.lit(_RANKS_PER_BLOCK + 1), "depth", F.lit(_RANKS_PER_BLOCK)
    )
    tail_blocks = customer_groups.filter(F.col("depth") > _RANKS_PER_BLOCK).withColumn(
        "start", F.explode(tail_starts)
    )
    top_candidates = score_blocks(
        customer_groups.withColumn("start", F.lit(1)), top_ranked
    )
    return top_candidates.union(
        score_blocks(tail_blocks.repartition("customer_id", "start"), ranked)
    )


def _build_customer_profiles(grouped_purchases: DataFrame) -> DataFrame:
    """Return each customer's total `purchases` and an `owned` array of purchase counts per group."""
    counts = F.array(*[F.count_if(F.col("group") == group) for group in range(GROUPS)])
    return aggregate_by_key(
        grouped_purchases,
        ["customer_id"],
        counts.alias("owned"),
        F.count("*").alias("purchases"),
    )


def _group_purchase_shares(groups: DataFrame) -> dict[int, float]:
    """Return each non-empty group's share of all purchases."""
    totals = dict(sorted(groups.groupBy("group").sum("buyers").collect()))
    return {group: total / sum(totals.values()) for group, total in totals.items()}
