"""Predict product categories from names and brands, to impute missing values and flag likely mislabelled products.

The brand and each word of a product's name vote for their most frequent category among the *other* products, and
each vote is weighted by the word's squared class purity. Excluding the product's own label from the counts gives
leave-one-out predictions in a single pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import capitalize, trim_to_null
from tillhouse.operators.keyed import with_own_shuffle
from tillhouse.session import materialize

# Token added to every product, so that products with no known words fall back to the most frequent category.
_ANY_PRODUCT = "*"


def impute(products: DataFrame) -> DataFrame:
    """Return each product's normalised `known_category` and the `predicted_category` from its name and brand."""
    name_words = F.regexp_extract_all(
        F.lower(F.coalesce("product", F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    brand = F.concat(F.lit("brand "), F.lower(trim_to_null(F.col("brand"))))
    tokenized = materialize(
        products.select(
            "product_id",
            capitalize(trim_to_null(F.col("category"))).alias("known_category"),
            F.array_union(name_words, F.array(brand, F.lit(_ANY_PRODUCT))).alias(
                "words"
            ),
        )
    )
    words = tokenized.select(
        "product_id", "known_category", F.explode("words").alias("word")
    )

    def exclude_own_label(candidate: Column) -> Column:
        """Return the category with its leave-one-out count, negated so that the most frequent category sorts first."""
        own_count = candidate.category.eqNullSafe(F.col("known_category")).cast("int")
        return F.struct(
            (own_count - candidate.products).alias("negated"),
            candidate.category.alias("category"),
        )

    vote = F.array_min(F.transform("leaders", exclude_own_label))
    purity = -F.col("vote.negated") / (
        F.col("labelled") + F.col("known_category").isNull().cast("int")
    )
    votes = (
        words.join(_top_categories_by_word(words), "word")
        .withColumn("vote", vote)
        .filter(F.col("vote.negated") < 0)
    )
    # Sum as decimals so that ties do not depend on row order.
    weight = F.sum((purity**2).cast("decimal(8,7)"))
    category_scores = votes.groupBy("product_id", "vote.category").agg(
        weight.alias("weight")
    )
    prediction = F.min(F.struct(-F.col("weight"), "category"))["category"].alias(
        "predicted_category"
    )
    return tokenized.drop("words").join(
        category_scores.groupBy("product_id").agg(prediction), "product_id", "left"
    )


def _top_categories_by_word(words: DataFrame) -> DataFrame:
    """Return each word's labelled product count and top two categories. Two are enough for leave-one-out voting."""
    labelled = words.dropna().withColumnRenamed("known_category", "category")
    counts = labelled.groupBy("word", "category").agg(F.count("*").alias("products"))
    rank = F.row_number().over(
        Window.partitionBy("word").orderBy(F.desc("products"), "category")
    )
    top_two = counts.withColumn("rank", rank).filter(F.col("rank") <= 2)
    top_categories = top_two.groupBy("word").agg(
        F.collect_list(F.struct("category", "products")).alias("leaders")
    )
    totals = counts.groupBy("word").agg(F.sum("products").alias("labelled"))
    return with_own_shuffle(totals.join(top_categories, "word"), ["word"])
