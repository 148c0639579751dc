"""Exact item co-occurrence counts that avoid enumerating every pair in a large group.

`members` must contain distinct rows, each with an `item` and the key columns of a group it belongs to.

Groups of up to `tile` items use a plain self-join. Larger groups are *masked*: each item's memberships are encoded
as a bitmask, and the number of large groups that two items share is the size of their masks' intersection.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import bits
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.operators.keyed import (
    BROADCAST_KEYS,
    broadcast_if_small,
    find_hot_keys,
    aggregate_by_key,
    split_by_keys,
    with_own_shuffle,
)
from tillhouse.operators.running import number_rows
from tillhouse.session import materialize, materialize_parquet

TILE_SIZE = 256

# Each Spark bitmap takes 4 KB, so this caps the broadcast at 80 MB.
_MAX_BROADCAST_BITMAPS = 20_000


def frequent_pairs(
    members: DataFrame, group: Sequence[str], min_groups: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs (`low`, `high`) that co-occur in at least `min_groups` groups, with the count as `shared`."""
    counts = aggregate_by_key(members, ["item"], F.count("*").alias("groups"))
    frequent_members = members.join(
        counts.filter(F.col("groups") >= min_groups), "item", "left_semi"
    )
    groups = _MaskedGroups(with_own_shuffle(frequent_members, ["item"]), group, tile)

    cooccurrences = groups.unmasked_meetings().withColumn("met", F.lit(1))
    candidates = cooccurrences.union(
        groups.pairs_sharing_masked(min_groups).withColumn("met", F.lit(0))
    )
    pairs = groups.with_masked_count(
        candidates.groupBy("low", "high").agg(F.sum("met").alias("met"))
    )
    shared_count = F.col("met") + F.col("masked_count")
    return pairs.filter(shared_count >= min_groups).select(
        "low", "high", shared_count.alias("shared")
    )


def partner_counts(
    members: DataFrame, group: Sequence[str], tile: int = TILE_SIZE
) -> DataFrame:
    """Count the distinct items that each `item` co-occurs with, as `partners`. Items with none are omitted."""
    groups = _MaskedGroups(members, group, tile)
    pairs = groups.with_masked_count(groups.unmasked_meetings().distinct()).filter(
        F.col("masked_count") == 0
    )
    partners = pairs.select(
        F.explode(F.array("low", "high")).alias("item"), F.lit(1).alias("partners")
    )
    if groups.count:
        partners = partners.union(groups.masked_partners())
    return partners.groupBy("item").agg(F.sum("partners").alias("partners"))


def find_pair_occurrences(
    members: DataFrame, group: Sequence[str], pairs: DataFrame, tile: int = TILE_SIZE
) -> DataFrame:
    """Return a row for each given pair (`item`, `other`) and each group that contains both items.

    Groups with more than `tile` items skip the full self-join and are only checked for the given pairs.
    """
    group, rename_map = list(group), {"item": "other"}
    small_groups, large_groups = split_by_keys(
        members, find_hot_keys(members, group, tile), group
    )
    small_group_pairs = small_groups.join(
        small_groups.withColumnsRenamed(rename_map), group
    ).join(pairs, ["item", "other"], "left_semi")
    large_group_pairs = large_groups.join(pairs, "item").join(
        large_groups.withColumnsRenamed(rename_map), [*group, "other"], "left_semi"
    )
    return small_group_pairs.unionByName(large_group_pairs)


class _MaskedGroups:
    """Memberships split into unmasked groups and `count` masked groups, indexed by `bit` in descending size order."""

    def __init__(self, members: DataFrame, group: Sequence[str], tile: int):
        self._group = list(group)
        large_groups = find_hot_keys(members, group, tile)
        self.count = large_groups.count()
        indexed_groups = broadcast_if_small(
            number_rows(large_groups, [F.desc("count"), *group], "bit", start=0),
            BROADCAST_KEYS,
        )
        num_buckets = F.ceil(F.col("count") / tile).alias("stripes")
        masked = members.join(indexed_groups, self._group).select(
            "bit", "item", num_buckets
        )
        self._masked = materialize_parquet(masked) if self.count else masked.limit(0)
        self._unmasked = members.join(
            large_groups, self._group, "left_anti"
        ).withColumn("stripes", F.lit(1))

        bit = F.col("bit")
        words = self._masked.groupBy("item", bits.block_index(bit)).agg(
            F.bit_or(bits.single_bit(bit % bits.WORD_BITS))
        )
        blocks = F.sort_array(F.collect_list(F.struct("block", "word"))).alias("blocks")
        masks = aggregate_by_key(words.toDF("item", "block", "word"), ["item"], blocks)
        self._blocks = masks
        self._masks = masks.select("item", F.map_from_entries("blocks").alias("mask"))

    def unmasked_meetings(self) -> DataFrame:
        """Return one (`low`, `high`) row per co-occurrence in an unmasked group."""
        return _tiled_self_join(self._unmasked, self._group).select("low", "high")

    def with_masked_count(self, pairs: DataFrame) -> DataFrame:
        """Add the number of masked groups that each pair shares."""
        shared_count = bits.intersection_size(F.col("low_mask"), F.col("high_mask"))
        return (
            pairs.join(self._masks.toDF("low", "low_mask"), "low", "left")
            .join(self._masks.toDF("high", "high_mask"), "high", "left")
            .select(*pairs.columns, F.zeroifnull(shared_count).alias("masked_count"))
        )

    def pairs_sharing_masked(self, min_groups: int) -> DataFrame:
        """Return the pairs that share at least `min_groups` masked groups. The join emits only these, once each.

        A pair is emitted by the group in which it reaches the threshold. This allows prefix filtering: an item is
        joined within a group only if it belongs to enough larger ones, so the largest groups are skipped entirely.
        """
        prefix_mask = F.col("larger")
        required_overlap = min_groups - 1
        candidates = (
            self._masked.join(self._masks, "item")
            .select(
                *self._masked.columns,
                evaluate_once(bits.mask_below(F.col("mask"), F.col("bit"))).alias(
                    "larger"
                ),
            )
            .filter(bits.cardinality(prefix_mask) >= required_overlap)
        )
        reaches_threshold = (
            bits.intersection_size(prefix_mask, F.col("partner_larger"))
            == required_overlap
        )
        return (
            _tiled_self_join(candidates, ["bit"], carried=["larger"])
            .filter(reaches_threshold)
            .select("low", "high")
        )

    def masked_partners(self) -> DataFrame:
        """For each `item` in a masked group, count the other items in the union of its masked groups.

        The union is computed from per-group bitmaps, once per distinct mask.
        """
        items = materialize_parquet(number_rows(self._blocks, ["item"], "number"))
        bucketed = self._masked.join(items, "item").groupBy(
            "bit", F.bitmap_bucket_number("number").alias("bucket")
        )
        bitmaps = materialize(
            bucketed.agg(
                F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")
            )
        )
        distinct_masks = aggregate_by_key(
            items, ["blocks"], F.min("item").alias("kind")
        )
        # Sort before joining the bitmaps, so they are neither shuffled nor sorted when small enough to broadcast.
        bitmap_keys = (
            distinct_masks.join(self._masked.withColumnRenamed("item", "kind"), "kind")
            .join(bitmaps.drop("bitmap"), "bit")
            .repartition("kind", "bucket")
            .sortWithinPartitions("kind", "bucket")
        )
        union_counts = (
            bitmap_keys.join(
                broadcast_if_small(bitmaps, _MAX_BROADCAST_BITMAPS), ["bit", "bucket"]
            )
            .groupBy("kind", "bucket")
            .agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("items"))
        )
        partners = aggregate_by_key(
            union_counts, ["kind"], (F.sum("items") - 1).alias("partners")
        )
        return (
            items.join(distinct_masks, "blocks")
            .join(partners, "kind")
            .select("item", "partners")
        )


def _tiled_self_join(
    members: DataFrame, group: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Self-join each group. Items are hashed into `stripes` buckets, and each pair of buckets forms one tile."""
    own_bucket = F.col("own")
    other_bucket = F.col("other")
    replicated = members.withColumn(
        "own", F.pmod(F.xxhash64("item"), F.col("stripes"))
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)))
    item_columns = ["item", "own", *carried]
    left = replicated.select(
        *group,
        F.least(own_bucket, other_bucket).alias("row"),
        F.greatest(own_bucket, other_bucket).alias("column"),
        *item_columns,
    )
    # Force a sort-merge join: a broadcast join would leave all of an item's tiles in the task that read it.
    right = left.withColumnsRenamed(
        {name: f"partner_{name}" for name in item_columns}
    ).hint("merge")
    item = F.col("item")
    partner = F.col("partner_item")
    is_canonical_pair = (own_bucket < F.col("partner_own")) | (
        (F.col("row") == F.col("column")) & (item < partner)
    )
    pairs = left.join(right, [*group, "row", "column"]).filter(is_canonical_pair)
    return pairs.withColumns(
        {"low": F.least(item, partner), "high": F.greatest(item, partner)}
    )
