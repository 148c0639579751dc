"""Test that sharding produces exact shard sizes and assigns each row once, uniformly at random."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_input_order,
    get_physical_plan,
    random_text,
)
from tests.support import collect_rows
from tillhouse.llm import queries, sharding
from tillhouse.session import using_settings


@pytest.mark.parametrize("copies", [0, 500])
def test_assigns_unique_contiguous_slots_within_each_shard(spark, copies):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(1, 100_000)),
        *[(7, "copy")] * copies,
    ]
    actual = collect_in_input_order(
        sharding.shard_rows(
            documents(spark, rows).withColumn("Shard", F.lit("old")), shards=11
        )
    )
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    shard_sizes = [len(rows) // 11 + (shard < len(rows) % 11) for shard in range(11)]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    ]
    assert sorted((row["shard"], row["slot"]) for row in actual) == expected_slots


def test_empty_input_returns_no_rows(spark):
    assert sharding.shard_rows(documents(spark, []), shards=3).isEmpty()


def test_sharding_depends_on_seed_but_not_on_input_splits(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(3000, numPartitions=3).write.option("parquet.block.size", 1024).parquet(
        path
    )
    sharded_df = sharding.shard_table(spark, path, shards=4, seed=1)
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    baseline = collect_rows(sharded_df)
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        sharding.write_shards(
            sharding.shard_table(spark, path, shards=4, seed=1),
            str(tmp_path / "shards"),
        )
    assert (
        collect_rows(
            spark.read.parquet(str(tmp_path / "shards")), "id", "shard", "slot"
        )
        == baseline
    )
    assert collect_rows(sharding.shard_table(spark, path, shards=4, seed=2)) != baseline
    assert np.abs(np.corrcoef(np.array(baseline).T)[0, 1:]).max() < 0.07


def test_separately_sampled_matrix_rows_sum_to_segment_sizes():
    plan = sharding.ShufflePlan(rows=10_007, shards=24, seed=3)
    matrix = np.array(
        [plan.matrix_row(block) for block in range(len(plan.block_offsets) - 1)]
    )
    assert matrix.min() >= 0
    assert matrix.sum(axis=0).tolist() == plan.segment_sizes.tolist()
    assert matrix.sum(axis=1).tolist() == np.diff(plan.block_offsets).tolist()


def test_all_assignments_of_four_rows_are_equally_likely():
    plans = [sharding.ShufflePlan(rows=4, shards=2, seed=seed) for seed in range(2400)]
    observed = Counter(
        tuple(np.concatenate([plan.segments_of(block) for block in range(3)]))
        for plan in plans
    )
    assert len(observed) == 24
    assert sum((count - 100) ** 2 / 100 for count in observed.values()) < 50


def test_hypergeometric_sampler_matches_pmf_and_handles_large_populations():
    rng = np.random.default_rng(0)
    observed = Counter(
        int(sharding.sample_hypergeometric(rng, np.array([4, 6]), 5)[0])
        for _ in range(4000)
    )
    for k in range(5):
        assert observed[k] / 4000 == pytest.approx(
            math.comb(4, k) * math.comb(6, 5 - k) / 252, abs=0.025
        )
    assert (
        sharding.sample_hypergeometric(rng, np.full(3, 10**10), 12_345_678_901).sum()
        == 12_345_678_901
    )


def test_query_produces_24_balanced_shards(spark, small_extract):
    shard_sizes = Counter(
        collect_rows(queries.uniform_shards(spark, small_extract), "shard")
    )
    assert (
        len(shard_sizes) == 24
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
