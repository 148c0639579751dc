"""Uniformly shuffle rows into exactly sized shards with a single exchange.

Implements Gustedt, "Efficient sampling of random permutations" (2008). The input is split into blocks and the output
into segments (slot ranges within a shard). A communication matrix holds the number of rows each block sends to each
segment. Sampling it from the hypergeometric distribution makes it match a uniform permutation. Each block permutes its
rows and routes them according to its matrix row, then each segment permutes the rows it receives.

For n rows there are about sqrt(n) blocks and segments of about sqrt(n) rows each, so no task has to sort a whole shard.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import sizes_to_offsets, run_starts
from tillhouse.llm.frames import stash_columns, restore_columns
from tillhouse.session import materialize_parquet


def shard_table(
    spark: SparkSession, path: str, shards: int, seed: int = 0
) -> DataFrame:
    """Read a Parquet table and assign each row a zero-based `shard` and a contiguous, zero-based `slot` within it.

    Shard sizes differ by at most one row, with larger shards first. Trailing shards are empty if there are too few
    rows. Rows are identified only by file position, so nulls, long texts, duplicates and skew have no effect.
    The result is deterministic for the same files and seed, regardless of input splits or task retries.
    """
    return _shard_scan(spark.read.parquet(path), shards, seed)


def shard_rows(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Shard a DataFrame like `shard_table`, first materializing it in the shared folder for stable row positions."""
    temp_names = [f"column_{i}" for i in range(len(df.columns))]
    return _shard_scan(
        materialize_parquet(df.toDF(*temp_names)).toDF(*df.columns), shards, seed
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned into `shard=N` directories, each file sorted by slot, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


class ShufflePlan:
    """Maps row numbers to output segments. Any task can compute any block's assignments from the seed."""

    def __init__(self, rows: int, shards: int, seed: int):
        self._seed = seed
        num_blocks = math.isqrt(rows) + 1
        self.block_offsets = sizes_to_offsets(_even_sizes(rows, num_blocks))
        sizes = np.array(
            [
                _even_sizes(size, math.ceil(num_blocks / shards))
                for size in _even_sizes(rows, shards)
            ]
        )
        self.segment_sizes = sizes.ravel()
        self.segment_shards = np.repeat(
            np.arange(shards, dtype=np.int32), sizes.shape[1]
        )
        self.first_slots = (sizes.cumsum(axis=1) - sizes).ravel()

    def matrix_row(self, block: int) -> np.ndarray:
        """Return the number of rows that `block` sends to each segment.

        Repeatedly bisects the block range, dividing segment capacity between the halves with a separately seeded
        sample at each step. Blocks reproduce the samples they share, so the full matrix is never materialized.
        """
        low = 0
        high = len(self.block_offsets) - 1
        counts = self.segment_sizes
        while high - low > 1:
            mid = (low + high) // 2
            sample_size = int(self.block_offsets[mid] - self.block_offsets[low])
            left_counts = sample_hypergeometric(
                np.random.default_rng([self._seed, low, high]), counts, sample_size
            )
            low, high, counts = (
                (low, mid, left_counts)
                if block < mid
                else (mid, high, counts - left_counts)
            )
        return counts

    def segments_of(self, block: int) -> np.ndarray:
        """Return the segment of each row in `block`, randomly assigned to match the counts in its matrix row."""
        segments = np.repeat(np.arange(len(self.segment_sizes)), self.matrix_row(block))
        return np.random.default_rng([self._seed, block, block + 1]).permutation(
            segments
        )


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return per-category counts for an exact sample without replacement from a population of any size.

    NumPy's sampler is limited to a billion items. Bernoulli sampling gives a uniform subset of roughly `sample_size`
    items, and adding or removing uniformly chosen items corrects the size while preserving uniformity.
    """
    sampled = rng.binomial(counts, sample_size / max(int(counts.sum()), 1))
    delta = sample_size - int(sampled.sum())
    pool = counts - sampled if delta > 0 else sampled
    indices = rng.choice(int(pool.sum()), abs(delta), replace=False)
    return sampled + np.sign(delta) * np.bincount(
        np.searchsorted(pool.cumsum(), indices, "right"), minlength=len(pool)
    )


def _shard_scan(scan_df: DataFrame, shards: int, seed: int) -> DataFrame:
    if shards < 1:
        raise ValueError("There must be at least one shard")
    metadata = scan_df.metadataColumn("_metadata")
    # Safe to collect: one row per file, and the driver already holds the file listing.
    file_stats = sorted(
        scan_df.groupBy(metadata["file_path"], F.xxhash64(metadata["file_path"]))
        .count()
        .collect()
    )
    file_keys = np.array([key for _, key, _ in file_stats], np.int64)
    file_offsets = sizes_to_offsets(
        np.array([count for _, _, count in file_stats], np.int64)
    )
    key_order = np.argsort(file_keys)
    plan = ShufflePlan(int(file_offsets[-1]), shards, seed)

    @F.arrow_udf("number long, shard int, first_slot long")
    def assign_segments(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_segments = lru_cache(2)(plan.segments_of)
        for keys, row_indices in batches:
            file_indices = key_order[
                np.searchsorted(file_keys, keys.to_numpy(), sorter=key_order)
            ]
            row_numbers = file_offsets[file_indices] + row_indices.to_numpy()
            blocks = np.searchsorted(plan.block_offsets, row_numbers, "right") - 1
            segments = row_numbers - plan.block_offsets[blocks]
            for start, end in pairwise([*run_starts(blocks), len(blocks)]):
                segments[start:end] = get_segments(int(blocks[start]))[
                    segments[start:end]
                ]
            columns = [
                row_numbers,
                plan.segment_shards[segments],
                plan.first_slots[segments],
            ]
            yield pa.StructArray.from_arrays(columns, ["number", "shard", "first_slot"])

    routed_df = stash_columns(
        scan_df,
        to=assign_segments(F.xxhash64(metadata["file_path"]), metadata["row_index"]),
    )
    window = Window.partitionBy("to.shard", "to.first_slot").orderBy(
        F.xxhash64(F.lit(seed), "to.number"), "to.number"
    )
    slot = F.col("to.first_slot") + F.row_number().over(window) - 1
    return restore_columns(routed_df, scan_df, shard=F.col("to.shard"), slot=slot)


def _even_sizes(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)
