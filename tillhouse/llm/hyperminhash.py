"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

The top bits of a hash select a bucket. Each bucket's register stores its minimum hash as a 16-bit floating-point
value: the leading-zero count plus one, followed by the ten bits after the first set bit. Empty buckets store 0.
"""

import numpy as np

from tillhouse.llm.arrays import mix64

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Maximum probability that a pair exactly at the threshold shares no LSH band. The rate is lower for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# A pair is pruned only if its estimated similarity is this many standard errors below the threshold.
ERROR_MARGIN_SIGMAS = 6

_FRACTION_BITS = 53


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per set. The sets are concatenated in `hashes` and delimited by `offsets`."""
    minima = np.ones((len(offsets) - 1, NUM_BUCKETS))
    row_offsets = np.repeat(np.arange(len(minima)) * NUM_BUCKETS, np.diff(offsets))
    fractions = (
        hashes & np.uint64((1 << _FRACTION_BITS) - 1) | np.uint64(1)
    ) * 2.0**-_FRACTION_BITS
    np.minimum.at(
        minima.reshape(-1),
        row_offsets + (hashes >> 64 - BUCKET_BITS).view(np.int64),
        fractions,
    )
    mantissas, exponents = np.frexp(minima)
    return (
        (1 - exponents << MANTISSA_BITS)
        + np.ldexp(2 * mantissas - 1, MANTISSA_BITS).astype(int)
    ).astype(np.uint16)


def choose_band_size(threshold: float) -> int:
    """Return the largest band size, in registers, that meets `MAX_FALSE_NEGATIVE_RATE` for a pair at `threshold`."""
    sizes = range(1, NUM_BUCKETS + 1)
    return max(
        (
            size
            for size in sizes
            if (1 - threshold**size) ** (NUM_BUCKETS // size) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Compute an LSH key for each band of `band_size` registers. The sketched sets must be non-empty.

    Sketches are densified first: each empty bucket copies the first non-empty bucket in its own random probe order.
    Otherwise, short texts would match on bands that are simply empty in both sketches.
    """
    buckets = np.arange(NUM_BUCKETS)
    # Row b packs b's rank in each bucket's probe order (high bits) with b (low bits). Each bucket probes itself first.
    probe_ranks = (mix64(np.arange(NUM_BUCKETS**2) + 1) >> 41).astype(
        np.uint32
    ).reshape(NUM_BUCKETS, NUM_BUCKETS) + 1
    np.fill_diagonal(probe_ranks, 0)
    probe_ranks = probe_ranks << BUCKET_BITS | buckets[:, None].astype(np.uint32)
    sources = (
        np.array(
            [probe_ranks[row > 0].min(axis=0) for row in registers], np.int64
        ).reshape(-1, NUM_BUCKETS)
        % NUM_BUCKETS
    )
    register_hashes = mix64(
        buckets << 32 | sources << 16 | np.take_along_axis(registers, sources, axis=1)
    )
    n_bands = NUM_BUCKETS // band_size
    return (
        register_hashes[:, : n_bands * band_size]
        .reshape(len(registers), n_bands, band_size)
        .sum(axis=2)
        .view(np.int64)
    )


def leading_zero_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """Return the probability distribution of a register's leading-zero count for each set size."""
    bounds = 2.0 ** -np.arange(_FRACTION_BITS + 1) / NUM_BUCKETS
    return np.diff(np.exp(np.multiply.outer(set_sizes, np.log1p(-bounds))), axis=-1)


def estimate_jaccard(
    registers: np.ndarray,
    zero_probs: np.ndarray,
    other_registers: np.ndarray,
    other_zero_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of one set to several others, and the bucket count used per estimate.

    Different hashes collide in a register when their leading-zero counts and mantissas are equal. The expected number
    of collisions among buckets that hold different hashes is subtracted from the matches.
    """
    n_used = np.count_nonzero(registers | other_registers, axis=1)
    match_rate = (
        np.count_nonzero(registers == other_registers, axis=1) - (NUM_BUCKETS - n_used)
    ) / n_used
    collision_rate = (
        NUM_BUCKETS * (other_zero_probs @ zero_probs) / (1 << MANTISSA_BITS) / n_used
    )
    return (match_rate - collision_rate) / (1 - collision_rate), n_used


def may_reach_threshold(
    threshold: float, estimates: np.ndarray, n_used: np.ndarray
) -> np.ndarray:
    """Return whether each true similarity could reach `threshold`, given the estimate's error margin."""
    return (
        estimates
        >= threshold
        - ERROR_MARGIN_SIGMAS * np.sqrt(threshold * (1 - threshold) / n_used)
        - 1 / n_used
    )
