"""Build word shingle sets for a batch of texts and find similarity edges within small candidate groups."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import arrays, hyperminhash


class Candidate(NamedTuple):
    """A near-duplicate candidate with its current connected component, sketch and full shingle set."""

    is_guest: bool
    component: int
    sketch: bytes
    shingles: bytes


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_size` words produces one
    shingle, or none if it has no words.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padded_offsets = arrays.sizes_to_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = (
        arrays.hash_strings(words.distinct)[words.codes]
    )

    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = arrays.concat_ranges(padded_offsets[:-1], shingle_counts)
    offsets = arrays.sizes_to_offsets(shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(shingle_size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + padded[i:][starts]
    hashes = arrays.mix64(hashes)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = arrays.changes(hashes)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first], arrays.sizes_to_offsets(is_first)[offsets]


def find_spanning_edges(
    candidates: Sequence[Candidate], threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges connecting the components that contain similar candidates.

    Hosts (candidates with `is_guest` false) must come first. They are compared with the guests, or with each other if
    there are no guests. Pairs that pass the size and sketch filters are verified by exact Jaccard similarity.
    """
    num_hosts = sum(not c.is_guest for c in candidates)
    components = np.array([c.component for c in candidates])
    registers = np.frombuffer(
        b"".join(c.sketch for c in candidates), np.uint16
    ).reshape(len(candidates), -1)
    sizes = np.array([len(c.shingles) // 8 for c in candidates])
    probs = hyperminhash.leading_zero_probabilities(sizes)
    counter = None
    for i in range(min(num_hosts, len(candidates) - 1)):
        others = np.arange(
            num_hosts if num_hosts < len(candidates) else i + 1, len(candidates)
        )
        size_mask = 100 * np.minimum(
            sizes[others], sizes[i]
        ) >= threshold_pct * np.maximum(sizes[others], sizes[i])
        if not len(others := others[size_mask & (components[others] != components[i])]):
            continue
        estimates = hyperminhash.estimate_jaccard(
            registers[i], probs[i], registers[others], probs[others]
        )
        if not len(
            others := others[
                hyperminhash.may_reach_threshold(threshold_pct / 100, *estimates)
            ]
        ):
            continue
        counter = counter or _IntersectionCounter(candidates, sizes)
        overlap = counter.of(i, others)
        for component in set(
            components[
                others[
                    100 * overlap
                    >= threshold_pct * (sizes[i] + sizes[others] - overlap)
                ]
            ]
        ):
            yield int(components[i]), int(component)
            components[components == component] = components[i]


class _IntersectionCounter:
    """Computes exact intersection sizes. Shingles are dictionary-encoded once to keep the membership table small."""

    def __init__(self, candidates: Sequence[Candidate], sizes: np.ndarray):
        encoded = pa.array(
            np.frombuffer(b"".join(c.shingles for c in candidates), np.uint64)
        ).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        self._sets = [
            codes[start:end]
            for start, end in pairwise(arrays.sizes_to_offsets(sizes).tolist())
        ]
        self._sizes = sizes
        self._marks = np.zeros(len(encoded.dictionary), np.int32)

    def of(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        self._marks[self._sets[index]] = 1
        matches = self._marks.take(
            np.concatenate([self._sets[other] for other in other_indices.tolist()])
        )
        self._marks[self._sets[index]] = 0
        return np.add.reduceat(
            matches, arrays.sizes_to_offsets(self._sizes[other_indices])[:-1]
        )
