"""Test connected components against all-pairs comparison, and sketches against exact Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_input_order,
    random_text,
    run_sql,
    words,
)
from tests.support import frame, collect_rows
from tillhouse.llm import hyperminhash, near_duplicates


def _brute_force(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(doc[i : i + shingle_size])
            for i in range(max(len(doc) - shingle_size + 1, bool(doc)))
        }
        for doc in tokenized_docs
    ]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(left) + len(right) - n_shared
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    min_id_by_label = {}
    for doc_id, label in sorted(
        (row[0], label)
        for row, label in zip(rows, labels, strict=True)
        if row[0] is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    min_ids = map(min_id_by_label.get, labels)
    return [
        (len(shingles), min_id, min_id == row[0])
        for shingles, min_id, row in zip(shingle_sets, min_ids, rows, strict=True)
    ]


def _apply_random_edits(base_words: list[str], seed: int, n_edits: int) -> str:
    rng = random.Random(seed)
    edited_words = list(base_words)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.randrange(2)}"
    return " ".join(edited_words)


def test_components_match_brute_force(spark, small_extract):
    unique_words = [f"w{i}" for i in range(200)]
    long_text = random_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\tb",
        "a  B\n",
        "a b c",
        "Ä b",
        "ä b",
        long_text,
        long_text + " more",
    ]
    texts += [
        " ".join(unique_words[:22]),
        " ".join(unique_words[:19]),
        " ".join(unique_words[4:22]),
    ]
    texts += [" ".join(unique_words[start : start + 80]) for start in range(30, 120, 5)]
    texts += [
        _apply_random_edits(words(1, 68), seed, 1 + seed % 2) for seed in range(120)
    ]
    texts += [text for (text,) in run_sql("SELECT text FROM documents", small_extract)]
    doc_ids = random.Random(2).sample(range(-500, 500), len(texts))
    rows = [*zip(doc_ids, texts, strict=True), (None, "a b"), (None, "alone")]
    rows += [(900, "twice"), (900, "twice"), (900, "other")]
    actual = collect_in_input_order(
        near_duplicates.find_near_duplicates(
            documents(spark, rows), 3, 85, tile_members=16
        )
    )
    assert [
        (row["n_shingles"], row["component_id"], row["kept"]) for row in actual
    ] == _brute_force(rows, 3, 85)


def test_keeps_one_row_per_component_with_duplicate_ids(spark):
    text = random_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (3, text + " more"),
        (4, text),
        (5, None),
        (5, None),
        (6, ""),
        (None, "alone"),
    ]
    deduplicated = collect_in_input_order(
        near_duplicates.drop_near_duplicates(documents(spark, rows))
    )
    assert [row["doc_id"] for row in deduplicated] == [3, 5, 5, 6, None]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.find_near_duplicates(documents(spark, [])).isEmpty()


def test_tiling_skips_intra_component_comparisons_and_bounds_tile_size(spark):
    rows = [(1, node, 0 if node else 1, 100) for node in range(2000)] + [
        (2, node, 0, 100) for node in range(1, 2000)
    ]
    members_df = frame(
        spark, "bucket bigint, node bigint, component bigint, n_shingles bigint", *rows
    )
    sizes = [
        size
        for _, size in collect_rows(
            near_duplicates._tile_comparisons(members_df, 50).groupBy("meeting").count()
        )
    ]
    assert sum(sizes) < 2100 and max(sizes) < 100


def test_register_encodes_leading_zero_count_and_mantissa():
    hashes = np.array([7 << 56 | 0b0001_1100000001 << 39, 7 << 56 | 1 << 52], np.uint64)
    (registers,) = hyperminhash.build_sketches(hashes, np.array([0, 2]))
    assert (np.flatnonzero(registers).tolist(), registers[7]) == (
        [7],
        4 << 10 | 0b1100000001,
    )


@pytest.mark.parametrize(("size", "shared"), [(20, 15), (2000, 1000), (2000, 0)])
def test_corrected_estimates_are_unbiased(size, shared):
    hashes = np.random.default_rng(1).integers(0, 2**64, (400, 2, size), np.uint64)
    hashes[:, 1, :shared] = hashes[:, 0, :shared]
    pairs = hyperminhash.build_sketches(hashes.ravel(), np.arange(801) * size).reshape(
        400, 2, -1
    )
    probabilities = hyperminhash.leading_zero_probabilities(np.array([size]))
    estimates = [
        hyperminhash.estimate_jaccard(
            pair[0], probabilities[0], pair[1:], probabilities
        )[0]
        for pair in pairs
    ]
    assert np.mean(estimates) == pytest.approx(
        shared / (2 * size - shared), abs=0.006 if shared else 0.0001
    )
