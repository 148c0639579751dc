"""Test induced sorting against naive sorting, and substring deduplication against a brute-force reference."""

import os
import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_input_order,
    random_text,
    run_sql,
)
from tillhouse.llm import suffix_dedup
from tillhouse.llm.induced_sort import sorted_suffixes
from tillhouse.llm.spill import BandQueue, SpillConfig
from tillhouse.session import IntermediateTables


def _brute_force(rows: list[tuple], length: int) -> list[tuple[bytes, list[dict]]]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    results = []
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in texts:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                removed_mask[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (kept_bytes, [{"start": start, "end": end} for start, end in spans])
        )
    return results


def _assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    actual = collect_in_input_order(
        suffix_dedup.remove_repeated_strings(documents(spark, rows), length, **options)
    )
    assert [(row["kept_bytes"], row["removed"]) for row in actual] == _brute_force(
        rows, length
    )


@pytest.mark.parametrize("allowance", [1024, 16_384, 1 << 20])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, allowance):
    rng = random.Random(allowance)
    fibonacci = [b"a", b"ab"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        b"a",
        b"ba",
        b"a" * 200,
        b"ab" * 100,
        fibonacci[-1],
        bytes(range(256)),
        random_text(1, 60).encode() * 3,
    ]
    texts += [
        bytes(rng.choices(b"ab\x00\xff", k=rng.randint(2, 150))) * 2 for _ in range(5)
    ]
    for text in texts:
        batches = list(
            sorted_suffixes(
                np.frombuffer(text, np.uint8), 20, SpillConfig(str(tmp_path), allowance)
            )
        )
        positions, lcp = (
            np.concatenate(column).tolist() for column in zip(*batches, strict=True)
        )
        suffixes = [text[start:] for start in range(len(text))]
        assert [suffixes[start] for start in positions] == sorted(
            suffixes, reverse=True
        )
        prefixes = [text[start : start + 20] for start in positions]
        assert lcp == [
            0,
            *[len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)],
        ]


def test_queue_pops_spilled_records_by_band_then_insertion_order(tmp_path):
    dtype = np.dtype([("priority", "i4"), ("age", "i4")])
    priorities = random.Random(1).choices(range(30), k=900)
    records = np.array(
        [(priority, age) for age, priority in enumerate(priorities)], dtype
    )
    queue = BandQueue(
        SpillConfig(str(tmp_path), 1024), dtype, np.array([0, 10, 20, 30])
    )
    popped = []
    for batch in np.split(records, 18):
        queue.push(batch)
    while queue:
        popped += queue.pop()[2].tolist()
    queue.close()
    assert popped == sorted(records.tolist(), key=lambda record: record[0] // 10)


def test_peak_memory_does_not_scale_with_shard_size(tmp_path):
    def measure_peak_memory(size: int) -> int:
        text = np.tile(np.random.default_rng(0).integers(0, 4, size // 2, np.uint8), 2)
        tracemalloc.start()
        assert (
            sum(
                len(positions)
                for positions, _ in sorted_suffixes(
                    text, 50, SpillConfig(str(tmp_path), 1 << 20)
                )
            )
            == size
        )
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    assert measure_peak_memory(600_000) < 2 * measure_peak_memory(150_000)
    assert not os.listdir(tmp_path)


@pytest.mark.parametrize(("length", "crowd"), [(50, 1024), (50, 2), (9, 5)])
def test_dedup_matches_brute_force_regardless_of_passage_splits(
    spark, tmp_path, length, crowd
):
    rng = random.Random(1)
    passage = random_text(1, 90)
    letters = "".join(random.Random(2).choices("abcdefgh", k=200))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        letters,
        letters[:49],
        letters[20:70],
        "x" * 300,
        "y" + "x" * 200,
    ]
    texts += [
        random_text(3, 12)[:40],
        random_text(3, 12)[40:],
        random_text(3, 12),
        random_text(4, 5000),
        random_text(4, 4000)[3:],
    ]
    for seed in range(10, 50):
        start = rng.randrange(300)
        texts.append(
            random_text(seed, 9)
            + passage[start : start + rng.randint(40, 300)]
            + random_text(100 + seed, 9)
        )
    rows = [
        *enumerate(texts),
        (None, passage),
        (-5, passage[400:]),
        (2**63 - 1, passage),
        (40, passage),
        (40, passage),
    ]
    rows += [
        (300, random_text(5, 30)),
        (300, random_text(5, 40)),
        (301, random_text(6, 30) * 2),
    ]
    _assert_matches_brute_force(
        spark, rows, length, crowd=crowd, space=SpillConfig(str(tmp_path), 1 << 17)
    )


def test_dedup_matches_brute_force_on_corpus(spark, small_extract):
    _assert_matches_brute_force(
        spark, run_sql("SELECT doc_id, text FROM documents", small_extract), 50
    )


def test_empty_input_returns_no_rows(spark):
    _assert_matches_brute_force(spark, [], 50)


def test_shards_emit_frequent_passages_as_chunks_not_individual_substrings(
    spark, monkeypatch
):
    row_counts = []
    original_write = IntermediateTables.write

    def write_and_count(intermediates: IntermediateTables, df):
        table = original_write(intermediates, df)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(IntermediateTables, "write", write_and_count)
    # Synthetic passage with no internal repeats, shared by 40 documents.
    passage = "".join(random.Random(1).choices("abcdefghijklmnop ", k=3000))
    _assert_matches_brute_force(
        spark, [(doc_id, f"{doc_id} {passage}") for doc_id in range(40)], 50, crowd=4
    )
    assert max(row_counts) < len(passage)


def test_frequent_passages_do_not_shuffle_one_row_per_substring(spark, stages_of):
    # Synthetic passage with no internal repeats, shared by four documents.
    passage = "".join(random.Random(1).choices("abcdefghijklmnop ", k=20_000))
    rows = [(doc_id, f"{doc_id} {passage}") for doc_id in range(4)]
    stages = stages_of(lambda: _assert_matches_brute_force(spark, rows, 50, crowd=2))
    assert max(stage.shuffleWriteRecords() for stage in stages) < len(passage) / 4


@pytest.mark.parametrize("length", [8, 50])
def test_dedup_is_exact_for_frequent_phrase_in_varied_contexts(spark, length):
    # Surround one phrase with random text from a two-letter alphabet, so contexts match for varying numbers of bytes.
    rng = random.Random(1)
    phrase = random_text(1, 30)[:46]
    contexts = [
        ["".join(rng.choices("ab", k=12)) for _ in range(2)] for _ in range(150)
    ]
    rows = [(doc_id, phrase.join(pair)) for doc_id, pair in enumerate(contexts)]
    _assert_matches_brute_force(
        spark, rows, length, crowd=3, corpus_bytes_per_shard=8 << 10
    )
