"""Test content-defined chunking, and chunk deduplication against a dictionary-based reference."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_input_order,
    random_text,
)
from tillhouse.llm import arrays, chunk_dedup


def _split_chunks(*texts: str | None) -> list[bytes]:
    data, offsets = arrays.to_byte_buffer(pa.array(texts, pa.string()))
    return [
        data[start:end].tobytes()
        for start, end in pairwise(chunk_dedup.chunk_offsets(data, offsets, radius=16))
    ]


def test_gear_hashes_match_bytewise_rolling_hash():
    data, expected = random_text(1, 50).encode(), [0]
    for byte in data:
        expected.append((2 * expected[-1] + int(chunk_dedup.GEAR_TABLE[byte])) % 65536)
    assert (
        chunk_dedup.gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected[1:]
    )


def test_insertion_changes_only_nearby_chunks():
    text = random_text(1, 2000)
    before = _split_chunks(text)
    after = _split_chunks(text[:5000] + "inserted" + text[5000:])
    assert len(before) > 300 and len(set(before) - set(after)) <= 3


def test_chunks_respect_utf8_boundaries_and_ignore_adjacent_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(2, 300),
        random_text(3, 300).replace(" ", ""),
        "a" * 500,
        random_text(4, 4),
    ]
    chunks = _split_chunks(*texts)
    assert chunks == [chunk for text in texts for chunk in _split_chunks(text)]
    assert "".join(chunk.decode() for chunk in chunks) == "".join(filter(None, texts))


@pytest.mark.parametrize("period", ["a", "spam ", "buy it now ", "日本"])
def test_periodic_text_has_small_chunks_but_few_records(period):
    text = period * 5000
    assert (
        all(16 < len(chunk) <= 48 for chunk in _split_chunks(text)[1:-1])
        and len(_split_chunks(text)) > 100
    )
    records = chunk_dedup._build_chunk_records(
        pa.record_batch({"doc_id": [1], "text_hash": [1], "text": [text]}), radius=16
    )
    assert len(records) <= 4 and sum(records["end"] - records["start"]) == len(
        text.encode()
    )


def test_detects_periodic_passage_at_any_offset(spark):
    rows = [
        (
            seed,
            f"{random_text(seed, 20 + seed)} {'spam ' * 60}{random_text(seed + 100, 20)}",
        )
        for seed in range(12)
    ]
    rows.append((20, "eggs " * 60))
    actual = collect_in_input_order(
        chunk_dedup.remove_repeated_chunks(documents(spark, rows))
    )
    assert [row["doc_id"] for row in actual if row["removed"]] == list(range(1, 12))
    assert all(row["kept_text"].count("spam") < 20 for row in actual[1:12])


def test_deduplication_matches_brute_force_and_detects_shifted_passages(
    spark, many_partitions
):
    passage = random_text(1, 51)
    long_text = random_text(2, 100_000)
    notice = "All rights reserved."
    rows = [
        (
            seed,
            f"{random_text(seed, seed)} {passage} {random_text(seed + 100, 40)} {notice}",
        )
        for seed in range(10, 60)
    ]
    rows += [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "new start " + long_text], 100),
        (None, passage),
        rows[0],
        rows[5],
    ]
    rows += [
        (200, random_text(3, 80)),
        (200, random_text(3, 90)),
        (201, random_text(4, 80) * 2),
    ]
    min_id_by_chunk = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for chunk in _split_chunks(text):
            min_id_by_chunk.setdefault(chunk, doc_id)

    def deduplicate_text(doc_id: int | None, text: str | None) -> str:
        runs = groupby(
            _split_chunks(text),
            lambda chunk: doc_id is not None and min_id_by_chunk[chunk] < doc_id,
        )
        merged_runs = [(is_duplicate, b"".join(run)) for is_duplicate, run in runs]
        return b"".join(
            run
            for is_duplicate, run in merged_runs
            if not is_duplicate or len(run) < 128
        ).decode()

    actual = collect_in_input_order(
        chunk_dedup.remove_repeated_chunks(documents(spark, rows))
    )
    assert [row["kept_text"] for row in actual] == [
        deduplicate_text(*row) for row in rows
    ]
    assert {row["doc_id"] for row in actual if row["removed"]} == {*range(11, 60), 108}


def test_empty_input_returns_no_rows(spark):
    assert chunk_dedup.remove_repeated_chunks(documents(spark, [])).isEmpty()
