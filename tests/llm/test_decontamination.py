"""Test winnowing-based contamination detection against brute-force n-gram matching."""

import random
import re

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_input_order,
    random_text,
    run_sql,
    words,
)
from tests.support import frame, collect_rows
from tillhouse.llm import decontamination, definitions, queries

BENCHMARK_SCHEMA = "item_id bigint, text string"


def _words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def _brute_force(text: str | None, items: list[tuple]) -> tuple:
    ngram_index = {}
    for item_id, item_text in items:
        item_words = _words(item_text)
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ngram_index.setdefault(tuple(item_words[start : start + 10]), set()).add(
                item_id
            )
    doc_words, hits, matched_ids = _words(text), set(), set()
    for size in {len(ngram) for ngram in ngram_index}:
        for start in range(len(doc_words) - size + 1):
            if item_ids := ngram_index.get(tuple(doc_words[start : start + size])):
                hits.update(range(start, start + size))
                matched_ids |= item_ids
    return (
        len(doc_words),
        len(hits),
        sorted(hits),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def test_hits_match_brute_force_across_item_lengths(spark):
    rng = random.Random(1)
    items = [(size, random_text(size, size)) for size in range(1, 14)]
    items += [
        (20, " ".join(rng.choices("ab", k=40))),
        (100, "z " * 12),
        (100, "Ärger ok"),
        (None, random_text(50, 10)),
    ]
    items += [(30, None), (31, "?!"), items[11]]
    texts = [
        *EDGE_CASE_TEXTS,
        "z " * 9,
        "z " * 30,
        "ärger ok",
        "ÄRGER-OK",
        random_text(60, 20_000) + " " + random_text(13, 13),
    ]
    texts += [" ".join(rng.choices("aB", k=60)) for _ in range(10)]
    for _, item in items:
        texts += [
            item,
            f"{random_text(70, 5)}_{item}, {random_text(71, 30)}",
            (item or "").rpartition(" ")[0],
        ]
    rows = [
        *enumerate(texts),
        (None, random_text(12, 12)),
        (3, random_text(11, 11)),
        (3, random_text(11, 11)),
    ]

    actual = collect_in_input_order(
        decontamination.find_contamination(
            documents(spark, rows), frame(spark, BENCHMARK_SCHEMA, *items)
        )
    )
    for row, (_, text) in zip(actual, rows, strict=True):
        hits = [
            position
            for span in row["hit_spans"]
            for position in range(span["start"], span["end"])
        ]
        assert (row["n_words"], row["n_hit"], hits, row["item_ids"]) == _brute_force(
            text, items
        )


def test_winnowing_covers_every_window_with_sparse_fingerprints(spark):
    words_df = frame(spark, "words array<string>", (words(1, 2000),))
    ((fingerprints,),) = collect_rows(
        words_df.select(decontamination.winnow(F.col("words"), 10))
    )
    positions = {fingerprint % (1 << 28) for fingerprint in fingerprints}
    assert all(positions & set(range(start, start + 7)) for start in range(1991))
    assert len(positions) < 600


def test_handles_empty_benchmark_or_corpus(spark):
    clean_df = decontamination.drop_contaminated(
        documents(spark, [(1, "a"), (2, None)]), frame(spark, BENCHMARK_SCHEMA)
    )
    assert [row["doc_id"] for row in collect_in_input_order(clean_df)] == [1, 2]
    assert decontamination.find_contamination(
        documents(spark, []), frame(spark, BENCHMARK_SCHEMA, (1, "a"))
    ).isEmpty()


def test_query_matches_reference_sql(spark, small_extract):
    actual = collect_rows(queries.benchmark_contamination(spark, small_extract))
    assert actual == run_sql(definitions.BENCHMARK_HITS_SQL, small_extract)
    assert any(contaminated for *_, contaminated in actual)
