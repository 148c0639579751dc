"""Test fingerprint similarity estimates against exact Jaccard similarity."""

import re
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_input_order,
    get_physical_plan,
    random_text,
    words,
)
from tests.support import frame, collect_rows
from tillhouse.llm.fingerprints import Fingerprinter, to_hex, with_fingerprints


def _jaccard(left_words: list[str], right_words: list[str]) -> float:
    left, right = (
        {tuple(doc[i : i + 5]) for i in range(max(len(doc) - 4, 1))}
        for doc in (left_words, right_words)
    )
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(
    "layout",
    [Fingerprinter(), Fingerprinter(bins=1024, bits=1), Fingerprinter(bits=16)],
    ids=str,
)
def test_estimates_are_accurate_and_unbiased_for_sparse_and_dense_sketches(
    spark, layout
):
    pairs = []
    for size in (6, 10, 30, 300, 2000):
        for tenths in range(11):
            doc = words(size + tenths, size)
            pairs.append(
                (
                    doc,
                    doc[: size * tenths // 10]
                    + words(9000 + size + tenths, size - size * tenths // 10),
                )
            )
    rows = [(_jaccard(*pair), *map(" ".join, pair)) for pair in pairs]
    similarity = layout.similarity(layout.of("one"), layout.of("other"))
    scores = collect_rows(
        frame(spark, "exact double, one string, other string", *rows).select(
            "exact", similarity
        )
    )
    assert max(abs(estimated - exact) for exact, estimated in scores) < 0.12
    assert (
        abs(mean(estimated - exact for exact, estimated in scores if exact > 0.1))
        < 0.015
    )
    assert all(estimated == 1 for exact, estimated in scores if exact == 1)


def test_fingerprint_depends_only_on_text(spark):
    long_text = random_text(1, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (1, long_text),
        (1, long_text),
        (2, long_text[: len(long_text) // 2]),
    ]
    result_df = with_fingerprints(documents(spark, rows)).withColumn(
        "fingerprint", to_hex("fingerprint")
    )
    fingerprints = [row["fingerprint"] for row in collect_in_input_order(result_df)]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        7,
        7,
        10,
    ]
    assert all(
        re.fullmatch("[0-9a-f]{256}", fingerprint) for fingerprint in fingerprints
    )
    assert not re.search("Python|InArrow", get_physical_plan(result_df))


def test_handles_empty_input_and_null_fingerprint(spark):
    assert with_fingerprints(documents(spark, [])).isEmpty()
    null_similarity = Fingerprinter().similarity(
        Fingerprinter().of(F.lit("a")), F.lit(None).cast("array<long>")
    )
    assert collect_rows(spark.range(1).select(null_similarity)) == [(None,)]


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        Fingerprinter(bins=100)
