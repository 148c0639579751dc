"""Check thousands of seeded random inputs against plain Python results. All text is synthetic."""

import csv
import io
import json
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import frame, sort_rows, collect_rows
from tillhouse.audit import sale_ids
from tillhouse.functions.money import format_money
from tillhouse.sale_entry import export

TRICKY_LATIN_1 = "ab ,\"'\\\n\r\t\0#\x85\xa0é"


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


def _text(rng: random.Random, alphabet: str) -> str:
    return "".join(rng.choices(alphabet, k=rng.randrange(6)))


def test_random_sales_round_trip_through_export(spark, chance, tmp_path):
    prices = [
        chance.uniform(-1, 1) * 10.0 ** chance.randint(-300, 300) for _ in range(3000)
    ]
    texts = [_text(chance, TRICKY_LATIN_1 + "\ufeff\u2028\U0001f6d2") for _ in prices]
    sales = [
        (sale_id, None, 1, -(2**63), *values)
        for sale_id, values in enumerate(zip(prices, texts, strict=True))
    ]
    export.export_sales(frame(spark, export.SCHEMA, *sales), str(tmp_path))
    actual = export.read_export(spark, str(tmp_path)).drop("row_position")
    assert collect_rows(actual) == [(*sale[:5], sale[5] or None) for sale in sales]


def test_format_money_matches_decimal_half_up_rounding(spark, chance):
    prices = [
        float(f"{chance.randrange(10**6)}e{chance.randint(-12, 6)}")
        for _ in range(3000)
    ]
    line_items = [
        (price, chance.randrange(1, 10 ** chance.randint(1, 18))) for price in prices
    ]
    df = frame(spark, "price double, quantity bigint", *line_items)
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        expected = [
            (price, quantity, f"{Decimal(repr(price)) * quantity:.2f}")
            for price, quantity in line_items
        ]
    assert collect_rows(
        df.select("*", format_money(F.col("price"), F.col("quantity")))
    ) == sort_rows(expected)


def test_finds_id_gaps_across_bitmap_words_and_at_bigint_limits(
    spark, chance, many_partitions
):
    starts = (-(2**63), -(2**62), -200, 2**62, 2**63 - 400)
    ids = sorted(
        {
            start + offset
            for start in starts
            for offset in [0, 399, *chance.sample(range(400), 300)]
        }
    )
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in pairwise(ids)
        if high - low > 1
    ]
    assert (
        collect_rows(
            sale_ids.gaps(frame(spark, "sale_id bigint", *zip([*ids, *ids[:9], None])))
        )
        == expected
    )
