"""Test column expressions against Python's string, decimal and time zone semantics."""

from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tests.support import apply_column_function, frame, collect_rows, collect_values
from tillhouse.functions import names, numbers, times
from tillhouse.functions.hashing import record_hash
from tillhouse.functions.money import format_money
from tillhouse.functions.text import capitalize


def test_capitalize_matches_python(spark):
    texts = [
        "new YORK",
        "üBER-all",
        " Velm",
        "",
        "ßtadt",
        "ǆungla",
        "ΟΔΟΣ",
        "ΑΣ",
        "ﬁRE",
        "\U00010428\U00010400",
        "1ST",
    ]
    assert apply_column_function(spark, capitalize, [*texts, None]) == [
        *map(str.capitalize, texts),
        None,
    ]


def test_snake_case_is_idempotent_and_consistent_for_names_and_values(spark):
    expected = {
        "sk u": "sk_u",
        "product_ID": "product_id",
        "Email": "email",
        " a--b2C ": "a_b2_c",
        "Größe": "gr_e",
    }
    expected |= {name: name for name in expected.values()}
    assert [names.snake_case(raw) for raw in expected] == list(expected.values())
    assert apply_column_function(spark, names.snake_case_of, list(expected)) == list(
        expected.values()
    )


def test_column_name_collision_raises_with_conflicting_names(spark):
    with pytest.raises(ValueError, match="'a b', 'a_b'"):
        names.normalize_columns(frame(spark, "`a b` int, a_b int, c int"))


def _collect_hashes(df):
    return collect_values(df.select(record_hash(df.columns).alias("hash")), "hash")


def test_hash_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    records = [
        (None, "x"),
        ("x", None),
        ("", "x"),
        ("ab", "c"),
        ("a", "bc"),
        ('a","b":"c', None),
        ("a", "c"),
    ]
    assert len(
        set(_collect_hashes(frame(spark, "a string, b string", *records)))
    ) == len(records)


def test_hash_ignores_column_order_and_new_null_columns(spark):
    original_df = frame(spark, "a string, b bigint", ("x", 1))
    evolved_df = frame(spark, "b bigint, added double, a string", (1, None, "x"))
    assert _collect_hashes(original_df) == _collect_hashes(evolved_df)


def test_format_money_uses_decimal_price_and_rounds_once(spark):
    prices = [2.675, 0.005, 0.0049, 1e7, 1.5e22, 1234.5, -1.005, 1e-30, 0.1 + 0.2]
    df = frame(
        spark, "price double, quantity bigint", *product(prices, [1, 3, 2**63 - 1])
    )
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        for price, quantity, text in collect_rows(
            df.select("*", format_money(F.col("price"), F.col("quantity")))
        ):
            assert text == str(
                (Decimal(repr(price)) * quantity).quantize(Decimal("0.01"))
            )


def test_integer_parsing_never_truncates(spark):
    expected = {
        "7.0": (7, None),
        " +007 ": (7, None),
        "9007199254740993": (2**53 + 1, None),
        "NaN": (None, None),
        None: (None, None),
        "2.5": (None, "fraction"),
        "9223372036854775808": (None, "overflow"),
        " ": (None, "blank"),
        "1e3": (None, "not_a_number"),
    }
    actual = [
        apply_column_function(spark, function, list(expected))
        for function in (numbers.parse_whole, numbers.whole_fault)
    ]
    assert list(zip(*actual, strict=True)) == list(expected.values())


def test_parse_date_requires_exact_format(spark):
    texts = [
        "2001-02-03",
        "2001-02-30",
        "2001-2-3",
        "2001-02-03\n",
        "2001-02-03 00:00:00",
        "0000-01-01",
        "nope",
    ]
    assert apply_column_function(spark, times.parse_date, texts) == [
        date(2001, 2, 3),
        *[None] * 6,
    ]


def test_dst_overlap_instants_format_to_same_local_time(spark):
    instants = [datetime(2025, 10, 26, hour, 30, 0, 999_999) for hour in (0, 1)]
    assert (
        apply_column_function(spark, times.wall_clock_text, instants, "timestamp_ntz")
        == ["2025-10-26 02:30:00"] * 2
    )


@pytest.mark.parametrize("zone", ["Europe/Berlin", "Australia/Lord_Howe"])
def test_classify_local_time_matches_zoneinfo(spark, zone):
    def classify_with_zoneinfo(local_time: datetime) -> str:
        first, second = (
            local_time.replace(tzinfo=ZoneInfo(zone), fold=fold).astimezone(UTC)
            for fold in (0, 1)
        )
        return (
            "plain" if first == second else "ambiguous" if first < second else "skipped"
        )

    half_hours = [
        datetime(2025, 3, 1) + timedelta(minutes=30 * step) for step in range(48 * 250)
    ]
    local_times = half_hours + [time - timedelta(seconds=1) for time in half_hours]
    actual = apply_column_function(
        spark,
        lambda time: times.classify_local_time(time, zone),
        local_times,
        "timestamp_ntz",
    )
    assert actual == [classify_with_zoneinfo(time) for time in local_times]
    assert set(actual) == {"plain", "ambiguous", "skipped"}


def test_time_buckets_have_equal_width_before_and_after_epoch(spark):
    timestamps = [
        datetime(1970, 1, 1) + timedelta(seconds=seconds)
        for seconds in (-10.5, -10, -0.5, 0, 9.999999, 10)
    ]
    assert apply_column_function(
        spark, lambda time: times.time_bucket(time, 10), timestamps, "timestamp_ntz"
    ) == [-2, -1, -1, 0, 0, 1]
