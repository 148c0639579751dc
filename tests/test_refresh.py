"""Record-level tests of the three pipeline stages across multiple runs."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.shop import customer, product, sale, sources, stock_count
from tests.support import frame, collect_rows, collect_values
from tillhouse.plans import bronze, dimensions, new_fields, sale_types, silver
from tillhouse.sources.screening import InvalidInputError
from tillhouse.storage import Lake

FIRST_LOAD = {
    "customers": [customer(1, 1), customer(2, 1)],
    "products": [product(1, 1), product(2, 2)],
    "stock": [stock_count(1, "K-1", 100)],
    "sales": [
        sale(1, quantity=3),
        sale(1, quantity=3),
        sale(2, customer_id=9, quantity=5),
    ],
}


def _table_versions(lake: Lake, *layers: str) -> dict[str, int]:
    return {
        table.path: table.version()
        for layer in layers
        for table in lake.tables(layer).values()
    }


def _make_api_responses(spark, bodies: dict[int, list[dict]]):
    """Build one mock customer endpoint response per load."""
    rows = [
        (load, load, "customers", "https://feeds.test", 200, json.dumps(body))
        for load, body in bodies.items()
    ]
    return frame(spark, "api_responses", *rows)


def test_bronze_handles_out_of_order_loads(spark, lake):
    for record in (customer(8, 1, load_id=3), customer(2, 1, load_id=1)):
        bronze.load(lake, "customers", frame(spark, "customer_feed", record))
    stored = bronze.with_lineage(lake, "customers", lake.bronze("customers").read())
    assert collect_rows(
        stored, "record_no", "first_load_id", "last_load_id", "copies"
    ) == [(8, 1, 3, 2)]


@pytest.mark.parametrize(
    "batches", [[(1, 2, 3)], [(1,), (3,), (2, 3)]], ids=["at once", "late"]
)
def test_current_rows_duplicate_counts_and_lineage_do_not_depend_on_batching(
    spark, lake, batches
):
    # Customer 1 last appears in the late-arriving load; customer 2 reverts to its original region in the next load.
    regions = {1: {1: "a", 2: "a"}, 2: {1: "b", 2: "b"}, 3: {2: "a"}}
    for loads in batches:
        bodies = {
            load: [
                {"customer_id": key, "region": region}
                for key, region in regions[load].items()
            ]
            for load in loads
        }
        bronze.load_responses(lake, "customers", _make_api_responses(spark, bodies))
        bronze.load(
            lake,
            "sales",
            frame(spark, "sale_records", *[sale(1, load_id=load) for load in loads]),
        )
        silver.run(lake)

    assert collect_rows(
        dimensions.read(lake, "customers"), "customer_id", "region"
    ) == [(1, "B"), (2, "A")]
    customers, sales = (
        bronze.with_lineage(lake, name, lake.silver(name).read())
        for name in ("customers", "sales")
    )
    lineage = ("copies", "first_load_id", "last_load_id")
    expected = [
        (1, "A", 1, 1, 1),
        (1, "B", 1, 2, 2),
        (2, "A", 2, 1, 3),
        (2, "B", 1, 2, 2),
    ]
    assert (
        collect_rows(customers, "customer_id", "region", *lineage),
        collect_rows(sales, *lineage),
    ) == (expected, [(3, 1, 3)])


def test_undeclared_fields_reach_silver_and_changes_create_new_records(
    spark, lake, caplog
):
    first = [
        {"customer_id": 1, "region": "velm"},
        {"customer_id": 2, "tier": 5, "tags": {"a": 1, "b": 1e22}},
    ]
    equivalent_record = {"tags": {"b": 10**22, "a": 1.0}, "tier": 5.0, "customer_id": 2}
    second = [equivalent_record, {"customer_id": 2, "tier": "5", "email": 1}]
    for load_id, records, new_count in (
        (1, first, 2),
        (2, [first[0] | {"tier": None}, *second], 1),
    ):
        assert (
            bronze.load_responses(
                lake,
                "customers",
                _make_api_responses(spark, {load_id: records}),
                other_keys=True,
            )
            == new_count
        )
    silver.run(lake)

    columns = new_fields.columns_by_key(lake.silver("customers").schema())
    assert collect_rows(
        lake.silver("customers").read(),
        "customer_id",
        "region",
        "tier",
        "tags",
        columns["email"],
    ) == [
        (1, "Velm", None, None, None),
        (2, None, '"5"', None, "1"),
        (2, None, "5", f'{{"a":1,"b":{10**22}}}', None),
    ]
    assert (
        "'email' collides" in caplog.text
        and "'tier'" in caplog.text
        and "number, string" in caplog.text
    )


def test_json_load_quarantines_invalid_input_and_is_idempotent(spark, lake):
    # Synthetic API responses and export lines, each with one invalid entry.
    responses = frame(
        spark,
        "api_responses",
        (
            1,
            1,
            "products",
            "https://feeds.test/1",
            200,
            '{"product_ID": 1, "sk u": "K-1"}',
        ),
        (2, 1, "products", "https://feeds.test/2", 503, "[]"),
    )
    lines = frame(spark, "stock_export", (1, '{"_id": 1}'), (2, '{"_id"'))
    assert [
        bronze.load_json_sources(lake, responses, lines, stock_load_id=1)
        for _ in range(2)
    ] == [2, 0]
    assert collect_rows(lake.bronze("products").read(), "product_id", "sk_u") == [
        (1, "K-1")
    ]
    assert collect_values(lake.bronze("stock").read(), "object_id") == ["1"]
    assert collect_rows(
        lake.rejected("products_responses").read(), "response_id", "reason"
    ) == [(2, "http_error")]
    assert collect_rows(lake.rejected("stock_lines").read(), "line_no", "doc_json") == [
        (2, '{"_id"')
    ]


def test_rejects_source_columns_that_collide_with_lineage_columns(spark):
    with pytest.raises(ValueError, match="hash_key"):
        bronze.build_raw_records(
            "sales", frame(spark, "load_id bigint, hashKey string")
        )


def test_cleaning_skips_missing_columns_and_preserves_unknown_columns(spark):
    cleaned = silver.CLEANING_RULES["customers"](
        frame(spark, "region string, tier string", ("bad ORLEN", "gOLD"))
    )
    assert collect_rows(cleaned) == [("Bad orlen", "gOLD")]


def test_case_normalization_rules_differ_for_dotted_capital_i(spark):
    regions = frame(spark, "region string", ("İZMIR",))
    cleaned = [
        collect_values(rules["customers"](regions), "region")
        for rules in (silver.CLEANING_RULES, silver.DIRECT_CASE_RULES)
    ]
    assert cleaned == [["I\u0307zmir"], ["İzmir"]]


def test_uncastable_sales_raise_in_strict_mode_and_are_quarantined_otherwise(
    spark, lake
):
    raw_sales = frame(
        spark, "sale_id string, quantity string", ("1", "7.0"), ("2", "2.5")
    )
    bronze.load(lake, "sales", bronze.with_load_id(raw_sales, 1))
    with pytest.raises(InvalidInputError, match="quantity: fraction"):
        silver.run(lake, strict=True)
    assert not lake.silver("sales").exists()

    silver.run(lake)
    assert collect_rows(lake.silver("sales").read(), "sale_id", "quantity") == [(1, 7)]
    assert collect_rows(lake.rejected("sales").read(), "sale_id", "quantity") == [
        ("2", "2.5")
    ]


def test_float_ids_are_cast_unless_fractional(spark):
    float_ids = spark.range(1).select(
        F.explode(F.lit([7.0, 1e15, float("nan"), 2.5])).alias("sale_id")
    )
    valid, rejected = sale_types.cast_sales(float_ids)
    assert (collect_values(valid, "sale_id"), collect_values(rejected, "sale_id")) == (
        [None, 7, 10**15],
        [2.5],
    )
