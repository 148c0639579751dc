"""Tests for building and publishing tables with user-defined rules, custom SQL or inferred schemas."""

import json

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from tests.support import frame, collect_rows
from tillhouse.plans import custom, undeclared


@pytest.mark.parametrize(
    ("write_mode", "complaint"),
    [("overwrite", "Unknown write mode"), ("merge", "needs a key")],
)
def test_custom_table_is_validated_on_construction(write_mode, complaint):
    with pytest.raises(ValueError, match=complaint):
        custom.CustomTable("emails", lambda df: df, write_mode)


def test_sql_mart_supports_ctes_braces_and_comments(spark, lake):
    lake.silver("sales").append(frame(spark, "quantity bigint", (2,), (3,)))
    sql = """
        WITH sold AS (SELECT sum(quantity) AS units FROM Silver_Sales) -- all of them
        SELECT '{x}' AS tag, * FROM sold;
    """
    assert collect_rows(custom.store_sql_mart(lake, "units", sql).read()) == [
        ("{x}", 5)
    ]


@pytest.mark.parametrize(
    "sql",
    [
        "DROP TABLE sales",
        "SET spark.sql.ansi.enabled = false",
        "INSERT INTO t VALUES (1)",
    ],
)
def test_sql_mart_rejects_mutating_statements(lake, sql):
    with pytest.raises(ParseException):
        custom.query_layers(lake, sql)


def _make_api_responses(spark, *bodies: str):
    """Build and parse one mock API response per load."""
    rows = [
        (load_id, load_id, "toys", "https://feeds.test", 200, body)
        for load_id, body in enumerate(bodies, start=1)
    ]
    return undeclared.parse_valid_responses(frame(spark, "api_responses", *rows))


def test_schema_inference_adds_columns_widens_numeric_types_and_preserves_conflicting_values(
    spark, lake
):
    responses = _make_api_responses(
        spark, '{"size": 1, "code": 7}', '{"size": 1.5, "code": "7", "ecoScore": true}'
    )
    for _ in range(2):
        assert undeclared.store_endpoints(lake, responses) == {"toys": ["code"]}
    stored = (
        lake.bronze("api_toys")
        .read()
        .select("load_id", "size", F.to_json("code"), "eco_score")
    )
    assert collect_rows(stored) == [(1, 1.0, "7", None), (2, 1.5, '"7"', True)]


def test_wide_record_keeps_all_columns_and_reports_type_conflict_in_last_column(
    spark, lake
):
    record = {f"k{i:04}": i for i in range(1500)}
    responses = _make_api_responses(spark, json.dumps([record, {"k1499": "text"}]))
    assert undeclared.store_endpoints(lake, responses) == {"toys": ["k1499"]}
    assert lake.bronze("api_toys").read().columns == ["load_id", *record]
    assert collect_rows(lake.bronze("api_toys").read(), "k1498") == [(None,), (1498,)]
