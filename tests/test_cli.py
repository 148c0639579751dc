"""Test CLI commands using the test Spark session and local source files. All records are synthetic."""

import json
from pathlib import Path

import pytest

from tests.shop import request, sale
from tests.support import frame, collect_rows, collect_values
from tillhouse import cli
from tillhouse.plans import bronze, run_log
from tillhouse.sources.extract import SOURCE_TABLES


@pytest.fixture
def run(spark, lake, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command, *options: cli.main(
        [command, "--lake", lake.root, *map(str, options)]
    )


@pytest.fixture
def saved(tmp_path):
    def write_file(name: str, content: object) -> Path:
        (tmp_path / name).write_text(
            content if isinstance(content, str) else json.dumps(content)
        )
        return tmp_path / name

    return write_file


@pytest.fixture
def form_inputs(spark, tmp_path, saved) -> list:
    requests_df = frame(
        spark,
        "sale_requests",
        request(1, quantity=3),
        request(2, customer_name="Nobody"),
    )
    requests_df.write.parquet(str(tmp_path / "requests"))
    customers_path = saved("customers.csv", "customer_id,customer_name\n7,Ona\n")
    products_path = saved(
        "products.csv", "product_id,product_name,price\n3,Kite,2.50\n"
    )
    return [
        "--requests",
        tmp_path / "requests",
        "--customers",
        customers_path,
        "--products",
        products_path,
    ]


@pytest.fixture
def live(saved) -> Path:
    settings = {
        "customer_urls": [
            saved("customers.json", {"customer_id": 7, "region": "velm"}).as_uri()
        ],
        "product_urls": [
            saved(
                "products.json", [{"product_ID": 3, "sk u": "K-3"}, {"product_ID": 4}]
            ).as_uri()
        ],
        "stock": str(
            saved(
                "stock.jsonl",
                {"_id": {"$oid": "ab"}, "sku": "K-3", "current_stock": 10},
            )
        ),
    }
    return saved("sources.json", settings)


def test_newly_declared_field_adds_column_without_changing_other_hashes(
    lake, run, saved, live
):
    run("bronze", "--live", live)
    saved(
        "products.json",
        [{"product_ID": 3, "sk u": "K-3"}, {"product_ID": 4, "weightGrams": 80}],
    )
    saved(
        live.name,
        json.loads(live.read_text())
        | {"extra_fields": {"products": "weightGrams bigint"}},
    )
    assert [run("bronze", "--live", live), run("silver")] == [0, 0]
    assert collect_rows(
        lake.silver("products").read(), "product_id", "weight_grams"
    ) == [(3, None), (4, None), (4, 80)]


def test_malformed_response_fails_refresh_without_writing_bronze(
    lake, run, saved, live
):
    saved("products.json", '[{"product_ID": 3')
    assert run("refresh", "--live", live, "--attempts", 1) == 1
    (message,) = collect_values(run_log.table(lake).read(), "message")
    assert "products.json" in message and lake.tables("bronze") == {}


@pytest.mark.parametrize("stage", ["silver", "gold"])
def test_stage_fails_without_upstream_layer(run, stage):
    assert run(stage, "--attempts", 1) == 1


def test_invalid_sale_fails_silver_only_in_strict_mode(spark, lake, run):
    bronze.load(
        lake, "sales", frame(spark, "quantity string, load_id bigint", ("two", 1))
    )
    assert [run("silver", "--strict", "--attempts", 1), run("silver")] == [1, 0]


def test_stream_ingests_landing_files(spark, lake, run, tmp_path):
    for name in SOURCE_TABLES:
        (tmp_path / name).mkdir()
    frame(spark, "sale_records", sale(1)).write.parquet(
        str(tmp_path / "sales"), mode="append"
    )
    run("stream", "--landing", tmp_path, "--until-caught-up")
    assert collect_values(lake.silver("sales").read(), "sale_id") == [1]


@pytest.mark.usefixtures("run")
def test_named_query_writes_result_to_output_path(spark, small_extract, tmp_path):
    cli.main(
        [
            "query",
            "row_hash",
            "--extract",
            small_extract,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert "hash_key" in spark.read.parquet(str(tmp_path / "result")).columns
