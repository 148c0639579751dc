"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import frame
from tillhouse.plans import bronze, current, marts
from tillhouse.plans.views import RetailData
from tillhouse.reports import revenue
from tillhouse.session import using_settings

# Lower the thresholds so that a few thousand rows behave like a table that is too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df: DataFrame) -> str:
        with using_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def data(spark, small_extract) -> RetailData:
    return RetailData(spark, small_extract)


def test_sales_mart_avoids_python_udfs_and_non_scalable_operators(data, plan_of):
    mart = marts.sales_mart(
        bronze.build_raw_records("sales", data.sale_records),
        data.customers,
        data.products,
    )
    with using_settings(data.spark, LARGE_DATA_CONF):
        assert not re.search(
            "Python|Cartesian|NestedLoop|SinglePartition|Broadcast|Window",
            plan_of(mart),
        )


def test_hot_product_key_triggers_skew_join(spark, data, plan_of):
    product_id = (
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("product_id")
    )
    sales = spark.range(30_000).select(product_id, F.xxhash64("id").alias("sale_id"))
    with using_settings(spark, LARGE_DATA_CONF):
        joined = sales.join(data.products, "product_id")
        joined.collect()
        assert "skew=true" in plan_of(joined)


def test_unsold_products_prunes_sales_scan_to_one_column(data, plan_of):
    unsold = marts.unsold_products(data.sale_records, data.cleaned("products"))
    assert re.search(
        r"sale_records.*ReadSchema: struct<product_id:bigint>", plan_of(unsold)
    )


def test_each_sale_date_is_parsed_once(data, plan_of):
    assert plan_of(current.with_sale_dates(data.sales)).count("RLIKE") == 1


def test_top_products_applies_group_limit_before_shuffle(data, plan_of):
    top_products = revenue.top_products_by_region(data.sales_mart, data.products)
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(top_products))


def test_small_batch_lookup_pushes_down_filter_and_avoids_shuffle(spark, lake, plan_of):
    table = lake.bronze("sales")
    table.append(spark.range(1000))
    plan = plan_of(
        table.near(frame(spark, "id bigint", (990,), (1005,)), ["id"], span="id")
    )
    assert "GreaterThanOrEqual(id,990)" in plan and "hashpartitioning" not in plan
